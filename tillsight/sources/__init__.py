"""Readers for raw inputs and writers for reports, intermediate data and persisted tables."""
