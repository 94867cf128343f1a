"""Skew-resistant joins, rankings, running totals and graph operations."""
