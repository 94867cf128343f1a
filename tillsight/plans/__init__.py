"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write or
publish output take an ``output_dir``, which defaults to a temporary directory that exists until the
application ends.
"""
