"""Helpers for combining multiple DataFrames into one."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import first


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row. Empty inputs contribute nulls."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )
