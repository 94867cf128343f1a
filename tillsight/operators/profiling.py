"""Generic profiling for inspecting tables before cleaning. Null counts as a value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
)

from tillsight.operators.relational.combining import union_by_name


def union_table_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profiles of several tables, adding a ``table_name`` column."""
    return union_by_name(
        profile.select(lit(name).alias("table_name"), "*")
        for name, profile in profiles.items()
    )


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("row_count"))


def sample_rows(
    df: DataFrame, count: int = 10, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return up to ``count`` arbitrary rows. The scan stops once the limit is reached."""
    return df.select(*columns).limit(count)


def column_profile(df: DataFrame) -> DataFrame:
    """Return the name, data type and null count of every column in a single scan."""
    return df.agg(column_profile_aggregate(df).alias("columns")).select(
        inline("columns")
    )


def column_profile_aggregate(df: DataFrame) -> Column:
    """Build ``column_profile`` as one aggregate expression that can be computed alongside others."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count_if(isnull(f"`{name}`")).alias("null_count"),
        )
        for name, data_type in df.dtypes
    ]
    return array(*column_stats)


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact distinct count of each column in a single scan."""
    counts = [
        (count_distinct(name) + (count_if(isnull(name)) > 0).cast("long")).alias(name)
        for name in columns
    ]
    return df.agg(*counts).unpivot([], list(columns), "column_name", "distinct_count")


def summary_stats(df: DataFrame, column: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of a numeric column, as numeric types."""
    return df.agg(*summary_aggregates(column))


def summary_aggregates(column: str) -> list[Column]:
    return [
        F.count(column).alias("count"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("stddev"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    ]


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Count total rows, distinct keys and the rows that deduplication would remove."""
    total_rows = coalesce(F.sum("count"), lit(0))
    distinct_keys = F.count("*")
    rows_per_key = df.groupBy(key).count()
    return rows_per_key.agg(
        total_rows.alias("total_rows"),
        distinct_keys.alias("distinct_keys"),
        (total_rows - distinct_keys).alias("duplicates"),
    )


def unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys in ``left`` that are missing from ``right``."""
    return _key_presence(left, right, key).filter(~col("in_right")).select(key)


def key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count the distinct keys found on only one side, as ``only_left`` and ``only_right``."""
    return _key_presence(left, right, key).agg(
        count_if(~col("in_right")).alias("only_left"),
        count_if(~col("in_left")).alias("only_right"),
    )


def _key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Flag whether each distinct key appears in ``left`` and in ``right``.

    Unlike ``subtract``, which joins raw rows, this pre-aggregates hot keys before a single shuffle.
    """
    keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    return keys.groupBy(key).agg(
        bool_or("is_left").alias("in_left"), bool_or(~col("is_left")).alias("in_right")
    )
