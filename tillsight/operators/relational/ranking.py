"""Top-N selection per group.

Spark optimizes a rank followed by a constant limit into a group limit on both sides of the shuffle, so
each map task emits only its local top rows and a large group is never shuffled to one task in full.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc_nulls_last, min_by, struct


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked by ``order``."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_with_ties(
    df: DataFrame, group: Sequence[str], measure_col: str, n: int
) -> DataFrame:
    """Return the rows with the ``n`` highest distinct values in each group, with their dense ``rank``.

    Nulls rank last.
    """
    rank = dense_rank().over(
        Window.partitionBy(*group).orderBy(desc_nulls_last(measure_col))
    )
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def most_frequent(value_col: str, count_col: str = "transactions") -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))
