"""Running totals, row numbers and lag/lead over groups that may be too large for one task.

A window function processes each group in a single task. These operators split a group into consecutive
*blocks* instead. Each block is processed independently and offset by the totals of the preceding blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import materialize

# Maximum group size handled by a regular window function.
MAX_WINDOW_ROWS = 100_000


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    *,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    ``block`` is an optional bucketing expression that must be non-decreasing along ``order``; passing it
    keeps the plan lazy. Otherwise the rows are range-partitioned into evenly sized blocks, regardless
    of skew, and materialized once to keep the boundaries stable.
    """
    if block is None:
        partitioned_df = df.repartitionByRange(*group, *order).withColumn(
            "_block", spark_partition_id()
        )
        blocked_df = materialize(partitioned_df, "blocks")
    else:
        blocked_df = df.withColumn("_block", block)
    # A struct key makes the join null-safe and lets the join and the window share a shuffle.
    keyed_df = blocked_df.withColumn("_key", struct(*group, "_block")).drop("_block")

    group_window = Window.partitionBy(*[col("_key")[name] for name in group])
    preceding_window = group_window.orderBy("_key._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = keyed_df.groupBy("_key").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    offsets = block_totals.select(
        "_key",
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_key")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return keyed_df.join(offsets, "_key").withColumns(running_cols).drop("_key")


def with_position(
    df: DataFrame, *, order: Sequence[Column | str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, per group or across the whole table."""
    counts_df = running_totals(df, {"rows": lit(1)}, order=order, group=group)
    return counts_df.withColumnRenamed("running_rows", "position").drop("total_rows")


def with_lag_lead(
    df: DataFrame,
    value_col: str,
    *,
    key: str,
    order: Sequence[Column | str],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``position`` (row number), ``previous`` (lag) and ``next`` (lead) within each non-null key.

    Only keys with more than ``window_rows`` rows incur the cost of being split into blocks.
    """
    regular_df, skewed_df = split_skewed_keys(df, key, window_rows)
    windowed_df = _lag_lead_by_window(regular_df, value_col, key, order)
    return (
        windowed_df
        if skewed_df is None
        else windowed_df.unionByName(
            _lag_lead_by_join(skewed_df, value_col, key, order)
        )
    )


def split_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into keys with at most ``max_rows`` rows and skewed keys (``None`` if there are none)."""
    key_counts = df.groupBy(key).agg(count("*").alias("_size"))
    skewed_keys = materialize(key_counts.filter(col("_size") > max_rows), "large-keys")
    if skewed_keys.isEmpty():
        return df, None
    joined_df = lookup_join(df, skewed_keys, [key])
    return joined_df.filter(isnull("_size")).drop("_size"), joined_df.filter(
        isnotnull("_size")
    ).drop("_size")


def _lag_lead_by_window(
    df: DataFrame, value_col: str, key: str, order: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "previous": lag(value_col).over(window),
            "next": lead(value_col).over(window),
        }
    )


def _lag_lead_by_join(
    df: DataFrame, value_col: str, key: str, order: Sequence[Column | str]
) -> DataFrame:
    numbered_df = materialize(with_position(df, order=order, group=[key]), "numbered")

    def shift_values(offset: int, alias: str) -> DataFrame:
        return numbered_df.select(
            key,
            (col("position") + offset).alias("position"),
            col(value_col).alias(alias),
        )

    join_keys = [key, "position"]
    return numbered_df.join(shift_values(1, "previous"), join_keys, "left").join(
        shift_values(-1, "next"), join_keys, "left"
    )
