"""Sales aggregates: the additive summaries of purchases that reports are computed from.

A sales aggregate has a set of grouping columns, its *grain*, and three measures:

* ``transactions``: the number of purchases,
* ``priced``: the number of purchases with a non-null amount,
* ``cents``: the exact sum of those amounts, or null if there are none.

Aggregates roll up to any coarser grain. Aggregating first protects reports from data skew: map-side
partial aggregation reduces even the largest merchant to a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, grouping_id, hour, lit

from tillsight.functions import dates
from tillsight.functions.codes import category_or_unknown, name_or_id
from tillsight.functions.money import to_cents
from tillsight.operators.merchants import merchant_attributes

MEASURES = ("transactions", "priced", "cents")


def with_reporting_columns(purchases: DataFrame) -> DataFrame:
    """Add the derived columns used to aggregate purchases. Spark prunes any that a query does not use.

    ``category`` has missing values filled in; the original value is kept in ``raw_category``.
    """
    return purchases.withColumns(
        {
            "purchase_time": dates.parse_purchase_time(),
            "raw_category": col("category"),
            "cents": to_cents(),
        }
    ).withColumns(
        {
            "category": category_or_unknown(),
            "month_start": dates.month_start("purchase_time"),
            "purchase_day": dates.day_of("purchase_time"),
            "hour": hour("purchase_time"),
        }
    )


def aggregate_sales(purchases: DataFrame, *grain: Column | str) -> DataFrame:
    """Aggregate purchases by source or reporting columns. Null keys form their own groups."""
    return with_reporting_columns(purchases).groupBy(*grain).agg(*_measure_aggregates())


def aggregate_dated_sales(purchases: DataFrame, *grain: Column | str) -> DataFrame:
    """Aggregate purchases that have a timestamp. The grain must include the month, day or hour.

    Undated groups are dropped by filtering on an aggregate. A filter on the calendar column would be
    pushed down to the scan, where it would parse every date a second time.
    """
    is_dated = (count("purchase_time") > 0).alias("dated")
    return (
        with_reporting_columns(purchases)
        .groupBy(*grain)
        .agg(*_measure_aggregates(), is_dated)
        .filter("dated")
        .drop("dated")
    )


def aggregate_sales_at_grains(
    purchases: DataFrame, grains: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate at multiple grains in one scan. The ``grain`` column holds each row's index into ``grains``."""
    group_cols = list(dict.fromkeys(name for grain in grains for name in grain))
    grouping_ids = [
        int("".join("0" if name in grain else "1" for name in group_cols), 2)
        for grain in grains
    ]
    grain_index = array_position(lit(grouping_ids), grouping_id()) - 1
    grouped = with_reporting_columns(purchases).groupingSets(
        [list(grain) for grain in grains], *group_cols
    )
    return grouped.agg(grain_index.alias("grain"), *_measure_aggregates())


def roll_up(sales: DataFrame, *grain: Column | str) -> DataFrame:
    """Roll up sales aggregates to a coarser grain."""
    return sales.groupBy(*grain).agg(*rollup_measures())


def rollup_measures() -> list[Column]:
    """Return a sum expression for each measure, for use alongside other aggregates."""
    return [F.sum(measure).alias(measure) for measure in MEASURES]


def build_merchant_lookup(merchants: DataFrame) -> DataFrame:
    """Build a lookup table of ``merchant_name`` and ``merchant_city``, with one row per merchant id."""
    return merchant_attributes(merchants, "merchant_name", "city_id").withColumnRenamed(
        "city_id", "merchant_city"
    )


def with_merchants(sales: DataFrame, merchant_lookup: DataFrame) -> DataFrame:
    """Left-join on ``merchant_id`` to add ``merchant`` (the name, falling back to the id) and ``merchant_city``."""
    return (
        sales.join(merchant_lookup, "merchant_id", "left")
        .withColumn("merchant", name_or_id())
        .drop("merchant_name")
    )


def merchant_sales(
    purchases: DataFrame, merchants: DataFrame, *grain: str
) -> DataFrame:
    """Aggregate raw purchases by merchant id and ``grain``, then join attributes from the raw merchants table."""
    return with_merchants(
        aggregate_sales(purchases, "merchant_id", *grain),
        build_merchant_lookup(merchants),
    )


def _measure_aggregates() -> list[Column]:
    return [
        count("*").alias("transactions"),
        count("cents").alias("priced"),
        F.sum("cents").alias("cents"),
    ]
