"""Approximate aggregates from mergeable sketches: one scan, with shuffle size independent of merchant count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import year_month
from tillsight.operators.sales import with_reporting_columns

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# The quantile rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2000

# Tracking this many ids bounds the error of each count to 0.035% of all purchases.
MAX_TRACKED_MERCHANTS = 10_000

# Number of intermediate tasks that merge the map-side frequency sketches before the final merge.
MERGE_TASKS = 256


def estimate_merchants_by_state(purchases: DataFrame) -> DataFrame:
    """Return the transaction count and approximate distinct merchant count per state and month."""
    return (
        with_reporting_columns(purchases)
        .groupBy("state_id", "month_start")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_estimate(_merchant_sketch()).alias("approx_merchants"),
        )
        .select(
            "state_id",
            year_month().alias("year_month"),
            "transactions",
            "approx_merchants",
        )
    )


def daily_merchant_sketches(purchases: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of active merchants per category and day.

    Merging sketches does not double-count merchants, so a sketch table can be updated by appending,
    even for days that it already covers.
    """
    # As in ``aggregate_dated_sales``, drop undated purchases by filtering on an aggregate so dates are parsed once.
    grouped = with_reporting_columns(
        purchases.filter(all_not_null("merchant_id"))
    ).groupBy("category", "purchase_day")
    sketches = grouped.agg(
        _merchant_sketch().alias("sketch"), (count("purchase_time") > 0).alias("dated")
    )
    return sketches.filter("dated").drop("dated")


def active_merchants_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct merchants per category over an inclusive date range."""
    in_range_df = sketches.filter(col("purchase_day").between(start_date, end_date))
    return in_range_df.groupBy("category").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_merchants")
    )


def rolling_active_merchants(sketches: DataFrame, *, days: int = 30) -> DataFrame:
    """Estimate distinct merchants per category and active day, over a trailing window of ``days`` days."""
    window = (
        Window.partitionBy("category")
        .orderBy(unix_date("purchase_day"))
        .rangeBetween(1 - days, 0)
    )
    daily_sketches = sketches.groupBy("category", "purchase_day").agg(
        hll_union_agg("sketch").alias("sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return daily_sketches.select(
        "category", "purchase_day", estimate.alias("approx_merchants")
    )


def ticket_quantiles(
    purchases: DataFrame, *, by: str = "city_id", percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of purchase amounts per group. Every estimate is an observed amount."""
    estimates = percentile_approx(
        "purchase_amount", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        purchases.filter(all_not_null("purchase_amount"))
        .groupBy(by)
        .agg(count("*").alias("amounts"), estimates.alias("estimates"))
        .select(
            by,
            "amounts",
            *[
                col("estimates")[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ],
        )
    )


def frequent_merchants(purchases: DataFrame, *, min_share: float = 0.005) -> DataFrame:
    """Return all merchant ids with at least ``min_share`` of purchases. May include false positives just below it."""
    error_bound = 3.5 / MAX_TRACKED_MERCHANTS
    if min_share <= 3 * error_bound:
        raise ValueError(
            f"shares of {3 * error_bound:.3%} and less are lost in the error of the sketch"
        )
    max_candidates = int(1 / (min_share - 2 * error_bound)) + 1
    max_tracked = lit(MAX_TRACKED_MERCHANTS)
    sketch = call_function("approx_top_k_accumulate", "merchant_id", max_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_tracked)
    candidates = call_function("approx_top_k_estimate", "sketch", lit(max_candidates))
    return (
        purchases.filter(all_not_null("merchant_id"))
        .select("merchant_id", (spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .groupBy("merge_task")
        .agg(count("*").alias("transactions"), sketch.alias("sketch"))
        # Merging zero sketches raises an error, so group by a constant: empty input then yields no groups.
        .groupBy(lit("all"))
        .agg(
            F.sum("transactions").alias("total_transactions"),
            merged_sketch.alias("sketch"),
        )
        .select(
            inline(candidates).alias("merchant_id", "approx_transactions"),
            "total_transactions",
        )
        .filter(
            col("approx_transactions")
            >= col("total_transactions") * (min_share - error_bound)
        )
    )


def _merchant_sketch() -> Column:
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    return hll_sketch_agg(
        when(all_not_null("merchant_id"), xxhash64("merchant_id")), HLL_PRECISION
    )
