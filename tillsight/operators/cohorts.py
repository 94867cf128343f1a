"""Retention and revenue analysis of monthly merchant cohorts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tillsight.functions.columns import all_not_null, integer_divide
from tillsight.functions.dates import month_index, year_month
from tillsight.functions.money import amount_bucket, from_cents
from tillsight.operators.relational.ordered import running_totals
from tillsight.operators.sales import aggregate_dated_sales
from tillsight.sources.scratch import materialize, working_table


def new_merchant_cohorts(purchases: DataFrame) -> DataFrame:
    """Compute ``active`` and ``surviving`` merchant counts and revenue per ``cohort`` and ``age`` in months.

    A cohort is the month of a merchant's first purchase, so the earliest also includes all older merchants.
    Every cohort is tracked through the latest month in the data. The exact median comes from a revenue
    histogram that is split into blocks to limit skew, since one cohort may contain most merchants.
    """
    with working_table(_revenue_histogram(purchases), "cohort-revenues") as histogram:
        cumulative = running_totals(
            histogram,
            {"merchants": col("merchants")},
            group=["first", "age"],
            order=["cents"],
            block=amount_bucket("cents", resolution=16),
        )

        def cents_at(doubled_index: Column) -> Column:
            return F.min(
                when(
                    col("running_merchants") > integer_divide(doubled_index, lit(2)),
                    col("cents"),
                )
            )

        middle_pair_sum = cents_at(col("total_merchants") - 1) + cents_at(
            col("total_merchants")
        )
        monthly_stats = cumulative.groupBy("first", "age").agg(
            F.sum("merchants").alias("active"),
            F.sum("leaving").alias("leaving"),
            F.sum(col("cents") * col("merchants")).alias("cents"),
            from_cents(middle_pair_sum / 2).alias("median_revenue"),
        )
        # The windows are small: one row per cohort, and one per month.
        cohorts = histogram.groupBy("first").agg(
            (month_index("first") + F.max("age")).alias("until")
        )
        max_age = F.max("until").over(Window.partitionBy()) - month_index("first")
        ages = explode(sequence(lit(0), "oldest")).alias("age")
        calendar = cohorts.withColumn("oldest", max_age).select("first", ages)
        cohort_window = Window.partitionBy("first")
        gap_filled = calendar.join(monthly_stats, ["first", "age"], "left").fillna(
            0, ["active", "leaving", "cents"]
        )
        result = gap_filled.select(
            year_month("first").alias("cohort"),
            "age",
            F.sum("leaving").over(cohort_window).alias("cohort_size"),
            "active",
            F.sum("leaving")
            .over(cohort_window.orderBy(desc("age")))
            .alias("surviving"),
            from_cents().alias("total_revenue"),
            "median_revenue",
        )
        return materialize(result, "cohorts")


def _revenue_histogram(purchases: DataFrame) -> DataFrame:
    """Count ``merchants``, and those in their last month (``leaving``), by ``first`` month, ``age`` and ``cents``."""
    sales = aggregate_dated_sales(
        purchases.filter(all_not_null("merchant_id")), "merchant_id", "month_start"
    ).fillna({"cents": 0})
    window = Window.partitionBy("merchant_id")
    with_cohort = sales.withColumns(
        {
            "first": F.min("month_start").over(window),
            "is_last": col("month_start") == F.max("month_start").over(window),
        }
    )
    age = month_index("month_start") - month_index("first")
    return with_cohort.groupBy("first", age.alias("age"), "cents").agg(
        count("*").alias("merchants"), count_if("is_last").alias("leaving")
    )
