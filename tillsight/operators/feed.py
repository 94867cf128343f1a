"""Cleaning, data quality metrics and latency metrics for the purchase feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, hour, isnull, max_by

from tillsight.functions.codes import category_or_unknown, name_or_id
from tillsight.functions.columns import all_not_null
from tillsight.functions.credit import INSTALLMENT_ERROR_CODE
from tillsight.functions.dates import (
    day_of,
    hour_start,
    month_start,
    parse_purchase_time,
    year_month,
)
from tillsight.operators.relational.lookup import lookup_join

LATE_AFTER = timedelta(hours=24)


def enrich_deliveries(deliveries: DataFrame, merchant_lookup: DataFrame) -> DataFrame:
    """Clean deliveries and join them to the output of ``build_merchant_lookup``. Supports batch and streaming."""
    timestamped = deliveries.withColumn("purchase_time", parse_purchase_time())
    return lookup_join(timestamped, merchant_lookup, ["merchant_id"]).select(
        "record_id",
        "received_at",
        "merchant_id",
        "purchase_time",
        year_month(month_start("purchase_time")).alias("month_sort"),
        hour("purchase_time").alias("hour"),
        "purchase_amount",
        category_or_unknown().alias("category"),
        name_or_id().alias("merchant"),
        "merchant_city",
    )


def hourly_feed_quality(
    deliveries: DataFrame, *, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count total, invalid and late deliveries per arrival hour. Supports batch and streaming."""
    checks = {
        "missing_merchants": isnull("merchant_id"),
        "missing_categories": isnull("category"),
        "odd_amounts": isnull("purchase_amount") | (col("purchase_amount") <= 0),
        "error_codes": col("installments") == INSTALLMENT_ERROR_CODE,
        "undated": isnull("purchase_time"),
        "late": col("purchase_time") < col("received_at") - late_after,
    }
    return (
        deliveries.withColumn("purchase_time", parse_purchase_time())
        .groupBy(hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            *[count_if(failed).alias(name) for name, failed in checks.items()]
        )
    )


def settlement_delays(deliveries: DataFrame) -> DataFrame:
    """Count records by calendar days from purchase to latest delivery, with the cumulative share settled.

    ``redelivered`` counts records that also had an earlier delivery. A negative delay indicates clock skew.
    Records whose latest delivery has no parseable date are excluded.
    """
    delay = datediff(day_of("received_at"), day_of(parse_purchase_time()))
    records = deliveries.groupBy("record_id").agg(
        max_by(delay, "received_at").alias("delay_days"),
        (F.min("received_at") < F.max("received_at")).alias("is_redelivered"),
    )
    # The unpartitioned windows are small: one row per day of delay.
    settled_share = F.sum("records").over(Window.orderBy("delay_days")) / F.sum(
        "records"
    ).over(Window.partitionBy())
    return (
        records.filter(all_not_null("delay_days"))
        .groupBy("delay_days")
        .agg(
            count("*").alias("records"), count_if("is_redelivered").alias("redelivered")
        )
        .withColumn("settled_share", settled_share)
    )
