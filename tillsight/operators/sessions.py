"""Sessionization: group each merchant's sales into sessions separated by an inactivity gap.

A *span* is a sales aggregate with a ``merchant_id``, a ``session_start`` and a ``session_end``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, hour, lag, minute

from tillsight.functions.dates import day_of
from tillsight.functions.money import from_cents
from tillsight.operators.sales import rollup_measures

SESSION_GAP_MINUTES = 120


def aggregate_slot_spans(
    sales: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Roll up sales keyed by ``merchant_id`` and ``purchase_time`` to one span per merchant, day and time slot.

    A slot is no longer than the session gap, so its purchases always belong to one session. This leaves
    a few rows per merchant and day, regardless of transaction volume.
    """
    minute_of_day = hour("purchase_time") * 60 + minute("purchase_time")
    slot = floor(minute_of_day / gap_minutes).alias("slot")
    return (
        sales.groupBy("merchant_id", day_of("purchase_time").alias("day"), slot)
        .agg(*_session_bounds("purchase_time", "purchase_time"), *rollup_measures())
        .drop("day", "slot")
    )


def merge_session_spans(
    spans: DataFrame,
    gap_minutes: int = SESSION_GAP_MINUTES,
    *,
    within: tuple[str, ...] = ()
) -> DataFrame:
    """Merge consecutive spans less than ``gap_minutes`` apart, partitioned by merchant and the ``within`` columns."""
    window = Window.partitionBy("merchant_id", *within).orderBy("session_start")
    gap = col("session_start") - lag("session_end").over(window)
    return (
        spans.withColumn("after_pause", gap >= timedelta(minutes=gap_minutes))
        .withColumn("session", count_if("after_pause").over(window))
        .groupBy("merchant_id", *within, "session")
        .agg(*_session_bounds("session_start", "session_end"), *rollup_measures())
        .drop("session")
    )


def format_sessions(spans: DataFrame) -> DataFrame:
    """Select the output columns for merged spans, with ``revenue`` in currency units."""
    return spans.select(
        "merchant_id",
        "session_start",
        "session_end",
        "transactions",
        from_cents().alias("revenue"),
    )


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]
