"""Merchant change history (SCD Type 2), built from the master as the initial snapshot plus later updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from tillsight.functions.codes import name_or_id
from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import parse_purchase_time
from tillsight.operators.merchants import merchant_attributes
from tillsight.operators.relational.as_of import join_as_of
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.relational.ordered import MAX_WINDOW_ROWS, with_lag_lead
from tillsight.operators.relational.ranking import top_n_per_group
from tillsight.sources.scratch import materialize

TRACKED_COLUMNS = ("merchant_name", "city_id", "most_recent_sales_range")


def merchant_versions(
    merchants: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Return every merchant version that took effect, with its ``valid_from`` and ``update_id``.

    Both are null for the master record. Among updates with the same effective time, the highest ``update_id`` is kept.
    """
    valid_updates = updates.filter(all_not_null("merchant_id")).withColumnRenamed(
        "effective_at", "valid_from"
    )
    deduplicated = top_n_per_group(
        valid_updates, ["merchant_id", "valid_from"], [desc("update_id")]
    )
    return union_by_name(
        [
            merchant_attributes(merchants, *columns),
            deduplicated.select("merchant_id", *columns, "valid_from", "update_id"),
        ]
    )


def merchant_history(
    merchants: DataFrame, updates: DataFrame, *, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Build versioned validity intervals during which a merchant's name, city and sales range were unchanged.

    ``valid_to`` is exclusive, and null for the current version.
    """

    def with_adjacent_versions(df: DataFrame, column: str) -> DataFrame:
        materialized = materialize(df, "versions")
        return with_lag_lead(
            materialized,
            column,
            key="merchant_id",
            order=["valid_from"],
            window_rows=window_rows,
        )

    versions = merchant_versions(merchants, updates, *TRACKED_COLUMNS)
    states = versions.select(
        "merchant_id", "valid_from", struct(*TRACKED_COLUMNS).alias("state")
    )
    changes = with_adjacent_versions(states, "state").filter(
        ~col("state").eqNullSafe(col("previous"))
    )
    return with_adjacent_versions(changes.select(*states.columns), "valid_from").select(
        "merchant_id",
        col("position").cast("int").alias("version"),
        "state.*",
        "valid_from",
        col("next").alias("valid_to"),
    )


def enrich_as_of_purchase_time(
    purchases: DataFrame, merchants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Join each purchase to its merchant's name and city as of the purchase time."""
    versions = merchant_versions(merchants, updates, "merchant_name", "city_id").select(
        "merchant_id",
        "valid_from",
        struct("update_id", "merchant_name", "city_id").alias("record"),
    )
    timestamped = purchases.select(
        "merchant_id", parse_purchase_time().alias("purchase_time"), "purchase_amount"
    )
    joined = join_as_of(
        timestamped, versions, key="merchant_id", time="purchase_time", value="record"
    )
    return joined.select(
        *timestamped.columns,
        "record.update_id",
        name_or_id("record.merchant_name").alias("merchant"),
        col("record.city_id").alias("merchant_city"),
    )
