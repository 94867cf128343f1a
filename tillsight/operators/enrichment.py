"""Row-level cleaning of purchases and enrichment with merchant attributes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, year

from tillsight.functions import dates
from tillsight.functions.codes import UNKNOWN_CATEGORY, category_or_unknown, name_or_id
from tillsight.operators.merchants import dedup_merchants, merchant_dimension
from tillsight.operators.relational.lookup import lookup_join


class EnrichmentResult(NamedTuple):
    """The enriched purchases and the deduplicated merchants that were joined to them."""

    purchases: DataFrame
    merchants: DataFrame


def with_calendar(purchases: DataFrame) -> DataFrame:
    """Parse ``purchase_date`` in place and add ``month``, ``month_sort``, ``year``, ``month_num``, ``hour``."""
    month = dates.month_start("purchase_date")
    return purchases.withColumn(
        "purchase_date", dates.parse_purchase_time()
    ).withColumns(
        {
            "month": dates.month_label(month),
            "month_sort": dates.year_month(month),
            "year": year(month),
            "month_num": F.month(month),
            "hour": hour("purchase_date"),
        }
    )


def join_merchants(purchases: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Left join merchant attributes onto purchases; unmatched purchases get nulls."""
    return lookup_join(purchases, merchant_dimension(deduplicated), ["merchant_id"])


def fill_merchant_name(purchases: DataFrame) -> DataFrame:
    """Fill missing merchant names with the merchant id."""
    return purchases.withColumn("merchant_name", name_or_id())


def fill_category(purchases: DataFrame, label: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Fill missing categories with ``label`` so that reports keep those purchases."""
    return purchases.withColumn("category", category_or_unknown(label=label))


def enrich(purchases: DataFrame, merchants: DataFrame) -> EnrichmentResult:
    """Apply all cleaning steps to the raw inputs, producing exactly one row per purchase."""
    deduplicated = dedup_merchants(merchants)
    joined = join_merchants(with_calendar(purchases), deduplicated)
    # Recomputing the calendar columns after the join preserves column order and lets Spark prune them before it.
    # Only the parsed timestamp is shuffled, not the raw string or the derived labels.
    cleaned = joined.transform(with_calendar).transform(fill_category)
    return EnrichmentResult(fill_merchant_name(cleaned), deduplicated)
