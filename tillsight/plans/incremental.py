"""Incremental queries over the purchase feed and merchant updates, persisted in ``output_dir``.

Rerunning a query with the same ``output_dir`` resumes from its stored state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.dates import day_of
from tillsight.operators import history
from tillsight.plans.folders import (
    merchants,
    resolve_output_path,
    purchases,
    read_table_stream,
    table,
)
from tillsight.sources.scratch import write_table
from tillsight.streaming.feed import EnrichedFeed, FeedQualityMetrics
from tillsight.streaming.ledger import LatestPurchases
from tillsight.streaming.maintained import split_backlog
from tillsight.streaming.merchants import BestMerchantRecords, CurrentMerchants
from tillsight.streaming.revenue import HourlyRevenue, MonthlyCityReport, TopMerchants
from tillsight.streaming.sessions import TradingSessions

BACKLOG_BATCHES = 3


def upsert_merchant_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert merchant updates into the stored merchant table in batches and return the table."""
    merchant_table = CurrentMerchants(
        spark, resolve_output_path(spark, output_dir, "current_merchants")
    )
    merchant_table.start_from(merchants(spark, data_dir))
    for batch_df in split_backlog(
        table(spark, data_dir, "merchant_updates"), col("update_id"), BACKLOG_BATCHES
    ):
        merchant_table.merge(batch_df)
    return merchant_table.read()


def merchant_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each merchant's name, city and sales grade."""
    history_df = history.merchant_history(
        merchants(spark, data_dir), table(spark, data_dir, "merchant_updates")
    )
    return write_table(
        history_df, resolve_output_path(spark, output_dir), "merchant_history"
    )


def enrich_as_of_purchase_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with its merchant's name and city as of the purchase time."""
    updates_df = table(spark, data_dir, "merchant_updates")
    return history.enrich_as_of_purchase_time(
        purchases(spark, data_dir), merchants(spark, data_dir), updates_df
    )


def refresh_monthly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored monthly city report in batches and return the report."""
    report = MonthlyCityReport(
        spark, resolve_output_path(spark, output_dir, "monthly_city_report")
    )
    report.start_from(purchases(spark, data_dir))
    for batch_df in split_backlog(
        table(spark, data_dir, "purchase_feed"), day_of("received_at"), BACKLOG_BATCHES
    ):
        report.merge(batch_df)
    return report.read()


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table of cleaned events enriched with merchant attributes."""
    path = resolve_output_path(spark, output_dir, "enriched_feed")
    enriched_feed = EnrichedFeed(path, merchants(spark, data_dir))
    return enriched_feed.catch_up(read_table_stream(spark, data_dir, "purchase_feed"))


def stream_latest_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table holding the latest event for each purchase."""
    latest_purchases = LatestPurchases(
        spark, resolve_output_path(spark, output_dir, "latest_purchases")
    )
    return latest_purchases.catch_up(
        read_table_stream(spark, data_dir, "purchase_feed")
    )


def stream_hourly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a table of hourly purchase counts and revenue per category."""
    hourly_revenue = HourlyRevenue(
        spark, resolve_output_path(spark, output_dir, "hourly_revenue")
    )
    return hourly_revenue.catch_up(read_table_stream(spark, data_dir, "purchase_feed"))


def stream_top_merchants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a ranking of the top five merchants by sales per month and city."""
    top_merchants = TopMerchants(
        spark,
        resolve_output_path(spark, output_dir, "top_merchants"),
        merchants(spark, data_dir),
    )
    return top_merchants.catch_up(read_table_stream(spark, data_dir, "purchase_feed"))


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into hourly counts of invalid and late-arriving events."""
    quality_metrics = FeedQualityMetrics(
        spark, resolve_output_path(spark, output_dir, "feed_quality")
    )
    return quality_metrics.catch_up(read_table_stream(spark, data_dir, "purchase_feed"))


def stream_best_merchant_record(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the merchant master into a deduplicated table, and return each id's name, place and grade."""
    best_records = BestMerchantRecords(
        spark, resolve_output_path(spark, output_dir, "best_merchant_records")
    )
    deduped_df = best_records.catch_up(read_table_stream(spark, data_dir, "merchants"))
    return deduped_df.select(
        "merchant_id",
        "merchant_name",
        "city_id",
        "state_id",
        "most_recent_sales_range",
        "records",
    )


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the streaming feed per merchant with a two-hour inactivity gap."""
    sessions = TradingSessions(
        spark, resolve_output_path(spark, output_dir, "trading_sessions")
    )
    return sessions.catch_up(read_table_stream(spark, data_dir, "purchase_feed"))
