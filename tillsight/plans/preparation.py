"""Queries that load, clean and join the inputs, both as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import loading, merchant_export
from tillsight.operators import csv_export, enrichment
from tillsight.operators import merchants as master
from tillsight.plans.folders import merchants, resolve_output_path, purchases, table


def scan_transactions_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchases and validate that the required columns are present."""
    return purchases(spark, data_dir)


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse purchase dates and add calendar columns."""
    return enrichment.with_calendar(purchases(spark, data_dir))


def dedup_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate merchants by id, keeping the entire record with the best sales grade."""
    return master.dedup_merchants(merchants(spark, data_dir))


def merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated merchant dimension, with columns selected and renamed for joining to purchases."""
    return master.merchant_dimension(dedup_merchants(spark, data_dir))


def join_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the raw purchases to their merchant attributes."""
    return enrichment.join_merchants(
        purchases(spark, data_dir), dedup_merchants(spark, data_dir)
    )


def merchant_name_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined purchases, falling back to the merchant id where the name is missing."""
    return enrichment.fill_merchant_name(join_merchants(spark, data_dir))


def fill_unknown_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories in the raw purchases with a placeholder label."""
    return enrichment.fill_category(purchases(spark, data_dir))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all purchases and enrich them with calendar columns and merchant attributes."""
    return enrichment.enrich(
        purchases(spark, data_dir), merchants(spark, data_dir)
    ).purchases


def enrich_from_merchant_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each purchase from the CSV export, adding its merchant's source line or the reason it is unmatched."""
    lines_df = table(spark, data_dir, "merchant_csv_lines")
    output_dir = resolve_output_path(spark, output_dir, "merchant_export")
    return merchant_export.enrich_from_csv(
        purchases(spark, data_dir), lines_df, output_dir
    ).purchases


def load_purchases_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the purchases partitioned by month and return a summary of each partition."""
    stored_df = loading.store_purchases_by_month(
        purchases(spark, data_dir), resolve_output_path(spark, output_dir)
    )
    return loading.describe_months(stored_df)


def load_merchant_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the merchant CSV export, quarantine malformed lines and return the typed records."""
    lines_df = table(spark, data_dir, "merchant_csv_lines")
    return loading.load_merchant_export(
        lines_df, resolve_output_path(spark, output_dir, "merchant_export")
    ).records


def infer_merchant_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in the merchant CSV export from its values."""
    return csv_export.infer_column_types(table(spark, data_dir, "merchant_csv_lines"))
