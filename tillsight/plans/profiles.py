"""Data profiling queries for the raw inputs, run individually or as a single job."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.merchant_export import profile_from_csv
from tillsight.jobs.profiling import publish_profiles
from tillsight.operators import profiling, purchase_profiles
from tillsight.operators.sales import aggregate_sales
from tillsight.plans.folders import (
    merchants,
    resolve_output_path,
    purchases,
    table,
    table_path,
)


def raw_data_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all purchase and merchant profiles and return the single-row checklist."""
    output_dir = resolve_output_path(spark, output_dir, "profiles")
    return publish_profiles(
        purchases(spark, data_dir), merchants(spark, data_dir), output_dir
    )["checklist"]


def profile_merchant_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all profiles using the CSV export as the merchant master, and reconcile its line counts per file."""
    lines_df = table(spark, data_dir, "merchant_csv_lines")
    output_dir = resolve_output_path(spark, output_dir, "export_profiles")
    return profile_from_csv(purchases(spark, data_dir), lines_df, output_dir)["files"]


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input."""
    return purchase_profiles.row_counts(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def profile_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of ten raw purchases for inspection."""
    return profiling.sample_rows(purchases(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of both inputs as stored, with their data types and null counts."""
    raw_dfs = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("purchases", "merchants")
    ]
    return purchase_profiles.column_profiles(*raw_dfs)


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values of the grouping columns and join keys."""
    purchase_counts_df = profiling.cardinality(
        purchases(spark, data_dir), ["merchant_id", "city_id", "state_id", "category"]
    )
    merchant_counts_df = profiling.cardinality(
        merchants(spark, data_dir), ["merchant_id"]
    )
    return profiling.union_table_profiles(
        {"purchases": purchase_counts_df, "merchants": merchant_counts_df}
    )


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each raw category value."""
    return purchase_profiles.category_frequency(
        aggregate_sales(purchases(spark, data_dir), "raw_category")
    )


def orphan_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that sell but are missing from the merchant master."""
    return profiling.unmatched_keys(
        purchases(spark, data_dir), merchants(spark, data_dir), "merchant_id"
    )


def idle_merchant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in the merchant master without a single purchase."""
    return profiling.unmatched_keys(
        merchants(spark, data_dir), purchases(spark, data_dir), "merchant_id"
    )


def purchase_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum purchase date as raw strings."""
    return purchase_profiles.purchase_date_range(purchases(spark, data_dir))


def distinct_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct purchase months."""
    return purchase_profiles.distinct_months(
        aggregate_sales(purchases(spark, data_dir), "month_start")
    )


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by hour to show whether purchase dates have a real time component."""
    return purchase_profiles.hour_histogram(
        aggregate_sales(purchases(spark, data_dir), "hour")
    )


def amount_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of purchase amounts."""
    return profiling.summary_stats(purchases(spark, data_dir), "purchase_amount")


def amount_sign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative and zero purchase amounts."""
    return purchase_profiles.amount_sign_audit(purchases(spark, data_dir))


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and amounts per ``installments`` value, including invalid values."""
    return purchase_profiles.installment_distribution(
        aggregate_sales(purchases(spark, data_dir), "installments")
    )


def installment_flag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts between installment purchases and all other purchases."""
    return purchase_profiles.installment_flag_comparison(
        aggregate_sales(purchases(spark, data_dir), "installments")
    )


def top_purchase_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 purchase cities by row count."""
    return purchase_profiles.top_purchase_cities(
        aggregate_sales(purchases(spark, data_dir), "city_id")
    )


def top_city_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent pairs of purchase city and raw category."""
    return purchase_profiles.top_city_category_pairs(
        aggregate_sales(purchases(spark, data_dir), "city_id", "raw_category")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts and amounts by month."""
    return purchase_profiles.monthly_trend(
        aggregate_sales(purchases(spark, data_dir), "month_start")
    )


def missing_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merchant records with a missing name."""
    return purchase_profiles.missing_merchant_names(merchants(spark, data_dir))


def merchant_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether ``merchant_id`` is a unique key and count the duplicate rows."""
    return profiling.key_uniqueness(merchants(spark, data_dir), "merchant_id")


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, distinct merchant count and average amount per purchase state."""
    return purchase_profiles.state_profile(
        aggregate_sales(purchases(spark, data_dir), "merchant_id", "state_id")
    )
