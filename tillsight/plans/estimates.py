"""Approximate aggregations and sampling, for cases where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.loading import update_daily_sketches
from tillsight.operators import sketches
from tillsight.operators.sampling import stratified_sample
from tillsight.plans.folders import resolve_output_path, purchases


def approx_state_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active merchants per state and month."""
    return sketches.estimate_merchants_by_state(purchases(spark, data_dir))


def approx_rolling_active_merchants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table of daily merchant sketches and use it to estimate rolling 30-day active merchants."""
    sketches_df = update_daily_sketches(
        purchases(spark, data_dir), resolve_output_path(spark, output_dir)
    )
    return sketches.rolling_active_merchants(sketches_df)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile ticket size per purchase city."""
    return sketches.ticket_quantiles(purchases(spark, data_dir))


def approx_popular_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the merchant ids that account for at least 0.5% of all purchases."""
    return sketches.frequent_merchants(purchases(spark, data_dir))


def stratified_purchase_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of purchases, stratified by state and raw category."""
    return stratified_sample(purchases(spark, data_dir), ["state_id", "category"])
