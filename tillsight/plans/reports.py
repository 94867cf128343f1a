"""Business report queries. Each published report also overwrites its CSV directory in ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import report_catalog as catalog
from tillsight.jobs import reporting
from tillsight.operators.reports import busiest_known_cities
from tillsight.plans.folders import merchants, resolve_output_path, purchases
from tillsight.sources.csv_files import read_report


def top_merchants_by_month_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top five merchants by sales per month and purchase city, including ties."""
    return _publish(catalog.TOP_MERCHANTS, spark, data_dir, output_dir)


def avg_sale_by_merchant_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the average sale amount per merchant and purchase state."""
    return _publish(catalog.AVERAGE_SALES, spark, data_dir, output_dir)


def peak_hours_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the top three hours of the day by sales for each category."""
    return _publish(catalog.PEAK_HOURS, spark, data_dir, output_dir)


def popular_merchants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each merchant's purchase count and home city."""
    return _publish(catalog.POPULAR_MERCHANTS, spark, data_dir, output_dir)


def merchant_city_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report active merchant and purchase counts per merchant city."""
    return _publish(catalog.MERCHANT_CITIES, spark, data_dir, output_dir)


def city_category_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the category mix of each merchant city as counts and percentages."""
    return _publish(catalog.CATEGORY_MIX, spark, data_dir, output_dir)


def recommended_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest known merchant cities with their merchant counts."""
    summary_df = reporting.compute_report(
        catalog.MERCHANT_CITIES, purchases(spark, data_dir), merchants(spark, data_dir)
    )
    return busiest_known_cities(summary_df)


def recommended_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report volume, revenue and average ticket size per known category."""
    return _publish(catalog.CATEGORIES, spark, data_dir, output_dir)


def monthly_seasonality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report volume, revenue and average ticket size per month."""
    return _publish(catalog.MONTHS, spark, data_dir, output_dir)


def hourly_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the distribution of purchases and revenue by hour of day."""
    return _publish(catalog.HOURS, spark, data_dir, output_dir)


def installment_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the expected profit of single payments and installment plans."""
    return _publish(catalog.PAYMENT_TYPES, spark, data_dir, output_dir)


def installment_margin_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report risk, profit and margin per installment plan length."""
    return _publish(catalog.PLAN_LENGTHS, spark, data_dir, output_dir)


def new_merchant_advice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend a city, category, peak times and maximum installment plan length for a new merchant."""
    output_dir = resolve_output_path(spark, output_dir)
    return reporting.publish_advice(
        purchases(spark, data_dir), merchants(spark, data_dir), output_dir
    )


def reports_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print a preview of all twelve reports and return their union, including each row's position."""
    ordered_reports = reporting.ordered_reports(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )
    reporting.show_reports(ordered_reports)
    return reporting.union_reports(ordered_reports)


def sink_report_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the popular merchants report as CSV and read it back as consumers would see it."""
    output_dir = resolve_output_path(spark, output_dir)
    report_df = popular_merchants(spark, data_dir, output_dir)
    return read_report(
        spark, catalog.POPULAR_MERCHANTS.layout, output_dir, report_df.schema
    )


def _publish(
    report: catalog.Report, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    merchants_df = merchants(spark, data_dir) if report.needs_merchants else None
    return reporting.publish_report(
        report,
        purchases(spark, data_dir),
        merchants_df,
        resolve_output_path(spark, output_dir),
    )
