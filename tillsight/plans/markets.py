"""Market analysis queries: competition, geography and sales trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import cohorts, markets, tickets, trends
from tillsight.plans.folders import merchants, purchases

LAST_REPORTED_MONTH = date(2024, 2, 1)


def entrenched_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants that rank in a city's monthly top five and how long they stay there."""
    return markets.entrenched_city_leaders(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def city_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest merchants' share of revenue per city and month."""
    return markets.city_market_concentration(purchases(spark, data_dir))


def merchant_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all merchants by revenue and segment them into head, middle and tail."""
    return markets.merchant_revenue_pareto(purchases(spark, data_dir))


def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between merchant city and purchase category."""
    return markets.city_category_association(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def city_opportunity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities within each category by demand per competitor."""
    return markets.city_opportunity_ranking(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def merchant_to_purchase_city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each purchase city's sales by merchant city."""
    return markets.city_flows(purchases(spark, data_dir), merchants(spark, data_dir))


def locate_unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely city for each merchant whose city is missing."""
    return markets.locate_unknown_merchants(
        purchases(spark, data_dir), merchants(spark, data_dir)
    )


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth per merchant, filling in missing months."""
    return trends.merchant_monthly_growth(purchases(spark, data_dir))


def new_merchant_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and typical revenue in subsequent months for each monthly cohort of new merchants."""
    return cohorts.new_merchant_cohorts(purchases(spark, data_dir))


def merchant_trailing_activity(
    spark: SparkSession, data_dir: str, *, month: date = LAST_REPORTED_MONTH
) -> DataFrame:
    """Compute each listed merchant's observed activity over the trailing 3, 6 and 12 months through ``month``."""
    return trends.merchant_trailing_activity(
        purchases(spark, data_dir), merchants(spark, data_dir), last_month=month
    )


def daily_city_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a city's activity was at least three times its four-week average."""
    return trends.daily_city_spikes(purchases(spark, data_dir))


def opening_hours_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest opening hours that cover 80% of purchases per city and category."""
    return trends.opening_hours(purchases(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table of revenue by month, state and category, with all subtotals."""
    return trends.revenue_subtotals(purchases(spark, data_dir))


def ticket_percentiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of purchase amounts per state and category."""
    return tickets.ticket_percentiles(purchases(spark, data_dir))


def amount_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subsector's ticket size range after removing outliers beyond four standard deviations."""
    return tickets.clip_outliers(purchases(spark, data_dir))
