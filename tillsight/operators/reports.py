"""Business reports on merchants, cities, categories, months and hours.

Each report takes sales aggregates (see ``tillsight.operators.sales``) at any grain that includes its
grouping columns. Merchants are grouped by name, so ids that share a name are combined; pass
``merchant="merchant_id"`` to report them separately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tillsight.functions.codes import UNKNOWN_CATEGORY, is_known_location
from tillsight.functions.columns import percentage
from tillsight.functions.dates import hour_label, month_label
from tillsight.functions.money import from_cents, mean_amount, rounded_mean_amount
from tillsight.operators.relational.ranking import top_with_ties
from tillsight.operators.sales import roll_up


def top_merchants_per_city_month(
    sales: DataFrame, *, top: int = 5, merchant: str = "merchant"
) -> DataFrame:
    """Return the sales aggregates and ``rank`` of the top merchants by revenue per month and purchase city."""
    group_cols = ["month_start", "city_id"]
    return top_with_ties(
        roll_up(sales, *group_cols, merchant), group_cols, "cents", top
    )


def top_merchants_by_month_city(
    sales: DataFrame, *, top: int = 5, merchant: str = "merchant"
) -> DataFrame:
    """Report the top merchants by revenue per month and purchase city, including ties."""
    return top_merchants_per_city_month(sales, top=top, merchant=merchant).select(
        month_label().alias("month"),
        col("city_id").alias("city"),
        col(merchant).alias("merchant"),
        from_cents().alias("purchase_total"),
        col("transactions").alias("no_of_sales"),
        "month_start",
    )


def avg_sale_by_merchant_state(
    sales: DataFrame, *, merchant: str = "merchant"
) -> DataFrame:
    """Return the average sale amount per merchant and state, with no minimum transaction count."""
    return roll_up(sales, merchant, "state_id").select(
        col(merchant).alias("merchant"),
        "state_id",
        rounded_mean_amount().alias("average_amount"),
        mean_amount().alias("unrounded_average"),
    )


def peak_hours_by_category(sales: DataFrame, *, top: int = 3) -> DataFrame:
    """Return the hours of the day with the highest revenue in each category, including ties."""
    peak_hours = top_with_ties(
        roll_up(sales, "category", "hour"), ["category"], "cents", top
    )
    return peak_hours.select(
        col("category").alias("product_category"), hour_label().alias("hour")
    )


def popular_merchants(sales: DataFrame, *, merchant: str = "merchant") -> DataFrame:
    """Count transactions per merchant and merchant city."""
    return sales.groupBy(col(merchant).alias("merchant"), "merchant_city").agg(
        F.sum("transactions").alias("total_transactions")
    )


def merchant_city_summary(sales: DataFrame, *, merchant: str = "merchant") -> DataFrame:
    """Count active merchants and their transactions per merchant city."""
    return by_home_city(popular_merchants(sales, merchant=merchant))


def by_home_city(popularity: DataFrame) -> DataFrame:
    """Roll up the output of ``popular_merchants`` to a ``merchant_city_summary``."""
    return popularity.groupBy("merchant_city").agg(
        count("merchant").alias("total_merchants"),
        F.sum("total_transactions").alias("total_transactions"),
    )


def busiest_known_cities(city_summary: DataFrame, *, top: int = 5) -> DataFrame:
    """Return the top cities of a ``merchant_city_summary`` by transaction count, excluding unknown locations."""
    known_cities = city_summary.filter(is_known_location("merchant_city"))
    return known_cities.orderBy(desc("total_transactions"), "merchant_city").limit(top)


def city_category_share(sales: DataFrame) -> DataFrame:
    """Return each category's transaction count and share per merchant city.

    Purchases with a null merchant city are counted but get a null percentage, as they are not one location.
    """
    city_total = F.sum("transactions").over(Window.partitionBy("merchant_city"))
    share = when(
        col("merchant_city").isNotNull(), percentage("transactions", "city_total")
    )
    return (
        roll_up(sales, "merchant_city", "category")
        .withColumn("city_total", city_total)
        .select(
            "merchant_city",
            "category",
            col("transactions").alias("transaction_count"),
            share.alias("pct_of_city_total"),
        )
    )


def recommended_categories(sales: DataFrame) -> DataFrame:
    """Return transactions, revenue and average ticket per category, excluding the unknown category."""
    categorized_sales = sales.filter(col("category") != UNKNOWN_CATEGORY)
    return roll_up(categorized_sales, "category").select("category", *revenue_columns())


def monthly_seasonality(sales: DataFrame) -> DataFrame:
    """Return transactions, revenue and average ticket per month. Undated purchases fall under a null month."""
    return roll_up(sales, "month_start").select(
        month_label().alias("month"), *revenue_columns(), "month_start"
    )


def hourly_distribution(sales: DataFrame) -> DataFrame:
    """Return transactions and revenue by hour of the day, with each hour's share of all transactions."""
    # The unpartitioned window is safe: it covers at most 25 rows (24 hours plus one for undated purchases).
    hourly_sales = roll_up(sales, "hour").withColumn(
        "all_hours", F.sum("transactions").over(Window.partitionBy())
    )
    return hourly_sales.select(
        "hour",
        "transactions",
        from_cents().alias("total_revenue"),
        percentage("transactions", "all_hours").alias("pct_of_total"),
    )


def revenue_columns() -> list[Column]:
    """Return the report columns for a sales aggregate: ``transactions``, ``total_revenue`` and ``avg_ticket``."""
    return [
        col("transactions"),
        from_cents().alias("total_revenue"),
        rounded_mean_amount().alias("avg_ticket"),
    ]
