"""Profiles of raw purchases and merchants, with no deduplication, imputation or filtering.

The ``sales`` and ``seller_sales`` arguments are pre-aggregated so that one scan can serve many profiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tillsight.functions.credit import is_installment_plan
from tillsight.functions.dates import month_label, year_month
from tillsight.functions.money import from_cents, mean_amount
from tillsight.operators import profiling
from tillsight.operators.relational.combining import combine_single_row_frames
from tillsight.operators.sales import roll_up, rollup_measures

# Aggregation grains fine enough for every ``sales`` and ``seller_sales`` argument here, respectively.
SALES_GRAIN = ("month_start", "hour", "raw_category", "installments", "city_id")
SELLERS_GRAIN = ("merchant_id", "state_id")


def row_counts(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Count the rows in each input."""
    return profiling.union_table_profiles(
        {
            "purchases": profiling.row_count(purchases),
            "merchants": profiling.row_count(merchants),
        }
    )


def column_profiles(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return the data type and null count of every column in both inputs."""
    return profiling.union_table_profiles(
        {
            "purchases": profiling.column_profile(purchases),
            "merchants": profiling.column_profile(merchants),
        }
    )


def key_cardinalities(
    merchants: DataFrame, sales: DataFrame, seller_sales: DataFrame
) -> DataFrame:
    """Count the distinct values of the join and grouping keys used by reports."""
    city_categories = sales.select("city_id", col("raw_category").alias("category"))
    purchase_cardinality = profiling.cardinality(seller_sales, SELLERS_GRAIN).union(
        profiling.cardinality(city_categories, city_categories.columns)
    )
    merchant_cardinality = profiling.cardinality(merchants, ["merchant_id"])
    return profiling.union_table_profiles(
        {"purchases": purchase_cardinality, "merchants": merchant_cardinality}
    )


def purchase_date_range(purchases: DataFrame) -> DataFrame:
    """Return the min and max raw date strings. Lexicographic order helps expose malformed values."""
    return purchases.agg(*_date_range_aggregates())


def amount_sign_audit(purchases: DataFrame) -> DataFrame:
    """Count negative amounts (refunds) and zero amounts."""
    return purchases.agg(*_amount_sign_counts())


def missing_merchant_names(merchants: DataFrame) -> DataFrame:
    """Count records with a null name, for which reports fall back to the merchant id."""
    return merchants.agg(_null_name_count())


def purchase_totals(purchases: DataFrame) -> DataFrame:
    """Return one row with the column profile, amount statistics, sign counts and date range, in a single scan."""
    amount_stats = struct(*profiling.summary_aggregates("purchase_amount"))
    column_stats = profiling.column_profile_aggregate(purchases)
    return purchases.agg(
        column_stats.alias("columns"),
        amount_stats.alias("amounts"),
        *_date_range_aggregates(),
        *_amount_sign_counts()
    )


def merchant_totals(merchants: DataFrame) -> DataFrame:
    """Return one row with the column profile, row count and null name count, in a single scan."""
    column_stats = profiling.column_profile_aggregate(merchants)
    return merchants.agg(
        column_stats.alias("columns"),
        count("*").alias("merchant_rows"),
        _null_name_count(),
    )


def category_frequency(sales: DataFrame) -> DataFrame:
    """Count purchases per raw category value, most frequent first."""
    counts = sales.groupBy(col("raw_category").alias("category")).agg(
        F.sum("transactions").alias("count")
    )
    return counts.orderBy(desc("count"), asc_nulls_last("category"))


def distinct_months(sales: DataFrame) -> DataFrame:
    """Return the distinct month labels in alphabetical order. Null represents undated purchases."""
    return (
        sales.select("month_start")
        .distinct()
        .select(month_label().alias("month"))
        .orderBy("month")
    )


def hour_histogram(sales: DataFrame) -> DataFrame:
    """Count purchases per hour of day. Undated purchases are grouped under a null hour."""
    return (
        sales.groupBy("hour").agg(F.sum("transactions").alias("count")).orderBy("hour")
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return the purchase count and total amount per month. Undated purchases are grouped under a null month."""
    monthly_sales = roll_up(sales, "month_start").orderBy("month_start")
    return monthly_sales.select(year_month().alias("year_month"), *_count_and_total())


def installment_distribution(sales: DataFrame) -> DataFrame:
    """Return the purchase count, total and unrounded mean amount per installments value, valid or not."""
    sales_by_installments = roll_up(sales, "installments").orderBy("installments")
    return sales_by_installments.select(
        "installments", *_count_and_total(), mean_amount().alias("avg_amount")
    )


def installment_flag_comparison(sales: DataFrame) -> DataFrame:
    """Compare installment plans with all other purchases. The error code counts as a plan; null does not."""
    flag = when(is_installment_plan(), "yes").otherwise("no").alias("is_installment")
    return roll_up(sales, flag).select(
        "is_installment",
        "transactions",
        from_cents().alias("total_amount"),
        mean_amount().alias("avg_amount"),
    )


def top_purchase_cities(sales: DataFrame, *, top: int = 20) -> DataFrame:
    """Return the cities with the most purchases. Unknown and null cities are included in the ranking."""
    cities = roll_up(sales, "city_id").select("city_id", *_count_and_total())
    return cities.orderBy(desc("num_transactions"), asc_nulls_last("city_id")).limit(
        top
    )


def top_city_category_pairs(sales: DataFrame, *, top: int = 30) -> DataFrame:
    """Return the most frequent pairs of purchase city and raw category."""
    pairs = sales.groupBy("city_id", col("raw_category").alias("category")).agg(
        F.sum("transactions").alias("count")
    )
    return pairs.orderBy(
        desc("count"), asc_nulls_last("city_id"), asc_nulls_last("category")
    ).limit(top)


def state_profile(seller_sales: DataFrame) -> DataFrame:
    """Return purchase count, distinct merchant count and average amount per state, most purchases first."""
    return (
        roll_up(seller_sales, *SELLERS_GRAIN)
        .groupBy("state_id")
        .agg(*rollup_measures(), count("merchant_id").alias("unique_merchants"))
        .select(
            "state_id",
            "transactions",
            "unique_merchants",
            mean_amount().alias("avg_amount"),
        )
        .orderBy(desc("transactions"), "state_id")
    )


def data_quality_summary(
    purchase_stats: DataFrame,
    merchant_stats: DataFrame,
    known_ids: DataFrame,
    sales: DataFrame,
    seller_sales: DataFrame,
) -> DataFrame:
    """Return one row of data quality metrics showing whether a batch of raw data is fit for reporting.

    Built from ``purchase_totals``, ``merchant_totals`` and the distinct ids in the merchant master table.
    """
    undated_transactions = when(isnull("month_start"), col("transactions"))
    date_stats = roll_up(sales, "month_start").agg(
        coalesce(F.sum("transactions"), lit(0)).alias("purchase_rows"),
        coalesce(F.sum(undated_transactions), lit(0)).alias("undated"),
        array_join(sort_array(collect_list(month_label())), ",").alias("month_labels"),
    )
    return combine_single_row_frames(
        date_stats,
        known_ids.agg(count("*").alias("distinct_keys")),
        profiling.key_coverage(seller_sales, known_ids, "merchant_id"),
        purchase_stats.drop("columns", "amounts"),
        merchant_stats.drop("columns"),
    ).select(
        "purchase_rows",
        "merchant_rows",
        "distinct_keys",
        (col("merchant_rows") - col("distinct_keys")).alias("duplicates"),
        "null_names",
        col("only_left").alias("orphan_ids"),
        col("only_right").alias("idle_ids"),
        "earliest",
        "latest",
        "undated",
        "month_labels",
        "negative_amounts",
        "zero_amounts",
    )


def _count_and_total() -> list[Column]:
    return [
        col("transactions").alias("num_transactions"),
        from_cents().alias("total_amount"),
    ]


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("purchase_date").alias("earliest"),
        F.max("purchase_date").alias("latest"),
    ]


def _amount_sign_counts() -> list[Column]:
    amount = col("purchase_amount")
    return [
        count_if(amount < 0).alias("negative_amounts"),
        count_if(amount == 0).alias("zero_amounts"),
    ]


def _null_name_count() -> Column:
    return count_if(isnull("merchant_name")).alias("null_names")
