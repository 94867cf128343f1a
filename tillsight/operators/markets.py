"""Market analysis by city: top merchants, market concentration and sales flows between cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    least,
    lit,
    median,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tillsight.functions.codes import UNKNOWN_CATEGORY, is_known_location
from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import month_index, year_month
from tillsight.functions.money import from_cents
from tillsight.operators.merchants import merchant_attributes
from tillsight.operators.relational.ordered import running_totals
from tillsight.operators.relational.ranking import top_n_per_group, most_frequent
from tillsight.operators.reports import top_merchants_per_city_month
from tillsight.operators.sales import (
    aggregate_dated_sales,
    build_merchant_lookup,
    merchant_sales,
    roll_up,
    aggregate_sales,
    with_merchants,
)


def entrenched_city_leaders(
    purchases: DataFrame, merchants: DataFrame, *, top: int = 5
) -> DataFrame:
    """Count the months each merchant ranked among a city's top sellers, and find its longest streak."""
    valid_purchases = purchases.filter(
        all_not_null("merchant_id", "city_id", "purchase_amount")
    )
    monthly_sales = aggregate_dated_sales(
        valid_purchases, "merchant_id", "month_start", "city_id"
    )
    sales = with_merchants(monthly_sales, build_merchant_lookup(merchants))
    # Gaps and islands: month index minus row number is constant across consecutive months.
    streak_window = Window.partitionBy("city_id", "merchant").orderBy("month_start")
    return (
        top_merchants_per_city_month(sales, top=top)
        .withColumn(
            "streak", month_index("month_start") - row_number().over(streak_window)
        )
        .groupBy("city_id", "merchant", "streak")
        .agg(count("*").alias("months"), count_if(col("rank") == 1).alias("firsts"))
        .groupBy(col("city_id").alias("city"), "merchant")
        .agg(
            F.sum("months").cast("int").alias("months_leading"),
            F.sum("firsts").cast("int").alias("months_first"),
            F.max("months").cast("int").alias("longest_streak"),
        )
    )


def city_market_concentration(purchases: DataFrame) -> DataFrame:
    """Compute the top merchants' revenue shares and the Herfindahl index for each city and month."""
    market_keys = ["city_id", "month_start"]
    paid_purchases = purchases.filter(
        all_not_null("merchant_id", "city_id") & (col("purchase_amount") > 0)
    )
    revenues = aggregate_dated_sales(paid_purchases, *market_keys, "merchant_id")
    totals = revenues.groupBy(*market_keys).agg(
        count("*").alias("merchants"),
        F.sum("cents").alias("cents"),
        F.max("cents").alias("largest"),
        F.sum(F.pow("cents", 2)).alias("squares"),
    )
    top_five_totals = (
        top_n_per_group(revenues, market_keys, [desc("cents")], 5)
        .groupBy(*market_keys)
        .agg(F.sum("cents").alias("top_five"))
    )
    return totals.join(top_five_totals, market_keys).select(
        "city_id",
        year_month().alias("year_month"),
        "merchants",
        from_cents().alias("revenue"),
        try_divide("largest", "cents").alias("top_share"),
        try_divide("top_five", "cents").alias("top_five_share"),
        try_divide("squares", F.pow("cents", 2)).alias("hhi"),
    )


def merchant_revenue_pareto(
    purchases: DataFrame, *, head_pct: int = 80, middle_pct: int = 95
) -> DataFrame:
    """Rank merchants by revenue and assign each a tier based on cumulative revenue share."""
    paid_purchases = purchases.filter(
        all_not_null("merchant_id") & (col("purchase_amount") > 0)
    )
    ranked = running_totals(
        aggregate_sales(paid_purchases, "merchant_id").select("merchant_id", "cents"),
        {"cents": col("cents"), "merchants": lit(1)},
        order=[desc("cents"), "merchant_id"],
    )
    scaled_preceding_cents = (col("running_cents") - col("cents")).cast(
        "decimal(19)"
    ) * 100
    total_cents = col("total_cents").cast("decimal(19)")
    tier = (
        when(scaled_preceding_cents < total_cents * head_pct, "head")
        .when(scaled_preceding_cents < total_cents * middle_pct, "middle")
        .otherwise("tail")
    )
    return ranked.select(
        "merchant_id",
        from_cents().alias("revenue"),
        col("running_merchants").alias("position"),
        try_divide("running_cents", "total_cents").alias("cumulative_share"),
        tier.alias("tier"),
    )


def city_category_association(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between merchant city and product category."""
    sales_with_city = merchant_sales(purchases, merchants, "category").filter(
        all_not_null("merchant_city")
    )
    observed_counts = roll_up(sales_with_city, "merchant_city", "category")
    global_window = Window.partitionBy()
    category_totals = (
        observed_counts.groupBy("category")
        .agg(F.sum("transactions").alias("in_category"))
        .withColumns(
            {
                "total": F.sum("in_category").over(global_window),
                "categories": count("*").over(global_window),
            }
        )
    )

    expected = col("in_city") / col("total") * col("in_category")
    # An empty cell contributes its expected count, so a city's empty cells are summed in one term.
    # This avoids building the full city-by-category contingency table.
    empty_cells_term = (
        F.max("in_city") / F.max("total") * (F.max("total") - F.sum("in_category"))
    )
    city_stats = (
        observed_counts.join(category_totals, "category")
        .withColumn(
            "in_city", F.sum("transactions").over(Window.partitionBy("merchant_city"))
        )
        .groupBy("merchant_city")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.max("categories").alias("categories"),
            (
                F.sum(F.pow(col("transactions") - expected, 2) / expected)
                + empty_cells_term
            ).alias("chi_square"),
        )
    )

    min_dimension = least("cities", "categories")
    is_testable = min_dimension >= 2
    return city_stats.agg(
        coalesce(F.sum("transactions"), lit(0)).alias("transactions"),
        count("*").alias("cities"),
        coalesce(F.max("categories"), lit(0)).alias("categories"),
        F.sum("chi_square").alias("chi_square"),
    ).withColumns(
        {
            "chi_square": when(is_testable, col("chi_square")),
            "degrees_of_freedom": when(
                is_testable, (col("cities") - 1) * (col("categories") - 1)
            ),
            "cramers_v": when(
                is_testable,
                sqrt(col("chi_square") / col("transactions") / (min_dimension - 1)),
            ),
        }
    )


def city_opportunity_ranking(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rank cities within each category by purchases per competing merchant."""
    categorized_purchases = purchases.filter(col("category") != UNKNOWN_CATEGORY)
    sales_with_city = merchant_sales(
        categorized_purchases, merchants, "category"
    ).filter(is_known_location("merchant_city"))
    demand_window = Window.partitionBy("category").orderBy(
        desc("transactions_per_merchant")
    )
    return (
        roll_up(sales_with_city, "category", "merchant_city", "merchant")
        .groupBy("category", "merchant_city")
        .agg(
            F.sum("transactions").alias("transactions"),
            count("*").alias("merchants"),
            (F.sum("transactions") / count("*")).alias("transactions_per_merchant"),
            # The exact median needs little memory: it keeps one counter per distinct value, and counts
            # that sum to n have fewer than sqrt(2n) distinct values.
            median("transactions").alias("median_transactions"),
        )
        .withColumn("city_rank", dense_rank().over(demand_window))
    )


def city_flows(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate transactions and revenue for each pair of purchase city and merchant city."""
    city_pairs = roll_up(
        merchant_sales(purchases, merchants, "city_id"), "city_id", "merchant_city"
    )
    purchase_city_total = F.sum("transactions").over(Window.partitionBy("city_id"))
    both_known = is_known_location("city_id") & is_known_location("merchant_city")
    return city_pairs.select(
        col("city_id").alias("purchase_city"),
        "merchant_city",
        "transactions",
        from_cents().alias("revenue"),
        (col("transactions") / purchase_city_total).alias("share_of_purchase_city"),
        when(both_known, col("city_id") == col("merchant_city")).alias("is_local"),
    )


def infer_merchant_cities(purchases: DataFrame) -> DataFrame:
    """Return each merchant id's most frequent purchase city and its share, ignoring unknown cities."""
    purchases_with_city = purchases.filter(
        all_not_null("merchant_id") & is_known_location("city_id")
    )
    return (
        aggregate_sales(purchases_with_city, "merchant_id", "city_id")
        .groupBy("merchant_id")
        .agg(
            F.sum("transactions").alias("located_transactions"),
            most_frequent("city_id").alias("likely_city"),
            (F.max("transactions") / F.sum("transactions")).alias("support"),
        )
    )


def locate_unknown_merchants(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Infer a city from purchases for each merchant whose city is unknown."""
    merchants_without_city = (
        merchant_attributes(merchants, "city_id")
        .filter(~is_known_location("city_id"))
        .drop("city_id")
    )
    return merchants_without_city.join(
        infer_merchant_cities(purchases), "merchant_id", "left"
    ).fillna({"located_transactions": 0})
