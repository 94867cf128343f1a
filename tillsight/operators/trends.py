"""Sales trends over time. Windows run over aggregates, so their size is bounded by the number of calendar periods."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    lag,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import month_index, year_month
from tillsight.functions.money import from_cents
from tillsight.operators.merchants import merchant_ids
from tillsight.operators.sales import aggregate_dated_sales, roll_up, aggregate_sales
from tillsight.sizing import estimate_num_partitions

HOURS_PER_DAY = 24

# Target bytes of stored purchase data per task when computing subtotals.
SUBTOTAL_TASK_BYTES = 4 * 2**20


def merchant_monthly_growth(purchases: DataFrame) -> DataFrame:
    """Compute each merchant's monthly revenue and growth from its first to its last month, zero-filling gaps."""
    monthly_sales = aggregate_dated_sales(
        purchases.filter(all_not_null("merchant_id")), "merchant_id", "month_start"
    )
    window = Window.partitionBy("merchant_id").orderBy("month_start")
    month = month_index("month_start")
    gap_months = coalesce(lead(month).over(window) - month - 1, lit(0))

    # Fill gaps by exploding each active month into itself and the inactive months that follow it.
    month_offset = col("later")
    cents = when(month_offset == 0, col("cents")).otherwise(0)
    previous_cents = (
        when(month_offset == 0, col("cents_before"))
        .when(month_offset == 1, col("cents"))
        .otherwise(0)
    )
    months_since_active = month - lag(month).over(window)
    cents_before = when(months_since_active == 1, lag("cents").over(window)).when(
        months_since_active > 1, 0
    )
    return (
        monthly_sales.fillna({"cents": 0})
        .withColumns({"quiet_months": gap_months, "cents_before": cents_before})
        .withColumn("later", explode(sequence(lit(0), "quiet_months")))
        .select(
            "merchant_id",
            year_month(add_months("month_start", month_offset)).alias("year_month"),
            when(month_offset == 0, col("transactions"))
            .otherwise(0)
            .alias("transactions"),
            from_cents(cents).alias("revenue"),
            from_cents(previous_cents).alias("previous_revenue"),
            when(previous_cents > 0, (cents - previous_cents) / previous_cents).alias(
                "growth"
            ),
        )
    )


def merchant_trailing_activity(
    purchases: DataFrame,
    merchants: DataFrame,
    *,
    last_month: date,
    spans: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compute monthly average revenue and purchases, and active months, per listed merchant and trailing period."""
    months_ago = month_index(lit(last_month)) - month_index("month_start")
    # Months outside the longest trailing period collapse into one row per merchant.
    monthly_sales = aggregate_sales(
        purchases,
        "merchant_id",
        when(months_ago.between(0, max(spans) - 1), months_ago).alias("age"),
    )

    def build_metrics(span: int) -> list[Column]:
        is_in_span = col("age").between(0, span - 1)
        return [
            (from_cents(F.sum(when(is_in_span, col("cents")))) / span).alias(
                f"monthly_revenue_{span}"
            ),
            (F.sum(when(is_in_span, col("transactions"))) / span).alias(
                f"monthly_purchases_{span}"
            ),
            count_if(is_in_span).cast("int").alias(f"active_months_{span}"),
        ]

    metrics = monthly_sales.groupBy("merchant_id").agg(
        *[metric for span in spans for metric in build_metrics(span)]
    )
    return merchant_ids(merchants).join(metrics, "merchant_id", "left").fillna(0)


def daily_city_counts(purchases: DataFrame) -> DataFrame:
    """Count ``transactions`` per ``city_id`` and ``purchase_day``. Days without purchases are omitted."""
    daily_sales = aggregate_dated_sales(
        purchases.filter(all_not_null("city_id")), "city_id", "purchase_day"
    )
    return daily_sales.select("city_id", "purchase_day", "transactions")


def daily_city_spikes(
    purchases: DataFrame,
    *,
    baseline_days: int = 28,
    min_lift: int = 3,
    min_transactions: int = 5,
) -> DataFrame:
    """Find days when a city's transactions reach ``min_lift`` times its trailing average, given a full baseline."""
    day = unix_date("purchase_day")
    window = Window.partitionBy("city_id").orderBy(day)
    trailing_total = coalesce(
        F.sum("transactions").over(window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    baseline = col("recent") / baseline_days
    return (
        daily_city_counts(purchases)
        .withColumns(
            {"recent": trailing_total, "days_known": day - F.min(day).over(window)}
        )
        .filter(col("days_known") >= baseline_days)
        .filter(col("transactions") >= min_transactions)
        .filter(col("transactions") * baseline_days >= col("recent") * min_lift)
        .select(
            "city_id",
            "purchase_day",
            "transactions",
            baseline.alias("baseline"),
            try_divide("transactions", baseline).alias("lift"),
        )
    )


def counts_by_hour(purchases: DataFrame, *group: str) -> DataFrame:
    """Count each group's dated ``transactions``, with a ``by_hour`` array of the 24 hourly counts."""
    entries = collect_list(struct("hour", "transactions"))
    hourly_counts = transform(
        _hour_sequence(0), lambda hour: coalesce(col("by_hour")[hour], lit(0))
    )
    return (
        aggregate_dated_sales(purchases, *group, "hour")
        .groupBy(*group)
        .agg(
            F.sum("transactions").alias("transactions"),
            map_from_entries(entries).alias("by_hour"),
        )
        .withColumn("by_hour", hourly_counts)
    )


def opening_hours(purchases: DataFrame, *, coverage_pct: int = 80) -> DataFrame:
    """Find the shortest daily opening interval that covers ``coverage_pct`` of purchases, per city and category.

    An interval may wrap past midnight. Ties are broken by highest coverage, then by earliest start.
    """
    transactions = col("transactions")
    best_interval = col("best")

    def build_interval(start: Column, length: Column) -> Column:
        missed = aggregate(
            F.slice("two_days", start + 1, length),
            transactions,
            lambda acc, count: acc - count,
        )
        return struct(
            length.alias("length"), missed.alias("missed"), start.alias("start")
        )

    intervals = transform(
        _hour_sequence(0),
        lambda start: transform(_hour_sequence(1), lambda n: build_interval(start, n)),
    )
    candidates = F.filter(
        flatten(intervals),
        lambda x: x["missed"] * 100 <= transactions * (100 - coverage_pct),
    )
    return (
        counts_by_hour(purchases.filter(all_not_null("city_id")), "city_id", "category")
        .withColumn("two_days", concat("by_hour", "by_hour"))
        .withColumn("best", array_min(candidates))
        .select(
            "city_id",
            "category",
            best_interval["start"].alias("open_hour"),
            ((best_interval["start"] + best_interval["length"]) % HOURS_PER_DAY).alias(
                "close_hour"
            ),
            best_interval["length"].alias("hours_open"),
            (transactions - best_interval["missed"]).alias("covered"),
            "transactions",
        )
    )


def revenue_subtotals(purchases: DataFrame) -> DataFrame:
    """Compute transactions, distinct merchants and revenue by month, state and category, with all subtotals.

    ``cube`` would shuffle eight copies of every aggregate row to count distinct merchants. Repartitioning
    by merchant first lets each merchant's rows be expanded into grouping sets and aggregated within one
    task. The partition count scales with the input size, which limits the expanded rows per task.
    """
    dimensions = ["year_month", "state_id", "category"]
    grouping_sets = [
        cols for size in range(4) for cols in combinations(dimensions, size)
    ]
    labels = lit([",".join(cols) or "total" for cols in grouping_sets])

    def null_unless_grouped(name: str) -> Column:
        return when(
            col("subset").isin(
                [i for i, cols in enumerate(grouping_sets) if name in cols]
            ),
            col(name),
        )

    return (
        aggregate_sales(purchases, "merchant_id", "month_start", "state_id", "category")
        .repartition(
            estimate_num_partitions(purchases, SUBTOTAL_TASK_BYTES), "merchant_id"
        )
        .withColumn("year_month", year_month())
        .withColumn("subset", explode(lit(list(range(len(grouping_sets))))))
        .withColumns({name: null_unless_grouped(name) for name in dimensions})
        .transform(roll_up, "merchant_id", "subset", *dimensions)
        .groupBy("subset", *dimensions)
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("merchant_id").alias("merchants"),
            from_cents(F.sum("cents")).alias("revenue"),
        )
        .select(
            labels[col("subset")].alias("grouped_by"),
            *dimensions,
            "transactions",
            "merchants",
            "revenue",
        )
    )


def _hour_sequence(start: int) -> Column:
    return sequence(lit(start), lit(start + HOURS_PER_DAY - 1))
