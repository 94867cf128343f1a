"""Exact statistics of ticket sizes.

Both operators start from a histogram of purchase amounts. Its size depends on the number of distinct
amounts rather than the number of purchases, and no group has to be sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from tillsight.functions.columns import all_not_null, integer_divide
from tillsight.functions.money import amount_bucket, from_cents, mean_amount, to_cents
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.relational.ordered import running_totals
from tillsight.operators.sales import aggregate_sales
from tillsight.sources.scratch import materialize


def ticket_percentiles(
    purchases: DataFrame,
    *,
    by: Sequence[str] = ("state_id", "category"),
    percents: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Compute exact percentiles of purchase amounts per group, using linear interpolation."""
    histogram = aggregate_sales(
        purchases.filter(all_not_null("purchase_amount")), *by, "purchase_amount"
    )
    cumulative_df = running_totals(
        histogram,
        {"amounts": col("transactions")},
        group=by,
        order=["purchase_amount"],
        block=amount_bucket(resolution=16),
    )

    def get_amount_at(index: Column) -> Column:
        return F.min(when(col("running_amounts") > index, col("purchase_amount")))

    def compute_percentile(percent: int) -> Column:
        scaled_index = (col("total_amounts") - 1) * percent
        lower = get_amount_at(integer_divide(scaled_index, lit(100)))
        upper = get_amount_at(integer_divide(scaled_index + 99, lit(100)))
        return (lower + (upper - lower) * (F.max(scaled_index % 100) / 100)).alias(
            f"p{percent}"
        )

    return cumulative_df.groupBy(*by).agg(
        F.max("total_amounts").alias("amounts"), *map(compute_percentile, percents)
    )


def clip_outliers(
    purchases: DataFrame, *, by: str = "subsector_id", num_stddevs: float = 4.0
) -> DataFrame:
    """Compute each group's normal ticket range by sigma clipping until no outliers remain.

    A group's remaining amounts always form an interval, so its state fits in one row. Each iteration
    narrows the intervals that still contain outliers and recomputes the statistics of those groups.
    """
    priced_purchases = purchases.filter(all_not_null("purchase_amount"))
    counts = priced_purchases.groupBy(by, to_cents().alias("value")).count()
    # Wrap the group in a struct to make the join key null-safe.
    histogram = materialize(
        counts.select(struct(by).alias("key"), "value", "count"), "amounts"
    )

    moments = _moments()
    lower_bound, upper_bound = _allowed_range(num_stddevs)
    has_outliers = (col("lowest") < lower_bound) | (col("highest") > upper_bound)
    next_state_cols = [
        greatest("lowest", lower_bound).alias("floor"),
        least("highest", upper_bound).alias("ceiling"),
        (col("rounds") + 1).alias("rounds"),
    ]
    is_in_bounds = col("value").between(col("floor"), col("ceiling"))

    initial_stats = histogram.groupBy("key").agg(
        lit(0).alias("rounds"), F.sum("count").alias("amounts"), *moments
    )
    iterations = [materialize(initial_stats, "intervals")]
    while not (unconverged_df := iterations[-1].filter(has_outliers)).isEmpty():
        inliers = histogram.join(
            unconverged_df.select("key", "amounts", *next_state_cols), "key"
        ).filter(is_in_bounds)
        iterations.append(
            materialize(
                inliers.groupBy("key", "rounds", "amounts").agg(*moments), "intervals"
            )
        )

    converged_df = union_by_name(iterations).filter(~has_outliers)
    return converged_df.select(
        col("key")[by].alias(by),
        "rounds",
        "kept",
        (col("amounts") - col("kept")).alias("removed"),
        mean_amount("cents", "kept").alias("mean_amount"),
        from_cents("lowest").alias("lowest"),
        from_cents("highest").alias("highest"),
    )


def _moments() -> list[Column]:
    """Return aggregates for the count, sum, min, max and sample standard deviation of a histogram of cents."""
    value = col("value").cast("decimal(19)")
    count = F.sum("count")
    total_cents = F.sum(col("value") * col("count"))
    # Centre the sum of squares on the integer part of the mean using exact arithmetic. Floating-point
    # subtraction would cause catastrophic cancellation when the variance is small and the mean is large.
    int_mean = integer_divide(total_cents, count).cast("decimal(19)")
    remainder = total_cents % count
    centred_sum_squares = F.sum(value * (col("value") * col("count"))) - int_mean * (
        total_cents + remainder
    )
    variance = (
        centred_sum_squares.cast("double") - remainder / count * remainder
    ) / greatest(count - 1, lit(1))
    return [
        count.alias("kept"),
        total_cents.alias("cents"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        sqrt(variance).alias("deviation"),
    ]


def _allowed_range(num_stddevs: float) -> tuple[Column, Column]:
    """Return the inclusive bounds, in whole cents, within ``num_stddevs`` standard deviations of the mean."""
    int_mean = integer_divide("cents", "kept")
    mean_fraction = col("cents") % col("kept") / col("kept")
    margin = col("deviation") * num_stddevs
    return int_mean + ceil(mean_fraction - margin), int_mean + floor(
        mean_fraction + margin
    )
