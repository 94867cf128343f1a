"""Seasonal indexes that are not distorted by merchants opening and closing.

An open merchant's expected purchase count is its size times the month's index. Merchants with the
same first and last month enter the model only through their combined count. Spark aggregates the
purchases to those counts, at most one per pair of months, and the model is then fitted to that
small table on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillsight.convergence import warn_unconverged
from tillsight.functions.columns import all_not_null
from tillsight.functions.dates import month_index, year_month
from tillsight.operators.relational.combining import union_by_name
from tillsight.operators.sales import aggregate_dated_sales

TOLERANCE = 1e-10
TOTALS_TOLERANCE = 1e-6
MAX_ITERATIONS = 200

# Relative singular value cutoff: Newton steps ignore directions with less curvature than this.
MIN_CURVATURE = 1e-12

RESULT_SCHEMA = pa.schema(
    {
        "year_month": pa.string(),
        "transactions": pa.int64(),
        "open_merchants": pa.int64(),
        "seasonal_index": pa.float64(),
    }
)


def like_for_like_seasonality(
    purchases: DataFrame, *, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the purchase count, open merchant count and seasonal index per month. The indexes average 1."""
    months, lifetimes = _counts_by_month_and_lifetime(purchases)
    rows = []
    if months:
        month_numbers, labels, month_totals = zip(*months)
        first_month, last_month, merchants, lifetime_totals = np.array(lifetimes).T
        is_open = (first_month[:, None] <= month_numbers) & (
            last_month[:, None] >= month_numbers
        )
        indexes = fit_seasonal_indexes(
            is_open, lifetime_totals, np.array(month_totals), max_iterations
        )
        rows = [
            dict(zip(RESULT_SCHEMA.names, row))
            for row in zip(labels, month_totals, merchants @ is_open, indexes)
        ]
    return purchases.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, RESULT_SCHEMA)
    )


def _counts_by_month_and_lifetime(
    purchases: DataFrame,
) -> tuple[list[tuple], list[tuple]]:
    """Collect sorted lists of ``(month, label, purchases)`` and ``(first month, last month, merchants, purchases)``."""
    monthly_sales = aggregate_dated_sales(
        purchases.filter(all_not_null("merchant_id")), "merchant_id", "month_start"
    )
    month = month_index("month_start")
    total = F.sum("transactions").alias("transactions")
    months = monthly_sales.groupBy(
        month.alias("month"), year_month().alias("label")
    ).agg(total)
    lifetimes = (
        monthly_sales.groupBy("merchant_id")
        .agg(F.min(month).alias("first"), F.max(month).alias("last"), total)
        .groupBy("first", "last")
        .agg(count("*").alias("merchants"), total)
    )
    # Union the two aggregates before collecting so that they share a single scan.
    counts = union_by_name([months, lifetimes]).collect()
    return (
        sorted((row.month, row.label, row.transactions) for row in counts if row.label),
        sorted(
            (row.first, row.last, row.merchants, row.transactions)
            for row in counts
            if row.merchants
        ),
    )


def fit_seasonal_indexes(
    is_open: np.ndarray,
    lifetime_totals: np.ndarray,
    month_totals: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Fit indexes such that allocating each lifetime's purchases across its months reproduces the month totals.

    Damped Newton steps in log space converge even when few merchants link two parts of the
    calendar, where iterative proportional fitting nearly stalls. Warns if the fitted totals
    still do not match after ``max_iterations``.
    """
    indexes = np.ones(len(month_totals))
    for _ in range(max_iterations):
        shares = is_open * indexes / (is_open @ indexes)[:, None]
        predicted = shares * lifetime_totals[:, None]
        jacobian = np.diag(predicted.sum(axis=0)) - predicted.T @ shares
        step = np.linalg.lstsq(
            jacobian, month_totals - predicted.sum(axis=0), rcond=MIN_CURVATURE
        )[0]
        indexes *= np.exp((step - step.mean()) / (1 + np.ptp(step)))
        indexes /= indexes.mean()
        if np.ptp(step) < TOLERANCE:
            break
    fitted_totals = lifetime_totals / (is_open @ indexes) @ is_open * indexes
    if not np.allclose(fitted_totals, month_totals, rtol=TOTALS_TOLERANCE, atol=0):
        warn_unconverged("the seasonal indexes", max_iterations)
    return indexes
