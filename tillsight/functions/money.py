"""Monetary arithmetic in integer cents.

Floating-point sums are order-dependent, so equal totals could rank differently and a rerun could
differ by a cent. Amounts are therefore summed as 64-bit integer cents, which is exact, is several
times faster than decimals, and supports totals of up to 92 quadrillion currency units.
"""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, floor, rint, try_divide, when

from tillsight.functions.columns import (
    ColumnOrName,
    as_column,
    divide_half_up,
    signed_log,
)

CENTS_PER_UNIT = 100


def to_cents(amount: ColumnOrName = "purchase_amount") -> Column:
    return rint(as_column(amount) * CENTS_PER_UNIT).cast("long")


def from_cents(cents: ColumnOrName = "cents") -> Column:
    return as_column(cents) / CENTS_PER_UNIT


def mean_amount(
    total_cents: ColumnOrName = "cents", count: ColumnOrName = "priced"
) -> Column:
    """Return the unrounded mean of ``count`` amounts that sum to ``total_cents``, or null if the count is zero.

    Dividing the integers first ensures that equal means produce identical doubles and tie when sorted.
    """
    return from_cents(try_divide(as_column(total_cents), as_column(count)))


def rounded_mean_amount(
    total_cents: ColumnOrName = "cents", count: ColumnOrName = "priced"
) -> Column:
    """Return the mean amount rounded to the nearest cent, with ties away from zero."""
    return from_cents(divide_half_up(total_cents, count))


def amount_bucket(
    amount: ColumnOrName = "purchase_amount", *, resolution: int
) -> Column:
    """Return the amount's log-scale bucket index, with ``resolution`` buckets per factor of e.

    The index is non-decreasing in the amount. Zero maps to bucket 0 and refunds map to negative buckets.
    """
    scaled_log = signed_log(amount) * resolution
    return when(scaled_log > 0, ceil(scaled_log)).otherwise(floor(scaled_log))
