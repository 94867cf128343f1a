"""Helpers that supplement the Column API."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    isnotnull,
    lit,
    log1p,
    nullif,
    signum,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide and truncate towards zero, without converting to floating point."""
    return call_function("div", as_column(numerator), as_column(denominator))


def divide_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Round the exact quotient to an integer, with ties away from zero. Return null for a zero divisor.

    On both doubles and decimals, ``/`` rounds before ``round`` is applied. This double rounding can
    push a mean across a half-cent boundary, so the remainder determines the rounding instead.
    """
    numerator = as_column(numerator)
    divisor = nullif(as_column(denominator), lit(0))
    return integer_divide(numerator, divisor) + integer_divide(
        numerator % divisor * 2, divisor
    )


def percentage(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded exactly to two decimal places."""
    return divide_half_up(as_column(count) * 10_000, total) / 100


def signed_log(value: ColumnOrName) -> Column:
    """Apply a signed log transform, which is monotonic over all values, including zero and negatives."""
    return signum(value) * log1p(F.abs(value))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
