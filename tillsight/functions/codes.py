"""Codes and labels used in the purchase data, with defaults for missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, nullif

from tillsight.functions.columns import ColumnOrName, as_column

# Product categories, and the report label for a null category.
CATEGORIES = ("A", "B", "C")
UNKNOWN_CATEGORY = "Unknown category"

# Sentinel city or state id for an unknown location.
UNKNOWN_LOCATION_ID = -1

# Merchant revenue and volume grades, from best to worst.
GRADES = ("A", "B", "C", "D", "E")


def category_or_unknown(
    category: ColumnOrName = "category", label: str = UNKNOWN_CATEGORY
) -> Column:
    return coalesce(category, lit(label))


def name_or_id(
    name: ColumnOrName = "merchant_name", merchant_id: ColumnOrName = "merchant_id"
) -> Column:
    """Return the merchant's display name, falling back to its id if the name is null."""
    return coalesce(name, merchant_id)


def is_known_location(location_id: ColumnOrName) -> Column:
    """Check that a city or state id is neither null nor the unknown sentinel. Never returns null."""
    return as_column(location_id).isNotNull() & (
        as_column(location_id) != UNKNOWN_LOCATION_ID
    )


def position_in(values: tuple[str, ...], value: ColumnOrName) -> Column:
    """Return the 1-based index of ``value`` in ``values``, or null if it is not found."""
    return nullif(array_position(lit(list(values)), as_column(value)), lit(0)).cast(
        "int"
    )


def grade_rank(grade: ColumnOrName = "most_recent_sales_range") -> Column:
    """Return the grade's rank, where 1 is best. Null or invalid grades get the worst grade's rank."""
    return coalesce(position_in(GRADES, grade), lit(len(GRADES)))
