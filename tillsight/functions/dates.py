"""Purchase timestamp parsing and calendar bucketing.

POS terminals report local wall-clock time without a time zone. These expressions use ``timestamp_ntz``
or ``date``, so results do not depend on the session time zone or daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    lpad,
    make_dt_interval,
    trunc,
    year,
)

from tillsight.functions.columns import ColumnOrName, as_column

# Month formats used in reports: for display ("Jan 2023") and for sorting ("2023-01").
MONTH_LABEL_FORMAT = "MMM yyyy"
YEAR_MONTH_FORMAT = "yyyy-MM"


def parse_purchase_time(text: ColumnOrName = "purchase_date") -> Column:
    """Parse an ISO date or timestamp. Date-only values become midnight; invalid input returns null."""
    return as_column(text).try_cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, used as the grouping key for monthly aggregates."""
    return trunc(day_of(timestamp), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_index(timestamp: ColumnOrName) -> Column:
    """Count months from year zero, so that consecutive months differ by one."""
    return year(timestamp) * 12 + F.month(timestamp)


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as an integer partition key such as 202301, or 0 for a null timestamp."""
    return coalesce(year(timestamp) * 100 + F.month(timestamp), lit(0))


def month_label(month: ColumnOrName = "month_start") -> Column:
    return date_format(month, MONTH_LABEL_FORMAT)


def year_month(month: ColumnOrName = "month_start") -> Column:
    return date_format(month, YEAR_MONTH_FORMAT)


def hour_label(hour: ColumnOrName = "hour") -> Column:
    """Format an hour of the day in 24-hour notation, such as ``0800``."""
    return lpad((as_column(hour) * 100).cast("string"), 4, "0")
