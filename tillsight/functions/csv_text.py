"""Strict parsing of CSV lines in a string column.

``from_csv`` is permissive: it pads short lines and accepts stray quotes. Quarantining malformed
lines requires distinguishing them from valid ones, so these expressions define the format explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    call_function,
    coalesce,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType

from tillsight.functions.columns import ColumnOrName, as_column

# A field is either fully quoted with inner quotes doubled, or has no quotes or commas. Possessive
# quantifiers match a line of any length in linear time and constant stack space.
QUOTED = r'"(?:[^"]++|"")*+"'
FIELD = rf'(?:{QUOTED}|[^",]*+)'
INTEGER = r"\A[+-]?[0-9]++\z"
NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_well_formed(line: ColumnOrName, num_fields: int) -> Column:
    """Check whether the line consists of exactly ``num_fields`` valid CSV fields. Never returns null."""
    return coalesce(
        as_column(line).rlike(rf"\A{FIELD}(?:,{FIELD}){{{num_fields - 1}}}\z"),
        lit(False),
    )


def record_pattern(num_fields: int) -> str:
    """Build a regex for a record of ``num_fields`` fields in multiline text. Only quoted fields may span lines."""
    field = rf'(?:{QUOTED}|[^",\n]*+)'
    return f"{field}(?:,{field}){{{num_fields - 1}}}"


def first_field_candidates(line: ColumnOrName) -> Column:
    """Return a malformed line's possible first fields: every non-empty prefix before a comma, raw or unquoted."""
    line = as_column(line)
    comma_counts = sequence(lit(0), regexp_count(line, lit(",")))
    prefixes = transform(
        comma_counts,
        lambda count: call_function("substring_index", line, lit(","), count),
    )
    return array_remove(
        array_append(prefixes, _unquote(regexp_extract(line, rf"\A({QUOTED}),", 1))), ""
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a well-formed line into unquoted fields, converting empty fields to null."""
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({FIELD}),"))
    fields = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )
    return transform(fields, lambda field: when(field != "", field))


def cast_field(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, IntegralType):
        return when(field.rlike(INTEGER), field.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        number = field.try_cast(data_type)
        return when(field.rlike(NUMBER) & (F.abs(number) < float("inf")), number)
    return field.try_cast(data_type)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
