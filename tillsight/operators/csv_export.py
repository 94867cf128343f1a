"""Parsing, validation and type inference for a CSV export loaded as numbered lines.

The input has one row per line: ``file_name``, ``line_no`` and ``line_text``. Line 1 is a header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from tillsight.functions.csv_text import (
    NUMBER,
    is_well_formed,
    split_fields,
    cast_field,
)
from tillsight.sources.schemas import MERCHANTS


def typed_records(lines: DataFrame, schema: StructType = MERCHANTS) -> DataFrame:
    """Parse well-formed data lines into typed records. Values that fail to cast become null."""
    values = [
        cast_field(col("fields")[i], field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return _fields(lines.filter(~_is_header()), len(schema)).select(
        "file_name", "line_no", *values
    )


def malformed_lines(lines: DataFrame, schema: StructType = MERCHANTS) -> DataFrame:
    """Return the data lines that ``typed_records`` rejects."""
    return lines.filter(~_is_header() & ~is_well_formed("line_text", len(schema)))


def unexpected_headers(lines: DataFrame, schema: StructType = MERCHANTS) -> DataFrame:
    """Return the files whose ``header`` is missing or does not match the schema's column names and order."""
    headers = lines.filter(_is_header()).select(
        "file_name", col("line_text").alias("header")
    )
    matches_schema = is_well_formed("header", len(schema)) & split_fields(
        "header"
    ).eqNullSafe(lit(schema.names))
    return (
        lines.select("file_name")
        .distinct()
        .join(headers, "file_name", "left")
        .filter(~matches_schema)
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Count ``lines``, ``malformed`` lines, ``records``, cast failures and null merchant names per file.

    ``spoilt_values`` counts the non-empty values that cannot be cast to their column's type.
    """
    is_record = ~_is_header() & is_well_formed("line_text", len(MERCHANTS))
    fields = [get("fields", i) for i in range(len(MERCHANTS))]
    cast_failures = sum(
        (value.isNotNull() & cast_field(value, field.dataType).isNull()).cast("long")
        for value, field in zip(fields, MERCHANTS)
    )
    return (
        lines.withColumn("fields", when(is_record, split_fields("line_text")))
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            count_if(~_is_header() & isnull("fields")).alias("malformed"),
            count("fields").alias("records"),
            F.sum(cast_failures).alias("spoilt_values"),
            (
                count("fields") - count(fields[MERCHANTS.names.index("merchant_name")])
            ).alias("null_names"),
        )
    )


def infer_column_types(lines: DataFrame, width: int = len(MERCHANTS)) -> DataFrame:
    """Infer the narrowest type that fits all values at each field position, with null and non-numeric counts."""
    value = col("value")
    exploded_fields = posexplode("fields").alias("index", "value")
    column_stats = (
        _fields(lines.filter(~_is_header()), width)
        .select(exploded_fields)
        .groupBy("index")
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(~value.rlike(NUMBER)).alias("non_numeric"),
            count(value).alias("filled"),
            count(cast_field(value, IntegerType())).alias("ints"),
            count(cast_field(value, LongType())).alias("bigints"),
        )
    )
    first_header = (
        _fields(lines.filter(_is_header()), width)
        .orderBy("file_name")
        .limit(1)
        .select(exploded_fields)
    )
    positions = lines.sparkSession.range(width, numPartitions=1).select(
        col("id").cast("int").alias("index")
    )
    data_type = (
        when((col("non_numeric") > 0) | (col("filled") == 0), "string")
        .when(col("ints") == col("filled"), "int")
        .when(col("bigints") == col("filled"), "bigint")
        .otherwise("double")
    )
    return (
        positions.join(first_header, "index", "left")
        .join(column_stats, "index", "left")
        .fillna(0)
        .select(
            (col("index") + 1).alias("position"),
            value.alias("column_name"),
            data_type.alias("data_type"),
            "null_count",
            "non_numeric",
        )
    )


def _is_header() -> Column:
    return col("line_no") == 1


def _fields(lines: DataFrame, width: int) -> DataFrame:
    return lines.filter(is_well_formed("line_text", width)).withColumn(
        "fields", split_fields("line_text")
    )
