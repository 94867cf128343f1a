"""Input schemas and validation of required columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PURCHASES = StructType(
    _fields(
        merchant_id=StringType(),
        purchase_date=StringType(),
        purchase_amount=DoubleType(),
        category=StringType(),
        city_id=IntegerType(),
        state_id=IntegerType(),
        installments=IntegerType(),
        merchant_category_id=IntegerType(),
        subsector_id=IntegerType(),
    )
)

MERCHANTS = StructType(
    _fields(
        merchant_id=StringType(),
        merchant_name=StringType(),
        city_id=IntegerType(),
        state_id=IntegerType(),
        merchant_category_id=IntegerType(),
        subsector_id=IntegerType(),
        merchant_group_id=LongType(),
        most_recent_sales_range=StringType(),
        most_recent_purchases_range=StringType(),
        numerical_1=DoubleType(),
        numerical_2=DoubleType(),
        avg_sales_lag3=DoubleType(),
        avg_purchases_lag3=DoubleType(),
        active_months_lag3=IntegerType(),
        avg_sales_lag6=DoubleType(),
        avg_purchases_lag6=DoubleType(),
        active_months_lag6=IntegerType(),
        avg_sales_lag12=DoubleType(),
        avg_purchases_lag12=DoubleType(),
        active_months_lag12=IntegerType(),
    )
)

PURCHASE_FEED = StructType(
    _fields(record_id=LongType(), received_at=TimestampNTZType()) + PURCHASES.fields
)

MERCHANT_UPDATES = StructType(
    _fields(update_id=LongType(), effective_at=TimestampNTZType()) + MERCHANTS.fields
)

CSV_LINES = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(columns: Collection[str], schema: StructType, source: str) -> None:
    missing = [name for name in schema.names if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the required columns {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Validate that the schema's columns are present and cast them to the expected types.

    Columns are matched by name and extra columns pass through. Values that cannot be cast become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, schema, source)
    fields_to_cast = [
        field for field in schema if actual_types[field.name] != field.dataType
    ]
    return df.withColumns(
        {
            field.name: df[field.name].try_cast(field.dataType)
            for field in fields_to_cast
        }
    )
