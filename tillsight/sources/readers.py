"""Batch and streaming readers that fail fast when a required column is missing."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources import schemas
from tillsight.sources.csv_files import READ_OPTIONS
from tillsight.sources.csv_lines import CsvRecords, MalformedCsvError
from tillsight.sources.filesystem import HadoopPath
from tillsight.sources.scratch import write_table

QUARANTINE_TABLE = "malformed_merchant_lines"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory that must contain the schema's columns."""
    return schemas.conform_to_schema(spark.read.parquet(path), schema, path)


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read raw purchases from a Parquet file or directory."""
    return read_parquet(spark, path, schemas.PURCHASES)


def read_merchants_csv(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    infer_extra_types: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Read the merchant master from headed CSV files, typing its columns by name.

    A line with an unclosed quote or another number of fields than the header fails the read. Given a
    ``quarantine_dir``, such lines are stored there with their file and number instead, and a warning
    counts them. A file whose header differs from the others' always fails the read.

    ``multi_line`` allows line breaks inside quotes. Columns beyond the merchant schema stay text
    unless ``infer_extra_types`` is set, which costs a further pass over the files.
    """
    csv_records = CsvRecords(spark, path, multi_line=multi_line)
    schemas.require_columns(csv_records.columns, schemas.MERCHANTS, path)
    valid_df, malformed_df = csv_records.read()
    if malformed_df is not None:
        first = malformed_df.orderBy("file_name", "line_no").first()
        message = f"{path} has {malformed_df.count()} malformed lines, the first at {first.file_name}:{first.line_no}"
        if quarantine_dir is None:
            raise MalformedCsvError(message)
        warnings.warn(
            f"{message}; they are in {quarantine_dir}/{QUARANTINE_TABLE}", stacklevel=2
        )
    if quarantine_dir is not None:
        quarantine_df = (
            spark.createDataFrame([], schemas.CSV_LINES)
            if malformed_df is None
            else malformed_df
        )
        write_table(quarantine_df, quarantine_dir, QUARANTINE_TABLE)

    if infer_extra_types:
        inferred_schema = (
            spark.read.options(**READ_OPTIONS, multiLine=multi_line)
            .csv(path, inferSchema=True)
            .schema
        )
        extra_schema = StructType(
            [
                field
                for field in inferred_schema
                if field.name not in schemas.MERCHANTS.names
            ]
        )
        valid_df = schemas.conform_to_schema(valid_df, extra_schema, path)
    return schemas.conform_to_schema(valid_df, schemas.MERCHANTS, path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or replay a single file as a stream."""
    # A stream would fill a missing column with nulls, so validate the schema of any existing files first.
    if not spark.read.schema(schema).parquet(path).isEmpty():
        read_parquet(spark, path, schema)
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if HadoopPath(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
