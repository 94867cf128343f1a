"""Input readers and output path resolution for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import schemas
from tillsight.sources.readers import read_parquet, read_parquet_stream
from tillsight.sources.scratch import new_scratch_path

INPUT_SCHEMAS = {
    "purchases": schemas.PURCHASES,
    "merchants": schemas.MERCHANTS,
    "merchant_csv_lines": schemas.CSV_LINES,
    "purchase_feed": schemas.PURCHASE_FEED,
    "merchant_updates": schemas.MERCHANT_UPDATES,
}

# Split a large backlog into micro-batches so that an interruption loses at most one batch of work.
FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(
        spark,
        table_path(data_dir, name),
        INPUT_SCHEMAS[name],
        files_per_batch=FILES_PER_BATCH,
    )


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "purchases")


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "merchants")


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, *subdirs: str
) -> str:
    """Return a path under ``output_dir``, falling back to a new scratch directory."""
    return "/".join([output_dir or new_scratch_path(spark, "output"), *subdirs])
