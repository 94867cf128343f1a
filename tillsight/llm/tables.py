"""Readers for the tables in a corpus directory. Each is a Parquet file or directory named after the table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from tillsight.plans.folders import table_path
from tillsight.sources.readers import read_parquet

REQUIRED_COLUMNS = {
    "documents": "doc_id long, text string",
    "benchmark": "item_id string, text string",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. A missing required column raises an error; extra columns pass through."""
    return read_parquet(
        spark, table_path(data_dir, name), StructType.fromDDL(REQUIRED_COLUMNS[name])
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC-32 of its id string so any tool can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def label_is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used for classifier evaluation."""
    return in_fold(2, 4)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~label_is_held_out())
