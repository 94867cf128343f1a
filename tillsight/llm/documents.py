"""Helpers for joining per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from tillsight.functions.columns import unique_column_name
from tillsight.operators.relational.lookup import lookup_join


def row_key() -> Column:
    """Build a join key that identifies a document even if its id is null or shared with a different text."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Join ``findings`` onto ``docs``. Its ``key`` column must hold unique `row_key` values and is dropped."""
    key_col = unique_column_name("_row", docs, findings)
    return lookup_join(
        docs.withColumn(key_col, row_key()),
        findings.withColumnRenamed("key", key_col),
        [key_col],
    ).drop(key_col)
