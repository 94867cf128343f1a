"""Helpers for inspecting Spark query plans and partition skew."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, xxhash64

# Scale down AQE thresholds so kilobytes of test data behave like hundreds of megabytes on a cluster.
SMALL_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def largest_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task, hashing all columns to prevent pruning."""
    tasks_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("content")
    )
    row_counts = [
        count
        for _, count, _ in tasks_df.groupBy("task")
        .agg(F.count("*"), F.max("content"))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def spy_on_writes(
    monkeypatch: pytest.MonkeyPatch, callback: Callable[[str], None]
) -> None:
    """Call ``callback`` with the physical plan of every DataFrame written to Parquet.

    This is needed because the plan of a query that returns a materialized table shows only a scan.
    """
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        callback(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
