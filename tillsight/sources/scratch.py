"""Temporary tables in the cluster's shared directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.settings import with_isolated_session
from tillsight.sources.filesystem import TemporaryFolder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Maximum concurrent file writers per task. Each needs its own buffers, so past this limit Spark falls back to sorting.
MAX_OPEN_FILES = 32


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for data that is only needed until the application ends."""
    return (
        f"{_get_application_dir(spark, get_shared_dir(spark))}/{purpose}-{uuid4().hex}"
    )


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    *,
    partition_by: tuple[str, ...] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write the rows to the Parquet table ``name`` in ``folder``, overwriting any existing one, and read it back.

    Concurrent writers avoid the per-task sort that Spark performs by default before a partitioned write.
    """
    path = f"{folder}/{name}"
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    source_df = with_isolated_session(rows, writer_conf) if partition_by else rows
    writer = source_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=compression,
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(
    rows: DataFrame, purpose: str, *, compression: str | None = None
) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the application. Use a `Workspace` for intermediate tables.

    Unlike a checkpoint, the written table supports column pruning and gives the planner accurate size statistics.
    """
    folder, _, name = new_scratch_path(rows.sparkSession, purpose).rpartition("/")
    return write_table(rows, folder, name, compression=compression)


class Workspace:
    """Temporary tables scoped to a ``with`` block. They are deleted on exit, even after an error.

    Unlike cached DataFrames, they use no executor memory or disk and survive executor loss.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(spark, get_shared_dir(spark), "tillsight-work")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def path(self, purpose: str) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder.path}/{purpose}-{uuid4().hex}"

    def keep(
        self,
        rows: DataFrame,
        purpose: str,
        *,
        partition_by: tuple[str, ...] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage. Compression defaults to the session's codec."""
        folder, _, name = self.path(purpose).rpartition("/")
        return write_table(
            rows, folder, name, partition_by=partition_by, compression=compression
        )


@contextmanager
def working_table(
    rows: DataFrame, purpose: str, *, partition_by: tuple[str, ...] = ()
) -> Iterator[DataFrame]:
    """Materialize a single DataFrame for the duration of a ``with`` block."""
    with Workspace(rows.sparkSession) as workspace:
        yield workspace.keep(rows, purpose, partition_by=partition_by)


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    return TemporaryFolder(spark, parent, "tillsight").path
