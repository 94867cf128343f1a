"""Helpers for running NumPy and Arrow code in Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import tillsight
from tillsight.llm.ragged import slices_by_size
from tillsight.settings import settings
from tillsight.sources.filesystem import HadoopPath
from tillsight.sources.scratch import new_scratch_path

# Intermediate arrays are several times larger than the input text, so Spark's batches are processed in slices.
SLICE_BYTES = 2**20


def text_or_empty(column: Column | str = "text") -> Column:
    """Normalize text for the operators: null becomes an empty string and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` bytes."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, target_bytes)


def struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes an array of texts and, optionally, additional arrays."""
    distribute_package(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    udf = arrow_udf(apply_in_slices, return_type)
    return lambda text, *extra_columns: udf(text_or_empty(text), *extra_columns)


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query in the block when it finishes, without waiting for garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    shipped = _shipped_archives(spark.sparkContext)
    package_dir = Path(tillsight.__file__).parent
    # A package imported from an archive was already distributed with --py-files.
    if shipped or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'library')}.zip"
    HadoopPath(spark, path).create_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(path)
    shipped.append(path)


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []
