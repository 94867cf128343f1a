"""Store token ids as Parquet files that support selective reads during training.

A dataset is a directory with two tables:

- ``tokens`` has one file per *shard*, a range of document ids, in ascending order within and across
  files. Its columns are ``doc_id``, ``shard``, ``shard_start``, ``n_tokens`` and the list ``token_ids``.
- ``shards`` has one row per shard, with its global token offset. It is written last, so its presence
  marks the dataset as complete.

Counts and offsets can be read without scanning the token ids. Row groups and pages are small and have
min/max statistics, so reading a range of documents or positions skips the remaining data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from tillsight.llm.ragged import list_array
from tillsight.llm.tasks import select_id_and_text, distribute_package, iter_text_slices
from tillsight.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from tillsight.operators.relational.lookup import lookup_join

END_ID = 0

TOKENS_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
)
SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout settings for token files.

    ``dictionary`` encoding suits vocabularies of up to about 100,000 ids. ``delta`` encoding avoids
    reading a dictionary page first, which suits very small reads and row groups.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can be an entire book, so check sizes far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
            # The v2 writer delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    *,
    layout: TokenLayout = TokenLayout(),
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> None:
    """Encode every document, append ``end_id``, and write a new dataset. Fails if the dataset already exists.

    A null or empty text encodes to just ``end_id``. Null ids sort first; rows with duplicate ids are all kept,
    ordered by text. Empty input produces an empty dataset. Adaptive query execution determines shard sizes.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                ids, offsets = encoder.encode_documents(
                    batch["text"][row_slice], end_id
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full(len(offsets) - 1, shard, np.int32),
                        "shard_start": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": list_array(ids.view("<i4"), offsets),
                    }
                )
                tokens_written += len(ids)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(encode_shard, TOKENS_SCHEMA).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")

    shards = (
        _read_stored_tokens(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{path}/shards")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    return _with_global_offsets(
        _read_stored_tokens(spark, path), read_shards(spark, path)
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at global positions ``start`` to ``end - 1``, as `read_tokens` rows trimmed to that range."""
    shards = read_shards(spark, path)
    overlaps = (
        (col("start") < end)
        & (col("start") + col("n_tokens") > start)
        & lit(start < end)
    )
    first_shard, last_shard, last_start = (
        shards.filter(overlaps)
        .agg(F.min("shard"), F.max("shard"), F.max("start"))
        .first()
    )
    scan_filter = lit(False)
    if first_shard is not None:
        before_end = (col("shard") < last_shard) | (
            col("shard_start") < end - last_start
        )
        scan_filter = col("shard").between(first_shard, last_shard) & before_end

    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    ids = F.slice(
        "token_ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    documents = _with_global_offsets(
        _read_stored_tokens(spark, path).filter(scan_filter), shards
    ).filter(overlaps)
    return documents.select(
        "doc_id",
        slice_start.alias("start"),
        length.alias("n_tokens"),
        ids.alias("token_ids"),
    )


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined = lookup_join(tokens, shards.select("shard", "start"), ["shard"])
    return joined.select(
        "doc_id",
        (col("start") + col("shard_start")).alias("start"),
        "n_tokens",
        "token_ids",
    )
