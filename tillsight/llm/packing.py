"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

The whole corpus is treated as one bin-packing problem. Spark computes a histogram of piece lengths
(at most ``capacity`` entries), a plan is built from it, and pieces are joined to the plan by length and rank.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillsight.functions.columns import integer_divide
from tillsight.llm.packing_plan import PlacementRun, plan_packing
from tillsight.llm.ragged import (
    binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from tillsight.llm.tasks import select_id_and_text, distribute_package, iter_text_slices
from tillsight.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    encoder_for,
    broadcast_tokenizer,
)
from tillsight.operators.relational.ordered import MAX_WINDOW_ROWS, running_totals
from tillsight.sizing import get_shuffle_partitions
from tillsight.sources.scratch import materialize

CAPACITY = 1024
END_ID = 2


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents with `split_into_pieces`, then pack them with `assign_to_sequences`."""
    pieces_df = split_into_pieces(
        docs, capacity=capacity, end_id=end_id, tokenizer_path=tokenizer_path
    )
    return assign_to_sequences(pieces_df, capacity=capacity)


def split_into_pieces(
    docs: DataFrame,
    *,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds the capacity.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Only a document's first piece can be shorter than
    the capacity. Empty or null text yields one piece containing only ``end_id``. Duplicate rows and
    rows with a null id are processed like any other document.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    distribute_package(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer.value)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], ENCODING_SLICE_BYTES):
                yield _pieces(
                    batch["doc_id"][row_slice],
                    *encoder.encode_documents(batch["text"][row_slice], end_id),
                    capacity,
                )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(pieces_df: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``, keeping other columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned in an order determined by ``doc_id`` and ``piece``, regardless of the input row order.
    """
    spark = pieces_df.sparkSession
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"), "pieces")
    length_counts = dict(
        materialized_df.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    runs = plan_packing(length_counts, capacity)
    plan_df = spark.createDataFrame(
        pa.table(
            list(np.array(runs, np.int64).reshape(-1, len(PlacementRun._fields)).T),
            PlacementRun._fields,
        )
    )

    # Full-length pieces may dominate, so rank each length in blocks to avoid skew.
    keyed_df = materialized_df.select(
        "length", "doc_id", "piece", struct("*").alias("row")
    )
    block = pmod(
        xxhash64("doc_id", "piece"),
        _blocks_by_length(length_counts, get_shuffle_partitions(spark)),
    )
    ranked_df = running_totals(
        keyed_df,
        {"pieces": lit(1)},
        order=["doc_id", "piece"],
        group=["length"],
        block=block,
    )

    rank_in_run = col("running_pieces") - 1 - col("first_rank")
    assigned_df = ranked_df.join(broadcast(plan_df), "length").filter(
        (rank_in_run >= 0) & (rank_in_run < col("pieces"))
    )
    return assigned_df.select(
        "row.*",
        (
            col("first_sequence") + integer_divide(rank_in_run, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_run % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' ``doc_ids``, ``lengths`` and concatenated ``ids``, in order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return assigned_df.groupBy("sequence_id").agg(
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_run_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(token_ids, lengths_to_offsets(ends - starts)),
        }
    )


def _blocks_by_length(length_counts: dict[int, int], num_partitions: int) -> Column:
    """Return the block count per length, sized so blocks fit both the window row limit and an average partition."""
    rows_per_block = min(
        MAX_WINDOW_ROWS, sum(length_counts.values()) // num_partitions + 1
    )
    block_counts = [
        length_counts.get(length, 0) // rows_per_block + 1
        for length in range(max(length_counts, default=0) + 1)
    ]
    return expr(f"array({', '.join(map(str, block_counts))})")[col("length")]
