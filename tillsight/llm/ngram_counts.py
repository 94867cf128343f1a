"""Annotate every n-gram in every document with its corpus-wide count.

This is logically a group-by followed by a join back, but one row per n-gram would shuffle about 20x
the corpus size. Instead, documents are packed into *chunks*. Each chunk pre-aggregates its n-grams
and emits one row per hash range. These partial counts are summed per range, and the totals are
cogrouped with their source chunk. This limits skew: an n-gram that occurs in every document is
shuffled only once per chunk, and no group grows faster than the number of chunks.

Rows hold fewer n-grams as the corpus grows; the worst case costs the same as one row per n-gram.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillsight.llm.ragged import (
    binary_array,
    unpack_binary_array,
    change_mask,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from tillsight.llm.tasks import (
    distribute_package,
    iter_text_slices,
    shuffle_file_cleanup,
)
from tillsight.llm.words import WHITESPACE_TRANSLATION, Words
from tillsight.sizing import get_shuffle_partitions
from tillsight.sources.scratch import Workspace

CHUNK_BYTES = 7 * 2**20

# Approximate upper and lower bounds on the number of n-grams per hash range.
KEYS_PER_RANGE = 2**20
MIN_KEYS_PER_RANGE = 2**14


class NgramOccurrences(NamedTuple):
    """The n-gram occurrences in a chunk's documents."""

    # One array per n-gram family, with a 64-bit hash per position.
    hashes: list[np.ndarray]
    # Mask of the positions that contribute to the counts. The others are lookup-only.
    counted: np.ndarray
    # Document boundaries, as offsets into the positions.
    offsets: np.ndarray


class FamilySize(NamedTuple):
    occurrences: int = 0
    distinct: int = 0


class CorpusCounts:
    """Corpus-wide counts of the n-grams that ``find`` extracts from each Arrow table of ``docs``.

    ``docs`` must have a non-null ``text`` column. ``key_bytes`` sets, per family, how many hash bytes
    identify an n-gram within its hash range. 8 bytes use the full hash. With 5, about one n-gram in a
    million collides with another; collisions can only overcount. Documents for which ``apart`` is
    true are packed into separate chunks.
    """

    def __init__(
        self,
        docs: DataFrame,
        find: Callable[[pa.Table], NgramOccurrences],
        key_bytes: Sequence[int],
        workspace: Workspace,
        *,
        apart: Column | None = None,
    ) -> None:
        spark = docs.sparkSession
        distribute_package(spark)
        self._find = find
        flagged_df = docs.withColumn("apart", lit(False) if apart is None else apart)
        chunks_df = flagged_df.mapInArrow(
            _pack_chunks, "apart boolean, positions long, docs binary"
        )
        self._chunks = workspace.keep(
            chunks_df.withColumn("chunk", monotonically_increasing_id()), "chunks"
        )

        num_positions = self._chunks.agg(F.sum("positions")).first()[0] or 0
        hash_ranges = (
            max(
                num_positions // KEYS_PER_RANGE,
                min(get_shuffle_partitions(spark), num_positions // MIN_KEYS_PER_RANGE),
            )
            + 1
        )
        partial_counts_df = self._chunks.mapInArrow(
            partial(_emit_partial_counts, find, key_bytes, hash_ranges),
            "chunk long, family int, range long, keys binary, counts binary",
        )
        totals_df = partial_counts_df.groupBy("family", "range").applyInArrow(
            lambda group: _merge_partial_counts(group, key_bytes),
            "chunk long, family int, range long, elsewhere binary, occurrences long, distinct long",
        )
        with shuffle_file_cleanup(spark):
            # Use zstd: small counts compress well with entropy coding, which Snappy lacks.
            self._totals = workspace.keep(totals_df, "totals", compression="zstd")

    def size(self, family: int) -> FamilySize:
        """Return the total and distinct number of n-grams counted for a family."""
        sums = (
            self._totals.filter(col("family") == family)
            .agg(*map(F.sum, FamilySize._fields))
            .first()
        )
        return FamilySize(*(value or 0 for value in sums))

    def map(
        self,
        func: Callable[[pa.Table, NgramOccurrences, list[np.ndarray]], pa.Table],
        schema: str,
        *,
        only_apart: bool = False,
    ) -> DataFrame:
        """Apply ``func`` to each chunk's documents, n-gram occurrences and per-position counts for each family."""
        find = self._find

        def process_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
            docs = _deserialize_chunk(chunk["docs"][0])
            ngrams = find(docs)
            totals = totals.sort_by("range")
            counts = [
                _counts_by_position(
                    hashes,
                    ngrams.counted,
                    totals.filter(pc.field("family") == family)["elsewhere"],
                )
                for family, hashes in enumerate(ngrams.hashes)
            ]
            return func(docs, ngrams, counts)

        chunks_df = self._chunks
        totals_df = self._totals.select("chunk", "family", "range", "elsewhere")
        if only_apart:
            chunks_df = chunks_df.filter("apart")
            totals_df = totals_df.join(chunks_df.select("chunk"), "chunk", "left_semi")
        return (
            chunks_df.groupBy("chunk")
            .cogroup(totals_df.groupBy("chunk"))
            .applyInArrow(process_chunk, schema)
        )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers: dict[bool, list[pa.RecordBatch]] = defaultdict(list)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            for apart in pc.unique(batch["apart"][row_slice]).to_pylist():
                buffers[apart].append(
                    batch[row_slice].filter(pc.equal(batch["apart"][row_slice], apart))
                )
                if sum(docs.nbytes for docs in buffers[apart]) >= CHUNK_BYTES:
                    yield _serialize_chunk(apart, buffers.pop(apart))
    for apart, doc_batches in buffers.items():
        yield _serialize_chunk(apart, doc_batches)


def _serialize_chunk(apart: bool, doc_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    num_positions = sum(
        len(Words.split(docs["text"], WHITESPACE_TRANSLATION)) + len(docs)
        for docs in doc_batches
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, doc_batches[0].schema, options=options) as stream:
        stream.write_batch(pa.concat_batches(doc_batches))
    return pa.record_batch(
        {
            "apart": [apart],
            "positions": [num_positions],
            "docs": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_chunk(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _set_counted_bit(hashes: np.ndarray, counted: np.ndarray) -> np.ndarray:
    """Store ``counted`` in the lowest bit of each hash, so that a single sort orders both."""
    return hashes >> 1 << 1 | counted


def _local_counts(sorted_flagged_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the runs of equal n-grams, and the number of counted positions in each run."""
    run_offsets = np.append(
        np.flatnonzero(change_mask(sorted_flagged_hashes >> 1)),
        len(sorted_flagged_hashes),
    )
    return run_offsets, run_sums(
        (sorted_flagged_hashes & 1).view(np.int64), run_offsets
    )


def _emit_partial_counts(
    find: Callable[[pa.Table], NgramOccurrences],
    key_bytes: Sequence[int],
    hash_ranges: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, payload in zip(batch["chunk"].to_pylist(), batch["docs"]):
            ngrams = find(_deserialize_chunk(payload))
            for family, (hashes, key_width) in enumerate(zip(ngrams.hashes, key_bytes)):
                sorted_flagged_hashes = np.sort(
                    _set_counted_bit(hashes, ngrams.counted)
                )
                run_offsets, counts = _local_counts(sorted_flagged_hashes)
                keys = sorted_flagged_hashes[run_offsets[:-1]] >> 1
                # The high bits select the hash range; only the low bytes are shuffled as the key.
                range_ids = ((keys >> 31) * hash_ranges >> 32).view(np.int64)
                row_offsets = np.append(
                    np.flatnonzero(change_mask(range_ids)), len(keys)
                )
                yield pa.record_batch(
                    {
                        "chunk": np.full(len(row_offsets) - 1, chunk_id),
                        "family": np.full(len(row_offsets) - 1, family, np.int32),
                        "range": range_ids[row_offsets[:-1]],
                        "keys": binary_array(
                            keys.view(np.uint8).reshape(-1, 8)[:, :key_width].ravel(),
                            row_offsets * key_width,
                        ),
                        "counts": pack_counts(counts, row_offsets),
                    }
                )


def _merge_partial_counts(
    partial_counts: pa.Table, key_bytes: Sequence[int]
) -> pa.Table:
    """For each chunk's row, return the counts of its n-grams summed over all other chunks. Most are zero."""
    key_width = key_bytes[partial_counts["family"][0].as_py()]
    key_data, byte_offsets = unpack_binary_array(partial_counts["keys"])
    keys = np.zeros((len(key_data) // key_width, 8), np.uint8)
    keys[:, :key_width] = key_data.reshape(-1, key_width)
    keys = keys.view(np.uint64).ravel()
    counts = unpack_counts(partial_counts["counts"])

    order = np.argsort(keys)
    run_offsets = np.append(np.flatnonzero(change_mask(keys[order])), len(keys))
    totals = run_sums(counts[order], run_offsets)
    other_chunk_counts = np.empty_like(counts)
    other_chunk_counts[order] = np.repeat(totals, np.diff(run_offsets))
    other_chunk_counts -= counts

    is_first_row = np.arange(len(partial_counts)) == 0
    return pa.table(
        {
            **{name: partial_counts[name] for name in ("chunk", "family", "range")},
            "elsewhere": pack_counts(other_chunk_counts, byte_offsets // key_width),
            "occurrences": is_first_row * totals.sum(),
            "distinct": is_first_row * np.count_nonzero(totals),
        }
    )


def _counts_by_position(
    hashes: np.ndarray, counted: np.ndarray, other_chunk_counts: pa.ChunkedArray
) -> np.ndarray:
    flagged_hashes = _set_counted_bit(hashes, counted)
    order = np.argsort(flagged_hashes)
    run_offsets, local_counts = _local_counts(flagged_hashes[order])
    counts = np.empty(len(hashes), np.int64)
    counts[order] = np.repeat(
        local_counts + unpack_counts(other_chunk_counts), np.diff(run_offsets)
    )
    return counts


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each run of counts as varints: seven bits per byte, least significant first."""
    multibyte_indices = np.flatnonzero(counts > 127)
    num_extra_bytes = np.searchsorted(
        128 ** np.arange(1, 9), counts[multibyte_indices], side="right"
    )
    high_bits = np.repeat(
        counts[multibyte_indices], num_extra_bytes
    ) >> 7 * concat_ranges(1, num_extra_bytes)
    data = np.insert(
        _varint_low_byte(counts),
        np.repeat(multibyte_indices + 1, num_extra_bytes),
        _varint_low_byte(high_bits),
    )
    return binary_array(
        data,
        offsets
        + lengths_to_offsets(num_extra_bytes)[
            np.searchsorted(multibyte_indices, offsets)
        ],
    )


def unpack_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `pack_counts` into one flat array of counts."""
    data, _ = unpack_binary_array(packed)
    counts = data[data < 128].astype(np.int64)
    continuation_indices = np.flatnonzero(data > 127)
    multibyte_indices, num_extra_bytes = np.unique(
        continuation_indices - np.arange(len(continuation_indices)), return_counts=True
    )
    low_bits = (data[continuation_indices] & 127).astype(np.int64) << 7 * concat_ranges(
        0, num_extra_bytes
    )
    counts[multibyte_indices] = counts[
        multibyte_indices
    ] << 7 * num_extra_bytes | run_sums(low_bits, lengths_to_offsets(num_extra_bytes))
    return counts


def _varint_low_byte(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint8) & 127 | (values > 127).view(np.uint8) << 7
