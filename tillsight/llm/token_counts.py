"""Exact token counts, updated incrementally after edits without re-encoding whole documents.

Each document stores a `SegmentTree` whose leaves are runs of pre-tokens, split at boundaries the tokenizer
never merges across. An edit affects the leaves that cover it plus one character on either side, since the
surrounding boundaries depend on those characters. Only these leaves are re-encoded, and their ancestors updated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct, transform
from pyspark.sql.types import StructType

from tillsight.functions.columns import ColumnOrName, unique_column_name
from tillsight.llm.ragged import (
    unpack_binary_array,
    unpack_list_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from tillsight.llm.segment_tree import SegmentTree
from tillsight.llm.tasks import struct_array, make_text_udf
from tillsight.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from tillsight.operators.relational.lookup import lookup_join

# Target number of segments in a new leaf. A leaf is split once edits grow it past twice this size.
LEAF_SEGMENTS = 32

_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, tree struct<chars: array<int>, tokens: array<int>>"
)


def index_tokens(docs: DataFrame, *, tokenizer_path: str | None = None) -> DataFrame:
    """Add each text's ``n_tokens`` and the segment ``tree`` to store with it, preserving all rows and columns.

    No special tokens are added, so a null or empty text has zero tokens. Existing columns with those names are replaced.
    """
    return _with_udf_fields(docs, _index, _TOKEN_COUNT_SCHEMA, tokenizer_path)


def apply_edits(
    indexed: DataFrame,
    edits: ColumnOrName = "edits",
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply edits to `index_tokens` output: update ``text``, ``n_tokens`` and ``tree``, and add ``reencoded_chars``.

    ``edits`` is an array of structs of ``start``, exclusive ``end`` and ``replacement``, with positions in
    code points of the original text. Edits are applied in position order, with ties in input order.
    Positions are clamped to the text, and an edit that overlaps an earlier one starts where that one ends.
    A null replacement deletes, an edit with a null position is ignored, and a null text is treated as empty.
    A row without a tree is fully re-encoded. The tokenizer must be the one that built the trees.
    """

    def select_edit_fields(edit: Column) -> Column:
        return struct(
            *[edit[name].alias(name) for name in ("start", "end", "replacement")]
        )

    result_ddl = f"text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars long"
    return _with_udf_fields(
        indexed,
        _apply_edits_to_batch,
        result_ddl,
        tokenizer_path,
        col("tree"),
        transform(edits, select_edit_fields),
    )


def attach_edits(indexed: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect ``start``, ``end`` and ``replacement`` per ``doc_id`` and join them on as the ``edits`` column.

    Edits are deduplicated, and those with a null or unknown id are ignored.
    """
    sorted_edits = sort_array(collect_set(struct("start", "end", "replacement")))
    return lookup_join(
        indexed.drop("edits"),
        edits.groupBy("doc_id").agg(sorted_edits.alias("edits")),
        ["doc_id"],
    )


def _with_udf_fields(
    rows: DataFrame,
    func: Callable[..., pa.StructArray],
    result_ddl: str,
    tokenizer_path: str | None,
    *columns: Column,
) -> DataFrame:
    spark = rows.sparkSession
    schema = StructType.fromDDL(result_ddl)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def call_with_encoder(*arrays: pa.Array) -> pa.StructArray:
        return func(encoder_for(tokenizer.value), *arrays)

    result_col = unique_column_name("_counted", rows)
    count_udf = make_text_udf(
        spark,
        call_with_encoder,
        schema.simpleString(),
        slice_bytes=ENCODING_SLICE_BYTES,
    )
    with_counts = rows.withColumn(result_col, count_udf("text", *columns))
    return with_counts.withColumns(
        {field: col(result_col)[field] for field in schema.names}
    ).drop(result_col)


@dataclass
class _EditRegion:
    """A contiguous range of leaves, its span in the original text, and the edits within it."""

    leaves: range
    start: int
    end: int
    edits: list[tuple[int, int, str]]


def _index(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    leaves = _build_leaves(encoder, texts, np.ones(len(texts), np.int64))
    return struct_array(
        **_counted([SegmentTree.over(chars, tokens) for chars, tokens in leaves])
    )


def _apply_edits_to_batch(
    encoder: Encoder, texts: pa.Array, stored: pa.StructArray, edits: pa.Array
) -> pa.StructArray:
    trees = []
    regions = []
    new_texts = []
    patches = []
    for text, chars, tokens, raw_edits in zip(
        texts.to_pylist(), *map(_to_python_lists, stored.flatten()), edits.to_pylist()
    ):
        doc_edits = _normalize_edits(raw_edits or [], len(text))
        if chars:
            trees.append(SegmentTree(chars, tokens))
            regions.append(_find_affected_regions(trees[-1], doc_edits))
        else:
            trees.append(SegmentTree.over([], []))
            regions.append([_EditRegion(range(1), 0, len(text), doc_edits)])
        new_texts.append(_apply_text_edits(text, 0, len(text), doc_edits))
        patches.append(
            [
                _apply_text_edits(text, region.start, region.end, region.edits)
                for region in regions[-1]
            ]
        )

    leaf_slots = np.array(
        [len(region.leaves) for doc_regions in regions for region in doc_regions],
        np.int64,
    )
    leaves = iter(
        _build_leaves(
            encoder,
            pa.array(
                [patch for doc_patches in patches for patch in doc_patches], pa.string()
            ),
            leaf_slots,
        )
    )
    for tree, doc_regions in zip(trees, regions):
        tree.replace([(region.leaves, *next(leaves)) for region in doc_regions])
    reencoded = pa.array(
        [sum(map(len, doc_patches)) for doc_patches in patches], pa.int64()
    )
    return struct_array(
        text=pa.array(new_texts, pa.string()),
        **_counted(trees),
        reencoded_chars=reencoded,
    )


def _normalize_edits(edits: list[dict], length: int) -> list[tuple[int, int, str]]:
    """Sort the edits, clamp them to the text and trim overlaps."""
    valid_edits = [
        edit for edit in edits if edit["start"] is not None and edit["end"] is not None
    ]
    normalized, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        normalized.append((start, end, edit["replacement"] or ""))
    return normalized


def _find_affected_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    regions: list[_EditRegion] = []
    for edit in edits:
        (first_leaf, start, _), (last_leaf, _, end) = tree.locate(
            edit[0] - 1
        ), tree.locate(edit[1])
        if not regions or first_leaf >= regions[-1].leaves.stop:
            regions.append(_EditRegion(range(first_leaf, first_leaf), start, start, []))
        region = regions[-1]
        region.leaves, region.end = range(region.leaves.start, last_leaf + 1), end
        region.edits.append(edit)
    return regions


def _apply_text_edits(
    text: str, start: int, end: int, edits: list[tuple[int, int, str]]
) -> str:
    pieces = []
    for edit_start, edit_end, replacement in edits:
        pieces += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*pieces, text[start:end]])


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_slots: np.ndarray
) -> list[tuple[list[int], list[int]]]:
    """Return per-leaf character and token counts for each text, using ``leaf_slots`` leaves, or more if needed."""
    data, offsets = unpack_binary_array(texts)
    segments = encoder.segment(data, offsets)
    _, token_offsets = encoder.encode_segments(data, segments)
    first_segment = np.searchsorted(segments, offsets)
    n_segments = np.diff(first_segment)
    n_leaves = np.where(
        n_segments <= 2 * LEAF_SEGMENTS * leaf_slots,
        leaf_slots,
        -(-n_segments // LEAF_SEGMENTS),
    )

    text_ids = offsets_to_run_ids(lengths_to_offsets(n_leaves))
    boundaries = np.append(
        first_segment[text_ids]
        + concat_ranges(0, n_leaves) * n_segments[text_ids] // n_leaves[text_ids],
        first_segment[-1],
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    chars = np.diff(
        segments[boundaries] - np.searchsorted(continuation_bytes, segments[boundaries])
    ).tolist()
    tokens = np.diff(token_offsets[boundaries]).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(lengths_to_offsets(n_leaves).tolist())
    ]


def _to_python_lists(column: pa.Array) -> list[list[int]]:
    values, offsets = unpack_list_array(column.fill_null([]))
    return [values[start:end].tolist() for start, end in pairwise(offsets.tolist())]


def _counted(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    list_type = pa.list_(pa.int32())
    return {
        "n_tokens": pa.array([tree.total_tokens for tree in trees], pa.int64()),
        "tree": struct_array(
            chars=pa.array([tree.chars for tree in trees], list_type),
            tokens=pa.array([tree.tokens for tree in trees], list_type),
        ),
    }
