"""Benchmark decontamination: detect benchmark text in training documents to prevent test set leakage.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each benchmark
item is split into n-grams of ``window`` words; a shorter, non-empty item is a single n-gram. A word
in a document is a *hit* if it is covered by a matching n-gram.

The benchmark is broadcast, so documents are scanned without a shuffle. A benchmark too large for one
broadcast is split into shards, and the documents are scanned once per shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    concat_ws,
    flatten,
    floor,
    octet_length,
    size,
    struct,
)

from tillsight.functions.columns import unique_column_name
from tillsight.llm.documents import row_key, join_findings
from tillsight.llm.ragged import (
    change_mask,
    distinct,
    list_array,
    run_ids_to_offsets,
    concat_ranges,
)
from tillsight.llm.spans import total_span_length, merge_spans
from tillsight.llm.tasks import struct_array, make_text_udf, text_or_empty
from tillsight.llm.words import PUNCTUATION_TRANSLATION, Words
from tillsight.llm.wu_manber import WuManber
from tillsight.operators.relational.ordered import running_totals
from tillsight.sources.scratch import Workspace, materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination thresholds and the size of each broadcast benchmark shard."""

    window: int = 13
    # A document is contaminated if at least 1 in N of its words is a hit.
    one_word_in: int = 20
    # A shard exceeds this size by at most one item. Its search index is about 12x larger.
    shard_bytes: int = 8 * 2**20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each row of ``docs`` for overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``hits`` (word spans with ``start`` and
    exclusive ``end``) and ``item_ids`` (the items with a matching n-gram, sorted as strings).

    Duplicate documents and documents with a null id each get their own row. A text with no words is never
    contaminated, and an empty benchmark flags nothing. Duplicate items are listed once; items with a null
    id produce hits but are omitted from ``item_ids``.
    """
    scanned_df, matches = _with_benchmark_matches(
        docs.select("doc_id", "text"), benchmark, rule
    )
    return scanned_df.select(
        "doc_id",
        matches["n_words"].alias("n_words"),
        total_span_length(matches["hits"]).alias("n_hit"),
        _is_contaminated(matches, rule).alias("contaminated"),
        matches["hits"].alias("hits"),
        matches["item_ids"].alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    scanned_df, matches = _with_benchmark_matches(docs, benchmark, rule)
    return scanned_df.filter(~_is_contaminated(matches, rule)).drop(matches)


def _is_contaminated(matches: Column, rule: ContaminationRule) -> Column:
    n_hit = total_span_length(matches["hits"])
    return (n_hit > 0) & (rule.one_word_in * n_hit >= matches["n_words"])


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> tuple[DataFrame, Column]:
    """Add a struct column of ``n_words``, ``hits`` and ``item_ids``; return the DataFrame and that column."""
    spark = docs.sparkSession
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    num_shards = -(-(items.agg(F.sum(item_bytes)).first()[0] or 1) // rule.shard_bytes)
    matches_col = unique_column_name("_found", docs)

    def broadcast_shard(shard: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast(
            _BenchmarkShard(shard.toArrow(), rule.window)
        )

    if num_shards == 1:
        return docs.withColumn(
            matches_col, _search(spark, broadcast_shard(items))("text")
        ), col(matches_col)

    with Workspace(spark) as workspace:
        cumulative_df = running_totals(
            items, {"size": item_bytes}, order=["item_id", "text"]
        )
        byte_offset = col("running_size") - item_bytes
        items = workspace.keep(
            cumulative_df.withColumn("shard", floor(byte_offset / rule.shard_bytes)),
            "items",
        )
        shard_results = []
        for shard_id in range(num_shards):
            shard_bc = broadcast_shard(
                items.filter(col("shard") == shard_id).select("item_id", "text")
            )
            matches = docs.select(
                row_key().alias("key"), _search(spark, shard_bc)("text").alias("found")
            )
            # Keep every document for the first shard so that those without hits still get a word count.
            shard_results.append(
                workspace.keep(
                    matches.filter(size("found.hits") > 0) if shard_id else matches,
                    "hits",
                )
            )
            shard_bc.destroy()
        merged = struct(
            F.max("found.n_words").alias("n_words"),
            merge_spans(flatten(collect_set("found.hits"))).alias("hits"),
            array_sort(array_distinct(flatten(collect_set("found.item_ids")))).alias(
                "item_ids"
            ),
        )
        findings = materialize(
            reduce(DataFrame.union, shard_results)
            .groupBy("key")
            .agg(merged.alias(matches_col)),
            "hits",
        )
    return join_findings(docs, findings), col(matches_col)


def _search(spark: SparkSession, shard_bc: Broadcast) -> Callable[[str], Column]:
    return_type = "struct<n_words: long, hits: array<struct<start: long, end: long>>, item_ids: array<string>>"
    return make_text_udf(
        spark, lambda texts: shard_bc.value.index.search(texts), return_type
    )


@dataclass
class _BenchmarkShard:
    """A broadcast shard of benchmark items. Each worker builds the index lazily on first use."""

    items: pa.Table
    window: int

    @cached_property
    def index(self) -> "WindowIndex":
        return WindowIndex(self.items, self.window)


class WindowIndex:
    """An inverted index from distinct benchmark n-grams to the items that contain them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        item_ids = items["item_id"].to_pylist()
        unique_ids = sorted(set(item_ids) - {None})
        id_to_index = {item_id: index for index, item_id in enumerate(unique_ids)}
        self._names = pa.array(unique_ids, pa.string())

        words = Words.split(items["text"], PUNCTUATION_TRANSLATION)
        ngrams_per_item = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        starts = concat_ranges(words.offsets[:-1], ngrams_per_item)
        lengths = np.repeat(np.minimum(words.counts, window), ngrams_per_item)
        item_idx = np.repeat(
            np.array([id_to_index.get(item_id, -1) for item_id in item_ids], np.int64),
            ngrams_per_item,
        )

        # Templated items share n-grams, so deduplicate them to search for each only once.
        _, first_idx, pattern_ids = np.unique(
            _spellings(words, starts, lengths), return_index=True, return_inverse=True
        )
        starts, self._lengths = starts[first_idx], lengths[first_idx]
        pattern_ids, self._items = _distinct_pairs(
            pattern_ids[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self._item_offsets = run_ids_to_offsets(pattern_ids, len(first_idx))

        # The shortest pattern caps the Wu-Manber shift, so build separate tables per log2 length bucket.
        length_buckets = np.frexp(self._lengths)[1]
        groups = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in distinct(length_buckets)
        ]
        self._searchers = [
            (WuManber(words, starts[group], self._lengths[group]), group)
            for group in groups
        ]

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.split(texts, PUNCTUATION_TRANSLATION)
        matches = [np.empty((2, 0), np.int64)]
        for searcher, group in self._searchers:
            matches += [
                np.stack([positions, group[local_ids]])
                for positions, local_ids in searcher.search(words)
            ]
        positions, pattern_ids = np.concatenate(matches, axis=1)
        sort_order = np.argsort(positions)
        positions, pattern_ids = positions[sort_order], pattern_ids[sort_order]
        text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
        return struct_array(
            n_words=words.counts,
            hits=_merge_hit_spans(
                words, text_idx, positions, positions + self._lengths[pattern_ids]
            ),
            item_ids=self._item_lists(text_idx, pattern_ids, len(texts)),
        )

    def _item_lists(
        self, text_idx: np.ndarray, pattern_ids: np.ndarray, num_texts: int
    ) -> pa.Array:
        text_idx, pattern_ids = _distinct_pairs(text_idx, pattern_ids)
        starts = self._item_offsets[pattern_ids]
        sizes = self._item_offsets[pattern_ids + 1] - starts
        text_idx, item_idx = _distinct_pairs(
            np.repeat(text_idx, sizes), self._items[concat_ranges(starts, sizes)]
        )
        return list_array(
            self._names.take(item_idx), run_ids_to_offsets(text_idx, num_texts)
        )


def _spellings(words: Words, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode n-grams as integer ids that are equal if and only if the word sequences are equal."""
    ngram_ids = np.zeros(len(starts), np.int64)
    if len(starts):
        word_ids = (
            words.spelling(np.arange(len(words))).dictionary_encode().indices.to_numpy()
            + 1
        )
        for position in range(lengths.max()):
            next_word_ids = np.where(
                position < lengths, word_ids.take(starts + position, mode="clip"), 0
            )
            ngram_ids = np.unique(ngram_ids << 32 | next_word_ids, return_inverse=True)[
                1
            ]
    return ngram_ids


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(left << 32 | right), 2**32)


def _merge_hit_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans within each text. Spans must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = change_mask(text_idx) | (starts > np.roll(running_max_end, 1))
    text_starts = words.offsets[text_idx[is_new_span]]
    spans = struct_array(
        start=starts[is_new_span] - text_starts,
        end=running_max_end[np.roll(is_new_span, -1)] - text_starts,
    )
    return list_array(
        spans, run_ids_to_offsets(text_idx[is_new_span], len(words.counts))
    )
