"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

The *lexicon* holds terms with mid-range inverse document frequency (IDF), which excludes both stop
words and one-off typos. A *signature* is the hash of a text's sorted distinct terms from the lexicon
or from a random subset of it, so it is unaffected by edits to terms outside that subset.

A fingerprint is a hyphen-separated list of hexadecimal signatures:

- Long signatures for the full lexicon and for `NUM_DRAWS` subsets that each sample two thirds of it.
  Texts that match on any of these are near duplicates; see `match_keys`.
- Short signatures for successively halved subsets, which still estimate similarity after heavy
  editing; see `fingerprint_similarity`. A signature is empty if the text has no term in its subset.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    collect_list,
    explode,
    greatest,
    log,
    sha2,
    size,
    sort_array,
    split,
    unhex,
    when,
    zip_with,
)

from tillsight.functions.columns import ColumnOrName, as_column, unique_column_name
from tillsight.llm.ragged import (
    binary_array,
    distinct_per_run,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from tillsight.llm.spans import evaluate_once
from tillsight.llm.tasks import (
    distribute_package,
    make_text_udf,
    text_or_empty,
    iter_text_slices,
    shuffle_file_cleanup,
)
from tillsight.llm.words import GOLDEN_RATIO_64, PUNCTUATION_TRANSLATION, Words, mix64
from tillsight.operators.relational.lookup import lookup_join
from tillsight.sources.scratch import materialize

NUM_DRAWS = 10
SAMPLING_RATES = [2 / 3 / 2**halvings for halvings in range(12)]
LONG_DIGITS, SHORT_DIGITS = 16, 4

# Below this many lexicon terms, unrelated texts would collide, so the long signatures hash the full text instead.
MIN_TERMS = 5

# Larger lexicons fall back to a join instead of a broadcast, with identical results.
MAX_BROADCAST_TERMS = 2_000_000

HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


@dataclass(frozen=True)
class IdfBand:
    """Bounds on IDF, ln(total documents / document frequency). The defaults keep terms in 0.01% to 10% of documents."""

    lowest: float = math.log(10)
    highest: float = math.log(10_000)
    # In a small corpus, the IDF bounds alone would allow terms that occur in only one document.
    min_documents: int = 2


def build_lexicon(docs: DataFrame, band: IdfBand = IdfBand()) -> DataFrame:
    """Return the hash (``term``) and document frequency (``documents``) of each term in the IDF band.

    All rows are counted, including duplicate and empty ones. Empty input produces an empty lexicon.
    """
    distribute_package(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_terms, "term long, documents long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents")
    )
    idf = log(docs.count() / col("documents"))
    lexicon = doc_freqs.where(
        idf.between(band.lowest, band.highest)
        & (col("documents") >= band.min_documents)
    )
    with shuffle_file_cleanup(docs.sparkSession):
        return materialize(lexicon, "lexicon")


class Fingerprinter:
    """Fingerprints texts using a fixed lexicon. Fingerprints from different lexicons are not comparable."""

    def __init__(
        self, lexicon: DataFrame, *, broadcast_terms: int = MAX_BROADCAST_TERMS
    ) -> None:
        self._spark = lexicon.sparkSession
        self._terms = lexicon.select("term")
        self._shared: Broadcast | None = None
        if self._terms.count() <= broadcast_terms:
            self._shared = self._spark.sparkContext.broadcast(
                _TermSet(self._terms.toArrow()["term"].to_numpy())
            )

    def add_to(
        self, df: DataFrame, *, text: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add the fingerprint of column ``text`` as column ``name``, replacing any existing column of that name.

        The fingerprint depends only on the text. Null text is treated as an empty string.
        """
        if (lexicon_bc := self._shared) is None:
            return self._add_by_join(df, text, name)

        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            return _compute_fingerprints(texts, *lexicon_bc.value.terms_of(texts))

        return df.withColumn(
            name, make_text_udf(self._spark, fingerprint_batch, "string")(text)
        )

    def _add_by_join(self, df: DataFrame, text: str, name: str) -> DataFrame:
        def fingerprint_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
            return _compute_fingerprints(texts, *unpack_list_array(terms.fill_null([])))

        key_col = unique_column_name("_text", df)
        terms_col = unique_column_name("_terms", df)
        keyed_df = df.withColumn(key_col, unhex(sha2(text_or_empty(text), 224)))
        terms_udf = make_text_udf(
            self._spark,
            lambda texts: list_array(*_distinct_terms(texts)),
            "array<long>",
        )
        matched_terms = keyed_df.select(
            key_col, explode(terms_udf(text)).alias("term")
        ).join(self._terms, "term", "left_semi")
        terms_by_text = (
            matched_terms.distinct()
            .groupBy(key_col)
            .agg(sort_array(collect_list("term")).alias(terms_col))
        )
        fingerprint = make_text_udf(self._spark, fingerprint_batch, "string")(
            text, terms_col
        )
        return (
            lookup_join(keyed_df, terms_by_text, [key_col])
            .withColumn(name, fingerprint)
            .drop(key_col, terms_col)
        )


def fingerprint_documents(docs: DataFrame, band: IdfBand = IdfBand()) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, using a lexicon built from ``docs``."""
    return (
        Fingerprinter(build_lexicon(docs, band))
        .add_to(docs.select("doc_id", "text"))
        .drop("text")
    )


def match_keys(fingerprint: ColumnOrName) -> Column:
    """Return the long signatures as keys to explode and group by. Texts that share a key are near duplicates."""
    return array_remove(F.slice(split(fingerprint, "-"), 1, 1 + NUM_DRAWS), "")


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return a score from 0 to 1 that tracks the Jaccard similarity of the texts' lexicon terms.

    Only identical fingerprints score 1. Equal non-empty signatures count as matches, and signatures that
    are empty on only one side as mismatches. Unequal non-empty signatures are ignored, because hashes
    do not show how much the terms differ.
    """

    def compare_signatures(left_sig: Column, right_sig: Column) -> Column:
        return when((left_sig == "") != (right_sig == ""), False).when(
            (left_sig == right_sig) & (left_sig != ""), True
        )

    def compute_match_ratio(comparisons: Column) -> Column:
        num_matches = size(array_remove(comparisons, False))
        return num_matches / greatest(size(comparisons), num_matches + 1)

    comparisons = array_compact(
        zip_with(split(left, "-"), split(right, "-"), compare_signatures)
    )
    return when(as_column(left) == as_column(right), 1.0).otherwise(
        evaluate_once(comparisons, compute_match_ratio)
    )


@dataclass
class _TermSet:
    terms: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)

    def terms_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        terms, offsets = _distinct_terms(texts)
        matched_idx = np.flatnonzero(self._index.get_indexer(terms) >= 0)
        return terms[matched_idx], np.searchsorted(matched_idx, offsets)


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, PUNCTUATION_TRANSLATION)
    return distinct_per_run(words.hashes().view(np.int64), words.offsets)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = np.concatenate(
            [
                _distinct_terms(batch["text"][chunk])[0]
                for chunk in iter_text_slices(batch["text"])
            ]
        )
        yield pa.record_batch(
            list(np.unique(terms, return_counts=True)), ["term", "documents"]
        )


def _compute_fingerprints(
    texts: pa.Array, terms: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Compute each text's fingerprint from its sorted lexicon terms."""
    terms = terms.view(np.uint64)
    subset_sigs = np.zeros((len(texts), len(SAMPLING_RATES), NUM_DRAWS), np.uint64)
    for draw in range(NUM_DRAWS):
        sample = terms
        hashes = mix64(terms + np.uint64(draw + 1))
        sample_offsets = offsets
        for level, rate in enumerate(SAMPLING_RATES):
            sample_idx = np.flatnonzero(hashes < np.uint64(rate * 2**64))
            sample = sample[sample_idx]
            hashes = hashes[sample_idx]
            sample_offsets = np.searchsorted(sample_idx, sample_offsets)
            subset_sigs[:, level, draw] = _hash_lists(sample, sample_offsets)

    long_sigs = np.column_stack([_hash_lists(terms, offsets), subset_sigs[:, 0]])
    for row in np.flatnonzero(np.diff(offsets) < MIN_TERMS):
        long_sigs[row] = int.from_bytes(
            hashlib.blake2b(texts[row].as_buffer(), digest_size=8).digest(), "big"
        )
    short_sigs = subset_sigs[:, 1:].reshape(len(texts), -1)

    characters = np.hstack(
        [
            _format_signatures(long_sigs, LONG_DIGITS),
            _format_signatures(short_sigs, SHORT_DIGITS),
        ]
    )[:, :-1]
    return binary_array(
        characters[characters != 0],
        lengths_to_offsets(np.count_nonzero(characters, axis=1)),
    ).cast(pa.string())


def _hash_lists(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each term list. Empty lists hash to zero."""
    return run_sums(
        mix64(
            terms + concat_ranges(1, np.diff(offsets)).view(np.uint64) * GOLDEN_RATIO_64
        ),
        offsets,
    )


def _format_signatures(signatures: np.ndarray, num_digits: int) -> np.ndarray:
    """Format each signature as ``num_digits`` hex digits and a hyphen. Empty signatures use NUL bytes as digits."""
    characters = np.full((*signatures.shape, num_digits + 1), ord("-"), np.uint8)
    nibbles = (
        signatures[..., None] >> np.arange(4 * num_digits - 4, -1, -4).astype(np.uint64)
        & 15
    )
    characters[..., :-1] = HEX_DIGITS[nibbles] * (signatures != 0)[..., None]
    return characters.reshape(len(signatures), -1)
