"""Test corpus-wide n-gram counts against in-memory reference counts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    split_on_whitespace,
)
from tillsight.llm.ngram_counts import (
    CorpusCounts,
    NgramOccurrences,
    pack_counts,
    unpack_counts,
)
from tillsight.llm.ragged import list_array, lengths_to_offsets
from tillsight.llm.tasks import select_id_and_text
from tillsight.llm.words import WHITESPACE_TRANSLATION, Words
from tillsight.sources.scratch import Workspace


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=8),
        max_size=6,
    )
)
def test_pack_and_unpack_counts_round_trip(rows):
    counts = np.array([count for row in rows for count in row], np.int64)
    packed = pack_counts(counts, lengths_to_offsets(list(map(len, rows))))
    assert [unpack_counts(packed[i : i + 1]).tolist() for i in range(len(rows))] == rows
    assert unpack_counts(packed).tolist() == counts.tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aA\x00\xe9 \n", max_size=40) | st.text("ab", min_size=7, max_size=26),
        max_size=8,
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.split(pa.array(texts, pa.string()), WHITESPACE_TRANSLATION)
    expected = [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_counts_at_each_position_are_aggregated_across_chunks(spark):
    def extract_occurrences(docs):
        words = Words.split(docs["text"], WHITESPACE_TRANSLATION)
        return NgramOccurrences(
            [words.hashes()] * 2,
            np.repeat(docs["doc_id"].to_numpy() % 3 > 0, words.counts),
            words.offsets,
        )

    def build_counts_table(docs, occurrences, counts):
        return pa.table(
            [
                docs["doc_id"],
                *(list_array(count, occurrences.offsets) for count in counts),
            ],
            ["doc_id", "wide", "narrow"],
        )

    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" the ".join(random_words(rng, 400, 9000)) for _ in range(80)),
            ]
        )
    )
    word_counts = Counter(
        word
        for doc_id, text in rows
        if doc_id % 3
        for word in split_on_whitespace(text)
    )
    expected = [
        (doc_id, *[[word_counts[word] for word in split_on_whitespace(text)]] * 2)
        for doc_id, text in rows
    ]
    with Workspace(spark) as workspace:
        counts = CorpusCounts(
            select_id_and_text(create_docs_df(spark, rows)),
            extract_occurrences,
            [8, 5],
            workspace,
            apart=col("doc_id") < 20,
        )
        schema = "doc_id long, wide array<long>, narrow array<long>"
        assert_same_rows(counts.map(build_counts_table, schema), expected)
        assert_same_rows(
            counts.map(build_counts_table, schema, only_apart=True), expected[:20]
        )
        assert counts.size(0) == (word_counts.total(), len(word_counts))
