"""Test the lexicon against reference document frequencies, and fingerprint robustness to text edits."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrays_overlap

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lower_ascii,
    read_parquet_rows,
)
from tillsight.llm.fingerprints import (
    Fingerprinter,
    IdfBand,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
    match_keys,
)
from tillsight.llm.tables import documents
from tillsight.llm.words import PUNCTUATION_TRANSLATION, Words

TERMS = [f"term{i}" for i in range(20_000)]


def hashes(terms):
    return (
        Words.split(pa.array([" ".join(terms)]), PUNCTUATION_TRANSLATION)
        .hashes()
        .view(np.int64)
        .tolist()
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(pa.table({"term": hashes(TERMS)}))


def compare_text_pairs(spark, lexicon, pairs):
    """Return the fingerprint similarity of each pair of texts and whether they share a match key."""
    fingerprinter = Fingerprinter(lexicon)
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    ).coalesce(2)
    df = fingerprinter.add_to(
        fingerprinter.add_to(df, text="one", name="one"), text="other", name="other"
    )
    comparisons = df.select(
        "n",
        fingerprint_similarity("one", "other"),
        arrays_overlap(match_keys("one"), match_keys("other")),
    )
    return [row[1:] for row in sorted(comparisons.collect())]


def test_lexicon_contains_terms_within_idf_band(spark, small_data):
    texts = [text for (text,) in read_parquet_rows(small_data, "documents", "text")]
    doc_freqs = Counter(
        term
        for text in texts
        for term in set(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower_ascii(text)))
    )
    expected = {
        term: count
        for term, count in doc_freqs.items()
        if 1.5 <= math.log(len(texts) / count) <= 4
    }
    assert_same_rows(
        build_lexicon(documents(spark, small_data), IdfBand(1.5, 4)),
        zip(hashes(expected), expected.values()),
    )


def test_fingerprint_depends_on_set_of_lexicon_terms(spark, lexicon):
    text = " ".join(TERMS[:50])
    pairs = [
        (text, ", ".join(TERMS[49::-1] * 2).upper() + " and a slip"),
        (None, ""),
        ("no terms", "none either"),
        (text, ""),
    ]
    assert compare_text_pairs(spark, lexicon, pairs) == [
        (1.0, True),
        (1.0, True),
        (0.0, False),
        (0.0, False),
    ]


def test_most_texts_still_match_after_dropping_one_term(spark, lexicon):
    rng = random.Random(0)
    term_lists = [rng.sample(TERMS, 200) for _ in range(100)]
    results = compare_text_pairs(
        spark, lexicon, [(" ".join(terms), " ".join(terms[1:])) for terms in term_lists]
    )
    assert sum(is_match for _, is_match in results) >= 93
    assert all(0.9 < similarity < 1 for similarity, _ in results)


@pytest.mark.parametrize("size", [30, 1500])
def test_fingerprint_similarity_approximates_jaccard(spark, lexicon, size):
    rng = random.Random(size)
    jaccard_values = [0, 0.2, 0.5, 0.8]
    pairs = []
    for jaccard in jaccard_values * 40:
        terms = rng.sample(TERMS, size)
        n_unshared = round(size * (1 - jaccard) / 2)
        pairs.append((" ".join(terms[n_unshared:]), " ".join(terms[:-n_unshared])))
    means = np.reshape(
        [similarity for similarity, _ in compare_text_pairs(spark, lexicon, pairs)],
        (40, -1),
    ).mean(axis=0)
    assert means == pytest.approx(jaccard_values, abs=0.1)


def test_joined_and_broadcast_lexicons_agree_on_edge_cases(spark, lexicon):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(TERMS[:9])),
        *[(20, " ".join(TERMS[:9]))] * 2,
        (21, " ".join(TERMS * 5)),
    ]
    docs = create_docs_df(spark, rows, clashing=True)
    broadcast, joined = (
        Fingerprinter(lexicon, broadcast_terms=threshold).add_to(docs)
        for threshold in (len(TERMS), len(TERMS) - 1)
    )
    assert joined.columns == broadcast.columns == docs.columns
    assert_same_rows(joined, broadcast)
    assert len({row.fingerprint for row in broadcast.collect()}) == len(
        {text or "" for _, text in rows}
    )


def test_empty_table(spark):
    assert fingerprint_documents(create_docs_df(spark, [])).collect() == []
