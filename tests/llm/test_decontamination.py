"""Test benchmark contamination detection against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    lower_ascii,
    random_words,
    read_parquet_rows,
)
from tillsight.llm import queries
from tillsight.llm.decontamination import (
    ContaminationRule,
    WindowIndex,
    drop_contaminated,
    find_contamination,
)
from tillsight.llm.words import Words


def extract_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(rows, items, window=13):
    """Yield each document's id, word count, matched word positions, contamination flag and matched item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + window])].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = extract_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hits), bool(hits) and 20 * len(hits) >= len(
            words
        ), sorted(map(str, matched_ids - {None}))


def hit_word_positions(spans):
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


@pytest.mark.parametrize(
    "vocabulary, window, shortest",
    [(2, 13, 9), (3, 5, 2), (6, 4, 0), (50, 13, 1), (4, 1, 1)],
)
def test_search_finds_all_matches_in_repetitive_text(vocabulary, window, shortest):
    rng = random.Random(vocabulary)
    items = [
        (str(n), " ".join(random_words(rng, rng.randint(shortest, 20), vocabulary)))
        for n in range(15)
    ]
    texts = [
        " ".join(random_words(rng, rng.randrange(700), vocabulary)) for _ in range(20)
    ] + [t for _, t in items]
    index = WindowIndex(pa.table(list(zip(*items)), ["item_id", "text"]), window)
    actual = index.search(pa.array(texts)).to_pylist()
    expected = [
        (n, hits, ids)
        for _, n, hits, _, ids in brute_force_contamination(
            enumerate(texts), items, window
        )
    ]
    assert [
        (row["n_words"], hit_word_positions(row["hits"]), row["item_ids"])
        for row in actual
    ] == expected


def test_search_skips_most_words_in_uncontaminated_text(monkeypatch):
    rng = random.Random(0)
    index = WindowIndex(
        pa.table({"item_id": ["a"], "text": [" ".join(random_words(rng, 500))]}), 13
    )
    original, hashed_indices = Words.hashes, []
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda words, indices: hashed_indices.extend(indices)
        or original(words, indices),
    )
    index.search(pa.array([" ".join(random_words(rng, 20_000))]))
    assert len(hashed_indices) < 20_000 / 3


@pytest.mark.parametrize(
    "shard_bytes", [2**20, 150], ids=["one shard", "several shards"]
)
def test_edge_cases_and_contamination_threshold(spark, shard_bytes):
    rng = random.Random(1)
    passage = random_words(rng, 20)
    other_passage = random_words(rng, 13)
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[5:] + other_passage)),
        (9, "One, two"),
        (9, "One, two"),
    ]
    items += [(None, "lonely"), (4, None), (5, "..."), (6, "x" * 40)]
    rows = list(enumerate(EDGE_CASE_TEXTS)) + [
        (20, " ".join(passage[:13] + random_words(rng, 247))),
        (21, " ".join(passage[:13] + random_words(rng, 248))),
        (22, " ".join(passage[:12])),
        (23, " ".join(passage[12:])),
        (24, "-\n".join(passage + other_passage).upper()),
        (25, " ".join(random_words(rng, 200_000) + other_passage)),
        (26, "x" * 39 + "y"),
        *[(None, "lonely"), (None, "alone"), (27, "one two"), (27, "one two")],
    ]
    docs = create_docs_df(spark, rows, clashing=True)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rule = ContaminationRule(shard_bytes=shard_bytes)
    expected = list(brute_force_contamination(rows, items))

    actual = find_contamination(docs, benchmark, rule).collect()
    assert_same_rows(
        [
            (
                r.doc_id,
                r.n_words,
                hit_word_positions(r.hits),
                r.contaminated,
                r.item_ids,
            )
            for r in actual
        ],
        expected,
    )
    assert all(row.n_hit == len(hit_word_positions(row.hits)) for row in actual)
    assert {row.doc_id for row in actual if row.contaminated} == {5, 20, 24, 27, None}

    clean_docs = drop_contaminated(docs, benchmark, rule)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [row for row, result in zip(rows, expected) if not result[3]],
    )


def test_empty_tables(spark):
    docs = create_docs_df(spark, [(1, "some words")])
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    assert_same_rows(
        find_contamination(docs, benchmark.limit(0)), [(1, 2, 0, False, [], [])]
    )
    assert find_contamination(create_docs_df(spark, []), benchmark).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    rows = read_parquet_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hits, contaminated, ids in brute_force_contamination(
            rows, read_parquet_rows(medium_data, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, medium_data), expected)
