"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    split_on_whitespace,
    read_parquet_rows,
)
from tillsight.llm import jaccard_join, prefix_tree, queries
from tillsight.llm.jaccard_join import (
    BlockSize,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillsight.llm.shingle_sets import SimilaritySettings


def shingles(text, width):
    words = split_on_whitespace(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold_percent):
    inverted_index = defaultdict(list)
    for doc_id in sorted(sets):
        for shingle in sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    for left_id, right_id in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        intersection_size = len(sets[left_id] & sets[right_id])
        union_size = len(sets[left_id] | sets[right_id])
        if 100 * intersection_size >= threshold_percent * union_size:
            yield left_id, right_id, intersection_size / union_size


def brute_force_groups(rows, similarity=SimilaritySettings()):
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id, _ in brute_force_similar_pairs(sets, similarity.percent):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [(doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets]


def make_overlapping_corpus():
    """Generate edit chains, clusters and shared passages with similarities above and below any threshold."""
    rng, texts = random.Random(0), list(EDGE_CASE_TEXTS) * 2

    def mutate(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = random_words(rng, 1, 12)[0]
        return words

    chain = random_words(rng, 70)
    for _ in range(40):
        texts.append(" ".join(chain := mutate(chain, 1)))
    for size in (30, 90, 200):
        base_words = random_words(rng, size)
        texts += [" ".join(mutate(base_words, rng.randrange(5))) for _ in range(60)]
    passage = random_words(rng, 80)
    texts += [
        " ".join(random_words(rng, rng.randrange(5, 25)) + passage[rng.randrange(6) :])
        for _ in range(60)
    ]
    texts += [" ".join(random_words(rng, rng.randrange(30), 2)) for _ in range(80)]
    rng.shuffle(texts)
    return [(3 * i - 50, text) for i, text in enumerate(texts)]


SETS = st.lists(
    st.tuples(st.frozensets(st.integers(0, 11)), st.integers(0, 2)).filter(any),
    max_size=14,
)


@settings(max_examples=300, deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([30, 60, 80, 100]))
def test_prefix_tree_matches_brute_force(indexed_sets, probe_sets, threshold_percent):
    def to_arrays(sets):
        return [np.array(sorted(shared), np.int64) for shared, _ in sets], np.array(
            [len(shared) + n_unshared for shared, n_unshared in sets]
        )

    tree = prefix_tree.PrefixTree(*to_arrays(indexed_sets), 12)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MEMBERSHIP_CELLS", 12 * 10)
        actual = [
            (match, *pair)
            for match, *probe_hits in tree.matches(
                *to_arrays(probe_sets), threshold_percent
            )
            for pair in zip(*probe_hits)
        ]
    assert sorted(actual) == [
        (left_id, right_id, len(left & right))
        for left_id, (left, left_unshared) in enumerate(indexed_sets)
        for right_id, (right, right_unshared) in enumerate(probe_sets)
        if 100 * len(left & right)
        >= threshold_percent * (len(left | right) + left_unshared + right_unshared)
    ]


def test_prefix_tree_prunes_subtrees_that_cannot_match(monkeypatch):
    sets = [np.arange(start, start + 10) for start in range(0, 500, 10)]
    original, calls = prefix_tree._shared_counts, []
    monkeypatch.setattr(
        prefix_tree, "_shared_counts", lambda *args: calls.append(1) or original(*args)
    )
    matches = prefix_tree.PrefixTree(sets, np.full(50, 10), 500).matches(
        sets[:1], np.array([10]), 80
    )
    assert [match for match, _, _ in matches] == [0] and len(calls) == 1


def test_near_duplicate_block_emits_linear_number_of_edges():
    sets = [
        [shingle for shingle in range(300) if shingle != missing]
        for missing in range(200)
    ]
    block = pa.table(
        {
            "set_id": range(200),
            "size": [299] * 200,
            "shared": sets,
            "stored": [True] * 200,
            "probes": [True] * 200,
        }
    )
    assert len(jaccard_join._probe_block(80, True, block)) == 199


def test_groups_match_brute_force_with_small_blocks(spark, without_broadcasts):
    rows = make_overlapping_corpus()
    expected = brute_force_groups(rows)
    assert 50 < len({component for _, _, component in expected}) < len(rows) - 100
    assert_same_rows(
        near_duplicate_groups(
            create_docs_df(spark, rows, clashing=True), block_size=BlockSize(sets=6)
        ),
        expected,
    )


def test_representative_pairs_and_membership_match_brute_force(spark):
    rows = make_overlapping_corpus()
    similarity = SimilaritySettings(width=3, percent=65)
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    representatives = {
        shingle_set: doc_id
        for doc_id, shingle_set in reversed(sets.items())
        if shingle_set
    }
    result = similar_pairs(
        create_docs_df(spark, rows), similarity, BlockSize(shingles=1500)
    )
    assert_same_rows(
        result.pairs,
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in representatives.items()},
            similarity.percent,
        ),
    )
    assert_same_rows(
        result.membership,
        [
            (doc_id, len(shingle_set), representatives.get(shingle_set, doc_id))
            for doc_id, shingle_set in sets.items()
        ],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    words = random_words(rng, 15)
    long_doc = random_words(rng, 120_000)
    # Sharing 8 of 10 shingles is exactly at the 80% threshold; 8 of 11 is below it.
    expected = [
        (1, " ".join(words[:14])),
        (3, " ".join(words[::-1])),
        (4, " ".join(words[::-1][:12])),
        (5, " ".join(long_doc)),
    ]
    expected += [
        (7, None),
        (8, None),
        (9, ""),
        (10, "twice"),
        (11, "one id"),
        (None, "twice"),
        (None, "twice"),
    ]
    duplicates = [
        (2, "\n".join(words[:12]).upper()),
        (6, " ".join(long_doc[9000:])),
        (10, "twice"),
        (11, "two texts"),
        (12, "two texts"),
    ]
    docs = create_docs_df(spark, duplicates + expected, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert near_duplicate_groups(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, medium_data):
    expected = brute_force_groups(
        read_parquet_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicates(spark, medium_data), expected)
