"""Test the interpolated n-gram language model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    split_on_whitespace,
    read_parquet_rows,
)
from tillsight.llm import queries
from tillsight.llm.language_model import ModelSettings, score_documents


def extract_trigrams(text):
    """Return the trigram ending at each token, with start padding and an end-of-text token."""
    tokens = [None, None, *split_on_whitespace(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts):
        self.ngrams = Counter(
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        )
        self.contexts = Counter(
            trigram[start:2]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        )
        self.vocabulary = [ngram[0] for ngram in self.ngrams if len(ngram) == 1]

    def estimates(self, trigram, excluded=None):
        """Return the interpolation bucket and component probabilities for the trigram's last token."""
        bucket = (0, 0)
        components = [1 / (len(self.vocabulary) + 1)]
        for ngram in (trigram[2:], trigram[1:], trigram):
            if context_count := self.contexts[ngram[:-1]] - (
                excluded.contexts[ngram[:-1]] if excluded else 0
            ):
                bucket = len(ngram), context_count.bit_length() - 1
                components.append(
                    (self.ngrams[ngram] - (excluded.ngrams[ngram] if excluded else 0))
                    / context_count
                )
        return bucket, components + [0] * (4 - len(components))

    def probability(self, trigram, weights):
        bucket, components = self.estimates(trigram)
        return weights[bucket] @ components

    def base_columns(self, text):
        counts = [self.ngrams[trigram[2:]] for trigram in extract_trigrams(text)]
        total = self.contexts[()]
        base_score = math.fsum(
            math.log10((count + 0.1) / (total + 0.1 * (len(self.vocabulary) + 1)))
            for count in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, base_score


def make_phrase_corpus():
    rng = random.Random(0)
    phrases = [" ".join(random_words(rng, rng.randint(1, 4), 150)) for _ in range(400)]
    texts = [
        " ".join([*rng.choices(phrases, k=rng.randrange(60)), *random_words(rng, 2)])
        for _ in range(200)
    ]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *texts, " ".join(rng.choices(phrases, k=8000))]),
        (301, "twice"),
        (301, "twice"),
        (None, "no id"),
    ]


def is_training(doc_id):
    return doc_id is not None and doc_id % 4 != 0


@pytest.fixture(scope="module")
def scored(spark):
    docs = create_docs_df(spark, make_phrase_corpus(), clashing=True)
    return score_documents(docs, col("doc_id") % 4 == 0, ModelSettings(tuning_one_in=1))


@pytest.fixture(scope="module")
def plain():
    return ReferenceModel(
        [text for doc_id, text in make_phrase_corpus() if is_training(doc_id)]
    )


def test_scores_match_reference_model_including_edge_cases(scored, plain):
    def score(text):
        return math.fsum(
            math.log10(plain.probability(trigram, scored.weights))
            for trigram in extract_trigrams(text)
        )

    expected = [
        (doc_id, not is_training(doc_id), *plain.base_columns(text), score(text))
        for doc_id, text in make_phrase_corpus()
    ]
    assert_same_rows(scored.documents, expected)


def test_probabilities_sum_to_one_for_each_context(scored, plain):
    for context in [
        (None, None),
        ("unseen", "unseen"),
        ("unseen", "w1"),
        *(t[:2] for t in extract_trigrams(make_phrase_corpus()[13][1])[:9]),
    ]:
        total = sum(
            plain.probability((*context, token), scored.weights)
            for token in [*plain.vocabulary, "unknown"]
        )
        assert total == pytest.approx(1)


def test_weights_maximize_leave_one_out_likelihood(scored, plain):
    components_by_bucket = defaultdict(list)
    for text in (text for doc_id, text in make_phrase_corpus() if is_training(doc_id)):
        doc_model = ReferenceModel([text])
        for bucket, components in (
            plain.estimates(trigram, doc_model) for trigram in extract_trigrams(text)
        ):
            components_by_bucket[bucket].append(components)

    fitted_log_likelihood = max_log_likelihood = 0
    for bucket, components in components_by_bucket.items():
        components = np.array(components)
        weights = np.full(4, 0.25)
        for _ in range(300):
            weights = weights * (components / (components @ weights)[:, None]).mean(
                axis=0
            )
        max_log_likelihood += np.log(components @ weights).sum()
        fitted_log_likelihood += np.log(components @ scored.weights[bucket]).sum()
    assert fitted_log_likelihood == pytest.approx(max_log_likelihood, rel=0.002)


def test_outperforms_unigram_baseline_on_held_out_documents(scored):
    base_score, score = (
        scored.documents.filter("held_out")
        .agg(F.sum("base_score"), F.sum("score"))
        .first()
    )
    assert score > 0.7 * base_score


def test_warns_when_weights_do_not_converge(spark):
    with pytest.warns(RuntimeWarning, match="did not converge"):
        score_documents(
            create_docs_df(spark, make_phrase_corpus()[:40]),
            lit(False),
            ModelSettings(2, tuning_one_in=1, max_iterations=1),
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, "two words")]], ids=["no rows", "no training rows"]
)
def test_empty_training_set(spark, rows):
    scores = score_documents(create_docs_df(spark, rows), lit(True)).documents
    assert_same_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows))


def test_query_matches_reference_on_sample_corpus(spark, small_data):
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 10 == 0, text)
        for doc_id, text in read_parquet_rows(small_data, "documents", "doc_id", "text")
    ]
    reference = ReferenceModel([text for _, held_out, text in rows if not held_out])
    scores = queries.language_model_scores(spark, small_data).collect()
    assert_same_rows(
        [row[:-1] for row in scores],
        [
            (doc_id, held_out, *reference.base_columns(text))
            for doc_id, held_out, text in rows
        ],
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
