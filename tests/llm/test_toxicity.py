"""Test the toxicity classifier on held-out rows. The insults and their misspellings are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    read_parquet_rows,
)
from tillsight.llm import queries, toxicity
from tillsight.llm.subword_model import SubwordModel, Vocabulary, subwords
from tillsight.llm.tables import label_is_held_out, read_training_labels
from tillsight.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

INSULTS = ["blockhead", "nincompoop", "scoundrel"]


def prose(rng, num_words, *extra_words):
    words = [*random_words(rng, num_words, 3000), *extra_words]
    rng.shuffle(words)
    return " ".join(words)


def make_labelled_docs(spark):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, rng.randrange(10, 300), *rng.sample(INSULTS, n % 4 == 0)))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    docs_df = create_docs_df(
        spark, [*rows, rows[0], (500, None), (None, "no id")], clashing=True
    )
    return docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(*make_labelled_docs(spark))


def test_subwords_are_byte_ngrams_of_padded_words():
    texts = ["Ab, c", "", "\xe9tudiant"]
    for size, (values, offsets) in enumerate(subwords(pa.array(texts)), 3):
        actual = [
            [int(value).to_bytes(size, "little") for value in doc_values]
            for doc_values in np.split(values, offsets[1:-1])
        ]
        padded_words = [[b" ab ", b" c "], [], [" \xe9tudiant ".encode()]]
        ngrams = [
            [
                word[start : start + size]
                for word in words
                for start in range(12 if size <= 6 else 1)
            ]
            for words in padded_words
        ]
        assert actual == [
            [ngram for ngram in doc_ngrams if len(ngram) == size]
            for doc_ngrams in ngrams
        ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tiny_model = SubwordModel(
        Vocabulary(np.arange(3, dtype=np.uint64)),
        rng.normal(size=(4, 5)),
        rng.normal(size=(5, 2)),
    )
    bags = np.array([0, 2, 1, 2])
    offsets = np.array([0, 2, 2, 4])
    labels = np.array([1, 0, 0])

    def compute_loss():
        mean_embeddings = [
            np.vstack(
                [tiny_model.embeddings[bag], *[tiny_model.embeddings[-1]] * 16]
            ).mean(axis=0)
            for bag in np.split(bags, [2, 2])
        ]
        exp_logits = np.exp(np.array(mean_embeddings) @ tiny_model.output)
        return -np.log(exp_logits[range(3), labels] / exp_logits.sum(axis=1)).sum()

    for parameter, gradient in zip(
        (tiny_model.embeddings, tiny_model.output),
        tiny_model.gradients(bags, offsets, labels),
    ):
        for index in np.ndindex(parameter.shape):
            loss_before = compute_loss()
            parameter[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_unseen_misspellings_even_in_long_text(model):
    rng = random.Random(1)
    texts = [
        prose(rng, 100, "blokhead"),
        prose(rng, 100, "NINKOMPOOP!"),
        prose(rng, 200_000, "scoundrells"),
    ]
    assert model.probabilities(pa.array(texts)).min() > THRESHOLD
    assert (
        model.probabilities(
            pa.array([prose(rng, size) for size in (1, 5, 100, 200_000)])
        ).max()
        < THRESHOLD
    )


def test_edge_case_rows_are_scored_and_retained(spark, model):
    non_toxic_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
    ]
    docs_df = create_docs_df(
        spark, [*non_toxic_rows, (30, "you blockhead")], clashing=True
    )
    scores = score_toxicity(docs_df, model).collect()
    assert_same_rows(
        [(row.doc_id, row.predicted) for row in scores],
        [*((doc_id, 0) for doc_id, _ in non_toxic_rows), (30, 1)],
    )
    assert all(0 <= row.score <= 1 for row in scores)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), non_toxic_rows)


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_model = fit_toxicity(create_docs_df(spark, []), make_labelled_docs(spark)[1])
    assert empty_model.probabilities(pa.array(["", "blockhead"])).max() < THRESHOLD
    assert score_toxicity(create_docs_df(spark, []), empty_model).collect() == []


def test_training_sample_respects_configured_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda vocabulary, bags, offsets, labels, **kwargs: (vocabulary, bags, labels),
    )
    vocabulary, bags, labels = fit_toxicity(
        *make_labelled_docs(spark),
        TrainingConfig(max_examples=200, max_bag_entries=300, max_vocabulary=40),
    )
    assert (
        len(vocabulary.subwords) == 40 and 0 < len(bags) <= 300 and len(labels) <= 201
    )


def test_held_out_f1_score_on_sample_corpus(spark, medium_data):
    assert (
        read_training_labels(spark, medium_data).filter(label_is_held_out()).isEmpty()
    )
    true_labels = dict(read_parquet_rows(medium_data, "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, medium_data).collect()
    assert len(scores) == len(read_parquet_rows(medium_data, "documents", "doc_id"))
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.8
