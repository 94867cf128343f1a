"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Text is split on ASCII whitespace, with A-Z lower-cased and an end token appended. A token's
probability is a mixture of the uniform distribution and the maximum-likelihood estimate of each
order. The weights depend on a *bucket*, defined by the length of the longest context seen in training
and the log2 of its count.

The weights are fitted by expectation-maximisation (EM) on *tuning* documents, a sample of the training
set, using leave-one-out counts that exclude the current document. The counts stay distributed across
the cluster; only the weights are collected to the driver.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillsight.convergence import warn_unconverged
from tillsight.llm.ngram_counts import CorpusCounts, NgramOccurrences
from tillsight.llm.ragged import offsets_to_run_ids, run_sums
from tillsight.llm.tasks import select_id_and_text
from tillsight.llm.words import WHITESPACE_TRANSLATION, Words, extend
from tillsight.sources.scratch import Workspace, materialize

START, END = np.uint64(1), np.uint64(2)

# Unigrams use the full hash as their key. Longer n-grams are far more numerous, so truncate theirs to cut shuffle size.
WORD_KEY_BYTES, NGRAM_KEY_BYTES = 8, 5

NUM_LOG2_BUCKETS = 64

# For tuning, log2 probabilities are quantised in steps of 0.5 so that tokens with similar estimates can be
# aggregated. The last level represents zero probability.
LEVELS, LEVELS_PER_OCTAVE = 128, 2

# Pseudocount added to every mixture component to keep the weights of sparse buckets above zero.
PRIOR_TOKENS = 0.5

SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    order: int = 3
    # 1 in N training documents is sampled to tune the weights.
    tuning_one_in: int = 10
    # Additive smoothing constant for the unigram baseline.
    base_smoothing: float = 0.1
    # A bucket converges when no weight changes by more than the tolerance. Exhausting max_iterations emits a warning.
    tolerance: float = 1e-5
    max_iterations: int = 5000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 5:
            raise ValueError("order must be from 1 to 5")


class ScoringResult(NamedTuple):
    documents: DataFrame
    # Indexed by the number of orders whose context was seen, the log2 bucket of the longest context's count,
    # and the mixture component (uniform, unigram, bigram, ...).
    weights: np.ndarray


class _TrainingStats(NamedTuple):
    documents: int
    tokens: int
    vocabulary: int

    @property
    def uniform(self) -> float:
        """Uniform probability over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.vocabulary + 1)


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> ScoringResult:
    """Train on the rows where ``held_out`` is false, then score every row.

    The returned documents have ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` under an additively
    smoothed unigram model, and ``score`` under the interpolated model. Only held-out scores are
    unbiased by the document's own counts.

    Null or empty text consists of just the end token. A null ``held_out`` is treated as true.
    Duplicate rows are each counted and scored. If there are no training rows, every score is 0.
    """
    corpus = select_id_and_text(docs, coalesce(held_out, lit(True)).alias("held_out"))
    is_tuning = ~col("held_out") & (
        pmod(xxhash64("doc_id"), settings.tuning_one_in) == 0
    )
    key_bytes = [WORD_KEY_BYTES] + [NGRAM_KEY_BYTES] * (settings.order - 1)
    with Workspace(docs.sparkSession) as workspace:
        counts = CorpusCounts(
            corpus,
            partial(_extract_ngrams, settings.order),
            key_bytes,
            workspace,
            apart=is_tuning,
        )
        training = _TrainingStats(
            corpus.filter(~col("held_out")).count(), *counts.size(0)
        )
        weights = _fit_weights(counts, training, settings)
        scores = counts.map(
            partial(_score_chunk, training, weights, settings.base_smoothing),
            SCORES_SCHEMA,
        )
        return ScoringResult(materialize(scores, "scores"), weights)


def _extract_ngrams(order: int, docs: pa.Table) -> NgramOccurrences:
    """Extract the hashed n-grams of length 1 to ``order`` that end at each token."""
    words = Words.split(docs["text"], WHITESPACE_TRANSLATION)
    tokens = np.insert(words.hashes(), words.offsets[1:], END)
    offsets = words.offsets + np.arange(len(words.offsets))
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(extend(_lag_within_runs(ngrams[-1], offsets, START), tokens))
    return NgramOccurrences(
        ngrams, np.repeat(~docs["held_out"].to_numpy(), np.diff(offsets)), offsets
    )


def _lag_within_runs(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _estimate_probabilities(
    counts: list[np.ndarray],
    offsets: np.ndarray,
    num_tokens: np.ndarray | int,
    num_docs: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and per-order probability estimates. Context counts come from the preceding n-gram."""
    bucket = np.zeros(offsets[-1], np.int32)
    estimates = []
    context_count = count = num_tokens
    for order, raw_count in enumerate(counts, 1):
        # An n-gram cannot be more frequent than its prefix or suffix. Clamping corrects nearly all hash collisions.
        count = np.minimum(raw_count, np.minimum(count, context_count))
        estimates.append(count / np.maximum(context_count, 1))
        bucket = np.where(
            context_count > 0,
            order * NUM_LOG2_BUCKETS + np.frexp(context_count)[1] - 1,
            bucket,
        )
        context_count = _lag_within_runs(count, offsets, num_docs)
    return bucket, estimates


def _fit_weights(
    counts: CorpusCounts, training: _TrainingStats, settings: ModelSettings
) -> np.ndarray:
    partial_counts = counts.map(
        partial(_leave_one_out_estimates, training),
        "bucket long, levels long, tokens long",
        only_apart=True,
    )
    histogram = partial_counts.groupBy("bucket", "levels").agg(
        F.sum("tokens").alias("tokens")
    )
    # Group size is bounded regardless of corpus size: a bucket has at most one row per combination of levels.
    bucket_fits = histogram.groupBy("bucket").applyInArrow(
        lambda bucket: _fit_bucket_weights(bucket, training.uniform, settings),
        "bucket long, weights array<double>, converged boolean",
    )

    num_components = settings.order + 1
    default_weights = np.tri(num_components) / np.arange(1, num_components + 1)[:, None]
    weights = np.repeat(default_weights[:, None], NUM_LOG2_BUCKETS, axis=1)
    for bucket, fitted_weights, converged in bucket_fits.collect():
        weights[divmod(bucket, NUM_LOG2_BUCKETS)][
            : len(fitted_weights)
        ] = fitted_weights
        if not converged:
            warn_unconverged("the mixture weights", settings.max_iterations)
    return weights


def _leave_one_out_estimates(
    training: _TrainingStats,
    docs: pa.Table,
    ngrams: NgramOccurrences,
    counts: list[np.ndarray],
) -> pa.Table:
    """Count tokens by bucket and quantised estimates, both computed without their own document's counts."""
    doc_idx = offsets_to_run_ids(ngrams.offsets)
    loo_counts = []
    for hashes, count in zip(ngrams.hashes, counts):
        _, inverse, in_doc_counts = np.unique(
            extend(doc_idx.view(np.uint64), hashes),
            return_inverse=True,
            return_counts=True,
        )
        loo_counts.append(count - in_doc_counts[inverse])
    loo_num_tokens = training.tokens - np.diff(ngrams.offsets)[doc_idx]
    bucket, estimates = _estimate_probabilities(
        loo_counts, ngrams.offsets, loo_num_tokens, training.documents - 1
    )

    packed_keys = bucket.astype(np.int64)
    for estimate in reversed(estimates):
        with np.errstate(divide="ignore"):
            level = np.rint(-LEVELS_PER_OCTAVE * np.log2(estimate))
        packed_keys = packed_keys * LEVELS + level.clip(0, LEVELS - 1).astype(np.int64)
    packed_keys, token_counts = np.unique(packed_keys, return_counts=True)
    bucket, levels = np.divmod(packed_keys, LEVELS ** len(estimates))
    return pa.table({"bucket": bucket, "levels": levels, "tokens": token_counts})


def _fit_bucket_weights(
    histogram: pa.Table, uniform_prob: float, settings: ModelSettings
) -> pa.Table:
    """Fit one bucket's mixture weights with EM, excluding orders whose context was never seen."""
    histogram = histogram.sort_by("levels")
    bucket = histogram["bucket"][0].as_py()
    token_counts = histogram["tokens"].to_numpy()
    levels = (
        histogram["levels"].to_numpy()
        // LEVELS ** np.arange(bucket // NUM_LOG2_BUCKETS)[:, None]
        % LEVELS
    )
    estimates = np.vstack(
        [
            np.full(len(token_counts), uniform_prob),
            np.exp2(-levels / LEVELS_PER_OCTAVE) * (levels < LEVELS - 1),
        ]
    )

    weights = np.full(len(estimates), 1 / len(estimates))
    converged = False
    for _ in range(settings.max_iterations):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates)))
            + PRIOR_TOKENS
        )
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if converged := bool(
            np.abs(weights - prev_weights).max() <= settings.tolerance
        ):
            break
    return pa.table(
        {"bucket": [bucket], "weights": [weights], "converged": [converged]}
    )


def _score_chunk(
    training: _TrainingStats,
    weights: np.ndarray,
    smoothing: float,
    docs: pa.Table,
    ngrams: NgramOccurrences,
    counts: list[np.ndarray],
) -> pa.Table:
    bucket, estimates = _estimate_probabilities(
        counts, ngrams.offsets, training.tokens, training.documents
    )
    component_weights = weights.reshape(-1, len(estimates) + 1).T
    mixture_probs = sum(
        weight[bucket] * estimate
        for weight, estimate in zip(component_weights, [training.uniform, *estimates])
    )
    baseline_probs = (counts[0] + smoothing) / (
        training.tokens + smoothing * (training.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": np.diff(ngrams.offsets),
            "n_known": run_sums(counts[0] > 0, ngrams.offsets),
            "train_tokens": np.full(len(docs), training.tokens),
            "base_score": run_sums(np.log10(baseline_probs), ngrams.offsets),
            "score": run_sums(np.log10(mixture_probs), ngrams.offsets),
        }
    )
