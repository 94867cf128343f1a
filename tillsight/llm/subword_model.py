"""A text classifier that averages character n-gram embeddings and feeds them to a linear softmax layer.

A misspelt word shares most n-grams with the correct spelling, so their embeddings are similar (Joulin et al.,
"Bag of tricks for efficient text classification", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillsight.llm.ragged import (
    change_mask,
    run_ids_to_offsets,
    offsets_to_run_ids,
    run_sums,
)
from tillsight.llm.words import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    SPACE,
    PUNCTUATION_TRANSLATION,
    Words,
)

# Subwords are UTF-8 byte n-grams of these lengths, taken from a space-padded word and packed into integers.
# Those longer than ``MAX_INNER_SUBWORD_BYTES`` are taken only at the start of a word, where its stem is.
SUBWORD_BYTE_LENGTHS = range(3, 9)
MAX_INNER_SUBWORD_BYTES = 6

# Every bag is smoothed with this many copies of a shared background embedding, which represents
# out-of-vocabulary text. It keeps a single subword from dominating and determines the score of an empty text.
BACKGROUND_PSEUDOCOUNT = 16

# Cap on a subword's count per bag: one occurrence may be noise, but a hundred add little signal over four.
MAX_TERM_FREQUENCY = 4

HASH_FILTER_BITS = 20


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield all subwords of the texts and their per-text offsets."""
    words = Words.split(texts, PUNCTUATION_TRANSLATION)
    octets = words.octets.copy()
    is_word_byte = words.data != SPACE
    text_starts = np.append(words.edges[::2] - 1, len(octets))[words.offsets]
    in_one_word = np.ones(len(octets), bool)
    for size in SUBWORD_BYTE_LENGTHS:
        in_one_word &= is_word_byte[size - 2 :][: len(octets)]
        positions = np.flatnonzero(
            in_one_word
            if size <= MAX_INNER_SUBWORD_BYTES
            else in_one_word & ~is_word_byte[: len(octets)]
        )
        yield octets.take(positions) & LOW_BYTE_MASKS[size], np.searchsorted(
            positions, text_starts
        )


@dataclass
class Vocabulary:
    """The subwords that have an embedding, in ascending order."""

    subwords: np.ndarray

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each text's in-vocabulary subwords and their per-text offsets."""
        packed_keys = []
        for values, offsets in subwords(texts):
            candidates = np.flatnonzero(self._sieve.take(_hash_buckets(values)))
            subword_ids = np.searchsorted(self.subwords, values[candidates]).clip(
                max=len(self.subwords) - 1
            )
            in_vocab = self.subwords[subword_ids] == values[candidates]
            packed_keys.append(
                np.searchsorted(offsets, candidates[in_vocab], side="right") - 1 << 32
                | subword_ids[in_vocab]
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        text_ids, subword_ids = np.divmod(
            sorted_keys[change_mask(sorted_keys, MAX_TERM_FREQUENCY)], 2**32
        )
        return subword_ids.astype(np.int32), run_ids_to_offsets(text_ids, len(texts))

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A single-hash Bloom filter that rejects most out-of-vocabulary subwords in one lookup."""
        bloom_filter = np.zeros(2**HASH_FILTER_BITS, bool)
        bloom_filter[_hash_buckets(self.subwords)] = True
        return bloom_filter


@dataclass
class SubwordModel:
    vocabulary: Vocabulary
    # One row per subword, followed by the background embedding.
    embeddings: np.ndarray
    # Weights that project a mean embedding to the two class logits.
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self._softmax(*self.vocabulary.bags(texts))[:, 1]

    def gradients(
        self, bags: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the summed cross-entropy with respect to the embeddings and output weights."""
        errors = (
            self._softmax(bags, offsets) - np.eye(2)[labels]
        ) / _smoothed_bag_sizes(offsets)
        example_ids = offsets_to_run_ids(offsets)
        projected_grads = np.zeros((len(self.embeddings), 2))
        for label, error in enumerate(errors.T):
            projected_grads[:, label] = np.bincount(
                bags, error[example_ids], len(self.embeddings)
            )
        projected_grads[-1] = BACKGROUND_PSEUDOCOUNT * errors.sum(axis=0)
        return [projected_grads @ self.output.T, self.embeddings.T @ projected_grads]

    def _softmax(self, bags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Averaging and projection are both linear, so project each embedding once instead of each bag's mean.
        projected = self.embeddings @ self.output
        summed = (
            run_sums(projected.take(bags, axis=0), offsets)
            + BACKGROUND_PSEUDOCOUNT * projected[-1]
        )
        logits = summed / _smoothed_bag_sizes(offsets)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    vocabulary: Vocabulary,
    bags: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    weight_decay: float,
    dropout: float,
) -> SubwordModel:
    """Jointly fit the embeddings and output weights using Adam with linear learning rate decay.

    Each epoch drops a ``dropout`` fraction of every bag, so the model learns to recognize a word from part of it.
    """
    rng = np.random.default_rng(0)
    output = rng.normal(scale=dimensions**-0.5, size=(dimensions, 2))
    model = SubwordModel(
        vocabulary, np.zeros((len(vocabulary.subwords) + 1, dimensions)), output
    )
    parameters = model.embeddings, model.output
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for epoch in range(1, epochs + 1):
        step_size = (
            learning_rate
            * (1 - (epoch - 1) / epochs)
            * np.sqrt(1 - 0.99**epoch)
            / (1 - 0.9**epoch)
        )
        keep_indices = np.flatnonzero(rng.random(len(bags)) >= dropout)
        grads = model.gradients(
            bags[keep_indices], np.searchsorted(keep_indices, offsets), labels
        )
        for parameter, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments
        ):
            grad += weight_decay * parameter
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _smoothed_bag_sizes(offsets: np.ndarray) -> np.ndarray:
    return (np.diff(offsets) + BACKGROUND_PSEUDOCOUNT)[:, None]


def _hash_buckets(values: np.ndarray) -> np.ndarray:
    return (values * GOLDEN_RATIO_64 >> 64 - HASH_FILTER_BITS).view(np.int64)
