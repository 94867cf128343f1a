"""Vectorized word splitting and hashing for batches of texts, with no per-word Python loop."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsight.llm.ragged import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)

SPACE = ord(" ")

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and replaces the separators with spaces."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Split words on ASCII whitespace.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")

# Split words on any non-alphanumeric ASCII character.
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend(prefix_hashes: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending one element."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + elements)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words."""

    # The translated UTF-8 bytes of all texts, separated and padded with spaces.
    data: np.ndarray
    # Interleaved start and end positions of each word in ``data``.
    edges: np.ndarray
    # Word index offsets that delimit each text.
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> "Words":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        return cls(
            data,
            edges,
            np.searchsorted(
                edges[::2], lengths_to_offsets([len(text) + 1 for text in encoded])
            ),
        )

    def __len__(self) -> int:
        return len(self.edges) // 2

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def octets(self) -> np.ndarray:
        """A view of ``data`` as overlapping little-endian uint64 values, one per byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def spelling(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        return binary_array(self.data, self.edges).take(2 * indices)

    def hashes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a 64-bit hash of each word at ``indices`` (all words by default)."""
        starts = self.edges[::2][indices]
        lengths = self.edges[1::2][indices] - starts
        hashes = mix64(
            self.octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, tail_counts)
        word_idx = np.repeat(long_words, tail_counts)
        tail = (
            self.octets[starts[word_idx] + offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += run_sums(
            mix64(tail + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts),
        )
        return mix64(hashes)
