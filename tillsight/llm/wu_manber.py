"""Word-level Wu-Manber multi-pattern search.

A window as long as the shortest pattern slides over the text. The *block* of words at its end is
looked up in a shift table, which gives the distance the window can advance without missing a match.
When the shift is zero, the block's hash bucket lists the candidate patterns, which are verified word
by word (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from tillsight.llm.ragged import concat_ranges, slices_by_size
from tillsight.llm.words import Words, extend

MAX_BLOCK_WORDS = 3

# Words per search segment. The windows of all segments advance together in one numpy operation.
SEGMENT_WORDS = 256

# Minimum number of shift table slots per block. Colliding blocks get the smaller shift.
SLOTS_PER_BLOCK = 8

COMPARISON_BATCH_SIZE = 2**20


class WuManber:
    """Matcher for the patterns defined by ``starts`` and ``lengths`` within the ``source`` words."""

    def __init__(self, source: Words, starts: np.ndarray, lengths: np.ndarray) -> None:
        self._source = source
        self._starts = starts
        self._lengths = lengths
        self._window = int(lengths.min())
        self._block = min(MAX_BLOCK_WORDS, (self._window + 1) // 2)

        hashes = source.hashes()
        blocks = _block_hashes(
            np.lib.stride_tricks.sliding_window_view(hashes, self._block)
        )
        max_shift = self._window - self._block + 1
        max_blocks = min(len(blocks), len(starts) * max_shift)
        num_slots = 2 ** (SLOTS_PER_BLOCK * max_blocks).bit_length()
        self._shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        for offset in range(max_shift):
            self._shifts[self._slot(blocks[starts + offset])] = max_shift - 1 - offset

        # Include the first word in the bucket key to separate patterns that share a suffix.
        bucket_keys = extend(blocks[starts + max_shift - 1], hashes[starts])
        self._by_bucket = np.argsort(bucket_keys)
        self._buckets = bucket_keys[self._by_bucket]

    def search(self, text: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in batches of (start word indices, pattern indices). Matches never span two texts."""
        positions, suffixes = self._stops(text)
        bucket_keys = extend(suffixes, text.hashes(positions))
        bucket_starts = np.searchsorted(self._buckets, bucket_keys)
        bucket_sizes = (
            np.searchsorted(self._buckets, bucket_keys, side="right") - bucket_starts
        )
        for batch in slices_by_size(bucket_sizes, COMPARISON_BATCH_SIZE):
            patterns = self._by_bucket[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            yield self._confirmed(
                text, np.repeat(positions[batch], bucket_sizes[batch]), patterns
            )

    def _stops(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-shift window positions and their block hashes. Skipped words are never hashed."""
        num_windows = len(text) - self._window + 1
        positions = np.arange(0, num_windows, SEGMENT_WORDS)
        limits = np.minimum(positions + SEGMENT_WORDS, num_windows)
        block_offsets = np.arange(self._window - self._block, self._window)
        candidates = [np.empty(0, np.int64)]
        suffixes = [np.empty(0, np.uint64)]
        while len(positions):
            blocks = _block_hashes(
                text.hashes((positions[:, None] + block_offsets).ravel()).reshape(
                    -1, self._block
                )
            )
            shifts = self._shifts[self._slot(blocks)]
            candidates.append(positions[shifts == 0])
            suffixes.append(blocks[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, limits = (
                positions[positions < limits],
                limits[positions < limits],
            )
        return np.concatenate(candidates), np.concatenate(suffixes)

    def _confirmed(
        self, text: Words, positions: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[patterns]
        is_match = (
            positions + lengths
            <= text.offsets[np.searchsorted(text.offsets, positions, side="right")]
        )
        for offset in range(lengths.max(initial=0)):
            pending = np.flatnonzero(is_match & (lengths > offset))
            text_words = text.spelling(positions[pending] + offset)
            pattern_words = self._source.spelling(
                self._starts[patterns[pending]] + offset
            )
            is_match[pending] = pc.equal(text_words, pattern_words).to_numpy(
                zero_copy_only=False
            )
        return positions[is_match], patterns[is_match]

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks & np.uint64(len(self._shifts) - 1)).view(np.int64)


def _block_hashes(word_hashes: np.ndarray) -> np.ndarray:
    """Combine each row of word hashes into a single block hash."""
    blocks = word_hashes[:, 0]
    for offset in range(1, word_hashes.shape[1]):
        blocks = extend(blocks, word_hashes[:, offset])
    return blocks
