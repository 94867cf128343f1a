"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Pieces of equal length are interchangeable, as are identically filled sequences. The planner assigns
whole runs of them at once, so plan size and cost depend on the capacity rather than the corpus size.
Sequences are filled exactly as if every piece had been placed individually.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """An assignment of ``pieces`` pieces of one ``length``, starting at ``first_rank``, to consecutive sequences."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Pair up pieces longer than a third of the capacity, then pack the rest with best-fit decreasing."""
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    planner = _PackingPlanner(counts, capacity)
    lengths_desc = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths_desc if 3 * length > capacity]
    for index, length in enumerate(large_lengths):
        planner.match(length, partners=large_lengths[index:])
    for length in lengths_desc[len(large_lengths) :]:
        planner.best_fit(length)
    return planner.runs


class _PackingPlanner:
    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.runs: list[PlacementRun] = []
        self._capacity = capacity
        self._counts = counts
        self._left = Counter(counts)
        self._sequences = 0
        # Open sequences indexed by free space (gap size), and the available gap sizes in ascending order.
        self._with_gap: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def match(self, length: int, partners: list[int]) -> None:
        """Pair each large piece with the longest large piece that still fits. A sequence holds at most two."""
        for partner_length in partners:
            num_pairs = (
                self._left[length] // 2
                if partner_length == length
                else min(self._left[length], self._left[partner_length])
            )
            if num_pairs and length + partner_length <= self._capacity:
                sequences = self._open(num_pairs)
                free_space = self._deal(length, 1, sequences, self._capacity)
                self._offer(
                    sequences, self._deal(partner_length, 1, sequences, free_space)
                )
        unpaired_sequences = self._open(self._left[length])
        self._offer(
            unpaired_sequences,
            self._deal(length, 1, unpaired_sequences, self._capacity),
        )

    def best_fit(self, length: int) -> None:
        """Place each piece in the smallest gap that fits. That gap stays the best fit until it is too small."""
        while self._left[length]:
            free_space, sequences = self._take_tightest(length)
            per_sequence = free_space // length
            filled = sequences[: self._left[length] // per_sequence]
            self._offer(filled, self._deal(length, per_sequence, filled, free_space))
            partially_filled = sequences[len(filled) :][: min(1, self._left[length])]
            self._offer(
                partially_filled,
                self._deal(length, self._left[length], partially_filled, free_space),
            )
            self._offer(sequences[len(filled) + len(partially_filled) :], free_space)

    def _take_tightest(self, length: int) -> tuple[int, range]:
        index = bisect_left(self._gaps, length)
        if index == len(self._gaps):
            return self._capacity, self._open(
                -(-self._left[length] // (self._capacity // length))
            )
        free_space = self._gaps[index]
        sequences = self._with_gap[free_space].pop()
        if not self._with_gap[free_space]:
            del self._gaps[index]
        return free_space, sequences

    def _open(self, count: int) -> range:
        self._sequences += count
        return range(self._sequences - count, self._sequences)

    def _deal(
        self, length: int, per_sequence: int, sequences: range, free_space: int
    ) -> int:
        """Assign ``per_sequence`` pieces to every sequence, and return the free space left in each."""
        if sequences:
            first_rank = self._counts[length] - self._left[length]
            self.runs.append(
                PlacementRun(
                    length,
                    first_rank,
                    per_sequence * len(sequences),
                    sequences.start,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            self._left[length] -= per_sequence * len(sequences)
        return free_space - per_sequence * length

    def _offer(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if not self._with_gap[free_space]:
                insort(self._gaps, free_space)
            self._with_gap[free_space].append(sequences)
