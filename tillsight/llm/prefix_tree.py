"""Jaccard similarity join over sets indexed in a trie.

All sets sort their elements in the same global order, so sets with a common prefix share a path.
One traversal processes a whole batch of probes, tracking each probe's running overlap, which applies
to every set in the subtree. A probe is pruned from a subtree when the upper bound on its overlap
cannot reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tillsight.llm.ragged import lengths_to_offsets, offsets_to_run_ids

# Cell budget for the element-by-probe membership matrix.
MEMBERSHIP_CELLS = 2**25

# The index of a stored set, the indices of its matching probes, and their overlaps with it.
Match = tuple[int, np.ndarray, np.ndarray]


@dataclass
class _Node:
    # Elements on the edge from the parent; non-branching paths are compressed into a single edge.
    edge: np.ndarray
    # Bounds over the subtree's sets: maximum suffix length from the start of the edge, and minimum set size.
    longest_rest: int
    smallest_size: int
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list, repr=False)


class PrefixTree:
    """A compressed trie of sets, each given as ascending integers less than ``universe``.

    A set's size may exceed its number of listed elements, since elements unique to it can be omitted.
    """

    def __init__(
        self, sets: list[np.ndarray], sizes: np.ndarray, universe: int
    ) -> None:
        self._sizes = sizes
        self._universe = max(universe, 1)
        self._roots: list[_Node] = []
        order = np.array(
            sorted(
                range(len(sets)), key=lambda index: sets[index].astype(">u4").tobytes()
            ),
            np.int64,
        )
        lengths = np.array([len(sets[index]) for index in order])
        prefix_lengths = np.array(
            [
                _common_prefix_length(sets[left], sets[right])
                for left, right in pairwise(order)
            ],
            np.int64,
        )

        stack = [(self._roots, 0, len(sets), 0)] if sets else []
        while stack:
            siblings, lo, hi, depth = stack.pop()
            edge_end = prefix_lengths[lo : hi - 1].min(initial=lengths[lo])
            edge = sets[order[lo]][depth:edge_end]
            node = _Node(edge, lengths[lo:hi].max() - depth, sizes[order[lo:hi]].min())
            siblings.append(node)
            split_points = (
                lo + 1 + np.flatnonzero(prefix_lengths[lo : hi - 1] == edge_end)
            )
            for start, stop in pairwise([lo, *split_points, hi]):
                if lengths[start] == edge_end:
                    node.ending.append(order[start])
                else:
                    stack.append((node.children, start, stop, edge_end))

    def matches(
        self, probes: list[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[Match]:
        """Yield all matches between stored sets and probes with a Jaccard similarity of at least ``percent``."""
        batch_size = max(1, MEMBERSHIP_CELLS // self._universe)
        for batch_start in range(0, len(probes), batch_size):
            batch_slice = slice(batch_start, batch_start + batch_size)
            for set_index, probe_indices, overlaps in self._walk(
                probes[batch_slice], sizes[batch_slice], percent
            ):
                yield set_index, batch_start + probe_indices, overlaps

    def _walk(
        self, probes: list[np.ndarray], sizes: np.ndarray, percent: int
    ) -> Iterator[Match]:
        offsets = lengths_to_offsets(list(map(len, probes)))
        elements = np.concatenate(probes)
        probe_indices = offsets_to_run_ids(offsets)
        membership = np.zeros((self._universe, len(probes)), np.uint8)
        membership[elements, probe_indices] = 1
        sorted_keys = probe_indices * self._universe + elements

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (size_sum - overlap)

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                suffix_lengths = offsets[active + 1] - np.searchsorted(
                    sorted_keys, active * self._universe + node.edge[0]
                )
                can_match = meets_threshold(
                    overlap + np.minimum(suffix_lengths, node.longest_rest),
                    sizes[active] + node.smallest_size,
                )
                if not can_match.any():
                    continue
                active = active[can_match]
                overlap = overlap[can_match] + _shared_counts(
                    membership, node.edge, active
                )
            for set_index in node.ending:
                if (
                    is_match := meets_threshold(
                        overlap, sizes[active] + self._sizes[set_index]
                    )
                ).any():
                    yield set_index, active[is_match], overlap[is_match]
            stack += [(child, active, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _shared_counts(has: np.ndarray, edge: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Count the edge's elements in each active probe. Summing whole rows is faster unless few probes are active."""
    if 8 * len(alive) < has.shape[1]:
        return has[np.ix_(edge, alive)].sum(axis=0, dtype=np.int32)
    return has[edge].sum(axis=0, dtype=np.int32)[alive]
