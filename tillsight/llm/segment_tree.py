"""A segment tree that sums character and token counts over consecutive chunks of a text."""

from dataclasses import dataclass
from itertools import chain
from operator import add


@dataclass
class SegmentTree:
    """An array-backed tree: node 1 is the root, node n has children 2n and 2n + 1, and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from leaf counts, padded with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def total_tokens(self) -> int:
        return self.tokens[1]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing a character. Out-of-range positions are clamped."""
        position = max(0, min(position, self.chars[1] - 1))
        node, start, n_leaves = 1, 0, len(self.chars) // 2
        while node < n_leaves:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - n_leaves, start, start + self.chars[node]

    def replace(self, regions: list[tuple[range, list[int], list[int]]]) -> None:
        """Replace the character and token counts of leaf ranges, which must be in ascending order.

        Only their ancestors are recomputed, unless a range's leaf count changes, which rebuilds the tree.
        """
        n_leaves = len(self.chars) // 2
        for leaf_range, chars, tokens in reversed(regions):
            self.chars[n_leaves + leaf_range.start : n_leaves + leaf_range.stop] = chars
            self.tokens[n_leaves + leaf_range.start : n_leaves + leaf_range.stop] = (
                tokens
            )
        if any(len(leaf_range) != len(chars) for leaf_range, chars, _ in regions):
            non_empty = [
                node for node in range(n_leaves, len(self.chars)) if self.chars[node]
            ]
            self.chars, self.tokens = (
                _build_sum_tree([sums[node] for node in non_empty])
                for sums in (self.chars, self.tokens)
            )
            return
        for leaf_range, _, _ in regions:
            first = n_leaves + leaf_range[0]
            last = n_leaves + leaf_range[-1]
            while first > 1:
                first, last = first // 2, last // 2
                for node in range(first, last + 1):
                    self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                    self.tokens[node] = (
                        self.tokens[2 * node] + self.tokens[2 * node + 1]
                    )


def _build_sum_tree(leaves: list[int]) -> list[int]:
    levels = [leaves + [0] * (2 ** max(len(leaves) - 1, 0).bit_length() - len(leaves))]
    while len(levels[-1]) > 1:
        levels.append(list(map(add, levels[-1][::2], levels[-1][1::2])))
    return [0, *chain.from_iterable(reversed(levels))]
