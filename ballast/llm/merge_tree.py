"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low bits), and each
parent stores the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A
merge updates three leaves and their ancestors, so a piece of n bytes takes O(n log n) steps.

Nearly all pieces are short and are merged in vectorized batches, using a forest of equal-sized trees. Long pieces are
merged one at a time with scalar operations, since array operations on a single tree cost more than they save.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from ballast.llm.arrays import lengths_to_offsets, ranges

# Sentinel symbol for padding and for positions consumed by a merge.
EMPTY_SLOT = -1
# Multiplier for packing two symbols, or a rank and a position, into one integer.
PACKING_BASE = 2**32
# Pieces shorter than the largest size are batched into a forest. The last leaf of a tree is always empty.
TREE_SIZES = (4, 8, 16, 32, 64)
MAX_FOREST_LEAVES = 2**16


class MergeTable:
    """A vocabulary's BPE merge rules, given as ``(left, right, merged)`` symbol ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self.ranks = {
            left * PACKING_BASE + right: rank
            for rank, (left, right, _) in enumerate(merges)
        }
        self.merged = np.array([merged for _, _, merged in merges], np.int64)
        self.no_merge = len(merges)

    @cached_property
    def _rank_index(self) -> tuple[pd.Index, np.ndarray]:
        return pd.Index(list(self.ranks), np.int64), np.array(
            [*self.ranks.values(), self.no_merge]
        )

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Apply merges to concatenated pieces in place. A merged symbol replaces the left symbol of its pair."""
        starts = lengths_to_offsets(lengths)[:-1]
        size_class = np.searchsorted(TREE_SIZES, lengths, side="right")
        for class_index, tree_size in enumerate(TREE_SIZES):
            piece_indices = np.flatnonzero((size_class == class_index) & (lengths > 1))
            for batch_start in range(
                0, len(piece_indices), MAX_FOREST_LEAVES // tree_size
            ):
                batch = piece_indices[
                    batch_start : batch_start + MAX_FOREST_LEAVES // tree_size
                ]
                source_indices = ranges(starts[batch], lengths[batch])
                leaf_indices = ranges(np.arange(len(batch)) * tree_size, lengths[batch])
                forest = np.full(len(batch) * tree_size, EMPTY_SLOT)
                forest[leaf_indices] = symbols[source_indices]
                self._merge_forest(forest, tree_size)
                symbols[source_indices] = forest[leaf_indices]
        for piece_index in np.flatnonzero(size_class == len(TREE_SIZES)):
            piece = symbols[
                starts[piece_index] : starts[piece_index] + lengths[piece_index]
            ]
            piece[:] = self._merge_alone(piece)

    def _leaves(
        self, symbols: np.ndarray, next_pos: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs, ranks = self._rank_index
        return (
            ranks[
                pairs.get_indexer(
                    symbols[positions] * PACKING_BASE + symbols[next_pos[positions]]
                )
            ]
            * PACKING_BASE
            + positions
        )

    def _plant(
        self, symbols: np.ndarray, tree_size: int
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Build the tree levels from leaves to roots, and the previous and next pointers for each position."""
        positions = np.arange(len(symbols))
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        levels = [self._leaves(symbols, next_pos, positions)]
        for _ in range(tree_size.bit_length() - 1):
            levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))
        return levels, prev_pos, next_pos

    def _merge_forest(self, symbols: np.ndarray, tree_size: int) -> None:
        """Merge a batch of pieces in place, repeatedly applying each tree's root merge until none remain."""
        levels, prev_pos, next_pos = self._plant(symbols, tree_size)
        while len(roots := levels[-1][levels[-1] < self.no_merge * PACKING_BASE]):
            rank, left = np.divmod(roots, PACKING_BASE)
            right = next_pos[left]
            symbols[left], symbols[right] = self.merged[rank], EMPTY_SLOT
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate([prev_pos[left], left, right])
            minimums = levels[0][changed] = self._leaves(symbols, next_pos, changed)
            for child_level, parent_level in pairwise(levels):
                minimums = np.minimum(minimums, child_level[changed ^ 1])
                changed >>= 1
                parent_level[changed] = minimums

    def _merge_alone(self, piece: np.ndarray) -> np.ndarray:
        padded = np.full(1 << len(piece).bit_length(), EMPTY_SLOT)
        padded[: len(piece)] = piece
        level_arrays, *neighbours = self._plant(padded, len(padded))
        symbols, prev_pos, next_pos, merged, *levels = map(
            memoryview, (padded, *neighbours, self.merged, *level_arrays)
        )
        level_pairs = list(pairwise(levels))
        while levels[-1][0] < self.no_merge * PACKING_BASE:
            rank, left = divmod(levels[-1][0], PACKING_BASE)
            right = next_pos[left]
            symbols[left], symbols[right] = merged[rank], EMPTY_SLOT
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed in (prev_pos[left], left, right):
                rank = self.ranks.get(
                    symbols[changed] * PACKING_BASE + symbols[next_pos[changed]],
                    self.no_merge,
                )
                minimum = levels[0][changed] = rank * PACKING_BASE + changed
                for child_level, parent_level in level_pairs:
                    minimum = min(minimum, child_level[changed ^ 1])
                    changed >>= 1
                    if parent_level[changed] == minimum:
                        break
                    parent_level[changed] = minimum
        return padded[: len(piece)]
