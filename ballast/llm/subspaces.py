"""Subspace decomposition for the pigeonhole join: rotated vector blocks, distance budgets and range joins."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Upper bound on the per-coordinate rounding error of a squared distance, since range joins use single precision.
ROUNDING_TOLERANCE = 2e-6
# Number of points compared with their neighbours per batch.
BATCH_ROWS = 128


class Subspaces:
    """Splits randomly rotated unit vectors into blocks of about ``width`` coordinates.

    Unit vectors with cosine similarity of at least ``threshold`` have a squared distance of at most 2 - 2 * threshold.
    This budget is divided among the blocks in proportion to their width, so a matching pair is within budget in at
    least one block. The rotation spreads the variance evenly, making all blocks about equally selective.
    """

    def __init__(self, dimensions: int, width: int, threshold: float) -> None:
        self.rotation, _ = np.linalg.qr(
            np.random.default_rng(dimensions).standard_normal((dimensions, dimensions))
        )
        self.blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / width)
        )
        self.budgets = [
            len(block) * ((2 - 2 * threshold) / dimensions + ROUNDING_TOLERANCE)
            for block in self.blocks
        ]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise ``vectors`` to unit length and apply the rotation."""
        return (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.rotation
        ).astype(np.float32)

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) pairs that are within budget in at least one block."""
        is_candidate = np.zeros((len(left), len(right)), bool)
        for block, budget in zip(self.blocks, self.budgets):
            for left_indices, right_indices in range_join(
                left[:, block], right[:, block], budget
            ):
                is_candidate[left_indices, right_indices] = True
        return is_candidate


def range_join(
    left: np.ndarray, right: np.ndarray, budget: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs whose squared distance is within ``budget``, sweeping along the first axis."""
    left_order = np.argsort(left[:, 0])
    right_order = np.argsort(right[:, 0])
    radius = math.sqrt(budget)
    left, right = left[left_order], right[right_order]
    # Augment both matrices so that their product is the budget minus each pair's squared distance.
    left_aug = np.column_stack(
        [2 * left, budget - (left**2).sum(axis=1), np.ones_like(left[:, 0])]
    )
    right_aug = np.vstack([right.T, np.ones_like(right[:, 0]), -(right**2).sum(axis=1)])
    for offset in range(0, len(left), BATCH_ROWS):
        batch = slice(offset, offset + BATCH_ROWS)
        start, stop = np.searchsorted(
            right_aug[0], [left[offset, 0] - radius, left[batch][-1, 0] + radius]
        )
        rows, cols = np.divmod(
            np.flatnonzero(left_aug[batch] @ right_aug[:, start:stop] >= 0),
            max(stop - start, 1),
        )
        yield left_order[offset + rows], right_order[start + cols]


@lru_cache(maxsize=8)
def subspaces(dimensions: int, width: int, threshold: float) -> Subspaces:
    """Return the ``Subspaces`` for these parameters, cached per process."""
    return Subspaces(dimensions, width, threshold)
