"""Pivot permutations for approximate vector search, and an inverted index for comparing them.

Each vector is represented by its nearest pivots, in order. The Spearman footrule distance between two such permutation
prefixes is the sum of absolute rank differences over all pivots. A missing pivot is ranked just past the end of the
prefix, so only shared pivots can lower the distance (Amato and Savino, "Approximate similarity search in metric spaces
using inverted files", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ballast.llm.arrays import lengths_to_offsets

# Number of vectors compared against all pivots per batch.
BATCH_ROWS = 32
# Sample sizes for estimating the footrule distance distribution: pairs per angle, and number of angles.
TRIAL_PAIRS, TRIAL_ANGLES = 256, 41


@dataclass(frozen=True)
class Pivots:
    """A set of ``count`` random directions. Each vector is represented by the nearest ``prefix`` of them.

    The directions are uniformly distributed, so the footrule distance between two vectors depends only on their angle
    and random variation, not on the rest of the corpus. No fitting is needed, and vectors indexed at different times
    can be searched together.
    """

    count: int = 4_096
    prefix: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.prefix <= min(self.count, 255) or self.count > 2**15:
            raise ValueError(
                "Take at most 32,768 pivots, and a prefix of 1 to 255 of them"
            )

    @property
    def greatest_distance(self) -> int:
        """The maximum footrule distance, reached when two permutation prefixes share no pivot."""
        return self.prefix * (self.prefix + 1)

    def permutations(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's nearest pivots by angle, nearest first.

        Each cosine is packed into one integer with its pivot id, since integers sort much faster than pairs. With
        4,096 pivots, the cosine resolution is 4e-6. Ties go to the lower id.
        """
        directions = _random_directions(self, max(vectors.shape[1], 2))[
            : vectors.shape[1]
        ]
        scaled = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * -(2.0**30)
        ).astype(np.float32)
        pivot_ids = np.arange(self.count, dtype=np.int32)
        prefixes = np.empty((len(vectors), self.prefix), np.int16)
        id_mask = 2 ** (self.count - 1).bit_length() - 1
        for start in range(0, len(vectors), BATCH_ROWS):
            sort_keys = (scaled[start : start + BATCH_ROWS] @ directions).astype(
                np.int32
            )
            sort_keys &= ~id_mask
            sort_keys |= pivot_ids
            sort_keys.partition(self.prefix - 1)
            prefixes[start : start + BATCH_ROWS] = (
                np.sort(sort_keys[:, : self.prefix]) & id_mask
            )
        return prefixes


@lru_cache(maxsize=8)
def _random_directions(pivots: Pivots, dimensions: int) -> np.ndarray:
    samples = np.random.default_rng([pivots.seed, dimensions]).standard_normal(
        (dimensions, pivots.count)
    )
    return (samples / np.linalg.norm(samples, axis=0)).astype(np.float32)


class InvertedIndex:
    """One posting list per pivot: the rows whose prefix contains it, and its rank from the end of each prefix."""

    def __init__(self, permutations: np.ndarray, pivots: Pivots) -> None:
        self.size, self.pivots = len(permutations), pivots
        self.lengths = np.bincount(permutations.reshape(-1), minlength=pivots.count)
        rows, ranks = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), pivots.prefix
        )
        offsets = lengths_to_offsets(self.lengths)[1:-1]
        # Search is mostly memory-bound, so posting lists use the smallest possible dtypes.
        self.row_type = np.min_scalar_type(self.size)
        self.rows = [
            postings.tobytes()
            for postings in np.split(rows.astype(self.row_type), offsets)
        ]
        self.heights = [
            postings.tobytes()
            for postings in np.split((pivots.prefix - ranks).astype(np.uint8), offsets)
        ]

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance from ``permutation``, reading only the posting lists of its pivots."""
        pivot_ids = permutation.tolist()
        overlap = np.zeros(self.size, np.uint16)
        query_heights = np.repeat(
            np.arange(self.pivots.prefix, 0, -1, dtype=np.uint8),
            self.lengths[permutation],
        )
        row_heights = np.frombuffer(
            b"".join([self.heights[pivot] for pivot in pivot_ids]), np.uint8
        )
        rows = np.frombuffer(
            b"".join([self.rows[pivot] for pivot in pivot_ids]), self.row_type
        )
        np.add.at(
            overlap, rows, np.minimum(query_heights, row_heights).astype(overlap.dtype)
        )
        return self.pivots.greatest_distance - 2 * overlap


@lru_cache(maxsize=8)
def plausible_cosines(pivots: Pivots, dimensions: int, risk: float) -> np.ndarray:
    """Estimate, for each footrule distance, the highest cosine whose pairs reach it with probability ``risk``."""
    distances = np.arange(pivots.greatest_distance + 1)
    epsilon = 1e-9
    if not risk:
        return np.full(len(distances), 1 + epsilon)
    rng = np.random.default_rng([pivots.seed, dimensions, TRIAL_PAIRS])
    planes, _ = np.linalg.qr(rng.standard_normal((TRIAL_PAIRS, max(dimensions, 2), 2)))
    heights = np.arange(pivots.prefix, 0, -1)
    base_heights = np.zeros((TRIAL_PAIRS, pivots.count), np.int64)
    np.put_along_axis(base_heights, pivots.permutations(planes[..., 0]), heights, 1)

    def distance_quantile(angle: float) -> float:
        rotated = pivots.permutations(planes @ [np.cos(angle), np.sin(angle)])
        overlap = np.minimum(np.take_along_axis(base_heights, rotated, 1), heights).sum(
            axis=1
        )
        return np.quantile(pivots.greatest_distance - 2 * overlap, 1 - risk)

    angles = np.linspace(0, np.pi, TRIAL_ANGLES)
    limits, first_indices = np.unique(
        np.maximum.accumulate([distance_quantile(angle) for angle in angles]),
        return_index=True,
    )
    return np.cos(np.interp(distances, limits, angles[first_indices])) + epsilon
