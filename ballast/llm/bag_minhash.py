"""BagMinHash (Ertl, 2018): signatures whose slots collide with probability equal to the weighted Jaccard similarity.

An element of weight w covers weight levels 1 to w. Each level of each element is a unit-rate Poisson process whose
points are assigned to random slots, and each slot keeps its earliest point. Two bags collide on a slot if and only if
the earliest point of their union comes from a level that both cover.

Levels are not enumerated individually. A range of levels is modelled as one process with the summed rate. When it
produces a point, it splits: one half inherits the point and the other restarts from that time. A range with no point
within the time limit is never split, so the cost is roughly logarithmic in the weight. The top-level ranges are
(0, 1], (1, 2], (2, 4] and so on, so the common case of weight one needs a single draw.

The computation is vectorised across all bags in a block. Instead of a heap, each bag has a time limit by which its
slots are very likely filled. Bags with empty slots are retried with a higher limit, which does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ballast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_row_indices,
    mix64,
)
from ballast.llm.words import SPLIT_AT_WHITESPACE, Words


class Bags(NamedTuple):
    """Multisets stored as flat arrays: distinct ``elements``, their integer ``weights`` and per-bag ``lengths``."""

    elements: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Sequence[bytes], shingle_size: int) -> Bags:
        """Build a count-weighted bag of word shingles per text. A text under ``shingle_size`` words is one shingle."""
        words = Words(texts, SPLIT_AT_WHITESPACE)
        hashes, counts = words.shingles(shingle_size)
        short_text_idx = np.flatnonzero(counts == 0)
        hashes = np.insert(
            hashes,
            lengths_to_offsets(counts)[short_text_idx],
            words.whole(short_text_idx),
        )
        offsets = lengths_to_offsets(np.maximum(counts, 1))
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.diff(np.searchsorted(run_starts, offsets)),
        )

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.add.reduceat(self.weights, lengths_to_offsets(self.lengths)[:-1])


class _PoissonProcesses(NamedTuple):
    """Ranges of weight ``levels`` with their next arrival ``time``. The element covers the first ``owned`` levels."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray
    levels: np.ndarray
    owned: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(values[indices] for values in self))


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute each bag's signature: the earliest arrival time in each slot. All bags must be non-empty."""
    signatures = np.full((len(bags.lengths), num_slots), np.inf)
    time_limits = num_slots * (math.log(num_slots) + 2.5) / bags.totals
    elements = bags.elements
    weights = bags.weights
    bag_idx = lengths_to_row_indices(bags.lengths)
    while len(bag_idx):
        for point_bag_idx, draw, time in _generate_points(
            _split_to_single_levels(
                _iter_top_level_ranges(elements, weights, bag_idx), time_limits
            ),
            time_limits,
        ):
            slot = ((draw & 0xFFFFFFFF) * num_slots >> 32).view(np.int64)
            np.minimum.at(
                signatures.reshape(-1), point_bag_idx * num_slots + slot, time
            )
        retry_idx = np.flatnonzero(np.isinf(signatures).any(axis=1)[bag_idx])
        elements = elements[retry_idx]
        weights = weights[retry_idx]
        bag_idx = bag_idx[retry_idx]
        time_limits = 2 * time_limits
    return signatures


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _concat_processes(parts: Sequence[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _iter_top_level_ranges(
    elements: np.ndarray, weights: np.ndarray, bag_idx: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Yield the exponentially growing level ranges that each element's weight overlaps."""
    lower_bound = 0
    while len(bag_idx):
        levels = max(lower_bound, 1)
        seed = mix64(elements + np.uint64(lower_bound))
        yield _PoissonProcesses(
            bag_idx,
            seed,
            _to_exponential(seed) / levels,
            np.full(len(bag_idx), levels),
            weights - lower_bound,
        )
        lower_bound += levels
        active_idx = np.flatnonzero(weights > lower_bound)
        elements = elements[active_idx]
        weights = weights[active_idx]
        bag_idx = bag_idx[active_idx]


def _split_to_single_levels(
    parts: Iterator[_PoissonProcesses], time_limits: np.ndarray
) -> _PoissonProcesses:
    """Split ranges into single levels, keeping the covered levels whose first point is within the time limit."""
    leaves = []
    while True:
        active = _concat_processes(
            [
                part.where((part.time <= time_limits[part.bag]) & (part.owned > 0))
                for part in parts
            ]
        )
        leaves.append(active.where(active.levels == 1))
        bag_idx, seed, time, levels, covered_levels = active.where(active.levels > 1)
        if not len(bag_idx):
            return _concat_processes(leaves)
        child_levels = levels // 2
        inheriting_side = mix64(seed) & 1
        parts = []
        for side in (0, 1):
            child_seed = mix64(seed + np.uint64(1 + side))
            wait_time = np.where(
                inheriting_side == side, 0, _to_exponential(child_seed) / child_levels
            )
            parts.append(
                _PoissonProcesses(
                    bag_idx,
                    child_seed,
                    time + wait_time,
                    child_levels,
                    covered_levels - side * child_levels,
                )
            )


def _generate_points(
    leaves: _PoissonProcesses, time_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the bag index, random bits and time of points within the time limit. Draws per level double each round."""
    bag_idx, seed, time, _, _ = leaves
    yield bag_idx, mix64(seed), time
    num_drawn = 1
    while len(bag_idx):
        draws = mix64(
            np.arange(num_drawn, 2 * num_drawn, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
            + seed
        )
        times = _to_exponential(draws)
        np.cumsum(times, axis=0, out=times)
        times += time
        within_limit = times <= time_limits[bag_idx]
        point_idx = np.flatnonzero(within_limit)
        yield bag_idx[point_idx % len(bag_idx)], draws.reshape(-1)[
            point_idx
        ], times.reshape(-1)[point_idx]
        active_idx = np.flatnonzero(within_limit[-1])
        bag_idx = bag_idx[active_idx]
        seed = seed[active_idx]
        time = times[-1, active_idx]
        num_drawn = 2 * num_drawn
