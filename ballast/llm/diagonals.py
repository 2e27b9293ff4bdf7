"""Find the token end offsets shared by two tokenizations of the same bytes, using diagonal run skipping.

While tokens align one to one, the end offsets of both sides are equal at a fixed index shift (a diagonal). Probes of
doubling width skip these matching runs. At a mismatch, the side with the smaller offset advances until the offsets
match again, which gives the next shift.

The bytes are split into segments at known shared offsets, and all segments are processed together in vectorized steps.
"""

from __future__ import annotations

import numpy as np


def find_shared_token_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a boolean mask per side marking the tokens whose end offset also occurs on the other side.

    End offsets must be strictly increasing. On each side, segment ``n`` covers tokens ``bounds[n]:bounds[n + 1]``.
    """
    a_shared = np.ones(len(a_ends), bool)
    b_shared = np.ones(len(b_ends), bool)
    a_idx = a_bounds[:-1].copy()
    stop = a_bounds[1:]
    shift = (b_bounds - a_bounds)[:-1]
    while len(a_idx):
        _skip_matching_runs(a_ends, b_ends, a_idx, stop, shift)
        active = np.flatnonzero(a_idx < stop)
        a_idx, stop, b_idx = a_idx[active], stop[active], (a_idx + shift)[active]
        unaligned = np.arange(len(a_idx))
        while len(unaligned):
            a_is_behind = a_ends[a_idx[unaligned]] < b_ends[b_idx[unaligned]]
            for idx, shared, segments in (
                (a_idx, a_shared, unaligned[a_is_behind]),
                (b_idx, b_shared, unaligned[~a_is_behind]),
            ):
                shared[idx[segments]] = False
                idx[segments] += 1
            unaligned = unaligned[a_ends[a_idx[unaligned]] != b_ends[b_idx[unaligned]]]
        a_idx, shift = a_idx + 1, b_idx - a_idx
    return a_shared, b_shared


def _skip_matching_runs(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a_idx: np.ndarray,
    stop: np.ndarray,
    shift: np.ndarray,
) -> None:
    """Advance each segment's ``a_idx`` in place to the first mismatch on its diagonal, or to ``stop`` if there is none.

    Each probe compares its full width: a two-for-two token mismatch leaves the shift unchanged, so checking only the
    endpoints would miss it.
    """
    active, width = np.flatnonzero(a_idx < stop), 1
    while len(active):
        probe_idx = np.minimum(
            a_idx[active] + np.arange(width)[:, None], stop[active] - 1
        )
        is_mismatch = a_ends[probe_idx] != b_ends.take(
            probe_idx + shift[active], mode="clip"
        )
        all_match = ~is_mismatch.any(axis=0)
        a_idx[active] = np.where(
            all_match, probe_idx[-1] + 1, a_idx[active] + is_mismatch.argmax(axis=0)
        )
        active = active[all_match & (a_idx[active] < stop[active])]
        width = 2 * width
