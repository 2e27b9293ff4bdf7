"""Aggregate one chunk of sorted conversation paths into prefix tree nodes, bottom-up.

A path is a sequence of 16-byte steps: a marker for the preceding prefix, then one step per turn. Starting at the
deepest level, paths ending at the current depth are merged with the nodes carried up from below, grouped by prefix,
and truncated by one turn. Sorting makes equal prefixes adjacent, so each level takes one pass over its own nodes.

A node may continue in the next chunk. It is counted as a child, as a leaf and as the one copy excluded from token
savings only in the chunk where it ends, so partial aggregates across a chunk boundary (``seam``) can simply be summed.
"""

from __future__ import annotations

from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)

# A turn's digest and token count.
STEP_DTYPE = np.dtype([("digest", "S12"), ("tokens", ">u4")])

PARTIAL_NODES_SCHEMA = """
    conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, parent_conv_id long,
    seam binary, parent_seam binary, ended array<long>
"""


class _Nodes(NamedTuple):
    """Runs of adjacent paths, each with its ``last`` path index, minimum ``conv_id`` and summed metrics."""

    last: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    n_children: np.ndarray
    n_leaves: np.ndarray
    saved_tokens: np.ndarray

    def take(self, indices: np.ndarray) -> _Nodes:
        return _Nodes(*(values[indices] for values in self))

    def merged_with(self, other: _Nodes) -> _Nodes:
        combined = _Nodes(*map(np.concatenate, zip(self, other)))
        return combined.take(np.argsort(combined.last, kind="stable"))

    def regrouped(self, is_node_end: np.ndarray) -> _Nodes:
        """Aggregate consecutive runs into nodes, where ``is_node_end`` marks the last run of each node."""
        group_starts = np.flatnonzero(np.append(True, is_node_end[:-1]))
        sums = (np.add.reduceat(values, group_starts) for values in self[2:])
        return _Nodes(
            np.maximum.reduceat(self.last, group_starts),
            np.minimum.reduceat(self.conv_id, group_starts),
            *sums,
        )


def _common_prefix_lengths(steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length, in steps, of the longest common prefix (LCP) of each path and the next."""
    offsets = lengths_to_offsets(lengths)
    lcp = np.minimum(lengths, np.append(lengths[1:], 0))
    path_indices = lengths_to_row_indices(lcp)
    step_indices = ranges(0, lcp)
    is_mismatch = (
        steps[offsets[path_indices] + step_indices]
        != steps[offsets[path_indices + 1] + step_indices]
    )
    np.minimum.at(lcp, path_indices[is_mismatch], step_indices[is_mismatch])
    return lcp


def peel(chunk: pa.Table, top_depth: int, band_turns: int) -> dict:
    """Compute partial aggregates for all nodes on the chunk's paths, whose first step is at ``top_depth``.

    Each row carries the ``n_children``, ``n_leaves`` and ``saved_tokens`` already computed for the subtree below its
    path. A path of ``band_turns`` turns continues in the next band, and a shorter one ends a conversation. The row
    flagged ``follows`` is a lookahead holding the first path of the next chunk.
    """
    rows = chunk.sort_by(
        [(name, "ascending") for name in ("follows", "path", "conv_id")]
    )
    paths = rows["path"].to_pylist()
    local_rows = rows.filter(pc.invert(rows["follows"]))
    steps = np.frombuffer(b"".join(paths), STEP_DTYPE)
    lengths = pc.binary_length(rows["path"]).to_numpy() // STEP_DTYPE.itemsize
    lcp = _common_prefix_lengths(steps, lengths)[: len(local_rows)]
    offsets = lengths_to_offsets(lengths)
    lengths = lengths[: len(local_rows)]
    conv_id, n_children, n_leaves, saved_tokens = (
        local_rows[name].to_numpy() for name in ("conv_id", *_Nodes._fields[3:])
    )
    is_leaf = (lengths <= band_turns) & (lcp < lengths)
    path_nodes = _Nodes(
        np.arange(len(local_rows)),
        conv_id,
        np.ones_like(conv_id),
        n_children,
        n_leaves + is_leaf,
        saved_tokens,
    )

    frontier, levels, parents = path_nodes.take(np.arange(0)), [], []
    for length in range(lengths.max(), 0, -1):
        new_nodes = path_nodes.take(np.flatnonzero(lengths == length))
        merged = frontier.merged_with(new_nodes)
        nodes = merged.regrouped(lcp[merged.last] < length)
        ends_in_chunk = (lcp[nodes.last] < length).astype(np.int64)
        tokens = steps["tokens"][offsets[nodes.last] + length - 1] if length > 1 else 0
        nodes = nodes._replace(
            saved_tokens=nodes.saved_tokens + (nodes.n_convs - ends_in_chunk) * tokens
        )

        on_boundary = ends_in_chunk == 0
        boundary_keys = np.full(len(ends_in_chunk), None)
        on_boundary[0] |= lengths[0] >= length
        for node in np.flatnonzero(on_boundary):
            boundary_keys[node] = blake2b(
                paths[nodes.last[node]][: length * STEP_DTYPE.itemsize], digest_size=16
            ).digest()
        ended = new_nodes.take(
            np.arange(len(new_nodes.last) if length <= band_turns else 0)
        )
        n_ended = np.bincount(
            np.searchsorted(nodes.last, ended.last), minlength=len(ends_in_chunk)
        )
        depth = np.full(len(ends_in_chunk), top_depth + length - 1)
        parent_indices = np.searchsorted(nodes.last, frontier.last)
        levels.append(
            (nodes.conv_id, depth, *nodes[2:], boundary_keys, ended.conv_id, n_ended)
        )
        parents.append((nodes.conv_id[parent_indices], boundary_keys[parent_indices]))
        frontier = nodes._replace(n_children=ends_in_chunk)

    *node_columns, boundary_keys, ended, n_ended = map(np.concatenate, zip(*levels))
    parent_ids, parent_boundary_keys = map(np.concatenate, zip(*parents))

    def append_root_nulls(values: np.ndarray, dtype: pa.DataType) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(values, dtype), pa.nulls(len(frontier.last), dtype)]
        )

    return dict(zip(("conv_id", "depth", *_Nodes._fields[2:]), node_columns)) | {
        "parent_conv_id": append_root_nulls(parent_ids, pa.int64()),
        "seam": pa.array(boundary_keys, pa.binary()),
        "parent_seam": append_root_nulls(parent_boundary_keys, pa.binary()),
        "ended": to_list_array(ended, n_ended),
    }
