"""Detect near-duplicate embeddings with an exact pigeonhole similarity join over subspaces.

Two close vectors must be close in at least one block of their rotated coordinates. Each label's distinct vectors are
partitioned into slices of bounded size, and each pair of slices forms a tile. A vector is shuffled to a tile once,
rather than once per block. Each tile runs a range join per block, unions the candidates and verifies them by cosine
similarity. It returns neighbor counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size, struct, to_json, xxhash64

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.subspaces import subspaces
from ballast.llm.tables import column, fingerprint, map_groups, materialize_with_row_ids
from ballast.llm.tiles import into_tiles
from ballast.llm.vectors import float_vector, is_valid_vector, scaled_matrix
from ballast.operators.graph import connected_components, union_sets
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# Tiles are processed in panes (sub-tiles) of PANE_ROWS vectors per side, verifying VERIFY_ROWS left vectors at a time.
PANE_ROWS, VERIFY_ROWS = 4_096, 32
# Minimum load per vector, which also bounds a slice's row count when vectors are short.
MIN_TASK_LOAD = 64


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Minimum cosine similarity for a match, plus sizes that affect the cost of the join but not its result.

    Each block has about ``block_width`` coordinates, and each slice about ``tile_values`` coordinates in total. A
    vector is shuffled once for each slice of its label.
    """

    threshold: float = 0.93
    block_width: int = 8
    tile_values: int = 2**23

    def __post_init__(self) -> None:
        if not -1 <= self.threshold <= 1 or min(self.block_width, self.tile_values) < 1:
            raise ValueError(
                "The threshold must be a cosine, and all sizes be positive"
            )


def cluster_embeddings(
    embeddings: DataFrame,
    join: SimilarityJoinConfig = SimilarityJoinConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match if their double-precision cosine similarity meets the threshold and their labels, if any, are equal.
    ``n_links`` counts the other rows that match directly, ``component_id`` is the minimum id in the row's connected
    component, and ``kept`` is true if that is the row's own id.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null or non-finite
    element. Vectors of different lengths never match, and identical vectors always do. Duplicate rows are counted
    separately. A null id is never used as the id of a component with non-null ids. Other columns are ignored, and
    empty input returns no rows.
    """
    prepared = _prepare_embeddings(embeddings, id_column, vector_column, label_column)
    distinct_vectors = summarize(
        prepared.where("usable"),
        ["fingerprint", "space"],
        vector="first(vector)",
        vec_id="min(vec_id)",
        copies="count(*)",
    )
    nodes = materialize_with_row_ids(distinct_vectors, "node", "vectors")
    members = derive_columns(
        nodes, load=f"greatest(size(vector), {MIN_TASK_LOAD})", guest="false"
    )
    tiles = into_tiles(members, ["space"], join.tile_values, carry=["copies", "vector"])
    joined = map_groups(
        tiles,
        "tile",
        partial(_join_tile, join=join),
        "node long, links long, root long",
    )
    edges = materialize(joined, "vector-links")

    components = derive_columns(
        nodes.drop("vector").join(
            connected_components(edges, "node", "root"), "node", "left"
        ),
        component="coalesce(component, node)",
    )
    with_counts = components.join(
        summarize(edges, ["node"], links="sum(links)"), "node", "left"
    )
    assignments = lookup(
        with_counts,
        summarize(components, ["component"], lowest="min(vec_id)"),
        "component",
    ).selectExpr("fingerprint", "coalesce(links, 0) + copies - 1 AS links", "lowest")
    clustered = lookup(
        prepared.select("vec_id", "fingerprint"), assignments, "fingerprint"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(lowest, vec_id) AS component_id",
    )
    return derive_columns(clustered, kept="vec_id <=> component_id")


def _prepare_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Derive ``space`` (hash of label and length), ``fingerprint`` (hash of space and vector) and a ``usable`` flag."""
    label = column(label_column) if label_column else lit(0)
    vector = float_vector(embeddings, vector_column)
    space = fingerprint(
        to_json(struct(label.alias("label"), size(vector).alias("length")))
    )
    return embeddings.select(
        column(id_column).alias("vec_id"),
        vector.alias("vector"),
        space.alias("space"),
        struct(
            xxhash64(space, vector).alias("high"), xxhash64(vector, space).alias("low")
        ).alias("fingerprint"),
        (label.isNotNull() & is_valid_vector(vector)).alias("usable"),
    )


def _join_tile(tile: pa.Table, join: SimilarityJoinConfig) -> dict:
    """Return the number of matching rows and the union-find root for each node with a match in this tile."""
    vectors = tile["vector"].combine_chunks()
    copies = tile["copies"].to_numpy()
    sides = [np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")]
    left_panes, right_panes = (
        np.split(rows, range(PANE_ROWS, len(rows), PANE_ROWS)) if len(rows) else []
        for rows in sides
    )
    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in (
        combinations_with_replacement(left_panes, 2)
        if np.array_equal(*sides)
        else product(left_panes, right_panes)
    ):
        pane_rows = np.concatenate([left, right])
        pane_roots = np.arange(len(pane_rows))
        for left_idx, right_idx in _find_similar_pairs(
            vectors.take(left), vectors.take(right), left is right, join
        ):
            np.add.at(match_counts, left[left_idx], copies[right[right_idx]])
            np.add.at(match_counts, right[right_idx], copies[left[left_idx]])
            union_sets(pane_roots, left_idx, len(left) + right_idx)
        union_sets(roots, pane_rows, pane_rows[pane_roots])
    nodes = tile["node"].to_numpy()
    matched_idx = np.flatnonzero(match_counts)
    return {
        "node": nodes[matched_idx],
        "links": match_counts[matched_idx],
        "root": nodes[roots[matched_idx]],
    }


def _find_similar_pairs(
    left: pa.ListArray,
    right: pa.ListArray,
    is_self_join: bool,
    join: SimilarityJoinConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of vector pairs that meet the similarity threshold, each pair once."""
    left_matrix = scaled_matrix(left)[0]
    right_matrix = scaled_matrix(right)[0]
    left_norms = np.linalg.norm(left_matrix, axis=1)
    right_norms = np.linalg.norm(right_matrix, axis=1)
    subspace_filter = subspaces(left_matrix.shape[1], join.block_width, join.threshold)
    candidates = subspace_filter.candidates(
        subspace_filter.rotate(left_matrix), subspace_filter.rotate(right_matrix)
    )
    for start in range(0, len(left_matrix), VERIFY_ROWS):
        rows = slice(start, start + VERIFY_ROWS)
        is_candidate = (
            np.triu(candidates[rows], start + 1) if is_self_join else candidates[rows]
        )
        columns = np.flatnonzero(is_candidate.any(axis=0))
        similarities = (
            left_matrix[rows]
            @ right_matrix[columns].T
            / np.outer(left_norms[rows], right_norms[columns])
        )
        row_idx, col_idx = np.nonzero(
            is_candidate[:, columns] & (similarities >= join.threshold)
        )
        yield start + row_idx, columns[col_idx]
