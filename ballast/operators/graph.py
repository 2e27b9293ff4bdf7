"""Connected components of a graph of any size and diameter.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), so a chain of n nodes takes about log n iterations. The edges of a high-degree node are only
aggregated or joined, never collected. Between iterations, each task also contracts its own edges. Larger partitions
mean fewer iterations, so the edges are coalesced to at most one partition per block.

Every edge points from a ``node`` to a ``parent`` with a lower ID.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballast.execution import add_package_to_worker_path, materialize
from ballast.operators.joins import lookup
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import summarize

# Number of edges a task buffers in memory at a time.
BLOCK_EDGES = 1_000_000


def connected_components(
    links: DataFrame, left: str, right: str, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return one row per linked ``node``, with the lowest reachable node ID as its ``component``.

    Edges are undirected and may be duplicated; self-loops and edges with a null endpoint are ignored.
    """
    edges = links.where(f"{left} <> {right}").selectExpr(
        f"greatest({left}, {right}) AS node", f"least({left}, {right}) AS parent"
    )
    edges = materialize(edges, "edges")
    # The edge count never grows between iterations.
    num_partitions = max(1, math.ceil(edges.count() / block_edges))
    while True:
        edges = materialize(
            _contract_within_partitions(
                edges.distinct().coalesce(num_partitions), block_edges
            ),
            "components",
        )
        if _has_converged(edges):
            break
        edges = _small_star(_large_star(edges))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return summarize(edges, ["node"], lowest="min(parent)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    return lookup(edges, _min_parent_per_node(edges), {"parent": "node"}).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    return lookup(edges, _min_parent_per_node(edges), "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the graph is a set of stars, i.e. a node with a parent has no other edge."""
    endpoints = unpivot_groups(
        edges, [], [{"id": "node", "child": "true"}, {"id": "parent", "child": "false"}]
    )
    return (
        summarize(endpoints, ["id"], unsettled="bool_or(child) AND count(*) > 1")
        .where("unsettled")
        .isEmpty()
    )


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` index pair in place. ``root`` maps an index to its set's minimum."""
    while not np.array_equal(root[left], root[right]):
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while not np.array_equal(root, root[root]):
            root[:] = root[root]


def _contract_within_partitions(edges: DataFrame, block_edges: int) -> DataFrame:
    """Use union-find to replace each block of edges with stars that preserve its connectivity."""

    def contract_block(block: pa.Table) -> pa.RecordBatch:
        ids = pc.unique(
            pa.chunked_array(block["node"].chunks + block["parent"].chunks)
        ).sort()
        node_indices, parent_indices = (
            pc.index_in(block[column], ids).to_numpy() for column in ("node", "parent")
        )
        root = np.arange(len(ids))
        union_sets(root, node_indices, parent_indices)
        children = np.flatnonzero(root != np.arange(len(ids)))
        return pa.record_batch(
            {"node": ids.take(children), "parent": ids.take(root[children])}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_edges):
                buffer.append(batch.slice(start, block_edges))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= block_edges:
                    yield contract_block(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield contract_block(pa.Table.from_batches(buffer))

    add_package_to_worker_path(edges.sparkSession)
    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
