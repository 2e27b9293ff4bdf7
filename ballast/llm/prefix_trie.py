"""Build a trie of conversation prefixes to measure how many tokens prefix sharing would save.

Turns are hashed up front. All conversation paths are then sorted and range-partitioned into chunks, which can split a
very frequent prefix or conversation, and each chunk is aggregated bottom-up from its deepest turn to the root. Only
nodes on chunk boundaries need to be merged afterwards.

Very long conversations are split into depth bands. Bands are processed deepest first, each passing its root nodes to
the band above, so no row or task ever holds more than one band of a conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.peeling import PARTIAL_NODES_SCHEMA, peel
from ballast.llm.tables import column, map_batches, map_groups, text_or_empty
from ballast.operators.joins import lookup
from ballast.operators.ranking import CHUNK_ROWS, position_chunk, with_range_chunks
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize

# Trie levels processed per pass. A chunk has at most this many nodes per conversation.
BAND_TURNS = 512

_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *_SUBTREE_COLUMNS)


def digest_turns(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column] = length,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per turn: ``conv_id``, 1-based ``depth`` and ``step`` (role and text digest plus token count).

    Ids and turn numbers are integers. Turns are ordered by turn number (nulls first, gaps allowed), then role, then
    text. Duplicate rows count as separate turns. A null role or text is treated as empty, rows with a null id are
    dropped, and other columns are ignored. ``count_tokens`` measures text length, by default in code points.
    """
    turns = conversations.select(
        column(id_column).cast("long").alias("conv_id"),
        column(turn_column).cast("long").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    chunked = derive_columns(
        turns.where("conv_id IS NOT NULL"), stretch=position_chunk("turn")
    )
    ranked = chunked.withColumn(
        "tokens", coalesce(count_tokens(col("text")).cast("int"), lit(0))
    ).selectExpr(
        "conv_id",
        "stretch",
        "row_number() OVER (PARTITION BY conv_id, stretch ORDER BY turn, role, text) AS place",
        "unhex(left(sha2(length(role) || ':' || role || text, 256), 24) || lpad(hex(tokens), 8, '0')) AS step",
    )
    ranked = materialize(ranked, "turns")
    chunk_offsets = summarize(
        ranked, ["conv_id", "stretch"], turns="count(*)"
    ).selectExpr(
        "conv_id",
        "stretch",
        "sum(turns) OVER (PARTITION BY conv_id ORDER BY stretch) - turns AS earlier",
    )
    return lookup(
        ranked, chunk_offsets.where("earlier > 0"), ["conv_id", "stretch"]
    ).selectExpr("conv_id", "place + coalesce(earlier, 0) AS depth", "step")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    ``nodes`` has one row per node, including the root, keyed by ``depth`` and the minimum member ``conv_id``:

    - ``parent_conv_id``, null at the root; ``n_convs`` and ``n_children``, the member and child counts;
    - ``n_leaves``, the number of leaves in the subtree, which includes the node itself;
    - ``saved_tokens``, the tokens saved by processing each turn in the subtree only once.

    ``ends`` lists the conversations that ``ended`` at each node, in ascending order and in arrays of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(cls, conversations: DataFrame) -> PrefixTrie:
        """Build the trie from a table with the default columns of ``digest_turns``. Empty input yields no nodes."""
        return cls.of_turns(digest_turns(conversations))

    @classmethod
    def of_turns(
        cls,
        turns: DataFrame,
        band_turns: int = BAND_TURNS,
        chunk_rows: int = CHUNK_ROWS,
    ) -> PrefixTrie:
        """Build the trie from ``digest_turns`` output. A row of depth 0 adds a conversation that may have no turns.

        ``band_turns`` and ``chunk_rows`` limit the work per task and do not affect the result.
        """
        paths = materialize(_build_band_paths(turns, band_turns), "paths")
        nodes, ends, band_roots = [], [], None
        for band in range(
            paths.selectExpr("coalesce(max(band), 0)").first()[0], -1, -1
        ):
            top_depth = band * band_turns
            chunks = _chunk_paths(
                _attach_child_band_roots(
                    paths.where(f"band = {band}").drop("band"), band_roots
                ),
                chunk_rows,
            )
            aggregate_chunk = partial(peel, top_depth=top_depth, band_turns=band_turns)
            band_nodes, band_ends = _merge_boundary_nodes(
                materialize(
                    map_groups(chunks, "chunk", aggregate_chunk, PARTIAL_NODES_SCHEMA),
                    "trie",
                )
            )
            band_roots = band_nodes.where(f"depth = {top_depth}")
            nodes.append(band_nodes.where(f"depth > {top_depth} OR depth = 0"))
            ends.append(band_ends)
        return cls(
            reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, ends)
        )

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the sorted, comma-separated ids that end at each node.

        Hashing is sequential, so each node's id arrays are streamed through the hash one at a time.
        """

        def hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            def iter_digests() -> Iterator[tuple]:
                rows = (
                    row for batch in batches for row in zip(*batch.to_pydict().values())
                )
                for node_key, node_rows in groupby(rows, lambda row: row[:2]):
                    digest = sha256()
                    for index, (*_, ids) in enumerate(node_rows):
                        digest.update(b"," + ids if index else ids)
                    yield *node_key, digest.hexdigest()

            for digest_batch in batched(iter_digests(), CHUNK_ROWS):
                yield dict(
                    zip(
                        ("conv_id", "depth", "ends_sha256"),
                        map(list, zip(*digest_batch)),
                    )
                )

        sorted_ends = self.ends.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "ended"
        )
        id_chunks = sorted_ends.selectExpr(
            "conv_id",
            "depth",
            "binary(array_join(CAST(ended AS array<string>), ',')) AS ids",
        )
        hashed = map_batches(
            id_chunks, hash_id_chunks, "conv_id long, depth long, ends_sha256 string"
        )
        joined = self.nodes.join(hashed, ["conv_id", "depth"], "left")
        return derive_columns(
            joined, ends_sha256="coalesce(ends_sha256, sha2('', 256))"
        )


def _build_band_paths(turns: DataFrame, band_turns: int) -> DataFrame:
    """Build each conversation's ``path`` for every ``band`` that it enters or at whose top depth it ends."""
    bands_sql = (
        f"array_distinct(array((depth - 1) DIV {band_turns}, depth DIV {band_turns}))"
    )
    step_sql = (
        f"IF(depth > band * {band_turns}, struct(depth, hex(step) AS step), NULL)"
    )
    band_steps = summarize(
        turns.selectExpr("conv_id", "depth", "step", f"explode({bands_sql}) AS band"),
        ["conv_id", "band"],
        steps=f"array_join(sort_array(collect_list({step_sql})).step, '')",
    )
    preceding_window = "OVER (PARTITION BY conv_id ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prefix_hash_parts = (
        f"lpad(hex(bit_xor({half}) {preceding_window}), 16, '0')"
        for half in ("high", "low")
    )
    multi_band = band_steps.where(f"band > 0 OR length(steps) = {32 * band_turns}")
    band_hashes = multi_band.selectExpr(
        "conv_id",
        "band",
        "xxhash64(band, steps) AS high",
        "xxhash64(steps, band) AS low",
    )
    joined = band_steps.join(
        derive_columns(band_hashes, mark=" || ".join(prefix_hash_parts)),
        ["conv_id", "band"],
        "left",
    )
    return joined.selectExpr(
        "conv_id", "band", "unhex(coalesce(mark, repeat('0', 32)) || steps) AS path"
    )


def _attach_child_band_roots(
    paths: DataFrame, child_roots: DataFrame | None
) -> DataFrame:
    """Join the subtree totals of each root in the band below to the path of its minimum ``conv_id``."""
    if child_roots is None:
        return derive_columns(paths, **dict.fromkeys(_SUBTREE_COLUMNS, "0L"))
    return paths.join(
        child_roots.select("conv_id", *_SUBTREE_COLUMNS), "conv_id", "left"
    ).fillna(0, list(_SUBTREE_COLUMNS))


def _chunk_paths(paths: DataFrame, chunk_rows: int) -> DataFrame:
    """Range-partition paths into chunks, adding to each the next chunk's first path, flagged by ``follows``."""
    chunked = with_range_chunks(paths, "path", "conv_id", chunk_rows=chunk_rows)
    next_paths = derive_columns(
        summarize(chunked, ["chunk"], path="min(path)"),
        chunk="lag(chunk) OVER (ORDER BY chunk)",
    )
    return union_tagged(
        {False: chunked, True: next_paths.where("chunk IS NOT NULL")}, "follows"
    )


def _merge_boundary_nodes(partials: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge partial nodes across chunk boundaries and return the complete nodes and their ends.

    A boundary node's minimum ``conv_id`` is only known here, so its children's ``parent_conv_id`` is resolved here too.
    """
    boundary_nodes = summarize(
        partials.where("seam IS NOT NULL"),
        ["seam", "depth", "parent_seam"],
        ["n_convs", *_SUBTREE_COLUMNS],
        conv_id="min(conv_id)",
    )
    boundary_nodes = materialize(boundary_nodes, "seams")

    def resolve_conv_id(df: DataFrame, boundary_key: str, id_column: str) -> DataFrame:
        boundary_ids = boundary_nodes.selectExpr("seam", f"conv_id AS {id_column}")
        resolved = lookup(
            df.where(f"{boundary_key} IS NOT NULL").drop(id_column),
            boundary_ids,
            {boundary_key: "seam"},
            how="inner",
        )
        return (
            df.where(f"{boundary_key} IS NULL").unionByName(resolved).drop(boundary_key)
        )

    nodes = partials.where("seam IS NULL").unionByName(
        boundary_nodes, allowMissingColumns=True
    )
    ends = partials.where("size(ended) > 0").select("conv_id", "depth", "ended", "seam")
    return (
        resolve_conv_id(
            nodes.select(*_NODE_COLUMNS, "parent_seam"), "parent_seam", "parent_conv_id"
        ),
        resolve_conv_id(ends, "seam", "conv_id"),
    )
