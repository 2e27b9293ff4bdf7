"""Count token co-occurrences between two vocabularies over a corpus of alignments.

Within a group, every side A token is linked to every side B token. Links are counted rather than enumerated: a long
run of one character can form a single group with billions of links, only a few of them distinct.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns
from ballast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)
from ballast.llm.frequencies import count_keys
from ballast.llm.tables import map_blocks, derive_schema, materialize_with_row_ids
from ballast.llm.token_alignment import ALIGNMENT_BLOCK, AlignmentGroups
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# Supports vocabularies of 16 million ids. A packed pair key leaves 15 bits for the text's index within its block.
ID_BITS = 24
# A pair is common if it has at least 1/N of the total document frequency, so there are at most N common pairs.
COMMON_PAIRS = 2**20
# Ids are deduplicated within any side of a group that has more tokens than this.
MAX_SHORT_RUN_LENGTH = 8


class _Links(NamedTuple):
    """Packed id pairs (``key``), the link count of each entry (``times``) and per-text entry offsets (``edges``)."""

    key: np.ndarray
    times: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, alignments: pa.Array) -> _Links:
        groups = AlignmentGroups(alignments)
        ids, counts, offsets = _deduplicate_long_runs(groups.ids, groups.runs)
        a_sizes, b_sizes = np.diff(offsets).reshape(-1, 2).T
        fanout = np.repeat(b_sizes, a_sizes)
        a = np.repeat(ranges(offsets[:-1:2], a_sizes), fanout)
        b = ranges(np.repeat(offsets[1::2], a_sizes), fanout)
        keys = ids[a].astype(np.int64) << ID_BITS | ids[b]
        return cls(
            keys,
            counts[a] * counts[b],
            lengths_to_offsets(a_sizes * b_sizes)[groups.texts],
        )

    def per_text(self, values: np.ndarray | int) -> np.ndarray:
        """Sum the per-entry ``values`` for each text, weighted by link count."""
        return np.diff(lengths_to_offsets(self.times * values)[self.edges])


def _deduplicate_long_runs(
    ids: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate ids within long runs, returning the remaining ids, their counts and the new run offsets."""
    sizes = np.diff(run_offsets)
    long_runs = np.flatnonzero(sizes > MAX_SHORT_RUN_LENGTH)
    positions = ranges(run_offsets[long_runs], sizes[long_runs])
    keys = lengths_to_row_indices(sizes[long_runs]) << ID_BITS | ids[positions]
    distinct_keys, first_indices, key_counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    counts = np.ones(len(ids), np.int64)
    counts[positions] = 0
    counts[positions[first_indices]] = key_counts
    sizes[long_runs] = np.bincount(distinct_keys >> ID_BITS)
    return ids[counts > 0], counts[counts > 0], lengths_to_offsets(sizes)


def _distinct_pairs_per_text(alignments: pa.Array) -> pa.Array:
    links = _Links.of(alignments)
    text_pair_keys = np.sort(
        lengths_to_row_indices(np.diff(links.edges)) << 2 * ID_BITS | links.key
    )
    return pa.array(
        text_pair_keys[np.diff(text_pair_keys, prepend=-1) != 0]
        & 2 ** (2 * ID_BITS) - 1
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its document frequency as ``documents``.

    ``is_best`` flags the most frequent pairs for each ``a_id``, including ties. Duplicate rows are counted separately.
    """
    counts_df = count_keys(
        aligned_df.selectExpr("alignment AS text"), _distinct_pairs_per_text, "long"
    ).selectExpr(
        f"int(shiftright(key, {ID_BITS})) AS a_id",
        f"int(key & {2**ID_BITS - 1}) AS b_id",
        "occurrences AS documents",
    )
    # Each window partition is bounded by the size of the other vocabulary.
    return derive_columns(
        counts_df, is_best="documents = max(documents) OVER (PARTITION BY a_id)"
    )


def link_support(
    aligned_df: DataFrame, counts_df: DataFrame, max_broadcast_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Return ``doc_id``, ``n_links``, ``n_best`` and ``count_sum`` for each row of ``aligned_df``.

    ``n_best`` counts the row's links flagged ``is_best``; ``count_sum`` sums the document frequencies of all its links.

    ``counts_df`` is a materialised result of ``count_links`` for this or another corpus; missing pairs count as 0. An
    empty alignment gives zeros. Up to ``max_broadcast_pairs`` frequent pairs are broadcast to keep hot keys out of
    shuffles, and the rest are joined. The limit does not affect the result.
    """
    pairs_df = counts_df.selectExpr(
        f"shiftleft(bigint(a_id), {ID_BITS}) | b_id AS key",
        "documents",
        "int(is_best) AS best",
    )
    total = pairs_df.selectExpr("coalesce(sum(documents), 0)").first()[0]
    common_pairs = (
        pairs_df.where(f"documents >= {-(-total // max_broadcast_pairs)}")
        .toArrow()
        .combine_chunks()
    )
    broadcast_pairs = aligned_df.sparkSession.sparkContext.broadcast(common_pairs)

    def sum_common(block: pa.RecordBatch) -> Iterator[dict]:
        links = _Links.of(block["alignment"])
        indices = (
            pc.index_in(links.key, broadcast_pairs.value["key"])
            .fill_null(-1)
            .to_numpy()
        )
        is_best, doc_counts = (
            np.append(broadcast_pairs.value[name].to_numpy(), 0)[indices]
            for name in ("best", "documents")
        )
        rare_indices = np.flatnonzero(indices < 0)
        entries = pa.StructArray.from_arrays(
            [links.key[rare_indices], links.times[rare_indices]], ["key", "times"]
        )
        yield {
            "doc_id": block["doc_id"],
            "n_links": links.per_text(1),
            "n_best": links.per_text(is_best),
            "count_sum": links.per_text(doc_counts),
            "rare": to_list_array(
                entries, np.diff(np.searchsorted(rare_indices, links.edges))
            ),
        }

    fields = "n_links long, n_best long, count_sum long, rare array<struct<key: long, times: long>>"
    input_df = aligned_df.select("doc_id", "alignment")
    common_sums_df = map_blocks(
        input_df,
        sum_common,
        derive_schema(input_df, "doc_id", fields),
        "alignment",
        ALIGNMENT_BLOCK,
    )
    partial_sums_df = materialize_with_row_ids(common_sums_df, "row", "link-sums")
    rare_links_df = lookup(
        partial_sums_df.selectExpr("row", "inline(rare)"), pairs_df, "key", how="inner"
    )
    rare_sums_df = summarize(
        rare_links_df,
        ["row"],
        rare_best="sum(times * best)",
        rare_sum="sum(times * documents)",
    )
    return partial_sums_df.join(rare_sums_df, "row", "left").selectExpr(
        "doc_id",
        "n_links",
        "n_best + coalesce(rare_best, 0) AS n_best",
        "count_sum + coalesce(rare_sum, 0) AS count_sum",
    )
