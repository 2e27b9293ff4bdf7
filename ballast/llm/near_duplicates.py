"""Cluster near-duplicate documents using BagMinHash locality-sensitive hashing (LSH) and exact verification.

Two texts match if they share an LSH band and the weighted Jaccard similarity of their word shingles meets the
threshold. A cluster is a connected component of the match graph. Bucket sizes are not capped, but a group of near
duplicates is never expanded into all pairs, because edges within a known component are redundant:

1. Deduplicate identical texts into one node.
2. Compare every member of a bucket with the bucket's most central member. This connects almost all near duplicates.
3. In buckets that still span several components, compare all cross-component pairs in tiles of bounded size. Outliers
   with too many unique shingles, such as pages from one template, cannot match each other and are not paired either.

Candidates are prefiltered by signature, so only texts that still have a candidate match are shuffled for verification.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, literal
from ballast.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    mix64,
)
from ballast.llm.bag_minhash import Bags, compute_signatures
from ballast.llm.sieve import BloomFilter
from ballast.llm.tables import (
    column,
    fingerprint,
    map_blocks,
    map_small_groups,
    derive_schema,
    unique_column_name,
    materialize_with_row_ids,
    text_or_empty,
    select_utf8_texts,
)
from ballast.llm.tiles import into_tiles
from ballast.operators.graph import connected_components, union_sets
from ballast.operators.joins import flag_listed, lookup
from ballast.operators.ranking import max_by_key
from ballast.operators.totals import summarize

# A sketch stores two bytes per signature slot.
SLOT_DTYPE = np.dtype("<u2")
# Fixed overhead added to each text's size in bytes, which also bounds the number of texts per tile.
PER_TEXT_LOAD = 4_096
# Maximum probability that the signature prefilter rejects a pair exactly at the threshold.
PREFILTER_MISS_PROBABILITY = 1e-6
# Counting shingles to find outliers is worthwhile once a bucket has more texts than this outside its largest component.
LARGE_BUCKET_THRESHOLD = 32
# Target load of bucket members per task, enough to amortize the task's Python call and output file.
TARGET_TASK_LOAD = 2**26


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH candidate generation settings.

    A pair with similarity s shares a band with probability 1 - (1 - s ** rows) ** bands: by default 0.99995 at 0.8 and
    1 - 2e-10 at 0.9. Each side of a tile holds about ``tile_bytes`` of text, which does not affect the result.
    """

    threshold: float = 0.8
    shingle: int = 5
    bands: int = 25
    rows: int = 5
    tile_bytes: int = 2**22

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle, self.bands, self.rows, self.tile_bytes) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes be positive"
            )

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    def least_agreement(self) -> int:
        """Return the matching slots required, so a threshold pair fails with at most ``PREFILTER_MISS_PROBABILITY``."""
        n, p = self.slots, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(binomial_cdf)
            if probability > PREFILTER_MISS_PROBABILITY
        )


def cluster_near_duplicates(
    documents: DataFrame,
    banding: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its cluster) and ``kept`` (whether it has that id).

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text shorter than a shingle is
    treated as one shingle, so it matches only the same words; null, empty and blank texts form one cluster.
    A row's cluster is determined by its text, so duplicate rows get the same result. ``class_id`` is null only if all
    ids in the cluster are null. Other columns are ignored, and empty input returns no rows.
    """
    texts = _fingerprint_texts(documents, id_column, text_column)
    clustered = lookup(
        texts.drop("text"),
        _cluster_distinct_texts(texts, banding).select("fingerprint", "class_id"),
        "fingerprint",
    )
    return clustered.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def drop_near_duplicates(
    documents: DataFrame,
    banding: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the lowest id from each ``cluster_near_duplicates`` cluster, with all its columns.

    Duplicates are identified on a narrow projection. Only exact duplicates and texts to be dropped are shuffled as
    full rows; all others pass through.
    """
    key_column = unique_column_name(documents, "_fingerprint")
    rank_column = unique_column_name(documents, "_place")
    clusters = _cluster_distinct_texts(
        _fingerprint_texts(documents, id_column, text_column), banding
    )
    duplicates = materialize(
        clusters.where("copies > 1 OR NOT leads").select("fingerprint", "leads"),
        "contested",
    )
    maybe_duplicate = BloomFilter(duplicates, xxhash64("fingerprint")).may_hold(
        xxhash64(key_column)
    )
    keys_to_drop = duplicates.where("NOT leads").select(
        col("fingerprint").alias(key_column)
    )
    keyed = documents.withColumn(key_column, fingerprint(text_or_empty(text_column)))
    # Spark also applies the window group limit before the shuffle, so each task emits only one row per text.
    row_number = F.row_number().over(
        Window.partitionBy(key_column).orderBy(column(id_column).asc_nulls_last())
    )
    deduplicated = (
        keyed.where(maybe_duplicate)
        .withColumn(rank_column, row_number)
        .where(col(rank_column) == 1)
    )
    return (
        keyed.where(~maybe_duplicate)
        .drop(key_column)
        .union(
            deduplicated.join(keys_to_drop, key_column, "left_anti").drop(
                key_column, rank_column
            )
        )
    )


def _fingerprint_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return select_utf8_texts(documents, id_column, text_column).withColumn(
        "fingerprint", fingerprint(col("text"))
    )


def _cluster_distinct_texts(texts: DataFrame, banding: LshConfig) -> DataFrame:
    """Return ``copies``, ``class_id`` and ``leads`` (whether it represents its cluster) per distinct ``fingerprint``."""
    nodes = materialize_with_row_ids(
        _sketch_distinct_texts(texts, banding), "node", "sketches"
    )
    members = materialize(_colliding_buckets(nodes, banding), "buckets")
    num_tasks = _num_verification_tasks(members)
    candidate_texts = materialize(
        _join_texts(nodes.join(members, "node", "left_semi"), texts).coalesce(
            num_tasks
        ),
        "suspects",
    )

    initial_components = connected_components(
        _verify_candidates(
            _candidates_by_centre(members, num_tasks),
            candidate_texts,
            banding,
            num_tasks,
        ),
        "node",
        "other",
    )
    cross_candidates = materialize(
        _candidates_across_components(members, initial_components, num_tasks), "mixed"
    )
    cross_edges = _verify_candidates(
        _prune_outlier_pairs(cross_candidates, candidate_texts, banding, num_tasks),
        candidate_texts,
        banding,
        num_tasks,
    )
    components = connected_components(
        cross_edges.union(initial_components.select("node", "component")),
        "node",
        "other",
    )

    labelled = derive_columns(
        nodes.drop("sketch").join(components, "node", "left"),
        component="coalesce(component, node)",
    )
    representatives = summarize(
        labelled,
        ["component"],
        leader="min(struct(doc_id IS NULL, doc_id, fingerprint))",
    )
    return lookup(labelled, representatives, "component").selectExpr(
        "fingerprint",
        "copies",
        "leader.doc_id AS class_id",
        "fingerprint = leader.fingerprint AS leads",
    )


def _num_verification_tasks(members: DataFrame) -> int:
    """Return the number of verification tasks for the total load of ``members``, at least one per core."""
    (total_load,) = members.agg(F.sum("load")).first()
    return max(
        members.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_load or 0) / TARGET_TASK_LOAD),
    )


def _sketch_distinct_texts(texts: DataFrame, banding: LshConfig) -> DataFrame:
    def compute_sketches(block: pa.RecordBatch) -> Iterator[dict]:
        signatures = compute_signatures(
            Bags.of_shingles(block["text"].to_pylist(), banding.shingle), banding.slots
        )
        # Rounding to float32 hides last-digit differences in logarithms across processors.
        slots = mix64(
            signatures.astype(np.float32).view(np.uint32).astype(np.uint64)
        ).astype(SLOT_DTYPE)
        yield {
            "doc_id": block["doc_id"],
            "fingerprint": block["fingerprint"],
            "load": pc.binary_length(block["text"]).to_numpy().astype(np.int64)
            + PER_TEXT_LOAD,
            "sketch": pa.array([row.tobytes() for row in slots], pa.binary()),
        }

    schema = derive_schema(texts, "doc_id fingerprint", "load long, sketch binary")
    sketches = map_blocks(texts, compute_sketches, schema, block_size=2**19)
    return summarize(
        sketches,
        ["fingerprint"],
        doc_id="min(doc_id)",
        copies="count(*)",
        load="first(load)",
        sketch="first(sketch)",
    )


def _colliding_buckets(nodes: DataFrame, banding: LshConfig) -> DataFrame:
    """Return the members of each LSH bucket that has more than one node, along with the bucket ``size``."""
    band_bytes = banding.rows * SLOT_DTYPE.itemsize
    band_hashes = nodes.selectExpr(
        "*", f"explode(sequence(0, {banding.bands - 1})) AS band"
    ).selectExpr(
        "node",
        "load",
        "band",
        f"xxhash64(substring(sketch, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    bucket_sizes = summarize(band_hashes, ["bucket", "band"], size="count(*)")
    return lookup(
        band_hashes, bucket_sizes.where("size > 1"), ["bucket", "band"], how="inner"
    )


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``nodes`` to their texts, using a Bloom filter to drop nearly all other texts before the shuffle."""
    bloom_filter = BloomFilter(nodes, xxhash64("fingerprint"))

    def filter_block(block: pa.RecordBatch) -> Iterator[dict]:
        matches = block.take(bloom_filter.passes(block["key"].to_numpy()))
        yield {"fingerprint": matches["fingerprint"], "text": matches["text"]}

    keyed = texts.selectExpr("fingerprint", "text", "xxhash64(fingerprint) AS key")
    filtered = map_blocks(
        keyed, filter_block, "fingerprint binary, text binary"
    ).dropDuplicates(["fingerprint"])
    return nodes.join(filtered, "fingerprint").select("node", "sketch", "text")


def _candidates_by_centre(members: DataFrame, num_tasks: int) -> DataFrame:
    """Pair each bucket's centre with its other members, producing one candidate group per centre.

    The node with the largest total bucket size is the most likely original among its duplicates, and is chosen as the
    centre in all its bands.
    """
    centrality = summarize(members, ["node"], reach="sum(size)")
    scored_members = members.join(centrality, "node").coalesce(num_tasks)
    centres = max_by_key(
        scored_members,
        ["bucket", "band"],
        "struct(reach, node)",
        centre="node",
        centre_load="load",
    )
    pairs = (
        lookup(members, centres.coalesce(num_tasks), ["bucket", "band"])
        .where("node <> centre")
        .coalesce(num_tasks)
    )
    endpoints_expr = (
        "inline(array(struct(node, load), struct(centre AS node, centre_load AS load)))"
    )
    candidates = pairs.selectExpr("centre AS bucket", endpoints_expr).distinct()
    return derive_columns(
        candidates, band="0", component="node", guest="node <> bucket"
    )


def _candidates_across_components(
    members: DataFrame, components: DataFrame, num_tasks: int
) -> DataFrame:
    """Select multi-component buckets, flagging each one's largest component as ``guest`` to skip pairs within it."""
    labelled = derive_columns(
        members.join(components, "node", "left").coalesce(num_tasks),
        component="coalesce(component, node)",
    )
    component_counts = summarize(
        labelled,
        ["bucket", "band", "component"],
        present="count(*)",
        size="first(size)",
    )
    largest = max_by_key(
        component_counts.where("present < size").coalesce(num_tasks),
        ["bucket", "band"],
        "struct(present, component)",
        largest="component",
        crowded=f"size - present > {LARGE_BUCKET_THRESHOLD}",
    )
    candidates = lookup(
        labelled, largest.coalesce(num_tasks), ["bucket", "band"], how="inner"
    ).coalesce(num_tasks)
    return candidates.selectExpr(
        "bucket",
        "band",
        "node",
        "load",
        "component",
        "crowded",
        "component = largest AS guest",
    )


def _prune_outlier_pairs(
    candidates: DataFrame,
    candidate_texts: DataFrame,
    banding: LshConfig,
    num_tasks: int,
) -> DataFrame:
    """Move the ``guest`` flag to the outliers in each large bucket where they outnumber the largest component."""
    large_buckets = candidates.where("crowded")
    texts = (
        large_buckets.select("node", "component")
        .distinct()
        .join(candidate_texts.drop("sketch"), "node")
    )
    outliers = _find_outliers(texts.coalesce(num_tasks), banding)
    flagged = materialize(
        flag_listed(large_buckets, outliers, "node", "loner").coalesce(num_tasks),
        "crowds",
    )
    strategies = summarize(
        flagged, ["bucket", "band"], by_loners="count_if(loner) > count_if(guest)"
    )
    updated = derive_columns(
        lookup(flagged, strategies, ["bucket", "band"]),
        guest="IF(by_loners, loner, guest)",
    )
    return candidates.where("NOT crowded").unionByName(
        updated.select(*candidates.columns)
    )


def _find_outliers(texts: DataFrame, banding: LshConfig) -> DataFrame:
    """Return the nodes whose Jaccard upper bound, ``shared / (shared + 2 * unique)``, is below the threshold.

    A shingle is unique if it occurs in no other component of ``texts``. When two texts from different components
    match, the bound for the one with fewer unique shingles meets the threshold, so two outliers can never match.
    """

    def explode_shingles(block: pa.RecordBatch) -> Iterator[dict]:
        bags = Bags.of_shingles(block["text"].to_pylist(), banding.shingle)
        id_columns = {
            name: block[name].take(lengths_to_row_indices(bags.lengths))
            for name in ("node", "component")
        }
        yield id_columns | {
            "shingle": bags.elements.view(np.int64),
            "weight": bags.weights,
        }

    shingles = map_blocks(
        texts, explode_shingles, "node long, component long, shingle long, weight long"
    )
    shared_shingles = summarize(
        shingles, ["shingle"], is_shared="min(component) < max(component)"
    ).where("is_shared")
    weights = summarize(
        lookup(shingles, shared_shingles, "shingle"),
        ["node"],
        ["weight"],
        shared="sum(IF(is_shared, weight, 0))",
    )
    return weights.where(
        f"shared / (2 * weight - shared) < {literal(banding.threshold)}"
    )


def _verify_candidates(
    candidates: DataFrame,
    candidate_texts: DataFrame,
    banding: LshConfig,
    num_tasks: int,
) -> DataFrame:
    """Return verified edges between components that share a bucket, keeping only those needed for connectivity."""
    candidates = materialize(candidates.coalesce(num_tasks), "meetings")
    tiles = into_tiles(
        candidates, ["bucket", "band"], banding.tile_bytes, carry=["component"]
    )
    with_sketches = tiles.coalesce(num_tasks).join(candidate_texts.drop("text"), "node")
    make_filter = partial(
        _CandidateFilter, banding=banding, least_agreement=banding.least_agreement()
    )

    def map_tiles(
        rows: DataFrame,
        func: Callable[[_CandidateFilter], dict],
        schema: StructType | str,
        payload_column: str,
    ) -> DataFrame:
        return map_small_groups(
            rows.coalesce(num_tasks),
            "tile",
            lambda *args: func(make_filter(*args)),
            schema,
            payload_column,
            num_tasks,
        )

    with_texts = map_tiles(
        with_sketches, _rows_with_candidates, with_sketches.schema, "sketch"
    ).join(candidate_texts.drop("sketch"), "node")
    return map_tiles(
        with_texts,
        partial(_verified_links, banding=banding),
        "node long, other long",
        "text",
    )


class _CandidateFilter:
    """Signature prefilter that yields each row in a batch of tiles with the candidate rows to verify it against.

    A candidate pair spans two components, matches on enough slots, and shares no band earlier than its tile's band.
    """

    def __init__(
        self,
        rows: pa.Table,
        offsets: np.ndarray,
        banding: LshConfig,
        least_agreement: int,
    ) -> None:
        self.rows = rows
        self.least_agreement = least_agreement
        self.slots = np.frombuffer(
            b"".join(rows["sketch"].to_pylist()), SLOT_DTYPE
        ).reshape(len(rows), -1)
        self.bands = self.slots.reshape(len(rows), -1, banding.rows) @ np.cumprod(
            np.full(banding.rows, GOLDEN_GAMMA)
        )
        self.edges = offsets
        self.tile = lengths_to_row_indices(np.diff(offsets))
        _, component_ids = np.unique(rows["component"].to_numpy(), return_inverse=True)
        _, first_rows, group_ids = np.unique(
            self.tile * len(rows) + component_ids,
            return_index=True,
            return_inverse=True,
        )
        self.root = first_rows[group_ids]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        on_right = self.rows["on_right"].to_numpy()
        left = np.flatnonzero(self.rows["on_left"].to_numpy())
        right = np.flatnonzero(on_right)
        starts = np.searchsorted(
            right, np.where(on_right[left], left + 1, self.edges[self.tile[left]])
        )
        stops = np.searchsorted(right, self.edges[self.tile[left] + 1])
        bands = pc.struct_field(self.rows["tile"], "band").to_numpy()[left]
        for row, start, stop, band in zip(left, starts, stops, bands):
            candidates = right[start:stop]
            candidates = candidates[self.root[candidates] != self.root[row]]
            candidates = candidates[
                (self.bands[candidates, :band] != self.bands[row, :band]).all(axis=1)
            ]
            candidates = candidates[
                (self.slots[candidates] == self.slots[row]).sum(axis=1, dtype=np.int16)
                >= self.least_agreement
            ]
            if len(candidates):
                yield row, candidates


def _rows_with_candidates(screen: _CandidateFilter) -> dict:
    has_candidate = np.zeros(len(screen.rows), bool)
    for row, candidates in screen:
        has_candidate[row] = has_candidate[candidates] = True
    return dict(
        zip(screen.rows.column_names, screen.rows.filter(has_candidate).columns)
    )


def _verified_links(screen: _CandidateFilter, banding: LshConfig) -> dict:
    """Merge components by exact weighted Jaccard similarity and return the edges. ``screen`` skips merged pairs."""
    bags = Bags.of_shingles(screen.rows["text"].to_pylist(), banding.shingle)
    distinct_shingles, shingle_ids = np.unique(bags.elements, return_inverse=True)
    offsets = lengths_to_offsets(bags.lengths)
    totals = bags.totals
    initial_roots = screen.root.copy()
    row_weights = np.zeros(len(distinct_shingles), bags.weights.dtype)
    for row, candidates in screen:
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_positions = ranges(offsets[candidates], bags.lengths[candidates])
        row_weights[shingle_ids[row_slice]] = bags.weights[row_slice]
        min_weights = np.minimum(
            row_weights[shingle_ids[candidate_positions]],
            bags.weights[candidate_positions],
        )
        row_weights[shingle_ids[row_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(bags.lengths[candidates])[:-1]
        )
        matches = candidates[
            intersection / (totals[row] + totals[candidates] - intersection)
            >= banding.threshold
        ]
        union_sets(screen.root, np.full(len(matches), row), matches)
    merged_roots = np.unique(initial_roots[initial_roots != screen.root])
    nodes = screen.rows["node"].to_numpy()
    return {"node": nodes[merged_roots], "other": nodes[screen.root[merged_roots]]}
