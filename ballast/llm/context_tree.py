"""Language-model scoring by context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is encoded as eight binary decisions. Each of the 255 possible decisions has a tree of contexts: the last byte,
the last two, and so on. A node holds a Krichevsky-Trofimov (KT) estimate for its bit, weighted against its children by
their likelihood on the training data, so all depths are mixed without tuning.

The model is stored as a table of byte n-gram counts (n = ``depth`` + 1), which is far smaller than the weights derived
from it. Subtrees below the last two context bytes are independent and are weighted in separate tasks. Heavy (skewed)
subtrees are further partitioned by a third byte. Only the trunk, the at most roughly one million nodes above those
partitions, is collected and broadcast.

Weights are computed in a single pass, which gives each n-gram eight bit probabilities from its subtree. The broadcast
trunk then converts these to a code length without a shuffle.

An n-gram (``runs`` in the API) is packed into an integer with the predicted byte most significant and older bytes
below it. A node id packs its decision (a 1 followed by the bits already encoded) above its context, so dropping the
lowest byte gives the parent id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns, is_in
from ballast.llm.arrays import to_list_array, sliding_uint64_windows
from ballast.llm.frequencies import (
    MAX_FREQUENT_KEYS,
    filter_frequent_keys,
    count_keys,
    sum_per_text,
)
from ballast.llm.tables import map_blocks, map_small_groups, utf8, select_utf8_texts
from ballast.operators.joins import lookup
from ballast.operators.totals import summarize

# Never occurs in valid UTF-8. Pads the context at the start of a text and is encoded as the end-of-text marker.
BOUNDARY_BYTE = b"\xff"
# The levels at depths 0 and 1 are shared by all subtrees.
TRUNK_LEVELS = 2
# A subtree is heavy if it holds at least 1 / MAX_HEAVY_SUBTREES of all n-grams, which caps how many can be heavy.
MAX_HEAVY_SUBTREES = 4_096
# Code lengths are computed for about 32,000 n-grams per block.
CODING_BLOCK_SIZE = 2**23

# Each row holds either an n-gram with its bit probabilities, or a subtree's statistics for a trunk node.
_WEIGHTED_SCHEMA = "key long, occurrences long, chances array<double>, node long, zeros double, ones double, log_children double"


class NodeStats(NamedTuple):
    """Node ids with their bit counts and the log of the product of their children's weighted probabilities."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray


class TreeLevel(NamedTuple):
    """Estimated probability of a 1 bit, mixing weight and parent index for each node at one depth."""

    estimate: np.ndarray
    weight: np.ndarray
    parent: np.ndarray


class Trunk(NamedTuple):
    """Shared top of the tree: ``levels`` at depths 1 and 0, plus the level of ``forks`` (sorted heavy subtree roots)."""

    forks: np.ndarray
    fork_level: TreeLevel
    levels: list[TreeLevel]

    @classmethod
    def weighed(cls, stats: NodeStats, heavy_subtrees: Sequence[int]) -> Trunk:
        """Build the weighted trunk from the statistics of the forks and the depth-1 nodes."""
        depth1_nodes = np.arange(256**TRUNK_LEVELS)
        forks = (
            np.arange(1, 256)[:, None] * len(depth1_nodes)
            + np.array(sorted(heavy_subtrees), np.int64)
        ).reshape(-1)

        def aggregate_stats(nodes: np.ndarray, *sources: NodeStats) -> NodeStats:
            source_nodes, *sums = map(np.concatenate, zip(*sources))
            is_selected = np.isin(source_nodes, nodes)
            node_idx = np.searchsorted(nodes, source_nodes[is_selected])
            return NodeStats(
                nodes,
                *(
                    np.bincount(node_idx, values[is_selected], len(nodes))
                    for values in sums
                ),
            )

        (fork_level,), fork_parent_stats = _compute_level_weights(
            aggregate_stats(forks, stats), 1
        )
        levels, _ = _compute_level_weights(
            aggregate_stats(depth1_nodes, stats, fork_parent_stats), TRUNK_LEVELS
        )
        return cls(forks, fork_level._replace(parent=forks >> 8), levels)


@dataclass(frozen=True)
class SubtreePartitioning:
    """Partitioning of n-grams by their last two context bytes, or by the last three within a ``heavy`` subtree."""

    depth: int
    heavy: tuple[int, ...]

    @classmethod
    def suiting(
        cls, counts: DataFrame, depth: int, most_heavy: int
    ) -> SubtreePartitioning:
        """Choose a partitioning for the n-grams from the sizes of their subtrees (at most 65,536)."""
        sizes = dict(
            counts.groupBy(expr(_last_bytes_expr(TRUNK_LEVELS, depth)))
            .count()
            .collect()
        )
        threshold = sum(sizes.values()) / most_heavy
        return cls(
            depth,
            tuple(
                context
                for context, size in sizes.items()
                if size >= threshold and depth > TRUNK_LEVELS
            ),
        )

    def map(
        self, runs: DataFrame, func: Callable[[pa.Table], dict], schema: str
    ) -> DataFrame:
        """Apply ``func`` to batches of complete subtrees or complete heavy subtree partitions, never mixing the two."""
        last_two, last_three = (
            _last_bytes_expr(n_bytes, self.depth)
            for n_bytes in (TRUNK_LEVELS, TRUNK_LEVELS + 1)
        )
        is_heavy = is_in(last_two, self.heavy)

        def apply_by_heavy_flag(table: pa.Table, _: np.ndarray) -> dict:
            flags = pc.struct_field(table["subtree"], "is_heavy")
            result = pa.concat_tables(
                pa.table(func(table.filter(pc.equal(flags, flag))))
                for flag in pc.unique(flags)
            )
            return dict(zip(result.column_names, result.columns))

        keyed = derive_columns(
            runs,
            subtree=f"struct({is_heavy} AS is_heavy, IF({is_heavy}, {last_three}, {last_two}) AS context)",
        )
        return map_small_groups(keyed, "subtree", apply_by_heavy_flag, schema)


@dataclass(frozen=True)
class ContextTree:
    """A fitted context-tree weighting model.

    ``runs`` holds each n-gram's ``key``, ``occurrences`` and ``bits``. ``fold_case`` lowercases A-Z.
    """

    runs: DataFrame
    training_bytes: int
    trunk: Broadcast[Trunk]
    grouping: SubtreePartitioning
    depth: int
    fold_case: bool

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        depth: int = 4,
        fold_case: bool = False,
        most_heavy: int = MAX_HEAVY_SUBTREES,
        to_score: DataFrame | None = None,
    ) -> ContextTree:
        """Fit the model on every byte of every row. Null text is treated as empty, and duplicate rows all count.

        With no training rows, every byte costs eight bits. Subtrees with at least 1 / ``most_heavy`` of all n-grams
        are split into partitions of at most 256 ** (depth - 2) n-grams; this does not change the result.

        Documents in ``to_score`` are not used for training, but their n-gram code lengths are computed in the same
        pass. Scoring texts with any other n-grams gives the same results but requires recomputing the tree weights.
        """
        if not TRUNK_LEVELS <= depth <= 5:
            raise ValueError(f"depth must be between {TRUNK_LEVELS} and 5")

        def count_ngrams(texts: DataFrame) -> DataFrame:
            return count_keys(
                texts.select(utf8(text_column)),
                lambda block: _extract_ngrams(block, depth, fold_case)[0],
                "long",
            )

        counts = count_ngrams(documents)
        if to_score is not None:
            counts = counts.join(
                count_ngrams(to_score).select("key"), "key", "full"
            ).fillna(0)
        counts = materialize(counts, "byte-runs")
        partitioning = SubtreePartitioning.suiting(counts, depth, most_heavy)
        weighted = materialize(
            partitioning.map(
                counts, partial(_compute_subtree_weights, depth=depth), _WEIGHTED_SCHEMA
            ),
            "weighed-runs",
        )
        node_totals = summarize(
            weighted.where("node IS NOT NULL"), ["node"], NodeStats._fields[1:]
        ).toArrow()
        stats = NodeStats(*(values.to_numpy() for values in node_totals.columns))
        trunk = documents.sparkSession.sparkContext.broadcast(
            Trunk.weighed(stats, partitioning.heavy)
        )
        ngrams = materialize(
            _compute_code_lengths(
                weighted.where("key IS NOT NULL"), trunk, partitioning
            ),
            "code-lengths",
        )
        return cls(
            ngrams,
            int(stats.zeros.sum() + stats.ones.sum()) // 8,
            trunk,
            partitioning,
            depth,
            fold_case,
        )

    def score(
        self,
        documents: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        common: int = MAX_FREQUENT_KEYS,
    ) -> DataFrame:
        """Score each row, returning ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``log10_probability``.

        The end-of-text marker is encoded and counts as a byte, so null and empty texts have a finite score. The model
        is not updated during scoring, regardless of text length. Null and duplicate ids are preserved, other columns
        are ignored, and empty input returns no rows.

        ``common`` limits how many n-gram code lengths are broadcast and does not change the result.
        """
        totals = sum_per_text(
            select_utf8_texts(documents, id_column, text_column),
            partial(_extract_ngrams, depth=self.depth, fold_case=self.fold_case),
            filter_frequent_keys(
                self.runs.where("occurrences > 0"), self.training_bytes, common
            ).select("key", "bits"),
            lambda rare_ngrams: lookup(
                rare_ngrams,
                self._code_lengths(rare_ngrams.select("key").distinct()),
                "key",
            ),
        )
        return totals.selectExpr(
            "doc_id",
            "n_keys AS n_bytes",
            "bits",
            "bits / n_keys AS bits_per_byte",
            "-bits * log10(2) AS log10_probability",
        )

    def _code_lengths(self, keys: DataFrame) -> DataFrame:
        """Return the code length (``bits``) of the last byte of every known n-gram and each of the distinct ``keys``."""
        ngrams = self.runs
        unknown = materialize(keys.join(self.runs, "key", "left_anti"), "unknown-runs")
        if not unknown.isEmpty():
            counts = (
                ngrams.where("occurrences > 0")
                .drop("bits")
                .unionByName(derive_columns(unknown, occurrences="0L"))
            )
            weighted = self.grouping.map(
                counts,
                partial(_compute_subtree_weights, depth=self.depth),
                _WEIGHTED_SCHEMA,
            )
            ngrams = ngrams.unionByName(
                _compute_code_lengths(
                    weighted.where("occurrences = 0"), self.trunk, self.grouping
                )
            )
        return ngrams.select("key", "bits")


def _extract_ngrams(
    texts: pa.Array, depth: int, fold_case: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams (each byte or end marker with its ``depth`` preceding bytes) and their count per text."""
    windows = [
        sliding_uint64_windows(
            BOUNDARY_BYTE * depth
            + (text.lower() if fold_case else text)
            + BOUNDARY_BYTE
        )[:-depth]
        for text in texts.to_pylist()
    ]
    ngrams = np.concatenate(windows).view(np.int64)
    ngrams &= 256 ** (depth + 1) - 1
    return pa.array(ngrams), np.array([len(window) for window in windows])


def _last_bytes_expr(n_bytes: int, depth: int) -> str:
    return f"(shiftright(key, {8 * (depth - n_bytes)}) & {256**n_bytes - 1})"


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma with Stirling's series, shifting the argument by 8 for 1e-11 accuracy down to x = 0.5."""
    z = x + 8
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(math.tau) / 2
        + series
        - np.log(math.prod(x + k for k in range(8)))
    )


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a single sequence with the given bit counts."""
    lgamma_zeros, lgamma_ones, lgamma_total = _log_gamma(
        np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1.0])
    )
    return lgamma_zeros + lgamma_ones - lgamma_total - math.log(math.pi)


def _compute_level_weights(
    stats: NodeStats, n_levels: int
) -> tuple[list[TreeLevel], NodeStats]:
    """Compute weights for ``n_levels`` levels bottom-up. Return the levels and the statistics for the next level up."""
    levels = []
    for _ in range(n_levels):
        node, zeros, ones, log_children = stats
        log_estimate = _log_kt_estimate(zeros, ones)
        log_total = np.logaddexp(log_estimate, log_children)
        parents, parent_idx = np.unique(node >> 8, return_inverse=True)
        levels.append(
            TreeLevel(
                (ones + 0.5) / (zeros + ones + 1),
                np.exp(log_estimate - log_total),
                parent_idx,
            )
        )
        stats = NodeStats(
            parents,
            *(
                np.bincount(parent_idx, sums)
                for sums in (zeros, ones, log_total - math.log(2))
            ),
        )
    return levels, stats


def _mix_probabilities(
    levels: list[TreeLevel], node_idx: np.ndarray, prob: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mix ``prob``, the probability of a 1 bit, with the estimates of the nodes at ``node_idx`` and their ancestors."""
    for estimate, weight, parent_idx in levels:
        prob = prob + weight[node_idx] * (estimate[node_idx] - prob)
        node_idx = parent_idx[node_idx]
    return node_idx, prob


def _is_heavy_subtree(runs: pa.Table) -> bool:
    return runs["subtree"][0]["is_heavy"].as_py()


def _iter_bit_decisions(
    runs: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[TreeLevel], NodeStats]]:
    """Yield the n-grams' leaf indices, subtree levels and trunk statistics for each of the eight bits, lowest first."""
    keys = runs["key"].to_numpy()
    occurrences = runs["occurrences"].to_numpy()
    prefixed_byte = keys >> 8 * depth | 256
    context = keys & 256**depth - 1
    n_levels = depth + 1 - TRUNK_LEVELS - _is_heavy_subtree(runs)
    for bit_idx in range(8):
        bit = prefixed_byte >> bit_idx & 1
        leaves, leaf_idx = np.unique(
            prefixed_byte >> bit_idx + 1 << 8 * depth | context, return_inverse=True
        )
        zeros = np.bincount(leaf_idx, occurrences * (1 - bit))
        ones = np.bincount(leaf_idx, occurrences * bit)
        # Leaves have no children, so use their own KT estimate as log_children.
        yield leaf_idx, *_compute_level_weights(
            NodeStats(leaves, zeros, ones, _log_kt_estimate(zeros, ones)), n_levels
        )


def _compute_subtree_weights(runs: pa.Table, depth: int) -> dict:
    """Return bit probabilities and trunk statistics as ``_WEIGHTED_SCHEMA`` rows.

    Zero-count n-grams add empty nodes, which do not affect the weights.
    """
    bit_probs, trunk_stats = [], []
    for leaf_idx, levels, stats in _iter_bit_decisions(runs, depth):
        bit_probs.append(
            _mix_probabilities(levels, leaf_idx, levels[0].estimate[leaf_idx])[1]
        )
        trunk_stats.append(stats)
    ngram_probs = to_list_array(
        np.column_stack(bit_probs).reshape(-1), np.full(len(runs), 8)
    )
    trunk_rows = pa.table(NodeStats(*map(np.concatenate, zip(*trunk_stats)))._asdict())
    ngram_rows = runs.select(["key", "occurrences"]).append_column(
        "chances", ngram_probs
    )
    combined = pa.concat_tables([ngram_rows, trunk_rows], promote_options="default")
    return dict(zip(combined.column_names, combined.columns))


def _compute_code_lengths(
    weighted: DataFrame, trunk: Broadcast[Trunk], partitioning: SubtreePartitioning
) -> DataFrame:
    """Mix each n-gram's bit probabilities with the trunk estimates and sum their code lengths into ``bits``."""

    def score_block(runs: pa.RecordBatch) -> Iterator[dict]:
        byte, subtree = np.divmod(
            runs["key"].to_numpy() >> 8 * (partitioning.depth - TRUNK_LEVELS),
            256**TRUNK_LEVELS,
        )
        is_heavy = np.isin(subtree, partitioning.heavy)
        bits = np.zeros(len(runs))
        forks, fork_level, levels = trunk.value
        for bit_idx, prob in enumerate(
            runs["chances"].flatten().to_numpy().reshape(-1, 8).T.copy()
        ):
            roots = (byte | 256) >> bit_idx + 1 << 8 * TRUNK_LEVELS | subtree
            _, prob[is_heavy] = _mix_probabilities(
                [fork_level], np.searchsorted(forks, roots[is_heavy]), prob[is_heavy]
            )
            _, prob = _mix_probabilities(levels, roots >> 8, prob)
            bits -= np.log2(np.where(byte >> bit_idx & 1, prob, 1 - prob))
        yield {"key": runs["key"], "occurrences": runs["occurrences"], "bits": bits}

    ngrams = weighted.select("key", "occurrences", "chances")
    return map_blocks(
        ngrams,
        score_block,
        "key long, occurrences long, bits double",
        "chances",
        CODING_BLOCK_SIZE,
    )
