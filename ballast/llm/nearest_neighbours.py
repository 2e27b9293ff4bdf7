"""Approximate maximum inner product search (MIPS) using a permutation index.

Each vector is stored with the ordered list of its nearest pivots. A search partitions the index into shards and the
queries into blocks, both of bounded size. Each task holds one block in memory while streaming a lane (a group of
shards). It builds an inverted index per shard, ranks the entries for each query by Spearman footrule distance, and
reranks by exact inner product.

The number of candidates is not capped. The best vectors so far set a score threshold, and any other vector is reranked
if it could reach that threshold given its norm and the highest plausible cosine for its footrule distance. The
probability of missing a true neighbour is therefore small and roughly independent of corpus size and distribution.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ballast.execution import materialize
from ballast.functions.expressions import derive_columns
from ballast.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
)
from ballast.llm.pivots import InvertedIndex, Pivots, plausible_cosines
from ballast.llm.tables import column, map_batches, map_blocks, derive_schema
from ballast.llm.vectors import float_vector, is_valid_vector, scaled_matrix
from ballast.operators.joins import lookup
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize

# Number of top-ranked vectors per requested neighbour that are scored to set the threshold.
CANDIDATES_PER_NEIGHBOUR = 4


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: the number of ``neighbours`` and the ``miss_risk`` for a true neighbour (0 is brute force).

    ``skip_own`` excludes entries with the same id as the query. A shard holds about ``shard_values`` coordinates and
    pivots, and a query block about ``block_values``. Shards are distributed over up to ``lane_shards`` lanes, or more
    if a lane would otherwise exceed ``lane_shards`` shards.
    """

    neighbours: int = 20
    miss_risk: float = 0.03
    skip_own: bool = True
    shard_values: int = 2**22
    block_values: int = 2**24
    lane_shards: int = 16

    def __post_init__(self) -> None:
        sizes = self.neighbours, self.shard_values, self.block_values, self.lane_shards
        if not 0 <= self.miss_risk < 1 or min(sizes) < 1:
            raise ValueError(
                "The risk must be a chance below 1, and all sizes be positive"
            )


@dataclass(frozen=True)
class PermutationIndex:
    """A vector index. ``entries`` (``vec_id``, ``vector``, ``permutation``) can be saved and appended to as a table."""

    entries: DataFrame
    pivots: Pivots = Pivots()

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        pivots: Pivots = Pivots(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PermutationIndex:
        """Build the index, skipping rows with a null id or a null, empty, zero, incomplete or non-finite vector.

        Rows are deduplicated, but different vectors with the same id are all indexed. Other columns are ignored.
        """
        return cls(
            materialize(
                _build_index_entries(embeddings, pivots, id_column, vector_column),
                "permutations",
            ),
            pivots,
        )

    def search(
        self,
        queries: DataFrame,
        search: SearchConfig = SearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        The score is the double-precision inner product of the original vectors, with ties broken by the smaller id. A
        query is compared only with vectors of the same dimension, and returns all of them if there are too few. Queries
        are validated as in ``build``. Invalid queries produce no rows, as does an empty table on either side.
        """
        query_entries = materialize(
            _build_index_entries(queries, self.pivots, id_column, vector_column),
            "queries",
        )
        tiles = _assign_tiles(
            union_tagged({False: self.entries, True: query_entries}, "is_query"),
            self.pivots,
            search,
        )
        id_type = dict(tiles.dtypes)["vec_id"]
        schema = f"query_id {id_type}, query_hash long, found array<{id_type}>, scores array<double>"
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "shard")
        lane_results = map_batches(
            sorted_tiles,
            partial(_search_tiles, pivots=self.pivots, search=search),
            schema,
        )
        ranked = derive_columns(
            lane_results.selectExpr(
                "query_id",
                "query_hash",
                "inline(arrays_zip(found, scores)) AS (vec_id, score)",
            ),
            rank="row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, vec_id)",
        )
        return ranked.where(f"rank <= {search.neighbours}").select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(
        self,
        queries: DataFrame,
        search: SearchConfig = SearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> float:
        """Return the recall of ``search`` against brute force, or 1 if the queries have no true neighbours."""
        approximate, exact = (
            self.search(queries, config, id_column, vector_column)
            .select("query_id", "vec_id")
            .distinct()
            for config in (search, replace(search, miss_risk=0))
        )
        compared = exact.join(
            derive_columns(approximate, hit="1D"), ["query_id", "vec_id"], "left"
        )
        return compared.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _build_index_entries(
    embeddings: DataFrame, pivots: Pivots, id_column: str, vector_column: str
) -> DataFrame:
    def compute_permutations(block: pa.RecordBatch) -> Iterator[dict]:
        lengths = block["vector"].value_lengths().to_numpy()
        for dimensions in np.unique(lengths):
            group = block.filter(lengths == dimensions)
            pivot_ids = pivots.permutations(scaled_matrix(group["vector"])[0])
            permutations = to_list_array(
                pivot_ids.reshape(-1), np.full(len(pivot_ids), pivots.prefix)
            )
            yield {
                "vec_id": group["vec_id"],
                "vector": group["vector"],
                "permutation": permutations,
            }

    rows = embeddings.select(
        column(id_column).alias("vec_id"),
        float_vector(embeddings, vector_column).alias("vector"),
    )
    valid_rows = rows.where(
        col("vec_id").isNotNull() & is_valid_vector(col("vector"))
    ).distinct()
    return map_blocks(
        valid_rows,
        compute_permutations,
        derive_schema(valid_rows, "vec_id vector", "permutation array<short>"),
        "vector",
    )


def _assign_tiles(rows: DataFrame, pivots: Pivots, search: SearchConfig) -> DataFrame:
    """Replicate entries per query block and queries per lane, so each query-entry pair is in exactly one ``tile``.

    Queries are assigned ``shard`` -1 so that they sort first.
    """
    keyed = derive_columns(
        rows, dimensions="size(vector)", row_hash="xxhash64(vec_id, vector)"
    )
    row_size_expr = f"(dimensions + {pivots.prefix})"
    partition_counts = summarize(
        keyed,
        ["dimensions"],
        shards=f"ceil(count_if(NOT is_query) * {row_size_expr} / {search.shard_values})",
        blocks=f"ceil(count_if(is_query) * {row_size_expr} / {search.block_values})",
    )
    num_lanes_expr = f"greatest(least(shards, {search.lane_shards}), ceil(shards / {search.lane_shards}))"
    layout = derive_columns(
        partition_counts.where("shards > 0 AND blocks > 0"), lanes=num_lanes_expr
    )
    replicated = lookup(keyed, layout, "dimensions", how="inner").selectExpr(
        "*", "explode(sequence(0, IF(is_query, lanes, blocks) - 1)) AS other"
    )
    lane_expr = "IF(is_query, other, pmod(row_hash, shards) % lanes)"
    block_expr = "IF(is_query, pmod(row_hash, blocks), other)"
    return replicated.selectExpr(
        f"struct(dimensions, {lane_expr} AS lane, {block_expr} AS block) AS tile",
        "IF(is_query, -1, pmod(row_hash, shards)) AS shard",
        *"vec_id row_hash vector permutation".split(),
    )


def _permutation_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["permutation"]).to_numpy().reshape(len(rows), -1)


class _IndexShard:
    """A searchable in-memory shard of index entries, which must be sorted by id."""

    def __init__(self, entries: pa.Table, pivots: Pivots, miss_risk: float) -> None:
        self.ids = entries["vec_id"].combine_chunks()
        self.vectors, self.exponents = scaled_matrix(entries["vector"].combine_chunks())
        self.singles = self.vectors.astype(np.float32)
        self.norms = np.ldexp(np.linalg.norm(self.vectors, axis=1), self.exponents)
        self.files = InvertedIndex(_permutation_matrix(entries), pivots)
        self.cosines = plausible_cosines(pivots, self.vectors.shape[1], miss_risk)

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products with the same summation order for every row, so that identical vectors tie."""
        return np.ldexp((self.vectors[rows] * query).sum(axis=1), self.exponents[rows])

    def nearest(
        self, query: np.ndarray, permutation: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` rows and their scores, best first. Rows scoring below ``threshold`` may be omitted."""
        rows = self._finalists(
            self._candidates(query, permutation, k, threshold), query, k
        )
        scores = self.scores(rows, query)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _candidates(
        self, query: np.ndarray, permutation: np.ndarray, k: int, threshold: float
    ) -> np.ndarray:
        """Return the top rows by footrule score bound, plus any that may reach their k-th score and ``threshold``."""
        num_seeds = CANDIDATES_PER_NEIGHBOUR * k
        if self.files.size <= num_seeds:
            return np.arange(self.files.size)
        score_bounds = (
            self.cosines.take(self.files.footrule(permutation))
            * self.norms
            * np.linalg.norm(query)
        )
        # Each of the num_seeds slices has a row that reaches this cutoff, so the top num_seeds rows all reach it too.
        coarse_cutoff = (
            score_bounds[len(score_bounds) % num_seeds :]
            .reshape(num_seeds, -1)
            .max(axis=1)
            .min()
        )
        shortlist = np.flatnonzero(score_bounds >= coarse_cutoff)
        seed_cutoff = np.partition(score_bounds[shortlist], -num_seeds)[-num_seeds]
        threshold = max(
            threshold,
            np.partition(
                self.scores(shortlist[score_bounds[shortlist] >= seed_cutoff], query),
                -k,
            )[-k],
        )
        return np.flatnonzero(score_bounds >= min(threshold, seed_cutoff))

    def _finalists(self, rows: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
        """Filter ``rows`` to those that may be in the top ``k``, using float32 scores with a rounding error bound."""
        if len(rows) <= k:
            return rows
        products = (self.singles.take(rows, axis=0) @ query.astype(np.float32)).astype(
            np.float64
        )
        # The error bound relies on all components being scaled to a magnitude below 1.
        error_bound = len(query) * (len(query) + 2) * 2.0**-23
        exponents = self.exponents[rows]
        threshold = np.partition(np.ldexp(products - error_bound, exponents), -k)[-k]
        return rows[np.ldexp(products + error_bound, exponents) >= threshold]


class _QueryBlock:
    """A block of queries and their running top-k results (``leaders``), sorted by query and descending score."""

    def __init__(self, queries: pa.Table, search: SearchConfig) -> None:
        self.queries = queries.select(["vec_id", "row_hash"])
        self.search = search
        self.vectors, self.exponents = scaled_matrix(queries["vector"].combine_chunks())
        self.permutations = _permutation_matrix(queries)
        self.leaders = pa.table(
            {
                "query": np.empty(0, np.int64),
                "score": np.empty(0),
                "vec_id": queries["vec_id"][:0],
            }
        )
        self.lengths = np.zeros(len(queries), np.int64)
        self.bars = np.full(len(queries), -np.inf)

    @np.errstate(over="ignore")
    def meet(self, entries: pa.Table, pivots: Pivots) -> None:
        """Search one shard and merge its matches into the running top-k results."""
        shard = _IndexShard(entries.sort_by("vec_id"), pivots, self.search.miss_risk)
        id_arrays = shard.ids, self.queries["vec_id"]
        entry_ids, query_ids = (
            pc.index_in(ids, shard.ids).fill_null(-1).to_numpy() for ids in id_arrays
        )
        rows_per_id = Counter(entry_ids.tolist())
        matches = []
        for query, permutation, query_id, threshold in zip(
            self.vectors, self.permutations, query_ids, self.bars
        ):
            excluded_id = query_id if self.search.skip_own else -1
            rows, scores = shard.nearest(
                query,
                permutation,
                self.search.neighbours + rows_per_id[excluded_id],
                threshold,
            )
            keep_mask = entry_ids[rows] != excluded_id
            matches.append((rows[keep_mask], scores[keep_mask]))
        query_indices = lengths_to_row_indices(
            np.array([len(rows) for rows, _ in matches])
        )
        rows, scores = map(np.concatenate, zip(*matches))
        self._admit(
            pa.table(
                {
                    "query": query_indices,
                    "score": scores,
                    "vec_id": shard.ids.take(rows),
                }
            )
        )

    def _admit(self, candidates: pa.Table) -> None:
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("vec_id", "ascending"),
        ]
        ranked = pa.concat_tables([self.leaders, candidates]).sort_by(sort_keys)
        counts = np.bincount(ranked["query"].to_numpy(), minlength=len(self.queries))
        self.lengths = np.minimum(counts, self.search.neighbours)
        self.leaders = ranked.take(
            ranges(lengths_to_offsets(counts)[:-1], self.lengths)
        )
        is_full = self.lengths == self.search.neighbours
        self.bars[is_full] = self.leaders["score"].to_numpy()[
            np.cumsum(self.lengths)[is_full] - 1
        ]

    @np.errstate(over="ignore")
    def results(self) -> dict:
        """Return each query's top-k ids and scores, with scores restored to the query's original scale."""
        scores = np.ldexp(
            self.leaders["score"].to_numpy(), np.repeat(self.exponents, self.lengths)
        )
        return {
            "query_id": self.queries["vec_id"].combine_chunks(),
            "query_hash": self.queries["row_hash"].combine_chunks(),
            "found": to_list_array(
                self.leaders["vec_id"].combine_chunks(), self.lengths
            ),
            "scores": to_list_array(scores, self.lengths),
        }


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], int, pa.Table]]:
    """Yield the tile, shard id and rows of each shard, from batches sorted by tile and shard."""

    def split_batches() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack(
                [
                    field.to_numpy()
                    for field in (*batch["tile"].flatten(), batch["shard"])
                ]
            )
            boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            yield from (
                (keys[start].tolist(), batch[start:stop])
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    for (*tile, shard_id), slices in groupby(split_batches(), itemgetter(0)):
        yield tile, shard_id, pa.Table.from_batches(rows for _, rows in slices)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, search: SearchConfig
) -> Iterator[dict]:
    for _, shards in groupby(_iter_shards(batches), itemgetter(0)):
        _, first_shard_id, queries = next(shards)
        # Hash partitioning may leave a small block without queries.
        if first_shard_id < 0:
            block = _QueryBlock(queries, search)
            for *_, entries in shards:
                block.meet(entries, pivots)
            yield block.results()
