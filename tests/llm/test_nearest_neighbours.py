import numpy as np
import pyarrow.parquet as pq
import pytest

from ballast.llm.nearest_neighbours import PermutationIndex, SearchConfig, _assign_tiles
from ballast.llm.pivots import (
    InvertedIndex,
    Pivots,
    _random_directions,
    plausible_cosines,
)
from ballast.llm.queries import nearest_neighbours
from tests.llm.samples import with_clashing_columns
from tests.support import create_dataframe, values

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = "query_id rank vec_id score"


def embeddings(spark, vectors):
    return create_dataframe(spark, SCHEMA, enumerate(vectors.tolist()))


def brute_force_neighbours(ids, vectors, query_indices, k=20):
    neighbours = []
    for query in query_indices:
        scores = (vectors * vectors[query]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query][:k]
        neighbours += [
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def compute_recall(actual, exact):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


@pytest.mark.parametrize("pivots", [Pivots(), Pivots(40, 40), Pivots(1, 1)])
def test_permutation_lists_nearest_pivots_in_order(pivots):
    vectors = np.random.default_rng(8).standard_normal((70, 16)) * 1e6
    cosines = (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        @ _random_directions(pivots, 16)
    )
    ranked_cosines = np.take_along_axis(cosines, pivots.permutations(vectors), 1)
    np.testing.assert_allclose(
        ranked_cosines, -np.sort(-cosines)[:, : pivots.prefix], atol=5e-6
    )


def test_inverted_index_footrule_distance_matches_definition():
    pivots = Pivots(count=40, prefix=7)
    permutations = pivots.permutations(
        np.random.default_rng(0).standard_normal((50, 6))
    )
    ranks = np.full((len(permutations), pivots.count), pivots.prefix)
    np.put_along_axis(ranks, permutations, np.arange(pivots.prefix), 1)
    index = InvertedIndex(permutations, pivots)
    for row, permutation in enumerate(permutations):
        assert np.array_equal(
            index.footrule(permutation), np.abs(ranks - ranks[row]).sum(axis=1)
        )


def test_footrule_filter_prunes_most_vectors_with_high_recall():
    vectors = np.random.default_rng(1).standard_normal((8_000, 64))
    pivots = Pivots()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    permutations = pivots.permutations(vectors)
    index = InvertedIndex(permutations, pivots)
    cosines = plausible_cosines(pivots, 64, 0.03)
    is_candidate = (
        np.array(
            [cosines[index.footrule(permutation)] for permutation in permutations[:100]]
        )
        >= 0.35
    )
    assert is_candidate.mean() < 0.12
    assert is_candidate[vectors[:100] @ vectors.T >= 0.35].mean() > 0.95


@pytest.mark.parametrize(
    "shape", ["even", "lengths differ", "narrow cone", "a third are copies", "wide"]
)
def test_search_has_high_recall_and_exact_scores_across_distributions(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3_000, 384 if shape == "wide" else 48))
    if shape == "lengths differ":
        vectors *= rng.lognormal(0, 1, (len(vectors), 1))
    elif shape == "narrow cone":
        vectors += 4
    elif shape == "a third are copies":
        vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    ids = np.arange(len(vectors))
    actual = values(
        PermutationIndex.build(df).search(df.where("vec_id % 50 = 0")), RESULT_COLUMNS
    )
    assert (
        compute_recall(actual, brute_force_neighbours(ids, vectors, ids[::50])) >= 0.95
    )
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in ids[::50] for rank in range(1, 21)
    ]
    assert all(
        score == (vectors[query_id] * vectors[vec_id]).sum()
        for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_zero_miss_risk_search_and_recall_metric_match_brute_force_with_ties(spark):
    vectors = np.random.default_rng(3).integers(
        1, 4, (600, 12)
    ) * np.random.default_rng(4).choice([-1.0, 1], (600, 12))
    df = embeddings(spark, vectors)
    ids = np.arange(len(vectors))
    index = PermutationIndex.build(df)
    queries = df.where("vec_id < 30")
    exact = brute_force_neighbours(ids, vectors, ids[:30])
    assert (
        values(
            index.search(
                queries,
                SearchConfig(miss_risk=0, shard_values=20_000, block_values=2_000),
            ),
            RESULT_COLUMNS,
        )
        == exact
    )
    lossy_config = SearchConfig(miss_risk=0.9)
    assert index.recall(queries, lossy_config) == compute_recall(
        values(index.search(queries, lossy_config), RESULT_COLUMNS), exact
    )


def test_multi_shard_lanes_preserve_recall_tie_order_and_string_ids(spark):
    vectors = np.random.default_rng(6).integers(-4, 5, (9_000, 32)).astype(float)
    df = embeddings(spark, vectors)
    ids = np.arange(len(vectors))
    string_id_df = df.selectExpr("lpad(vec_id, 4, '0') AS vec_id", "embedding")
    index = PermutationIndex.build(string_id_df)
    queries = string_id_df.where("vec_id < 60")
    exact = brute_force_neighbours(ids, vectors, ids[:60])

    def run_search(**overrides):
        result = index.search(
            queries,
            SearchConfig(
                shard_values=160_000, block_values=4_000, lane_shards=3, **overrides
            ),
        )
        return [
            (int(query_id), rank, int(vec_id), score)
            for query_id, rank, vec_id, score in values(result, RESULT_COLUMNS)
        ]

    assert (
        run_search(miss_risk=0) == exact and compute_recall(run_search(), exact) >= 0.95
    )


def test_search_handles_empty_blocks_and_shards(spark):
    vectors = np.random.default_rng(7).standard_normal((9, 4))
    df = embeddings(spark, vectors)
    ids = np.arange(len(vectors))
    result = PermutationIndex.build(df, Pivots(16, 4)).search(
        df, SearchConfig(shard_values=8, block_values=8)
    )
    assert values(result, RESULT_COLUMNS) == brute_force_neighbours(ids, vectors, ids)


@pytest.mark.parametrize(
    ("shards", "copies"),
    [(3, 3), (16, 16), (17, 16), (256, 16), (257, 17), (3_200, 200)],
)
def test_query_is_replicated_once_per_lane_and_scales_smoothly_with_shards(
    spark, shards, copies
):
    columns = (
        "id AS vec_id",
        "id = 0 AS is_query",
        "array(1D) AS vector",
        "array(0S) AS permutation",
    )
    tiles = _assign_tiles(
        spark.range(shards + 1).selectExpr(*columns),
        Pivots(1, 1),
        SearchConfig(shard_values=2),
    )
    assert tuple(
        tiles.selectExpr("count_if(shard < 0)", "count_if(shard >= 0)").first()
    ) == (copies, shards)


def test_nearly_equal_dot_products_are_ranked_correctly(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal(64) * (1 + 2e-16 * rng.integers(-4, 5, (400, 64)))
    df = embeddings(spark, vectors)
    ids = np.arange(len(vectors))
    result = PermutationIndex.build(df).search(df.where("vec_id < 10"))
    assert values(result, RESULT_COLUMNS) == brute_force_neighbours(
        ids, vectors, ids[:10]
    )


def test_vectors_sharing_the_query_id_do_not_displace_neighbours(spark):
    same_id_rows = [(0, [100.0 + n, 1.0]) for n in range(150)]
    other_rows = [(n, [n / 10, 1.0]) for n in range(1, 900)]
    result = PermutationIndex.build(
        create_dataframe(spark, SCHEMA, same_id_rows + other_rows)
    ).search(create_dataframe(spark, SCHEMA, same_id_rows[:1]))
    assert values(result, "vec_id", by="rank") == list(range(899, 879, -1))


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e300, 1.0]),
        (12, [-1e-300, 0.0]),
        (13, [2.0]),
        (14, [-3.0]),
    ]
    df = create_dataframe(
        spark,
        SCHEMA,
        [
            *enumerate(invalid_vectors),
            *valid_rows,
            (None, [1.0, 1.0]),
            (15, [1.0, 1.0, 1.0]),
        ],
    )
    index = PermutationIndex.build(with_clashing_columns(df))
    actual = values(
        index.search(with_clashing_columns(df)).where("query_id NOT IN (11, 12)"),
        RESULT_COLUMNS,
    )
    assert actual == [
        (10, 1, 11, 1e300),
        (10, 2, 12, -1e-300),
        (13, 1, 14, -6.0),
        (14, 1, 13, -6.0),
    ]
    assert values(
        index.search(df.where("vec_id = 15"), SearchConfig(skip_own=False)),
        RESULT_COLUMNS,
    ) == [(15, 1, 15, 3.0)]
    assert (
        index.search(df.limit(0)).isEmpty()
        and PermutationIndex.build(df.limit(0)).search(df).isEmpty()
    )


def test_query_finds_neighbours_of_every_twentieth_vector(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    result = nearest_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    actual = values(result, RESULT_COLUMNS)
    exact = brute_force_neighbours(ids, vectors, np.flatnonzero(ids % 20 == 0))
    assert len(actual) == len(exact) and compute_recall(actual, exact) >= 0.95
