import numpy as np
import pytest

from ballast.llm.embedding_duplicates import SimilarityJoinConfig, cluster_embeddings
from ballast.llm.queries import embedding_duplicates
from ballast.llm.subspaces import Subspaces
from ballast.llm.tiles import into_tiles
from tests.llm.samples import components, with_clashing_columns
from tests.support import create_dataframe, values

SCHEMA = "vec_id long, embedding array<double>, label int"


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors(count, dimensions, noise, seed):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, dimensions))[rng.zipf(1.5, count) % 12]
    return (centres + noise * rng.standard_normal((count, dimensions))) * rng.uniform(
        0.1, 9, (count, 1)
    )


def brute_force_duplicates(vectors, labels):
    adjacency = (
        (cosines(vectors) >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = components(len(vectors), np.argwhere(np.triu(adjacency)).tolist())
    return [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def make_float32_df(spark, vectors, labels):
    return create_dataframe(
        spark,
        SCHEMA.replace("double", "float"),
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )


def test_candidates_match_subspace_budgets_and_include_all_similar_pairs():
    vectors = make_clustered_vectors(300, 21, 0.27, 0)
    subspaces = Subspaces(21, 4, 0.93)
    points = subspaces.rotate(vectors)
    candidates = subspaces.candidates(points, points)
    squared_diffs = (points[:, None] - points).astype(float) ** 2
    excess = (
        np.stack(
            [squared_diffs[..., block].sum(axis=2) for block in subspaces.blocks], 2
        )
        - subspaces.budgets
    ).min(2)
    assert candidates[excess < -1e-6].all() and not candidates[excess > 1e-6].any()
    assert candidates[cosines(vectors) >= 0.93].all()


@pytest.mark.parametrize("tile_values", [900, 9_000, 2**23])
def test_edges_and_components_match_brute_force_for_any_tile_size(spark, tile_values):
    vectors = make_clustered_vectors(400, 20, 0.33, 1).astype(np.float32).astype(float)
    vectors = np.concatenate([vectors, vectors[:5], vectors[:2]])
    labels = np.arange(len(vectors)) % 5 // 4
    config = SimilarityJoinConfig(tile_values=tile_values)
    result_df = cluster_embeddings(
        make_float32_df(spark, vectors, labels), config, label_column="label"
    )
    assert values(
        result_df, "vec_id n_links component_id kept"
    ) == brute_force_duplicates(vectors, labels)


def test_finds_edges_across_blocks_of_large_tile(spark):
    rng = np.random.default_rng(5)
    vectors = np.tile(rng.standard_normal((2_200, 32)), (2, 1)) + rng.normal(
        0, 0.3, (4_400, 32)
    )
    vectors, labels = vectors.astype(np.float32).astype(float), np.zeros(
        len(vectors), int
    )
    result_df = cluster_embeddings(make_float32_df(spark, vectors, labels))
    assert values(
        result_df, "vec_id n_links component_id kept"
    ) == brute_force_duplicates(vectors, labels)


@pytest.mark.parametrize("dimensions", [64, 768])
def test_query_matches_duplicates_only_within_same_label(spark, tmp_path, dimensions):
    vectors = (
        make_clustered_vectors(200, dimensions, 0.28, 2)
        .astype(np.float32)
        .astype(float)
    )
    labels = np.arange(200) % 3
    make_float32_df(spark, vectors, labels).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = values(
        embedding_duplicates(spark, str(tmp_path)), "vec_id n_links component_id kept"
    )
    assert (
        actual
        == brute_force_duplicates(vectors, labels)
        != brute_force_duplicates(vectors, 0 * labels)
    )


@pytest.mark.parametrize(
    ("size", "copies"), [(131_072, 1), (131_073, 2), (1_000_000, 8)]
)
def test_extra_vector_increases_shuffle_replication_by_at_most_one(spark, size, copies):
    members = spark.range(size).selectExpr(
        "0 AS space", "id AS node", "64 AS load", "false AS guest"
    )
    assert (
        into_tiles(members, ["space"], SimilarityJoinConfig().tile_values).count()
        == size * copies
    )


def test_invalid_vectors_are_isolated_and_extreme_or_duplicate_vectors_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    isolated_rows = [(vector, 1) for vector in 2 * invalid_vectors] + 2 * [
        ([1.0, 1.0], None)
    ]
    isolated_rows += [([1.0, 1.0, 0.0], 1), ([1.0, 1.0], 2)]
    connected_rows = [
        (50, [1e300, 1e300], 1),
        (51, [1e-300, 1e-300], 1),
        (52, [1.0, 1.1], 1),
        (52, [1.0, 1.1], 1),
    ]
    df = create_dataframe(
        spark,
        SCHEMA,
        [(n, *row) for n, row in enumerate(isolated_rows)]
        + connected_rows
        + [(None, [2.0, 2.0], 1)],
    )
    actual = values(
        cluster_embeddings(with_clashing_columns(df), label_column="label"),
        "vec_id n_links component_id",
    )
    assert actual == [
        (None, 4, 50),
        *((n, 0, n) for n in range(len(isolated_rows))),
        *((n, 4, 50) for n in (50, 51, 52, 52)),
    ]


def test_empty_table_returns_no_clusters(spark):
    assert cluster_embeddings(create_dataframe(spark, SCHEMA, [])).isEmpty()
