import math
from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from desklens.llm.kernels.graphs import GraphSettings, build_graph, robust_prune
from desklens.llm.neighbours import GraphIndex
from desklens.llm.routing import ALL_CELLS, RoutingSettings
from tests.llm.samples import with_conflicting_columns
from tests.support import make_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_padded_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(_normalize_vectors(vectors), ((0, 1), (0, 0))).astype(np.float32)


@pytest.mark.parametrize("alpha, kept", [(1.0, [1, 3]), (1.5, [1, 3, 4])])
def test_robust_prune_keeps_one_edge_per_direction_and_higher_alpha_adds_long_edge(
    alpha, kept
):
    angles = np.radians([0, 10, 12, -20, 90])
    points = _to_padded_unit_vectors(np.column_stack([np.cos(angles), np.sin(angles)]))
    candidates = np.array([[4, 3, 5, 2, 1]])
    edges = robust_prune(points, np.array([0]), candidates, GraphSettings(4, alpha))
    assert edges[edges != 5].tolist() == kept


def test_build_graph_bounds_node_degree_and_entry_point_count():
    points = _to_padded_unit_vectors(np.random.default_rng(1).normal(size=(1500, 16)))
    edges, is_entry = build_graph(points, GraphSettings(degree=12))
    assert edges.shape[1] < 24 and is_entry.sum() < 30
    for node, row in enumerate(edges.tolist()):
        neighbours = [neighbour for neighbour in row if neighbour != 1500]
        assert node not in neighbours and len(set(neighbours)) == len(neighbours) > 0


@pytest.mark.parametrize("spread", [100, 0.05])
def test_recall_against_brute_force_on_unclustered_and_clustered_vectors(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(25, 48))[rng.integers(25, size=5000)]
    vectors += spread * rng.normal(size=vectors.shape)
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    index = GraphIndex.build(vectors_df, GraphSettings(shard_rows=2500))
    results = index.search(vectors_df.where("vec_id % 50 = 0"), 5).collect()

    similarities = _normalize_vectors(vectors[::50]) @ _normalize_vectors(vectors).T
    exact_top_k = np.argsort(-similarities)[:, 1:6]
    assert len(results) == 500 and index.nodes.count() == 5000
    assert (
        sum(row.vec_id in exact_top_k[row.query_id // 50] for row in results)
        >= 0.97 * 500
    )
    for row in results:
        assert row.score == approx(
            similarities[row.query_id // 50, row.vec_id], abs=1e-14
        )


def test_reported_recall_matches_brute_force_check_for_low_recall_graph(spark):
    vectors = np.random.default_rng(3).normal(size=(1000, 32))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    index = GraphIndex.build(
        vectors_df, GraphSettings(degree=3, search_beam=6, shard_rows=500)
    )
    queries_df = vectors_df.where("vec_id % 20 = 0")

    exact_top_k = np.argsort(
        -_normalize_vectors(vectors) @ _normalize_vectors(vectors).T
    )[:, 1:6]
    hits = sum(
        row.vec_id in exact_top_k[row.query_id]
        for row in index.search(queries_df, 5).collect()
    )
    assert 0 < hits < 225
    assert index.recall(queries_df, 5).first() == (50, 250, hits, hits / 250)
    assert index.recall(queries_df.limit(0), 5).first() == (0, 0, 0, None)


def _compute_recall(index: GraphIndex, vectors_df, vectors: np.ndarray) -> float:
    exact_top_k = np.argsort(
        -_normalize_vectors(vectors[::50]) @ _normalize_vectors(vectors).T
    )[:, 1:6]
    results = index.search(vectors_df.where("vec_id % 50 = 0"), 5).collect()
    return (
        sum(row.vec_id in exact_top_k[row.query_id // 50] for row in results)
        / exact_top_k.size
    )


@pytest.mark.parametrize("count", [2000, 16_000])
def test_probe_count_stays_low_regardless_of_cluster_count(spark, count):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(count // 100, 32))
    vectors = rng.choice(centroids, count) + 0.2 * rng.normal(size=(count, 32))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    routing = RoutingSettings(sample_rows=4000, trial_queries=30)
    index = GraphIndex.build(vectors_df, GraphSettings(shard_rows=500), routing=routing)

    num_cells, num_shards, num_nodes = index.nodes.selectExpr(
        "count(DISTINCT cell)", "count(DISTINCT shard)", "count(*)"
    ).first()
    assert count / 500 <= num_cells <= num_shards < 2 * num_cells and num_nodes == count
    assert index.probes(vectors_df.where("vec_id % 50 = 0"), 5) <= 2
    assert _compute_recall(index, vectors_df, vectors) >= 0.95


def test_unclustered_vectors_use_more_probes_to_maintain_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    vectors_df = make_dataframe(spark, VECTOR_SCHEMA, list(enumerate(vectors)))
    index = GraphIndex.build(vectors_df, GraphSettings(shard_rows=400))

    def recall(**routing) -> float:
        return _compute_recall(
            replace(index, routing=RoutingSettings(**routing)), vectors_df, vectors
        )

    assert recall(probes=1) < 0.7
    assert 0.9 <= recall(trial_queries=20) <= recall(probes=ALL_CELLS)


def test_splits_skewed_cell_and_deduplicates_ids_across_cells(spark):
    random_vectors = np.random.default_rng(6).normal(size=(600, 3))
    same_vector_rows = [(vec_id, [1.0, 0.0, 0.0]) for vec_id in range(1000, 1600)]
    same_id_rows = [(2000, [0.0, 1.0, 0.0]), (2000, [0.0, -1.0, 0.0])]
    vectors_df = make_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(random_vectors), *same_vector_rows, *same_id_rows],
    )
    routing = RoutingSettings(probes=ALL_CELLS)
    index = GraphIndex.build(vectors_df, GraphSettings(shard_rows=200), routing=routing)
    shard_sizes_df = (
        index.nodes.selectExpr("shard", "size(ids)").groupBy("shard").sum("size(ids)")
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 260

    results = sorted(index.search(vectors_df.where("vec_id = 1001"), 1300).collect())
    assert [row.vec_id for row in results[:599]] == [1000, *range(1002, 1600)]
    assert sorted(row.vec_id for row in results[599:]) == [*range(600), 2000]


def test_indexes_unsampled_dimension_and_empty_index_returns_no_results(spark):
    rows_4d = enumerate(np.random.default_rng(7).normal(size=(500, 4)))
    vectors_df = make_dataframe(
        spark, VECTOR_SCHEMA, [*rows_4d, (900, [1.0, 0.0]), (901, [1.0, 1.0])]
    )
    index = GraphIndex.build(vectors_df, routing=RoutingSettings(sample_rows=10))
    assert index.nodes.where("dimension = 2 AND centre IS NULL").count() == 2
    results_df = index.search(vectors_df.where("vec_id = 900"), 5)
    assert results_df.collect() == [(900, 1, 901, approx(0.5**0.5))]
    assert (
        GraphIndex.build(vectors_df.limit(0)).search(vectors_df.limit(3), 5).collect()
        == []
    )


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    same_vector_rows = [(vec_id, [3.0, 4.0]) for vec_id in range(10, 400)]
    extreme_norm_rows = [
        (500, [1e300, 0, 0]),
        (501, [1e-300, 1e-300, 0]),
        (501, [1e-300, 1e-300, 0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *same_vector_rows,
        same_vector_rows[0],
        *extreme_norm_rows,
        (None, [3.0, 4.0]),
        (600, [1.0]),
    ]
    vectors_df = with_conflicting_columns(make_dataframe(spark, VECTOR_SCHEMA, rows))
    index = GraphIndex.build(vectors_df, GraphSettings(shard_rows=150))
    results_df = index.search(
        vectors_df.where("vec_id < 10 OR vec_id = 11 OR vec_id >= 500"), 3
    )
    assert sorted(results_df.collect()) == [
        (11, 1, 10, 1.0),
        (11, 2, 12, 1.0),
        (11, 3, 13, 1.0),
        (500, 1, 501, approx(0.5**0.5)),
        (501, 1, 500, approx(0.5**0.5)),
    ]
