"""Check that a Python worker's peak memory does not scale with the product of query and target counts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from waxledger.operators.graph.disjoint_sets import DisjointSets
from waxledger.operators.vectors import dendrogram, neighbours, reachability, svd
from waxledger.operators.vectors.blocks import (
    CHUNK_ROWS,
    to_list_array,
    to_vector_columns,
    to_block,
    squared_distances,
)

MB = 1 << 20


def make_sparse_sites(count: int, dimensions: int) -> pa.Table:
    rng = np.random.default_rng(count)
    indices = np.arange(count)[:, None] % (dimensions // 4) + np.arange(4) * (
        dimensions // 4
    )
    vectors = {
        "indices": to_list_array(indices),
        "weights": to_list_array(rng.random((count, 4))),
    }
    return pa.table(
        {"site": np.arange(count), "copies": np.ones(count, int), **vectors}
    )


def make_collinear_sites(
    positions: np.ndarray, core_distances: np.ndarray | float = 0.0
) -> pa.Table:
    zeros = np.zeros(len(positions), np.int32)
    columns = {
        "site": np.arange(len(positions)),
        "cell": zeros,
        "home": zeros,
        "core": zeros + core_distances,
    }
    return pa.table(
        {**columns, **to_vector_columns(positions[:, None].astype(float), np.arange(1))}
    )


@pytest.fixture
def traced():
    """Provide a helper that calls a function and returns its result and peak memory allocation in bytes."""

    def measure_peak_memory(func, *args):
        tracemalloc.start()
        return func(*args), tracemalloc.get_traced_memory()[1]

    yield measure_peak_memory
    tracemalloc.stop()


def test_squared_distances_does_not_densify_entire_batch(traced):
    batch = to_block(make_sparse_sites(10_000, 1024))
    centroids = to_block(make_sparse_sites(256, 1024))
    sq_distances, peak_bytes = traced(squared_distances, batch, centroids)
    assert peak_bytes < sq_distances.nbytes + 16 * MB
    last_vector = batch.dense(np.arange(1024))[-1]
    dense_centroids = centroids.dense(np.arange(1024))
    np.testing.assert_allclose(
        sq_distances[-1], ((last_vector - dense_centroids) ** 2).sum(axis=1)
    )


def test_tile_nearest_neighbour_search_does_not_materialise_full_matrix(traced):
    sites = make_sparse_sites(2048, 64)
    nearest, peak_bytes = traced(neighbours._find_nearest_in_tile, sites, sites, 1, 9)
    assert peak_bytes < 16 * MB
    assert nearest["other"] == nearest["site"] == sites["site"]


def test_gram_matrix_task_does_not_materialise_full_matrix(spark, monkeypatch, traced):
    sites = make_sparse_sites(512, 2048)
    features = np.arange(2048)
    vectors_df = spark.createDataFrame(sites)
    captured_funcs = []
    original_map_in_arrow = type(vectors_df).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    matrix = to_block(sites).dense(features)
    np.testing.assert_allclose(
        svd._gram_matrix(vectors_df, features), matrix.T @ matrix
    )
    _, peak_bytes = traced(list, captured_funcs[0](sites.to_batches()))
    assert peak_bytes < 32 * MB


def test_tile_spanning_forest_does_not_materialise_full_matrix(traced):
    gaps = np.random.default_rng(0).integers(1, 9, 2048)
    sites = make_collinear_sites(gaps.cumsum())
    forest, peak_bytes = traced(reachability._build_tile_spanning_forest, sites, sites)
    assert forest.sort_by("a").to_pydict() == {
        "a": [*range(2047)],
        "b": [*range(1, 2048)],
        "weight": [*gaps[1:]],
    }
    assert peak_bytes < 20 * MB


def test_tile_spanning_forest_breaks_ties_by_lowest_ids_across_chunks():
    rng = np.random.default_rng(1)
    count = 3 * CHUNK_ROWS
    positions = rng.integers(40, size=count)
    core_distances = rng.integers(3, size=count).astype(float)
    query_ids = np.arange(50, count)
    target_ids = np.arange(0, count, 7)
    pairs = [sorted((a, b)) for a in query_ids for b in target_ids]
    edges = [
        (
            max(abs(positions[a] - positions[b]), core_distances[a], core_distances[b]),
            a,
            b,
        )
        for a, b in pairs
    ]
    sites = make_collinear_sites(positions, core_distances)
    disjoint_sets = DisjointSets()
    forest = reachability._build_tile_spanning_forest(
        sites.take(query_ids), sites.take(target_ids)
    )
    expected = [
        (a, b, weight) for weight, a, b in sorted(edges) if disjoint_sets.unite(a, b)
    ]
    assert sorted(zip(*forest.to_pydict().values())) == sorted(expected)


def test_hub_bottleneck_search_does_not_materialise_full_matrix(traced):
    gaps = np.random.default_rng(2).integers(1, np.arange(2, 2051))
    sites = make_collinear_sites(gaps.cumsum())
    result, peak_bytes = traced(
        reachability._with_hub_bottleneck, sites.take(np.arange(2048, 0, -1)), sites[:1]
    )
    np.testing.assert_array_equal(
        result.sort_by("site")["to_hub"], np.maximum.accumulate(gaps[1:])
    )
    assert peak_bytes < 20 * MB


def test_tile_crossing_edge_search_does_not_materialise_full_matrix(traced):
    positions = np.arange(4096)
    sites = make_collinear_sites(positions).append_column(
        "to_hub", pa.array(np.where(positions < 2048, 0.0, 100.0))
    )
    crossing_edges, peak_bytes = traced(
        reachability._find_tile_crossing_edges, sites[:2048], sites[2048:]
    )
    np.testing.assert_array_equal(
        crossing_edges["step"], np.maximum(2048 - positions[:2048], 100)
    )
    assert peak_bytes < 20 * MB


def test_dendrogram_band_linking_does_not_allocate_object_per_subtree(traced):
    count = 20_000
    ranks = np.arange(count)
    ones = np.ones(count, int)
    chain = {
        "merge": -1 - ranks,
        "weight": ranks / 2,
        "a": ranks,
        "a_size": ones,
        "b": ranks + 1,
        "b_size": ones,
    }
    links, peak_bytes = traced(dendrogram._build_band_links, pa.table(chain), 3)
    bottom_links = [
        (0, 1, "inner", 0, -1),
        (1, 1, "inner", 0, -1),
        (-1, 2, "drop", 0.5, -count),
    ]
    trunk_links = [
        (-rank, rank + 1, "trunk", rank / 2, -count) for rank in range(2, count)
    ]
    point_links = [(rank + 1, 1, "drop", rank / 2, -count) for rank in range(1, count)]
    assert sorted(zip(*links.to_pydict().values())) == sorted(
        bottom_links + trunk_links + point_links
    )
    assert peak_bytes < 250 * count
