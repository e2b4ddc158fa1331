import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import make_df, collect_sorted
from waxledger.operators.graph.disjoint_sets import MAX_EDGES_PER_TASK
from waxledger.operators.vectors.blocks import VECTOR_SCHEMA
from waxledger.operators.vectors.cells import SearchOptions, partition_into_cells
from waxledger.operators.vectors.density import build_condensed_tree
from waxledger.operators.vectors.neighbours import (
    find_best_matches,
    find_top_inner_products,
    find_most_similar,
)
from waxledger.operators.vectors.points import VECTOR_COLUMNS, build_points
from waxledger.operators.vectors.reachability import build_reachability_mst
from waxledger.operators.vectors.sparse import build_count_matrix
from waxledger.operators.vectors.svd import MAX_GRAM_FEATURES, truncated_svd

SEARCH_CONFIGS = {
    "few cells": SearchOptions(),
    "several cells": SearchOptions(block_rows=60),
    "many cells": SearchOptions(block_rows=12),
    "divided cells": SearchOptions(block_rows=20, max_cells=2),
}
parametrize_search = pytest.mark.parametrize(
    "search", SEARCH_CONFIGS.values(), ids=SEARCH_CONFIGS
)


def vectors(spark, matrix):
    rows = [
        (key, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for key, row in enumerate(np.array(matrix))
    ]
    return make_df(spark, rows[::-1], f"key bigint, {VECTOR_SCHEMA}")


def style_mixes(seed: int = 0) -> np.ndarray:
    """Generate L2-normalised count vectors in eight clusters, with many ties, one third duplicates and one outlier."""
    rng = np.random.default_rng(seed)
    counts = np.zeros((300, 41))
    for row in counts:
        offset = 5 * rng.integers(8)
        row[offset : offset + 5] = rng.multinomial(
            rng.integers(2, 12), [0.5, 0.2, 0.1, 0.1, 0.1]
        )
        row[rng.integers(40)] += rng.integers(2)
    counts[rng.choice(300, 100, replace=False)] = counts[150]
    counts[7] = np.eye(41)[40]
    return np.sqrt(counts**2 / (counts**2).sum(axis=1, keepdims=True))


def nested_blobs(seed: int = 1) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 30, (4, 2))[rng.integers(4, size=14)] + rng.normal(
        0, 2, (14, 2)
    )
    blobs = [
        centre + rng.normal(0, rng.uniform(0.1, 1), (rng.integers(4, 35), 2))
        for centre in centres
    ]
    return rng.permutation(np.concatenate([*blobs, rng.uniform(-5, 35, (30, 2))]))


def test_count_matrix_normalises_rows_and_preserves_zero_rows(spark):
    entries = [
        (1, "b", 3),
        (1, None, 1),
        (1, None, 3),
        (2, "b", 9),
        (2, None, 12),
        (3, "B", 0),
    ]
    matrix = build_count_matrix(
        make_df(spark, entries, "key int, feature string, count bigint"), "key"
    )
    assert collect_sorted(matrix.unit_vectors()) == [
        (1, [0, 2], [0.8, 0.6]),
        (2, [0, 2], [0.8, 0.6]),
        (3, [1], [0.0]),
    ]
    wide_df, column_mapping_df = matrix.wide()
    assert collect_sorted(wide_df) == [(1, 4, 0, 3), (2, 12, 0, 9), (3, 0, 0, 0)]
    assert collect_sorted(column_mapping_df) == list(
        zip(wide_df.columns[1:], [None, "B", "b"])
    )


@pytest.mark.parametrize(
    "max_gram_features", [MAX_GRAM_FEATURES, 4], ids=["direct", "iterative"]
)
def test_svd_finds_top_components(spark, max_gram_features):
    matrix = style_mixes()
    result = truncated_svd(
        vectors(spark, matrix), "key", 8, max_gram_features=max_gram_features
    )
    _, singular_values, components = np.linalg.svd(matrix)
    actual = np.array(
        [weights for _, weights in collect_sorted(result.vectors, "key", "weights")]
    )
    np.testing.assert_allclose(result.singular_values, singular_values[:8], rtol=1e-6)
    np.testing.assert_allclose(
        np.abs(actual), np.abs(matrix @ components[:8].T), atol=1e-4
    )


@pytest.mark.parametrize(
    "max_gram_features", [MAX_GRAM_FEATURES, 2], ids=["direct", "iterative"]
)
def test_svd_of_low_rank_matrix_preserves_distances_and_pads_with_zeros(
    spark, max_gram_features
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(12, 2)) @ rng.normal(size=(2, 5))
    result = truncated_svd(
        vectors(spark, matrix), "key", 50, max_gram_features=max_gram_features
    )
    actual = np.array(
        [weights for _, weights in collect_sorted(result.vectors, "key", "weights")]
    )
    assert actual.shape == (12, 5)
    assert not actual[:, 2:].any()
    np.testing.assert_allclose(
        brute_force.pairwise_distances(actual),
        brute_force.pairwise_distances(matrix),
        atol=1e-8,
    )


def test_svd_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="tolerance"):
        truncated_svd(
            vectors(spark, style_mixes()),
            "key",
            8,
            max_gram_features=4,
            max_iterations=2,
        )


@parametrize_search
def test_most_similar_is_exact_regardless_of_partitioning(spark, search):
    matrix = style_mixes()
    actual = collect_sorted(find_most_similar(vectors(spark, matrix), "key", 5, search))
    np.testing.assert_allclose(
        actual, brute_force.top_k_similar(matrix, 5), rtol=0, atol=1e-12
    )


@parametrize_search
def test_best_matches_are_exact_regardless_of_partitioning(spark, search):
    queries = style_mixes(seed=3)
    targets = style_mixes(seed=4)[10:]
    cosines = (queries @ targets.T).round(12)
    expected = [
        (key, scores.argmax(), scores.max())
        for key, scores in enumerate(cosines)
        if scores.any()
    ]
    matches_df = find_best_matches(
        vectors(spark, queries),
        "key",
        vectors(spark, targets).toDF("best", *VECTOR_COLUMNS),
        "best",
        search,
    )
    np.testing.assert_allclose(collect_sorted(matches_df), expected, rtol=0, atol=1e-11)


def test_approximate_search_has_high_recall_with_few_probes(spark):
    matrix = style_mixes()
    actual = collect_sorted(
        find_most_similar(
            vectors(spark, matrix), "key", 5, SearchOptions(block_rows=12, probes=3)
        )
    )
    kth_similarity = {
        key: cosine for key, _, _, cosine in brute_force.top_k_similar(matrix, 5)
    }
    assert all(
        cosine == pytest.approx(matrix[key] @ matrix[neighbour])
        for key, _, neighbour, cosine in actual
    )
    assert sum(
        cosine >= kth_similarity[key] - 1e-6 for key, _, _, cosine in actual
    ) >= 0.9 * 5 * len(kth_similarity)


def test_search_expands_to_meet_target_recall_on_random_vectors(spark):
    rng = np.random.default_rng(5)
    matrix = np.zeros((6_000, 400))
    for row in matrix:
        row[rng.choice(400, 12, replace=False)] = rng.random(12)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    result_df = find_most_similar(
        vectors(spark, matrix), "key", 5, SearchOptions(block_rows=128, recall=0.9)
    ).filter("key < 1000")
    kth_similarity = np.sort(matrix[:1000] @ matrix.T)[:, -6]
    assert (
        sum(
            row.similarity >= kth_similarity[row.key] - 1e-6
            for row in result_df.collect()
        )
        >= 0.9 * 5 * 1000
    )


def test_top_inner_products_skip_excluded_targets(spark):
    rng = np.random.default_rng(6)
    queries = rng.normal(size=(40, 3))
    targets = rng.normal(size=(60, 3))
    exclusions = [
        rng.choice(60, count, replace=False).tolist() for count in (60, 58, *range(38))
    ]
    query_rows = list(zip(range(40), queries.tolist(), exclusions))
    result_df = find_top_inner_products(
        make_df(spark, query_rows, "id int, features array<double>, barred array<int>"),
        make_df(
            spark, list(enumerate(targets.tolist())), "id int, features array<double>"
        ),
        4,
        SearchOptions(block_rows=12),
    )
    rankings = np.argsort(-queries @ targets.T)
    top_k = [
        [target for target in ranking if target not in excluded][:4]
        for excluded, ranking in zip(exclusions, rankings)
    ]
    assert collect_sorted(result_df) == [
        (key, *ranked)
        for key, target_ids in enumerate(top_k)
        for ranked in enumerate(target_ids, 1)
    ]


def count_compared_pairs(cells, radius: float) -> int:
    pair_counts_df = cells.compare_in_reach(
        cells.sites.withColumn("reach", F.lit(radius)),
        lambda queries, targets: pa.table(
            {"pairs": [queries.num_rows * targets.num_rows]}
        ),
        "pairs bigint",
    )
    return pair_counts_df.agg(F.sum("pairs")).first()[0]


def test_cells_outside_search_radius_are_pruned(spark):
    cells = partition_into_cells(
        build_points(vectors(spark, style_mixes()), "key").sites,
        SearchOptions(block_rows=12),
    )
    assert count_compared_pairs(cells, 0.3) < 0.2 * cells.sizes.sum() ** 2


def test_oversized_cells_are_split_to_bound_partition_size_and_comparisons(
    spark, as_if_large
):
    matrix = np.random.default_rng(7).uniform(1, 2, (6_000, 2))
    cells = partition_into_cells(
        build_points(vectors(spark, matrix), "key").sites,
        SearchOptions(block_rows=32, max_cells=2),
    )
    partition_sizes = [
        size for _, size in cells.sites.groupBy("part").count().collect()
    ]
    assert len(cells.levels) > 1
    assert sum(partition_sizes) == len(matrix)
    assert max(partition_sizes) <= 2 * 32
    assert count_compared_pairs(cells, 0.02) < 100 * len(matrix)


def test_cell_splitting_terminates_on_duplicate_targets(spark):
    targets_df = vectors(spark, [[1.0, 0.0]] * 80 + [[0.0, 1.0]]).toDF(
        "best", *VECTOR_COLUMNS
    )
    queries_df = vectors(spark, [[0.8, 0.6], [0.6, 0.8]])
    matches_df = find_best_matches(
        queries_df, "key", targets_df, "best", SearchOptions(block_rows=6, max_cells=1)
    )
    assert collect_sorted(matches_df) == [(0, 0, 0.8), (1, 80, 0.8)]


@parametrize_search
@pytest.mark.parametrize("make", [style_mixes, nested_blobs])
def test_reachability_mst_is_exact_regardless_of_partitioning(
    spark, side_by_side, search, make
):
    def collect_mst_edges(search, make):
        points = build_points(vectors(spark, make()), "key")
        point_keys = dict(collect_sorted(points.names("point", "key")))
        return sorted(
            (point_keys[a], point_keys[b], weight)
            for a, b, weight in build_reachability_mst(points, 5, search).collect()
        )

    expected = sorted(brute_force.mutual_reachability_mst(make(), 5))
    np.testing.assert_allclose(
        side_by_side(collect_mst_edges), expected, rtol=0, atol=1e-9
    )


def test_approximate_mst_spans_all_points(spark):
    matrix = nested_blobs()
    points = build_points(vectors(spark, matrix), "key")
    edges = build_reachability_mst(
        points, 5, SearchOptions(block_rows=12, probes=1)
    ).collect()
    assert len(edges) == len(matrix) - 1
    assert len(set(brute_force.components(edges).values())) == 1


@pytest.mark.parametrize(
    ("make", "min_size", "task_edges"),
    [
        (style_mixes, 5, MAX_EDGES_PER_TASK),
        (nested_blobs, 5, MAX_EDGES_PER_TASK),
        (style_mixes, 5, 110),
        (nested_blobs, 2, 40),
    ],
)
def test_density_clusters_are_exact_regardless_of_tree_partitioning(
    spark, as_if_large, side_by_side, make, min_size, task_edges
):
    def build_tree(make, min_size, task_edges):
        return build_condensed_tree(
            vectors(spark, make()), "key", min_size, task_edges=task_edges
        )

    matrix = make()
    tree = side_by_side(build_tree)
    labels, candidates = brute_force.hdbscan(matrix, min_size)
    assert collect_sorted(tree.assignments()) == list(enumerate(labels))
    np.testing.assert_allclose(
        collect_sorted(tree.candidates, "depth", "size", "stability"),
        candidates,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    ("places", "expected"),
    [
        (
            [*np.arange(10) / 100, *(5 + np.arange(10) / 100), 500],
            [0] * 10 + [1] * 10 + [-1],
        ),
        ([3] * 10, [0] * 10),
        ([3] * 5, [0] * 5),
        ([3] * 4, [-1] * 4),
        ([3] * 7 + [4, 9], [0] * 7 + [-1, -1]),
        ([1], [-1]),
    ],
    ids=[
        "two groups and a stray",
        "copies",
        "just enough",
        "too few",
        "root keeps its core",
        "one point",
    ],
)
def test_density_clusters_of_small_inputs(spark, places, expected):
    clusters_df = build_condensed_tree(
        vectors(spark, [[float(position)] for position in places]), "key", 5
    ).assignments()
    assert collect_sorted(clusters_df) == list(enumerate(expected))
