import numpy as np
import pytest

from tests.support import make_df, collect_sorted
from waxledger.operators.vectors import tiles
from waxledger.operators.vectors.cells import SearchOptions
from waxledger.operators.vectors.neighbours import find_top_inner_products


def assert_matches_brute_force(spark, queries, targets, exclusions, block_rows):
    query_rows = list(zip(range(len(queries)), queries.tolist(), exclusions))
    result_df = find_top_inner_products(
        make_df(spark, query_rows, "id int, features array<double>, barred array<int>"),
        make_df(
            spark, list(enumerate(targets.tolist())), "id int, features array<double>"
        ),
        4,
        SearchOptions(block_rows=block_rows),
    )
    rankings = [
        np.lexsort((-np.linalg.norm(targets, axis=1), -(targets * query).sum(axis=1)))
        for query in queries
    ]
    top_k = [
        ranking[~np.isin(ranking, excluded_ids)][:4]
        for excluded_ids, ranking in zip(exclusions, rankings)
    ]
    assert collect_sorted(result_df) == [
        (i, *ranked) for i, ids in enumerate(top_k) for ranked in enumerate(ids, 1)
    ]


def test_pruning_low_norm_targets_limits_query_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(200, 32))
    targets = rng.normal(size=(600, 32)) / np.sqrt(1 + rng.permutation(600))[:, None]
    query_row_counts = []
    original_lookup_join = tiles.lookup_join

    def lookup_join_spy(df, *args):
        if "barred" in df.columns:
            query_row_counts.append(df.count())
        return original_lookup_join(df, *args)

    monkeypatch.setattr(tiles, "lookup_join", lookup_join_spy)
    assert_matches_brute_force(
        spark, queries, targets, [[i] for i in range(200)], block_rows=32
    )
    assert 200 <= sum(query_row_counts) <= 3 * 200


@pytest.mark.parametrize("block_rows", [20, 80])
def test_search_is_exact_with_excluded_bands_duplicate_targets_and_zero_vectors(
    spark, block_rows
):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(600, 12))
    targets = rng.normal(size=(1400, 12))
    queries[3] = queries[4] = targets[7] = 0
    targets[1000:1200] = targets[:200]
    ids_by_norm = np.argsort(-np.linalg.norm(targets, axis=1)).tolist()
    exclusions = [
        ids_by_norm,
        ids_by_norm[:-2],
        ids_by_norm[:700],
        ids_by_norm[:700],
        *([i] for i in range(596)),
    ]
    assert_matches_brute_force(spark, queries, targets, exclusions, block_rows)
