import random
from collections import Counter

import pytest

from tests.support import make_df, collect_sorted
from waxledger.operators.vectors import selection
from waxledger.workspace import materialize

SCHEMA = "node bigint, parent bigint, stability double"


def random_tree(num_splits: int, deep: bool) -> list[tuple]:
    """Generate a random binary tree as (node, parent, stability) rows, with parents before children.

    Each stability is a small integer close to the best total stability of the node's descendants, so ties are common.
    """
    rng = random.Random(num_splits)
    root = -2 * num_splits - 1
    parents, leaves = {root: None}, [root]
    for left_child in range(root + 1, 0, 2):
        parents[left_child] = parents[left_child + 1] = leaves.pop(
            -1 if deep else rng.randrange(len(leaves))
        )
        leaves += [left_child, left_child + 1]
    descendant_stability, rows = Counter(), []
    for node in reversed(parents):
        stability = max(
            descendant_stability[node] + rng.randint(-6, 2 if node > root + 20 else -1),
            1,
        )
        descendant_stability[parents[node]] += max(
            stability, descendant_stability[node]
        )
        rows.append((node, parents[node], float(stability)))
    return rows[::-1]


def expected_owners_and_depths(tree: list[tuple]) -> list[tuple]:
    descendant_stability = Counter()
    assignments = {None: (None, -1)}
    for node, parent, stability in reversed(tree):
        descendant_stability[parent] += max(stability, descendant_stability[node])
    for node, parent, stability in tree:
        owner, depth = assignments[parent]
        assignments[node] = (
            owner or (node if stability >= descendant_stability[node] else None),
            depth + 1,
        )
    return [(node, *assignments[node]) for node, _, _ in tree]


@pytest.mark.parametrize("deep", [False, True], ids=["bushy", "deep"])
def test_eight_band_selection_matches_reference_with_few_materializations(
    spark, as_if_large, monkeypatch, deep
):
    materialized_dfs = []
    tree = random_tree(2_000, deep)
    monkeypatch.setattr(
        selection,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    result_df = selection.select_stable_clusters(
        make_df(spark, tree, SCHEMA), task_nodes=3 * 501
    )
    expected = expected_owners_and_depths(tree)
    assert collect_sorted(result_df, "node", "owner", "depth") == expected
    assert len({owner for _, owner, _ in expected}) > 5
    assert len(materialized_dfs) <= 10
