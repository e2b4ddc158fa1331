"""Test the dimensionality reduction and clustering queries against dense NumPy implementations."""

from typing import NamedTuple

import numpy as np
import pytest
from tests.support import make_df, collect_sorted
from waxledger.plans.label_clusters import (
    ClusterOptions,
    label_tree,
    membership_strengths,
)
from waxledger.plans.label_vectors import project_labels_2d
from waxledger.queries import label_clusters
from waxledger.queries.facts import RELEASE_FACTS_SQL
from waxledger.queries.labels import LABEL_STYLE_GENRE_COUNTS_SQL
from waxledger.queries.steps.labels import label_feature_columns

COUNTS_SCHEMA = "label_name string, style string, genre string, count bigint"


class Expected(NamedTuple):
    names: list[str]
    features: dict[str | None, int]
    matrix: np.ndarray
    singular_values: np.ndarray
    embedding: np.ndarray
    clusters: list[int]
    candidates: list[tuple]

    def members(self) -> list[list[str]]:
        cluster_ids = range(max(self.clusters, default=-1) + 1)
        return [
            [
                name
                for name, assigned_id in zip(self.names, self.clusters)
                if assigned_id == cluster_id
            ]
            for cluster_id in cluster_ids
        ]


@pytest.fixture(scope="module", autouse=True)
def one_tree_per_input():
    """Memoize `label_tree` by counts and options, since seven queries share the same tree."""
    tree_cache = {}

    def cached_label_tree(counts, options=ClusterOptions()):
        key = (*collect_sorted(counts), options)
        if key not in tree_cache:
            tree_cache[key] = label_tree(counts, options)
        return tree_cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("waxledger.plans.label_clusters.label_tree", cached_label_tree)
        yield


def test_2d_projection_is_independent_of_row_order(spark):
    counts = [(f"L{i % 50}", f"s{i % 7}", "g", 1 + i % 11) for i in range(150)]
    assert collect_sorted(
        project_labels_2d(make_df(spark, counts, COUNTS_SCHEMA))
    ) == collect_sorted(project_labels_2d(make_df(spark, counts[::-1], COUNTS_SCHEMA)))


def test_identical_core_labels_preserve_membership_strength_of_border_labels(spark):
    counts = [(f"{style}{i}", style, "g", 10) for style in "ab" for i in range(8)]
    counts += [(f"{style}{i}", "other", "g", i - 5) for style in "ab" for i in (6, 7)]
    actual = collect_sorted(
        membership_strengths(label_tree(make_df(spark, counts, COUNTS_SCHEMA)))
    )
    assert [strength for _, _, strength in actual] == pytest.approx(
        [*[1] * 7, 0.5] * 2, abs=0.01
    )
