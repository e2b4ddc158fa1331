"""HDBSCAN clustering, which selects the most stable clusters from the reachability hierarchy.

Density is the reciprocal of edge weight, and is infinite at weight 0. As density increases, a cluster loses
points until it splits or disappears. Its stability is the sum of the density ranges over which each point belongs to it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph.disjoint_sets import MAX_EDGES_PER_TASK
from waxledger.operators.ranking import with_row_numbers
from waxledger.operators.vectors.cells import SearchOptions
from waxledger.operators.vectors.dendrogram import (
    DROP,
    INNER,
    SPLIT,
    build_subtree_links,
)
from waxledger.operators.vectors.points import Points, build_points
from waxledger.operators.vectors.reachability import build_reachability_mst
from waxledger.operators.vectors.selection import select_stable_clusters
from waxledger.workspace import materialize

NOISE = -1

_DENSITY_EXPR = "coalesce(try_divide(1, weight), double('inf'))"


@dataclass(frozen=True)
class CondensedTree:
    """The condensed tree of candidate clusters and the result of cluster selection.

    `candidates` has `node`, `parent`, `depth`, `size`, the `birth` and `death` densities, `stability`, and
    `owner`, the selected cluster (either the candidate itself or an ancestor). `exits` maps each `point` to
    the candidate `node` it falls out of and the `density` at which that happens.
    """

    points: Points
    candidates: DataFrame
    exits: DataFrame

    def memberships(self) -> DataFrame:
        """Return `exits` with each point's selected cluster as `owner`, which is null for noise.

        If the root is selected, only points that persist to its maximum density count as members.
        """
        owner_expr = "IF(parent IS NOT NULL OR density >= death, owner, NULL) AS owner"
        return self.exits.join(self.candidates, "node").selectExpr(
            "point", "node", "density", owner_expr
        )

    def assignments(self) -> DataFrame:
        """Return each key's `cluster` label, or `NOISE`. Clusters are numbered from 0 in order of minimum key."""
        memberships_df = materialize(self.memberships())
        labels_df = memberships_df.join(
            assign_cluster_ids(memberships_df), "owner", "left"
        )
        keyed_labels_df = self.points.names("point", self.points.key).join(
            labels_df, "point", "left"
        )
        return keyed_labels_df.selectExpr(
            self.points.key, f"coalesce(cluster, {NOISE}) AS cluster"
        )


def assign_cluster_ids(memberships_df: DataFrame) -> DataFrame:
    """Assign a consecutive `cluster` ID to each `owner`, ordered by its minimum point ID."""
    min_points_df = (
        memberships_df.filter("owner IS NOT NULL")
        .groupBy("owner")
        .agg(F.min("point").alias("least"))
    )
    return with_row_numbers(min_points_df, ["least"], "cluster", start=0).selectExpr(
        "owner", "int(cluster) AS cluster"
    )


def build_condensed_tree(
    vectors_df: DataFrame,
    key_col: str,
    min_cluster_size: int,
    options: SearchOptions = SearchOptions(),
    task_edges: int = MAX_EDGES_PER_TASK,
) -> CondensedTree:
    """Cluster `vectors_df` using Euclidean distance and excess-of-mass selection. A single cluster is allowed."""
    if min_cluster_size < 2:
        raise ValueError("A cluster must have at least two points.")
    points = build_points(vectors_df, key_col)
    mst_df = build_reachability_mst(points, min_cluster_size, options, task_edges)
    links_df = build_subtree_links(mst_df, min_cluster_size, task_edges)
    dropped_df = links_df.filter(f"fate = '{DROP}'").selectExpr(
        "node AS subtree", "top AS node", f"{_DENSITY_EXPR} AS density"
    )
    leaves_df = links_df.filter("node >= 0").selectExpr(
        "node AS point", f"IF(fate = '{INNER}', top, node) AS subtree"
    )
    candidates_df = select_stable_clusters(
        materialize(_build_candidate_clusters(links_df)), task_edges
    )
    return CondensedTree(
        points, candidates_df, leaves_df.join(dropped_df, "subtree").drop("subtree")
    )


def _build_candidate_clusters(links_df: DataFrame) -> DataFrame:
    births_df = links_df.filter(f"fate = '{SPLIT}'").selectExpr(
        "node", "top AS parent", f"{_DENSITY_EXPR} AS birth"
    )
    exits_df = links_df.filter(f"fate IN ('{DROP}', '{SPLIT}')").selectExpr(
        "top AS node", "size", f"{_DENSITY_EXPR} AS density"
    )
    return (
        exits_df.join(births_df, "node", "left")
        .fillna({"birth": 0.0})
        .groupBy("node", "parent", "birth")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("max(density) AS death"),
            F.expr(
                "sum(IF(density > birth, size * (density - birth), 0)) AS stability"
            ),
        )
    )
