"""Breadth-first search over groups, in which all members of a group are one hop apart."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.workspace import materialize

# Materialize the completed levels once they exceed this count, to keep the query plan small on long paths.
_CHECKPOINT_INTERVAL = 16


def node_degrees(memberships: DataFrame) -> DataFrame:
    """Return the number of groups each `node` belongs to, as `degree`."""
    return materialize(memberships.groupBy("node").agg(F.count("*").alias("degree")))


def shortest_path_lengths(source: int, memberships: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from `source` to each reachable `node`, with no depth limit.

    `memberships` has the columns `node` and `grouping_key`, and should be materialized, since every level scans
    it. The search alternates between nodes and groups, so it never expands a large group into node pairs.
    """
    frontier = recently_visited = materialize(
        memberships.filter(F.col("node") == source).select("node").distinct()
    )
    levels = [frontier.selectExpr("node", "0 AS hops")]
    hops = 0
    while not frontier.isEmpty():
        groups = materialize(
            memberships.join(frontier, "node", "left_semi")
            .select("grouping_key")
            .distinct()
        )
        neighbors = (
            memberships.join(groups, "grouping_key", "left_semi")
            .select("node")
            .distinct()
        )
        # A visited neighbor must be on the previous or current level, so only those two need to be excluded.
        next_frontier = materialize(
            neighbors.join(recently_visited, "node", "left_anti")
        )
        frontier, recently_visited, hops = (
            next_frontier,
            frontier.union(next_frontier),
            hops + 1,
        )
        levels.append(frontier.selectExpr("node", f"{hops} AS hops"))
        if len(levels) > _CHECKPOINT_INTERVAL:
            levels = [materialize(reduce(DataFrame.union, levels))]
    return reduce(DataFrame.union, levels)
