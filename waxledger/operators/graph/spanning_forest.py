"""Minimum spanning forest of an edge table, using Borůvka's algorithm."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph.components import flatten_to_stars, connected_components
from waxledger.operators.graph.disjoint_sets import (
    MAX_EDGES_PER_TASK,
    edges_per_task,
    union_in_order,
)
from waxledger.operators.graph.edges import relabel_nodes
from waxledger.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint, weight double"
EDGE_ORDER = ("weight", "a", "b")

_COMPONENT_COLUMNS = ("part_a", "part_b")


def minimum_spanning_forest(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the minimum spanning forest of `edges`, which must have `a` < `b` and may contain duplicates.

    Ties are broken by `EDGE_ORDER`, so the result is unique. In each iteration, every component selects its
    minimum-weight outgoing edge, which at least halves the number of components. Once the remaining
    cross-component edges fit in a single task, that task finishes with Kruskal's algorithm.
    """
    remaining_edges = materialize(
        edges.selectExpr("a", "b", "weight", "a AS part_a", "b AS part_b")
    )
    forest_edges = []
    edge_limit = edges_per_task(remaining_edges.count(), max_edges_per_task)
    while not forest_edges or remaining_edges.count() > edge_limit:
        min_edge_expr = F.min(F.struct(*EDGE_ORDER, *_COMPONENT_COLUMNS)).alias("edge")
        by_component = remaining_edges.withColumn(
            "part", F.explode(F.array(*_COMPONENT_COLUMNS))
        ).groupBy("part")
        min_edges = materialize(
            by_component.agg(min_edge_expr).select("edge.*").distinct()
        )
        forest_edges.append(min_edges.select("a", "b", "weight"))
        components = materialize(
            connected_components(
                flatten_to_stars(min_edges.select(*_COMPONENT_COLUMNS).toDF("a", "b"))
            )
        )
        crossing_edges = relabel_nodes(
            remaining_edges, components, _COMPONENT_COLUMNS
        ).filter("part_a <> part_b")
        remaining_edges = materialize(
            crossing_edges.groupBy(
                F.least(*_COMPONENT_COLUMNS), F.greatest(*_COMPONENT_COLUMNS)
            )
            .agg(min_edge_expr)
            .select("edge.*")
        )
    return reduce(
        DataFrame.union,
        forest_edges,
        remaining_edges.groupBy().applyInArrow(_run_kruskal, EDGE_SCHEMA),
    )


def _run_kruskal(between: pa.Table) -> pa.Table:
    sorted_edges = between.sort_by([(name, "ascending") for name in EDGE_ORDER])
    component_ids = np.union1d(*(sorted_edges[name] for name in _COMPONENT_COLUMNS))
    merge_mask, _ = union_in_order(
        *(
            np.searchsorted(component_ids, sorted_edges[name])
            for name in _COMPONENT_COLUMNS
        ),
        len(component_ids)
    )
    return sorted_edges.filter(merge_mask).select(["a", "b", "weight"])
