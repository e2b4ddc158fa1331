"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph.disjoint_sets import DisjointSets
from waxledger.operators.graph.edges import symmetrize_edges, relabel_nodes
from waxledger.operators.joins import lookup_join
from waxledger.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge to another node, with its smallest reachable node id as `component`.

    Each iteration ranks the nodes in a new pseudo-random order and merges each into the lowest-ranked node within
    two hops. This collapses stars immediately and shortens paths by a constant factor, until no edges remain.
    """
    remaining_edges = _canonicalize_edges(edges)
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_select_representatives(remaining_edges, len(mappings)))
        )
        remaining_edges = _canonicalize_edges(
            relabel_nodes(remaining_edges, mappings[-1])
        )
    components = (
        mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        components = materialize(relabel_nodes(mapping, components, ["component"]))
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(components, min_nodes, "component").selectExpr(
        "node", "least AS component"
    )


def flatten_to_stars(edges: DataFrame) -> DataFrame:
    """Flatten the edges within each record batch into stars, preserving connectivity.

    Like a partial aggregate, this needs no shuffle. It reduces `connected_components` iterations on deep forests.
    """

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            union_find, (a, b) = DisjointSets(), batch.to_pydict().values()
            for endpoints in zip(a, b):
                union_find.unite(*endpoints)
            leaves = [node for node in {*a, *b} if union_find.find(node) != node]
            yield pa.record_batch(
                [list(map(union_find.find, leaves)), leaves], batch.schema
            )

    return edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").mapInArrow(
        flatten_batches, "a bigint, b bigint"
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    def min_by_hash(node_col: str):
        return F.min_by(node_col, F.xxhash64(F.lit(iteration), node_col))

    arcs = symmetrize_edges(edges)
    one_hop_minima = (
        arcs.select("b", F.explode(F.array("a", "b")).alias("near"))
        .groupBy("b")
        .agg(min_by_hash("near").alias("near"))
    )
    return (
        lookup_join(arcs, one_hop_minima, "b")
        .groupBy("a")
        .agg(min_by_hash("near"))
        .toDF("node", "component")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
