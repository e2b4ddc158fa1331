"""Selection of the most stable clusters from a binary tree of candidates, by tree contraction (Miller and Reif, 1985).

Node ids are negative, and a parent's id is less than its children's. The tree is partitioned into bands of consecutive
ids. Each iteration joins every band with the nodes it references and applies pointer jumping within that set. The
number of iterations is therefore logarithmic in the number of bands, regardless of tree depth.
"""

import math
from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph.disjoint_sets import MAX_EDGES_PER_TASK, edges_per_task
from waxledger.operators.partitioning import repartition_by_key
from waxledger.workspace import materialize

# A task holds each node of its band plus up to two nodes that it references.
_NODES_HELD = 3


def select_stable_clusters(
    candidates: DataFrame, task_nodes: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Add `owner` and `depth` to materialized `candidates` with columns `node`, `parent` and `stability`.

    A candidate is selected if it is at least as stable as the best selection of its descendants. Its owner is the
    highest selected node among itself and its ancestors, or null if there is none.
    """
    id_span = -(candidates.agg(F.min("node")).first()[0] or 0)
    band_width = edges_per_task(id_span, task_nodes // _NODES_HELD)
    band = F.expr(f"(-1 - node) DIV {band_width}")

    def resolve_pointers(
        df: DataFrame, pointer_column: str, propagate: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        while True:
            required_nodes = df.select(
                band.alias("band"),
                F.explode(F.array("node", pointer_column)).alias("node"),
            ).distinct()
            joined = repartition_by_key(
                required_nodes.join(df, "node"),
                "band",
                tasks=2 * math.ceil(id_span / band_width),
            )
            propagated = joined.groupBy("band").applyInArrow(propagate, joined.schema)
            df = materialize(propagated.filter(F.col("band") == band).drop("band"))
            if df.filter(f"{pointer_column} IS NOT NULL").isEmpty():
                return df

    node_terms = candidates.selectExpr("node", "stability", "bigint(NULL) AS awaited")
    child_terms = candidates.filter("parent IS NOT NULL").selectExpr(
        "parent", "0D", "node"
    )
    terms = resolve_pointers(
        node_terms.union(child_terms).selectExpr("*", "0D AS least", "0D AS added"),
        "awaited",
        _propagate_stability_up,
    )
    initial_owners = terms.groupBy("node").agg(
        F.expr("IF(max(stability) >= sum(least), node, NULL) AS owner")
    )
    labelled = candidates.join(initial_owners, "node").selectExpr(
        "*", "parent AS above", "0L AS depth"
    )
    return resolve_pointers(labelled, "above", _propagate_owners_down).drop("above")


def _propagate_stability_up(band: pa.Table) -> pa.Table:
    """Compute the maximum total stability of each child's subtree, bottom-up.

    A node's optimum is the maximum of its own stability and a sum with one term per child. Each term is
    max(`least`, `added` + the optimum of node `awaited`). Once that node has at most one unresolved dependency,
    its optimum has the same form and is substituted into the term.
    """
    terms = band.sort_by([("node", "descending")]).to_pylist()
    contracted = {}
    for node, group in groupby(terms, itemgetter("node")):
        node_terms = list(group)
        for term in node_terms:
            if term["awaited"] in contracted:
                term["awaited"], lower_bound, offset = contracted[term["awaited"]]
                term["least"] = max(term["least"], term["added"] + lower_bound)
                term["added"] += offset
        dependencies = [term["awaited"] for term in node_terms if term["awaited"]]
        if len(dependencies) <= 1:
            contracted[node] = (
                min(dependencies, default=None),
                max(
                    sum(term["least"] for term in node_terms),
                    *(term["stability"] for term in node_terms),
                ),
                sum(
                    term["added" if term["awaited"] else "least"] for term in node_terms
                ),
            )
    return pa.Table.from_pylist(terms, band.schema)


def _propagate_owners_down(band: pa.Table) -> pa.Table:
    """Propagate `owner` and `depth` top-down, advancing each node's ancestor pointer `above`."""
    nodes = {row["node"]: row for row in band.sort_by("node").to_pylist()}
    for row in nodes.values():
        if ancestor := nodes.get(row["above"]):
            row["owner"], row["above"] = (
                ancestor["owner"] or row["owner"],
                ancestor["above"],
            )
            row["depth"] += ancestor["depth"] + 1
    return pa.Table.from_pylist(list(nodes.values()), band.schema)
