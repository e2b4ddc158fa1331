"""Single-linkage dendrogram of a spanning tree, built in bands so that no task holds the whole tree.

Edges are processed in ascending order, each merging two subtrees. Point IDs count up from 0 and merge IDs
count down from -1, so a subtree's root is its minimum node ID. Recursively splitting the edges by rank and
contracting the lower half within the upper half yields independent bands (Wang, Yu, Gu and Shun, SIGMOD 2021).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.graph.components import flatten_to_stars, connected_components
from waxledger.operators.graph.disjoint_sets import (
    MAX_EDGES_PER_TASK,
    edges_per_task,
    find_roots,
)
from waxledger.operators.graph.edges import relabel_nodes
from waxledger.operators.graph.spanning_forest import EDGE_ORDER
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.ranking import with_row_numbers
from waxledger.workspace import materialize

# Link types: how a subtree is classified when its parent edge is cut, given the minimum cluster size.
INNER = "inner"  # Part of a larger subtree that is itself below the minimum size.
DROP = "drop"  # Below the minimum size, so its points fall out of their cluster.
TRUNK = "trunk"  # Continues the parent cluster because its sibling is below the minimum size.
SPLIT = "split"  # The subtree and its sibling both become new clusters.

_LINK_TYPES = (INNER, DROP, TRUNK, SPLIT)
_LINK_SCHEMA = "node bigint, size bigint, fate string, weight double, top bigint"


def build_subtree_links(
    tree_df: DataFrame, min_size: int, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return one row per non-root subtree of the dendrogram.

    Each row has the subtree's `node`, `size`, link type (`fate`) and parent edge `weight`. `top` is
    its parent cluster or, for an inner subtree, the dropped subtree that contains it.
    """
    ranked_df = with_row_numbers(tree_df, EDGE_ORDER, "rank", start=0)
    edge_count = ranked_df.count()
    edges_per_band = edges_per_task(edge_count, task_edges)
    num_bands = math.ceil(edge_count / edges_per_band)
    num_rounds = max(num_bands - 1, 0).bit_length()
    merges_df = ranked_df.selectExpr(
        "-1 - rank AS merge",
        f"rank DIV {edges_per_band} AS band",
        "weight",
        "a",
        "1L AS a_size",
        "b",
        "1L AS b_size",
    )
    for bit in reversed(range(num_rounds)):
        merges_df = _contract_lower_bands(merges_df, bit)
    grouped_by_band = repartition_by_key(
        merges_df, "band", tasks=2 * num_bands
    ).groupBy("band")
    links_df = materialize(
        grouped_by_band.applyInArrow(
            lambda band: _build_band_links(band, min_size), _LINK_SCHEMA
        )
    )
    # Each band only resolves `top` locally. Every round of pointer jumping doubles the number of bands traversed.
    for _ in range(num_rounds):
        pointers_df = links_df.filter(F.col("fate").isin(INNER, TRUNK)).select(
            "node", "top"
        )
        links_df = materialize(relabel_nodes(links_df, pointers_df, ["top"]))
    return links_df


def _contract_lower_bands(merges_df: DataFrame, bit: int) -> DataFrame:
    """Relabel edge endpoints in bands with `bit` set to the roots of the subtrees formed by the bands just below."""
    lower_df, upper_df = (
        merges_df.filter(f"getbit(band, {bit}) = {bit_value}") for bit_value in (0, 1)
    )
    endpoints_df = lower_df.selectExpr(
        "merge", "stack(2, a, a_size, b, b_size) AS (node, size)"
    )
    last_merges_df = endpoints_df.groupBy("node", "size").agg(
        F.min("merge").alias("merge")
    )
    members_df = materialize(
        last_merges_df.join(connected_components(flatten_to_stars(lower_df)), "node")
    )
    components_df = members_df.groupBy("component").agg(
        F.min("merge").alias("top"), F.sum("size").alias("total")
    )
    subtrees_df = materialize(
        lookup_join(members_df, components_df, "component").select(
            "node", "top", "total"
        )
    )
    for endpoint in ("a", "b"):
        replacements = {
            endpoint: F.coalesce("top", endpoint),
            f"{endpoint}_size": F.coalesce("total", f"{endpoint}_size"),
        }
        upper_df = upper_df.join(
            subtrees_df.withColumnRenamed("node", endpoint), endpoint, "left"
        )
        upper_df = upper_df.withColumns(replacements).drop("top", "total")
    return materialize(lower_df.unionByName(upper_df))


def _build_band_links(band: pa.Table, min_size: int) -> pa.Table:
    """Build the two child links of each merge, using arrays because Python objects take several times the memory."""
    merge_order = np.argsort(band["merge"].to_numpy())[::-1]
    nodes, sizes, children = _build_subtrees(band, merge_order)
    parents = np.arange(len(nodes) - len(merge_order), len(nodes)).repeat(2)
    link_types = _classify_subtrees(sizes[children].reshape(-1, 2), min_size)
    inherits_root = np.isin(
        link_types, [_LINK_TYPES.index(INNER), _LINK_TYPES.index(TRUNK)]
    )
    roots = np.arange(len(nodes))
    roots[children[inherits_root]] = parents[inherits_root]
    roots = nodes[find_roots(roots)[parents]]
    links = {
        "node": nodes[children],
        "size": sizes[children],
        "fate": pa.array(_LINK_TYPES).take(link_types),
    }
    return pa.table(
        {
            **links,
            "weight": band["weight"].to_numpy()[merge_order].repeat(2),
            "top": roots,
        }
    )


def _build_subtrees(
    band: pa.Table, merge_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the band's node IDs (merges last, in `merge_order`), subtree sizes, and each merge's two child indices."""

    def interleave_columns(*names: str) -> np.ndarray:
        return np.column_stack(
            [band[name].to_numpy()[merge_order] for name in names]
        ).ravel()

    input_nodes = np.union1d(band["a"], band["b"])
    nodes = np.concatenate([input_nodes, band["merge"].to_numpy()[merge_order]])
    children = np.searchsorted(input_nodes, interleave_columns("a", "b"))
    sizes = np.zeros(len(nodes), np.int64)
    parents = np.arange(len(nodes))
    sizes[children] = interleave_columns("a_size", "b_size")
    for endpoint_index, node in enumerate(children):
        merge_index = len(input_nodes) + endpoint_index // 2
        while (parent := parents[node]) != node:
            parents[node], node = merge_index, parent
        parents[node], children[endpoint_index] = merge_index, node
        sizes[merge_index] += sizes[node]
    return nodes, sizes, children


def _classify_subtrees(sizes: np.ndarray, min_size: int) -> np.ndarray:
    """Return each subtree's index into `_LINK_TYPES`, given one row of `sizes` per sibling pair."""
    meets_min_size = sizes >= min_size
    conditions = {
        SPLIT: meets_min_size & meets_min_size[:, ::-1],
        TRUNK: meets_min_size,
        DROP: sizes.sum(axis=1, keepdims=True) >= min_size,
    }
    type_codes = [np.int8(_LINK_TYPES.index(link_type)) for link_type in conditions]
    return np.select(
        list(conditions.values()), type_codes, _LINK_TYPES.index(INNER)
    ).ravel()
