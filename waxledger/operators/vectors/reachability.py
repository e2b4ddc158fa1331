"""Minimum spanning tree (MST) of the mutual reachability graph (Campello, Moulavi and Sander, PAKDD 2013).

A point's core distance is the distance to its k-th nearest other point. An edge's weight is the maximum of its
length and the core distances of its endpoints, which moves points in sparse regions further from all others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.operators.graph.disjoint_sets import MAX_EDGES_PER_TASK, union_in_order
from waxledger.operators.graph.edges import symmetrize_edges
from waxledger.operators.graph.spanning_forest import (
    EDGE_SCHEMA,
    minimum_spanning_forest,
)
from waxledger.operators.joins import lookup_join
from waxledger.operators.vectors.blocks import to_block, iter_distance_chunks
from waxledger.operators.vectors.cells import Cells, SearchOptions, partition_into_cells
from waxledger.operators.vectors.neighbours import find_nearest_sites
from waxledger.operators.vectors.points import VECTOR_COLUMNS, Points
from waxledger.workspace import materialize

# Distances are rounded so that they do not depend on the block in which they are computed.
DISTANCE_DECIMALS = 6
_GAP_DECIMALS = 14

# An edge list as parallel arrays: smaller endpoints, larger endpoints and weights.
_Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_reachability_mst(
    points: Points,
    num_neighbours: int,
    search: SearchOptions = SearchOptions(),
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return the MST edges as point ids `a` < `b` with their `weight`. Ties are broken by the smallest ids.

    Each tile emits only its local spanning forest, since an edge that closes a cycle there cannot be
    in the MST (Lattanzi et al., SPAA 2011).
    """
    cells = partition_into_cells(points.sites, search)
    cells = cells.with_sites(
        cells.sites.join(_compute_core_distances(cells, num_neighbours), "site")
    )
    tree = materialize(
        minimum_spanning_forest(_find_cross_cell_edges(cells), max_edges_per_task)
    )
    return tree.union(_build_duplicate_edges(points, cells.sites, tree))


def _compute_core_distances(cells: Cells, num_neighbours: int) -> DataFrame:
    """Compute each site's `core` distance, counting every duplicate. With too few neighbours, use the farthest."""
    rank_window = Window.partitionBy("site").orderBy("rank")
    return (
        find_nearest_sites(cells, num_neighbours + 1, _GAP_DECIMALS)
        .withColumn(
            "points_before", F.sum("copies").over(rank_window) - F.col("copies")
        )
        .filter(f"points_before <= {num_neighbours}")
        .groupBy("site")
        .agg(F.round(F.sqrt(2 * F.max("gap")), DISTANCE_DECIMALS).alias("core"))
    )


def _find_cross_cell_edges(cells: Cells) -> DataFrame:
    """Return candidate edges, pruning cells that cannot contribute an MST edge.

    Each cell's densest site serves as its hub. Any two sites are connected by a path through their hubs,
    and a direct edge that is heavier than every edge on that path is not in the MST.
    """
    spark = cells.sites.sparkSession
    densest_site = F.min(F.struct("core", "site", *VECTOR_COLUMNS)).alias("hub")
    # Collects one row per cell.
    hubs = (
        cells.sites.groupBy("cell")
        .agg(densest_site)
        .select("cell", "hub.*")
        .toArrow()
        .sort_by("site")
    )
    broadcast_hubs = spark.sparkContext.broadcast(hubs)
    sites_with_bottlenecks = cells.map_blocks(
        lambda block: _with_hub_bottleneck(block, broadcast_hubs.value), "to_hub double"
    )
    cells = cells.with_sites(sites_with_bottlenecks.withColumn("home", F.col("cell")))
    queries = cells.sites.withColumn("reach", F.col("to_hub"))
    edges = cells.compare_in_reach(
        queries,
        _build_tile_spanning_forest,
        EDGE_SCHEMA,
        _compute_inter_hub_bottlenecks(cells, hubs),
    )
    # The MST of the hubs keeps the graph connected when an approximate search skips cells.
    return edges.union(
        spark.createDataFrame(_build_tile_spanning_forest(hubs, hubs), EDGE_SCHEMA)
    )


def _with_hub_bottleneck(block: pa.Table, hubs: pa.Table) -> pa.Table:
    """Add `to_hub`, the maximum edge weight on each site's minimax path through the block to its hub.

    Except for its last edge, such a path only needs edges from the block's spanning tree.
    """
    block = block.sort_by("site")
    tree = _build_tile_spanning_forest(block, block)
    a, b = (np.searchsorted(block["site"], tree[endpoint]) for endpoint in ("a", "b"))
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    weights = np.tile(tree["weight"], 2)
    to_hub = _reachability_matrix(
        block, hubs.filter(pc.equal(hubs["cell"], block["cell"][0]))
    )[:, 0]
    while ((candidate_weights := np.maximum(weights, to_hub[dst])) < to_hub[src]).any():
        np.minimum.at(to_hub, src, candidate_weights)
    return block.append_column("to_hub", pa.array(to_hub))


def _compute_inter_hub_bottlenecks(cells: Cells, hubs: pa.Table) -> np.ndarray:
    """For each pair of cells, return an upper bound on the minimax path weight between their hubs.

    Only sites within their core distance of a cell boundary probe other cells for crossing edges.
    """
    queries = cells.sites.withColumn("reach", F.col("core"))
    crossing_edges = cells.compare_in_reach(
        queries, _find_tile_crossing_edges, "home int, cell int, step double"
    )
    # Collects at most one row per pair of cells.
    src_cells, dst_cells, weights = map(
        np.asarray, crossing_edges.groupBy("home", "cell").min("step").toArrow().columns
    )
    bottlenecks = np.full((len(cells.sizes),) * 2, np.inf)
    bottlenecks[np.ix_(hubs["cell"].to_numpy(), hubs["cell"].to_numpy())] = (
        _reachability_matrix(hubs, hubs)
    )
    np.minimum.at(bottlenecks, (src_cells, dst_cells), weights)
    np.minimum.at(bottlenecks, (dst_cells, src_cells), weights)
    for via in range(len(bottlenecks)):
        np.minimum(
            bottlenecks,
            np.maximum.outer(bottlenecks[via], bottlenecks[via]),
            out=bottlenecks,
        )
    return bottlenecks


def _find_tile_crossing_edges(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    to_hub = residents["to_hub"].to_numpy()
    to_target_hub = np.empty(visitors.num_rows)
    for rows, weights in _iter_reachability_chunks(visitors, residents):
        to_target_hub[rows] = np.maximum(weights, to_hub, out=weights).min(axis=1)
    bottlenecks = pa.array(np.maximum(to_target_hub, visitors["to_hub"].to_numpy()))
    return visitors.select(["home", "cell"]).append_column("step", bottlenecks)


def _build_duplicate_edges(
    points: Points, sites: DataFrame, tree: DataFrame
) -> DataFrame:
    """Attach each duplicate vector as a leaf to the smallest point id reachable at its core distance."""
    duplicated_sites = sites.filter("copies > 1").selectExpr(
        "site AS a", "core AS weight"
    )
    anchors = (
        duplicated_sites.join(symmetrize_edges(tree), ["a", "weight"], "left")
        .groupBy("a", "weight")
        .agg(F.least("a", F.min("b")))
        .toDF("site", "weight", "anchor")
    )
    return lookup_join(points.duplicates(), anchors, "site").selectExpr(
        "anchor AS a", "point AS b", "weight"
    )


def _reachability_matrix(left: pa.Table, hubs: pa.Table) -> np.ndarray:
    matrix = np.empty((left.num_rows, hubs.num_rows))
    for rows, weights in _iter_reachability_chunks(left, hubs):
        matrix[rows] = weights
    return matrix


def _iter_reachability_chunks(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices of `left` with their mutual reachability distances to every row of `right`."""
    left_cores = left["core"].to_numpy()
    right_cores = right["core"].to_numpy()
    for rows, weights in iter_distance_chunks(to_block(left), to_block(right)):
        np.sqrt(weights, out=weights).round(DISTANCE_DECIMALS, out=weights)
        np.maximum(weights, left_cores[rows, None], out=weights)
        yield rows, np.maximum(weights, right_cores, out=weights)


def _build_tile_spanning_forest(visitors: pa.Table, residents: pa.Table) -> pa.Table:
    """Build the minimum spanning forest between two blocks by merging per-chunk forests, which contain all its edges."""
    sites, nodes = np.unique(
        np.concatenate([visitors["site"], residents["site"]]), return_inverse=True
    )
    row_nodes, column_nodes = np.split(nodes, [visitors.num_rows])
    edges = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for rows, weights in _iter_reachability_chunks(visitors, residents):
        edges += _iter_boruvka_edges(weights, row_nodes[rows], column_nodes, len(sites))
    a, b, weight = map(np.concatenate, zip(*edges))
    order = np.lexsort((b, a, weight))
    is_forest_edge, _ = union_in_order(a[order], b[order], len(sites))
    selected = order[is_forest_edge]
    return pa.table(
        {"a": sites[a[selected]], "b": sites[b[selected]], "weight": weight[selected]}
    )


def _iter_boruvka_edges(
    weights: np.ndarray,
    row_nodes: np.ndarray,
    column_nodes: np.ndarray,
    node_count: int,
) -> Iterator[_Edges]:
    """Yield the edges selected in each round of Boruvka's algorithm. Overwrites the `weights` matrix."""
    components = np.concatenate([row_nodes, column_nodes])
    while np.ptp(components):
        row_components, column_components = np.split(components, [len(row_nodes)])
        np.putmask(weights, np.equal.outer(row_components, column_components), np.inf)
        # `argmin` along axis 0 would copy the matrix.
        rows = np.concatenate(
            [np.arange(len(row_nodes)), (weights == weights.min(axis=0)).argmax(axis=0)]
        )
        columns = np.concatenate([weights.argmin(axis=1), np.arange(len(column_nodes))])
        a, b = np.sort([row_nodes[rows], column_nodes[columns]], axis=0)
        candidate_weights = weights[rows, columns]
        order = np.lexsort((b, a, candidate_weights))
        lightest = order[np.unique(components[order], return_index=True)[1]]
        is_forest_edge, roots = union_in_order(
            row_components[rows[lightest]],
            column_components[columns[lightest]],
            node_count,
        )
        selected = lightest[is_forest_edge]
        components = roots[components]
        yield a[selected], b[selected], candidate_weights[selected]
