"""k-nearest-neighbour search for every vector in a table."""

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import lookup_join
from waxledger.operators.ranking import top_per_key
from waxledger.operators.vectors.bands import find_inner_product_candidates
from waxledger.operators.vectors.blocks import (
    to_block,
    iter_distance_chunks,
    squared_distances,
)
from waxledger.operators.vectors.cells import Cells, SearchOptions, partition_into_cells
from waxledger.operators.vectors.points import VECTOR_COLUMNS, build_points
from waxledger.operators.vectors.tiles import Kernel
from waxledger.workspace import materialize

SIMILARITY_DECIMALS = 9
_TIE_DECIMALS = 13
# Number of sites sampled to estimate recall, and the number of standard errors by which it must exceed the target.
_RECALL_SAMPLE_SIZE = 1000
_RECALL_ERRORS = 4
# Target blocks per task. A band is multiplied in chunks, so it can span several blocks.
_BAND_BLOCKS = 8
_NEIGHBOUR_SCHEMA = "site bigint, other bigint, copies bigint, gap double"


def find_most_similar(
    vectors: DataFrame, key: str, count: int, search: SearchOptions = SearchOptions()
) -> DataFrame:
    """For each unit vector, return the `count` other vectors with the highest positive cosine similarity.

    The result has the key, `rank`, `neighbour` and `similarity`. Ties are broken by the smallest key.
    """
    points = build_points(vectors, key)
    # Keep `count` + 1 rows at each step, because a point is one of its own nearest neighbours.
    nearest_sites = find_nearest_sites(
        partition_into_cells(points.sites, search), count + 1, SIMILARITY_DECIMALS
    ).filter("gap < 1")
    members = points.members()
    first_members = top_per_key(members, ["site"], ["point"], count + 1).selectExpr(
        "site AS other", "point AS found"
    )
    candidates = lookup_join(nearest_sites, first_members, "other").join(
        points.names("found", "neighbour"), "found"
    )
    top_candidates = top_per_key(
        candidates.select("site", "gap", "found", "neighbour"),
        ["site"],
        ["gap", "found"],
        count + 1,
    )
    neighbours = lookup_join(members, top_candidates.drop("rank"), "site").filter(
        "point <> found"
    )
    ranked = top_per_key(neighbours, ["point"], ["gap", "found"], count).join(
        points.names("point", key), "point"
    )
    return ranked.select(
        key,
        "rank",
        "neighbour",
        F.round(1 - F.col("gap"), SIMILARITY_DECIMALS).alias("similarity"),
    )


def find_best_matches(
    vectors: DataFrame,
    key: str,
    targets: DataFrame,
    target_key: str,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """For each unit vector, return the target with the highest cosine `similarity`, if it is positive.

    `target_key` must be an integer column. Ties are broken by the smallest target key.
    """
    cells = partition_into_cells(
        materialize(
            targets.selectExpr(
                f"bigint({target_key}) AS site", "1L AS copies", *VECTOR_COLUMNS
            )
        ),
        search,
    )
    points = build_points(vectors, key)
    best_matches = _find_nearest_for_queries(cells, points.sites, 1).filter("gap < 1")
    matched = lookup_join(points.members(), best_matches, "site").join(
        points.names("point", key), "point"
    )
    target_column = (
        F.col("other").cast(targets.schema[target_key].dataType).alias(target_key)
    )
    return matched.select(
        key, target_column, F.round(1 - F.col("gap"), _TIE_DECIMALS).alias("similarity")
    )


def find_top_inner_products(
    queries: DataFrame,
    targets: DataFrame,
    count: int,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """For each query, return the `count` targets with the largest inner product, as `site`, `rank` and `other`.

    Both tables have an integer `id` and dense `features`; queries also list excluded target ids in `barred`. The
    result is exact, and `search` only controls task size. Ties are broken by largest target norm, then smallest id.
    """
    candidates = find_inner_product_candidates(
        queries, targets, count, _BAND_BLOCKS * search.block_rows
    )
    return top_per_key(
        candidates, ["site"], [F.desc("product"), "place"], count
    ).select("site", "rank", "other")


def find_nearest_sites(cells: Cells, count: int, decimals: int) -> DataFrame:
    """For each `site`, return the `count` nearest sites (including itself) as `other`, with their `copies`.

    `gap` is half the squared distance, rounded to `decimals`; for unit vectors this is the cosine distance.
    Each site gets a search radius from its own block, then probes only the cells within that radius.
    """
    kernel = partial(_find_nearest_in_tile, count=count, decimals=decimals)
    # Materialize, because routing the sites in the same task would need a second Python worker.
    queries = materialize(
        cells.map_blocks(
            lambda block: _with_search_radius(block, count), "reach double"
        )
    )
    return _search_neighbours(cells, queries, kernel, count)


def _find_nearest_for_queries(
    cells: Cells, queries: DataFrame, count: int
) -> DataFrame:
    """Like `find_nearest_sites`, for materialized query sites that are not indexed in `cells`."""
    queries = cells.place(queries)
    kernel = partial(_find_nearest_in_tile, count=count, decimals=_TIE_DECIMALS)
    local_neighbours = top_per_key(
        cells.compare_within(queries, kernel, _NEIGHBOUR_SCHEMA),
        ["site"],
        ["gap"],
        count,
    )
    radii = local_neighbours.filter(f"rank = {count}").selectExpr(
        "site", "sqrt(2 * gap) AS reach"
    )
    return _search_neighbours(
        cells,
        materialize(queries.join(radii, "site", "left").fillna({"reach": np.inf})),
        kernel,
        count,
    )


def _search_neighbours(
    cells: Cells, queries: DataFrame, kernel: Kernel, count: int
) -> DataFrame:
    def find_nearest(visitors: DataFrame, probes: int | None) -> DataFrame:
        search_cells = replace(cells, search=replace(cells.search, probes=probes))
        return top_per_key(
            search_cells.compare_in_reach(visitors, kernel, _NEIGHBOUR_SCHEMA),
            ["site"],
            ["gap", "other"],
            count,
        )

    if cells.search.recall is None:
        return find_nearest(queries, cells.search.probes)
    sample = materialize(
        queries.orderBy(F.xxhash64(*VECTOR_COLUMNS), "site").limit(_RECALL_SAMPLE_SIZE)
    )
    exact_neighbours = find_nearest(sample, None).join(
        sample.select("site", *VECTOR_COLUMNS), "site"
    )
    return find_nearest(queries, _estimate_probes_for_recall(cells, exact_neighbours))


def _estimate_probes_for_recall(cells: Cells, exact_neighbours: DataFrame) -> int:
    """Estimate how many nearest cells to probe to meet the recall target, given a sample's exact neighbours."""
    site_cells = cells.sites.selectExpr("site AS other", "cell")
    ground_truth = (
        exact_neighbours.filter("site <> other")
        .join(site_cells, "other")
        .select("cell", *VECTOR_COLUMNS)
        .toArrow()
    )
    sq_distances = squared_distances(
        to_block(ground_truth), to_block(cells.geometry.value["centres"])
    )
    required_probes = (
        sq_distances
        <= np.take_along_axis(
            sq_distances, ground_truth["cell"].to_numpy()[:, None], axis=1
        )
    ).sum(axis=1)
    recall = cells.search.recall
    quantile = min(
        1,
        recall
        + _RECALL_ERRORS * math.sqrt(recall * (1 - recall) / _RECALL_SAMPLE_SIZE),
    )
    return (
        int(np.quantile(required_probes, quantile, method="higher"))
        if len(required_probes)
        else 1
    )


def _with_search_radius(sites: pa.Table, count: int) -> pa.Table:
    if sites.num_rows < count:
        return sites.append_column("reach", pa.array(np.full(sites.num_rows, np.inf)))
    block = to_block(sites)
    kth_sq_distances = np.empty(block.size)
    for rows, sq_distances in iter_distance_chunks(block, block):
        kth_sq_distances[rows] = np.partition(sq_distances, count - 1, axis=1)[
            :, count - 1
        ]
    return sites.append_column("reach", pa.array(np.sqrt(kth_sq_distances)))


def _find_nearest_in_tile(
    visitors: pa.Table, residents: pa.Table, count: int, decimals: int
) -> pa.Table:
    count = min(count, residents.num_rows)
    nearest_indices = np.empty((visitors.num_rows, count), int)
    nearest_distances = np.empty((visitors.num_rows, count))
    for rows, distances in iter_distance_chunks(
        to_block(visitors), to_block(residents)
    ):
        distances /= 2
        distances.round(decimals, out=distances)
        row_indices = np.arange(len(distances))
        for rank in range(count):
            # On ties `argmin` returns the first index, which has the smallest site id.
            nearest_indices[rows, rank] = min_indices = distances.argmin(axis=1)
            nearest_distances[rows, rank] = distances[row_indices, min_indices]
            distances[row_indices, min_indices] = np.inf
    neighbour_columns = (
        residents.select(["site", "copies"]).take(nearest_indices.ravel()).columns
    )
    sites = np.repeat(visitors["site"].to_numpy(), count)
    return pa.table(
        [sites, *neighbour_columns, nearest_distances.ravel()],
        ["site", "other", "copies", "gap"],
    )
