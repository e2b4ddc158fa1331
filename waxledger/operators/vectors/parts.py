"""Recursive splitting of oversized cells, so that search partitions do not grow with the data.

A partition (`part`) is identified by its path: `7.0.12` is a child of `7.0`, which is a child of cell 7. The number of
child centroids grows with the data, so each level is a table matched to sites by shuffle, never collected or broadcast.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.ranking import top_per_key
from waxledger.operators.vectors.blocks import (
    VECTOR_SCHEMA,
    to_block,
    to_masked_list_array,
    squared_distances,
)
from waxledger.operators.vectors.centres import (
    SAMPLES_PER_CENTROID,
    DISTANCE_TOLERANCE,
    fit_centroids,
    spans,
)
from waxledger.operators.vectors.points import VECTOR_COLUMNS
from waxledger.operators.vectors.tiles import extend_schema, apply_in_tiles
from waxledger.workspace import materialize

# A partition with more than this many blocks of sites is split into at most `_FAN_OUT` children.
_SPLIT_THRESHOLD_BLOCKS = 2
_FAN_OUT = 256
# A child that retains more than this fraction of its parent (e.g. identical vectors) cannot be split by centroids.
_UNSPLITTABLE_RATIO = 0.9


def split_oversized_partitions(
    sites: DataFrame, sizes: DataFrame, block_rows: int, seed: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Recursively split partitions, given the `size` of each `part`. Return the reassigned sites and centroid levels.

    A level lists each split `part` with the centroid and `radius` of every `child`. Unsplittable partitions stay large.
    """
    leaf_sites, levels = [], []
    while not (
        oversized := sizes.filter(f"size > {_SPLIT_THRESHOLD_BLOCKS * block_rows}")
    ).isEmpty():
        leaf_sites.append(sites.join(oversized, "part", "left_anti"))
        centres = _select_child_centroids(
            sites.join(oversized, "part"), block_rows, seed + len(levels)
        )
        schema = extend_schema(sites, "child string, radius double")
        assigned = materialize(
            apply_in_tiles(sites, centres, block_rows, _with_nearest_child, schema)
        )
        children = assigned.groupBy("child").agg(
            F.count("*").alias("size"), F.max("radius").alias("radius")
        )
        levels.append(materialize(centres.join(children, "child")))
        sizes = (
            levels[-1]
            .filter(f"size <= {_UNSPLITTABLE_RATIO} * parent_size")
            .selectExpr("child AS part", "size")
        )
        sites = assigned.drop("part", "radius").withColumnRenamed("child", "part")
    return (
        materialize(reduce(DataFrame.unionByName, leaf_sites, sites))
        if levels
        else sites
    ), levels


def route_to_leaf_partitions(
    queries: DataFrame, levels: Sequence[DataFrame], block_rows: int
) -> DataFrame:
    """At each level, route queries from a split `part` to the nearest child and to all children within `reach`."""
    leaf_queries = []
    for centres in levels:
        leaf_queries.append(queries.join(centres, "part", "left_anti"))
        schema = extend_schema(queries, "children array<string>")
        routed = materialize(
            apply_in_tiles(
                queries, centres, block_rows, _with_children_in_radius, schema
            )
        )
        queries = routed.withColumn("part", F.explode("children")).drop("children")
    return reduce(DataFrame.unionByName, leaf_queries, queries)


def _select_child_centroids(
    sites_to_split: DataFrame, block_rows: int, seed: int
) -> DataFrame:
    """Fit centroids for children of about half a block. Sibling centroids fit in one block, so each tile has them all."""
    max_children = min(_FAN_OUT, block_rows)

    def fit_partition(sample: pa.Table) -> pa.Table:
        part = sample["part"][0].as_py()
        size = sample["size"][0].as_py()
        centres = fit_centroids(
            sample.sort_by("rank"), min(max_children, math.ceil(2 * size / block_rows))
        )
        child_rows = [
            {"part": part, "parent_size": size, "site": n, "child": f"{part}.{n}"}
            for n in range(len(centres))
        ]
        return reduce(
            lambda table, name: table.append_column(name, centres[name]),
            VECTOR_COLUMNS,
            pa.Table.from_pylist(child_rows),
        )

    sample_hash = F.xxhash64(*VECTOR_COLUMNS, F.lit(seed))
    site_vectors = sites_to_split.select("part", "size", "site", *VECTOR_COLUMNS)
    samples = top_per_key(
        site_vectors,
        ["part"],
        [sample_hash, "site"],
        max_children * SAMPLES_PER_CENTROID,
    ).groupBy("part")
    schema = (
        f"part string, parent_size bigint, site bigint, child string, {VECTOR_SCHEMA}"
    )
    return materialize(samples.applyInArrow(fit_partition, schema))


def _with_nearest_child(sites: pa.Table, centres: pa.Table) -> pa.Table:
    sq_distances = squared_distances(to_block(sites), to_block(centres))
    assigned = sites.append_column(
        "child", centres["child"].take(sq_distances.argmin(axis=1))
    )
    return assigned.append_column("radius", pa.array(np.sqrt(sq_distances.min(axis=1))))


def _with_children_in_radius(visitors: pa.Table, centres: pa.Table) -> pa.Table:
    """Add the `children` to probe, pruning each by its radius and its bisector with the query's nearest centroid."""
    sq_distances = squared_distances(to_block(visitors), to_block(centres))
    nearest = sq_distances.argmin(axis=1)
    hyperplane_bound = (sq_distances - sq_distances.min(axis=1, keepdims=True)) / spans(
        centres
    )[nearest]
    ball_bound = np.sqrt(sq_distances) - centres["radius"].to_numpy()
    probe_mask = (
        np.maximum(hyperplane_bound, ball_bound)
        <= visitors["reach"].to_numpy()[:, None] + DISTANCE_TOLERANCE
    )
    probe_mask[np.arange(len(nearest)), nearest] = True
    children = centres["child"].combine_chunks().take(np.nonzero(probe_mask)[1])
    return visitors.append_column(
        "children", to_masked_list_array(probe_mask, children)
    )
