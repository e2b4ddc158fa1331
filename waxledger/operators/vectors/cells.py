"""Voronoi partitioning of vectors, used to prune cells during neighbour search.

Each vector is assigned to the cell of its nearest centroid. A lower bound on its distance to the vectors in
another cell determines whether that cell must be probed (based on Lu, Shen, Chen and Ooi, VLDB 2012). The
centroids affect only pruning efficiency, not the result. Oversized cells are split into smaller partitions.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.small_tables import create_small_dataframe
from waxledger.operators.vectors.blocks import (
    to_block,
    iter_distance_chunks,
    to_masked_list_array,
)
from waxledger.operators.vectors.centres import (
    SAMPLES_PER_CENTROID,
    DISTANCE_TOLERANCE,
    fit_centroids,
    spans,
)
from waxledger.operators.vectors.parts import (
    route_to_leaf_partitions,
    split_oversized_partitions,
)
from waxledger.operators.vectors.points import VECTOR_COLUMNS
from waxledger.operators.vectors.tiles import (
    Kernel,
    extend_schema,
    apply_in_blocks,
    apply_in_tiles,
)
from waxledger.workspace import materialize

_MIN_CELLS = 4


@dataclass(frozen=True)
class SearchOptions:
    """Neighbour search options. Each task compares about `block_rows` queries with `block_rows` targets.

    `probes` limits each vector to that many of its nearest cells, making the search approximate and its
    cost independent of how well the cells are separated. `recall` sets a target fraction of true
    neighbours, and the search calibrates the number of probes to meet it.

    `max_cells` limits the size of the broadcast cell geometry, by default to a few 8 MB matrices.
    """

    block_rows: int = 2048
    probes: int | None = None
    recall: float | None = None
    seed: int = 42
    max_cells: int = 1024


@dataclass(frozen=True)
class Cells:
    """An index of materialized `sites` with their `cell` and `part`, the cell `sizes`, and the subpartition `levels`."""

    sites: DataFrame
    sizes: np.ndarray
    search: SearchOptions
    geometry: Broadcast
    levels: list[DataFrame]

    def with_sites(self, sites_df: DataFrame) -> "Cells":
        """Return a copy backed by `sites_df`, which must contain the same sites but may have different columns."""
        return replace(self, sites=materialize(sites_df))

    def place(self, queries_df: DataFrame) -> DataFrame:
        """Assign each site in the materialized `queries_df` to the `cell` of its nearest centroid."""
        return _assign_cells(queries_df, self.geometry)

    def compare_within(
        self, queries_df: DataFrame, kernel: Kernel, schema: str
    ) -> DataFrame:
        """Compare each query with the indexed sites in its own partition. Queries must already have a `cell`."""
        return self._compare(queries_df.withColumn("reach", F.lit(0.0)), kernel, schema)

    def map_blocks(
        self, func: Callable[[pa.Table], pa.Table], added_schema: str
    ) -> DataFrame:
        """Apply `func` to each block of sites within a partition. It must append the columns in `added_schema`."""
        return apply_in_blocks(
            self.sites,
            self.search.block_rows,
            func,
            added_schema,
            self.blocks(self.sizes).sum(),
        )

    def compare_in_reach(
        self,
        queries_df: DataFrame,
        kernel: Kernel,
        schema: str,
        cell_radii: np.ndarray | None = None,
    ) -> DataFrame:
        """Compare each query with every partition that may contain a vector within its search radius (`reach`).

        `cell_radii[p, q]` is the minimum search radius for queries in cell p when probing cell q.
        """
        geometry = self.geometry
        probes = self.search.probes
        num_cells = len(self.sizes)
        min_radii = np.zeros((num_cells, 1)) if cell_radii is None else cell_radii
        min_radii_broadcast = queries_df.sparkSession.sparkContext.broadcast(min_radii)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk, sq_distances in _iter_centroid_distances(batches, geometry):
                probe_cells = _select_probe_cells(
                    chunk,
                    sq_distances,
                    geometry.value,
                    min_radii_broadcast.value,
                    probes,
                )
                yield chunk.append_column("targets", probe_cells)

        targets_schema = "targets array<struct<cell: int, reach: double>>"
        routed_df = materialize(
            queries_df.mapInArrow(
                route_batches, extend_schema(queries_df, targets_schema)
            ).drop("cell", "reach")
        )
        return self._compare(
            routed_df.selectExpr("*", "inline(targets)").drop("targets"), kernel, schema
        )

    def _compare(self, probes_df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        num_tiles = self.blocks(self.sizes) @ self.blocks(
            _cell_sizes(probes_df, len(self.sizes))
        )
        routed_df = route_to_leaf_partitions(
            _with_part_column(probes_df), self.levels, self.search.block_rows
        )
        return apply_in_tiles(
            routed_df, self.sites, self.search.block_rows, kernel, schema, num_tiles
        )

    def blocks(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of blocks needed for each vector count, with a minimum of one."""
        return np.maximum(1, np.ceil(counts / self.search.block_rows))


def partition_into_cells(sites_df: DataFrame, options: SearchOptions) -> Cells:
    """Split the materialized `sites_df` into partitions of about half a block each."""
    spark = sites_df.sparkSession
    count = min(
        options.max_cells,
        max(_MIN_CELLS, math.ceil(2 * sites_df.count() / options.block_rows)),
    )
    randomized_df = sites_df.orderBy(
        F.xxhash64(*VECTOR_COLUMNS, F.lit(options.seed)), "site"
    ).select(*VECTOR_COLUMNS)
    centroids = fit_centroids(
        randomized_df.limit(count * SAMPLES_PER_CENTROID).toArrow(), count
    )
    base_geometry = spark.sparkContext.broadcast(
        {"centres": centroids, "spans": spans(centroids)}
    )
    assigned_df = _assign_cells(sites_df, base_geometry)
    geometry = spark.sparkContext.broadcast(
        base_geometry.value
        | {"margins": _compute_cell_margins(assigned_df, base_geometry)}
    )
    sizes = _cell_sizes(assigned_df, centroids.num_rows)
    sizes_df = create_small_dataframe(
        spark, list(enumerate(sizes.tolist())), "cell bigint, size bigint"
    )
    partitioned_df, levels = split_oversized_partitions(
        _with_part_column(assigned_df),
        _with_part_column(sizes_df).drop("cell"),
        options.block_rows,
        options.seed,
    )
    return Cells(partitioned_df, sizes, options, geometry, levels)


def _with_part_column(df: DataFrame) -> DataFrame:
    return df.withColumn("part", F.col("cell").cast("string"))


def _iter_centroid_distances(
    batches: Iterator[pa.RecordBatch], geometry: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of sites with their squared distances to every centroid."""
    centroids = to_block(geometry.value["centres"])
    for batch in batches:
        for rows, sq_distances in iter_distance_chunks(to_block(batch), centroids):
            yield batch[rows], sq_distances


def _assign_cells(sites_df: DataFrame, geometry: Broadcast) -> DataFrame:
    def assign_nearest_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, sq_distances in _iter_centroid_distances(batches, geometry):
            yield chunk.append_column(
                "cell", pa.array(sq_distances.argmin(axis=1), pa.int32())
            )

    return materialize(
        sites_df.mapInArrow(assign_nearest_cell, extend_schema(sites_df, "cell int"))
    )


def _compute_cell_margins(assigned_df: DataFrame, geometry: Broadcast) -> np.ndarray:
    """Compute `margins[q, p]`, the minimum distance from cell q's sites to the hyperplane bisecting centroids q and p.

    Empty cells have infinite margins.
    """
    num_cells = geometry.value["centres"].num_rows

    def compute_partial_minima(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        min_excess = np.full((num_cells, num_cells), np.inf)
        for chunk, sq_distances in _iter_centroid_distances(batches, geometry):
            np.minimum.at(
                min_excess,
                chunk["cell"].to_numpy(),
                _excess_squared_distances(chunk, sq_distances),
            )
        flat_indices = np.flatnonzero(np.isfinite(min_excess))
        yield pa.record_batch(
            {"place": flat_indices, "excess": min_excess.ravel()[flat_indices]}
        )

    partial_minima_df = assigned_df.mapInArrow(
        compute_partial_minima, "place bigint, excess double"
    )
    minima = (
        partial_minima_df.groupBy("place")
        .agg(F.min("excess").alias("excess"))
        .toArrow()
    )
    excess = np.full((num_cells, num_cells), np.inf)
    excess.ravel()[minima["place"].to_numpy()] = minima["excess"].to_numpy()
    return excess / geometry.value["spans"]


def _excess_squared_distances(
    batch: pa.RecordBatch, sq_distances: np.ndarray
) -> np.ndarray:
    """Return each site's squared distance to every centroid minus the squared distance to its assigned centroid."""
    return sq_distances - np.take_along_axis(
        sq_distances, batch["cell"].to_numpy()[:, None], axis=1
    )


def _select_probe_cells(
    batch: pa.RecordBatch,
    sq_distances: np.ndarray,
    geometry: dict,
    min_radii: np.ndarray,
    probes: int | None,
) -> pa.Array:
    """Return the cells to probe and their search radii, pruning on distance to the bisector plus the cell's margin."""
    cells = batch["cell"].to_numpy()
    excess = _excess_squared_distances(batch, sq_distances)
    lower_bounds = excess / geometry["spans"][cells] + geometry["margins"].T[cells]
    radii = np.broadcast_to(
        np.maximum(batch["reach"].to_numpy()[:, None], min_radii[cells]),
        lower_bounds.shape,
    )
    should_probe = (lower_bounds <= radii + DISTANCE_TOLERANCE) & np.isfinite(
        lower_bounds
    )
    if probes and probes < excess.shape[1]:
        within_probe_limit = excess <= np.maximum(
            np.partition(excess, probes - 1, axis=1)[:, [probes - 1]], 0
        )
        # A site with too few neighbours in its own partition has an infinite radius and must bypass the probe limit.
        should_probe &= (
            within_probe_limit | np.isinf(batch["reach"].to_numpy())[:, None]
        )
    probe_cells = pa.StructArray.from_arrays(
        [np.nonzero(should_probe)[1].astype(np.int32), radii[should_probe]],
        ["cell", "reach"],
    )
    return to_masked_list_array(should_probe, probe_cells)


def _cell_sizes(df: DataFrame, count: int) -> np.ndarray:
    sizes = dict(df.groupBy("cell").count().collect())
    return np.array([sizes.get(cell, 0) for cell in range(count)])
