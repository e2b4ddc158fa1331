"""Processing of the sites in each partition (`part`) in blocks of bounded size, regardless of partition size."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key

_TILE = ("part", "shard", "lane")
# Tiles are hash-partitioned across tasks, so extra tasks reduce collisions.
_TASKS_PER_TILE = 2

# Compares a tile's queries (visitors) with its targets (residents). Both are non-empty and sorted by `site`.
Kernel = Callable[[pa.Table, pa.Table], pa.Table]


def extend_schema(df: DataFrame, extra_columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_columns_ddl)])


def apply_in_blocks(
    sites: DataFrame,
    block_rows: int,
    action: Callable[[pa.Table], pa.Table],
    extra_columns_ddl: str,
    estimated_blocks: float = math.inf,
) -> DataFrame:
    """Apply `action` to each block of a partition's sites. It must append the columns in `extra_columns_ddl`.

    `estimated_blocks` only affects the number of tasks.
    """
    shard_counts = sites.groupBy("part").agg(
        F.expr(f"ceil(count(*) / {block_rows}) AS shard")
    )
    sharded = lookup_join(sites, shard_counts, "part").withColumn(
        "shard", F.expr("pmod(xxhash64(site), shard)")
    )
    grouped = repartition_by_key(
        sharded, "part", "shard", tasks=_TASKS_PER_TILE * estimated_blocks
    ).groupBy("part", "shard")
    return grouped.applyInArrow(action, extend_schema(sharded, extra_columns_ddl)).drop(
        "shard"
    )


def apply_in_tiles(
    queries: DataFrame,
    targets: DataFrame,
    block_rows: int,
    kernel: Kernel,
    schema: StructType | str,
    estimated_tiles: float = math.inf,
) -> DataFrame:
    """Hash each partition's targets into shards and queries into lanes, and apply `kernel` to each (shard, lane) tile.

    A partition with at most `block_rows` targets has one shard. `estimated_tiles` only affects the number of tasks.
    """
    combined = queries.selectExpr("part", "true AS visits").union(
        targets.selectExpr("part", "false")
    )
    lane_count = F.expr(f"ceil(count_if(visits) / {block_rows}) AS lanes")
    shard_count = F.expr(f"ceil(count_if(NOT visits) / {block_rows}) AS shards")
    grid = (
        combined.groupBy("part")
        .agg(lane_count, shard_count)
        .filter("lanes > 0 AND shards > 0")
    )

    def group_by_tile(
        df: DataFrame, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(site), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replication_axis}s - 1)) AS {replication_axis}",
        )
        replicated = lookup_join(df, grid, "part").selectExpr(*df.columns, *tile_exprs)
        # Assign new attribute ids to avoid ambiguous columns when both sides of the cogroup come from one table.
        return repartition_by_key(
            replicated.toDF(*replicated.columns),
            *_TILE,
            tasks=_TASKS_PER_TILE * estimated_tiles,
        ).groupBy(*_TILE)

    def apply_kernel(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and target_block.num_rows):
            return pa.table({})
        return kernel(
            *(
                block.drop_columns(["shard", "lane"]).sort_by("site")
                for block in (query_block, target_block)
            )
        )

    return (
        group_by_tile(queries, "lane", "shard")
        .cogroup(group_by_tile(targets, "shard", "lane"))
        .applyInArrow(apply_kernel, schema)
    )
