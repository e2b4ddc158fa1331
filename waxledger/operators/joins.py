"""Join strategies for skewed keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from waxledger.operators.fence import optimization_barrier
from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.small_tables import create_small_dataframe

# A join key is split into tiles when it would produce more output rows than this.
TILE_ROWS = 1_000_000
# Caps the broadcast list of tiled keys. Any other key is joined unsalted and, being smaller than all of
# these, produces less than 1 / MAX_TILED_KEYS of the output.
MAX_TILED_KEYS = 10_000
# Expected number of sampled rows for one side of a square tile. Sets the sampling rate for key size estimates.
_HOT_KEY_SAMPLE_HITS = 50


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to an aggregate with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate on the join key is already partitioned and would skip its shuffle, pinning the hot key to
    one task. The optimization barrier forces that shuffle, at the cost of moving the smaller side again.
    """
    return rows.join(optimization_barrier(lookup), on, how)


def tiled_join(
    join_key: str,
    tables: Sequence[DataFrame],
    within: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
    tasks: int = 0,
) -> DataFrame:
    """Run a many-to-many inner join on `join_key`, optionally restricted to the distinct keys in `within`.

    A key's output size is the product of its row counts, so it can be huge even when AQE sees no skew in
    the input. One pass over the key columns finds these hot keys. Their rows are salted into buckets per
    table, and each combination of buckets is joined as a separate tile. All other keys are joined unsalted,
    in `tasks` partitions if that exceeds the default parallelism; otherwise Spark picks the partition count.
    """
    salt_counts = {
        row[join_key]: _lanes(row["sizes"], tile_rows)
        for row in _find_hot_keys(join_key, tables, tile_rows)
    }
    if within is not None:
        tables = [within, *tables]
        matched_hot_keys = (
            within.join(
                _broadcast_hot_keys(salt_counts, within, join_key), join_key
            ).collect()
            if salt_counts
            else []
        )
        salt_counts = {
            row[join_key]: [1, *salt_counts[row[join_key]]] for row in matched_hot_keys
        }
    non_null_tables = [table.filter(f"{join_key} IS NOT NULL") for table in tables]
    repartition_args = (
        (tasks, join_key)
        if tasks > tables[0].sparkSession.sparkContext.defaultParallelism
        else (join_key,)
    )
    if not salt_counts:
        return _sort_merge_join(
            [table.repartition(*repartition_args) for table in non_null_tables],
            [join_key],
        )
    hot_keys = _broadcast_hot_keys(salt_counts, tables[0], join_key)
    unsalted_result = _sort_merge_join(
        [
            table.join(hot_keys, join_key, "left_anti").repartition(*repartition_args)
            for table in non_null_tables
        ],
        [join_key],
    )
    salted_result = _sort_merge_join(
        [
            _replicate_to_tiles(table, join_key, side, salt_counts)
            for side, table in enumerate(tables)
        ],
        [join_key, "_tile"],
    )
    return unsalted_result.unionByName(salted_result.drop("_tile"))


def _sort_merge_join(tables: Sequence[DataFrame], on: list[str]) -> DataFrame:
    """Sort-merge join co-partitioned tables in one stage. A broadcast join would undo the load balancing."""
    return reduce(lambda left, right: left.join(right.hint("merge"), on), tables)


def _broadcast_hot_keys(
    hot_keys: Iterable, schema_source: DataFrame, join_key: str
) -> DataFrame:
    return F.broadcast(
        create_small_dataframe(
            schema_source.sparkSession,
            [(value,) for value in hot_keys],
            schema_source.select(join_key).schema,
        )
    )


def _find_hot_keys(
    join_key: str, tables: Sequence[DataFrame], tile_rows: int
) -> list[Row]:
    """Return the keys whose estimated output exceeds `tile_rows`, with their per-table row counts as `sizes`.

    The estimates only affect salting, never the join result.
    """
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / math.sqrt(tile_rows))
    sides = range(len(tables))
    keys = reduce(
        DataFrame.union,
        (tables[side].selectExpr(join_key, f"{side} AS _side") for side in sides),
    )
    # The first two sample hits may be due to chance, so they are not scaled up.
    size_exprs = [
        f"greatest(1D, (count_if(_side = {side}) - 2) / {sample_fraction}D + 2)"
        for side in sides
    ]
    return (
        keys.sample(sample_fraction, seed=0)
        .groupBy(join_key)
        .agg(
            F.expr(f"array({', '.join(size_exprs)}) AS sizes"),
            F.expr(f"{' * '.join(size_exprs)} AS output"),
        )
        .filter(f"{join_key} IS NOT NULL AND output > {tile_rows}")
        .orderBy(F.desc("output"), join_key)
        .take(MAX_TILED_KEYS)
    )


def _lanes(sizes: list[float], tile_rows: int) -> list[int]:
    """Return the salt bucket count per table, halving the tile's largest dimension until it fits in `tile_rows`."""
    salt_counts = [1] * len(sizes)
    while math.prod(sizes) > tile_rows * math.prod(salt_counts):
        salt_counts[
            max(range(len(sizes)), key=lambda side: sizes[side] / salt_counts[side])
        ] *= 2
    return salt_counts


def _replicate_to_tiles(
    table: DataFrame, join_key: str, side: int, salt_counts: dict[object, list[int]]
) -> DataFrame:
    """Replicate each hot-key row to every tile of its salt bucket. A tile id has one mixed-radix digit per table."""
    tile_layout = create_small_dataframe(
        table.sparkSession,
        [
            (value, counts[side], math.prod(counts[:side]), math.prod(counts))
            for value, counts in salt_counts.items()
        ],
        f"{join_key} {table.schema[join_key].dataType.simpleString()}, _lanes long, _stride long, _tiles long",
    )
    # Hashing the partition id spreads out duplicate rows and, unlike a random salt, is stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *table.columns), "_lanes")
    tile_expr = (
        "(_copy DIV _stride * _lanes + _lane) * _stride + _copy % _stride AS _tile"
    )
    replicated = (
        table.join(F.broadcast(tile_layout), join_key)
        .withColumn("_lane", salt)
        .selectExpr("*", "explode(sequence(0L, _tiles DIV _lanes - 1)) AS _copy")
        .select(*table.columns, F.expr(tile_expr))
    )
    return repartition_by_key(replicated, join_key, "_tile")
