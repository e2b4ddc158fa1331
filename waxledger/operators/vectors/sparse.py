"""Conversion of long-format counts to sparse vectors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.operators.fence import optimization_barrier
from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.ranking import build_value_index
from waxledger.workspace import materialize

_DENSE_CELLS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class CountMatrix:
    """A sparse matrix with one row per `key`.

    `cells` has the key, `feature_index`, `feature` and `count`. `features` has `feature` and
    `feature_index`, a zero-based index in ascending feature order, with null first.
    """

    key: str
    cells: DataFrame
    features: DataFrame

    @cached_property
    def width(self) -> int:
        return self.features.count()

    def unit_cells(self) -> DataFrame:
        return with_l2_normalized_weights(self.cells, self.key)

    def unit_vectors(self) -> DataFrame:
        """Return one row per key, with the `indices` and `weights` of its unit vector."""
        return self._gather(self.unit_cells(), "weight", "weights")

    def count_vectors(self) -> DataFrame:
        """Return one row per key, with the `indices` and `counts` of its features."""
        return self._gather(self.cells, "count", "counts")

    @cached_property
    def dense(self) -> DataFrame:
        """One row per key, with a dense `counts` array in which missing features are 0."""
        gap_expr = "index - coalesce(get(indices, place - 1), -1) - 1"
        runs_expr = f"transform(indices, (index, place) -> array_append(array_repeat(0L, {gap_expr}), counts[place]))"
        padding_expr = f"array_repeat(0L, {self.width - 1} - array_max(indices))"
        sparse = materialize(self.count_vectors())
        vectors = repartition_by_key(
            sparse, self.key, tasks=sparse.count() * self.width / _DENSE_CELLS_PER_TASK
        )
        return vectors.selectExpr(
            self.key, f"concat(flatten({runs_expr}), {padding_expr}) AS counts"
        )

    def wide(self) -> tuple[DataFrame, DataFrame]:
        """Return a table with one column per feature, and a mapping from each `column` to its `feature`.

        Columns are named by index, because Spark cannot distinguish names that differ only in case.
        """
        columns = (f"counts[{index}] AS feature_{index}" for index in range(self.width))
        column_mapping = self.features.selectExpr(
            "concat('feature_', feature_index) AS column", "feature"
        )
        return (
            optimization_barrier(self.dense).selectExpr(self.key, *columns),
            column_mapping,
        )

    def _gather(
        self, cells: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        entries = F.sort_array(
            F.collect_list(F.struct("feature_index", value_column))
        ).alias("entries")
        aggregated = cells.groupBy(self.key).agg(entries)
        return aggregated.selectExpr(
            self.key,
            "entries.feature_index AS indices",
            f"entries.{value_column} AS {output_column}",
        )


def build_count_matrix(df: DataFrame, key: str) -> CountMatrix:
    """Sum `count` by `key` and `feature`. Null is treated as a regular feature value."""
    summed = materialize(df.groupBy(key, "feature").agg(F.sum("count").alias("count")))
    features = build_value_index(summed, "feature", "feature_index")
    indexed = summed.join(
        features.withColumnRenamed("feature", "_feature"),
        F.expr("feature <=> _feature"),
    )
    return CountMatrix(
        key, indexed.select(key, "feature_index", "feature", "count"), features
    )


def with_l2_normalized_weights(cells: DataFrame, key: str) -> DataFrame:
    """Add `weight`, the `count` values L2-normalized per key. Zeros stay zero.

    Expects at most one row per key and feature. Dividing before taking the square root gives proportional
    counts exactly the same weights.
    """
    squared_count = F.pow("count", 2)
    squared_weight = F.try_divide(
        squared_count, F.sum(squared_count).over(Window.partitionBy(key))
    )
    return cells.withColumn(
        "weight", F.coalesce(F.signum("count") * F.sqrt(squared_weight), F.lit(0.0))
    )


def hashed_unit_vectors(counts: DataFrame, key: str) -> DataFrame:
    """Like `CountMatrix.unit_vectors`, for searches and reductions that need no feature index.

    Dimensions are identified by a 64-bit hash of the feature. `counts` must be pre-aggregated, since
    all rows of a key are shuffled to one partition.
    """
    summed = (
        counts.repartition(key)
        .groupBy(key, F.expr("xxhash64(feature) AS index"))
        .agg(F.expr("sum(count) AS n"))
    )
    aggregated = summed.groupBy(key).agg(
        F.expr("sort_array(collect_list(struct(index, n))) AS entries"),
        F.expr("sum(pow(n, 2)) AS squares"),
    )
    weights_expr = "transform(entries.n, n -> coalesce(signum(n) * sqrt(try_divide(pow(n, 2), squares)), 0)) AS weights"
    return aggregated.selectExpr(key, "entries.index AS indices", weights_expr)
