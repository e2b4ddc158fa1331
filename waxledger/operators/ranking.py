"""Per-group ranking and global row numbering without a single-task bottleneck."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waxledger.functions.values import look_up
from waxledger.workspace import materialize

Columns = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def top_per_key(
    df: DataFrame,
    key_cols: Columns,
    order_by: Columns,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based rank in `rank_col`.

    Spark pushes the `row_number` limit below the shuffle, so each map task emits at most `limit`
    rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, key_cols: Columns, order_by: Columns) -> DataFrame:
    return top_per_key(df, key_cols, order_by, 1, "_rank").drop("_rank")


def with_sort_ids(df: DataFrame, order_by: Columns, output_col: str) -> DataFrame:
    """Add non-negative IDs that increase in sort order but may have gaps. `order_by` must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )


def with_row_numbers(
    df: DataFrame, order_by: Columns, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in sort order. `order_by` must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected to the driver, to compute offsets.
    """
    sorted_df = with_sort_ids(df, order_by, output_col)
    if len(sorted_df.inputFiles()) <= 1:
        return sorted_df.withColumn(output_col, F.col(output_col) + start)
    partition_id = F.shiftright(output_col, _ROW_BITS)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_index = F.col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        output_col, look_up(list(offsets), partition_id) + row_index
    )


def build_value_index(
    df: DataFrame, value_col: str, output_col: str, start: int = 0
) -> DataFrame:
    """Map the distinct values of `value_col` to consecutive integer codes, in ascending order with null first."""
    indexed_df = with_row_numbers(
        df.select(value_col).distinct(), [value_col], output_col, start
    )
    return indexed_df.withColumn(output_col, F.col(output_col).cast("int"))
