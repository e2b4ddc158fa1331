"""Exact histogram-based quantiles for integer measures, such as counts and seconds.

Rows are aggregated by value before sorting. Non-negative integers that sum to N have at most about
sqrt(2N) distinct values, so the histogram stays small even for very large groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram with one row per group and non-null value of `value_col`.

    `frequency` is the row count for the value, `cumulative` is the running total, and `total` is the group total.
    """
    group_window = Window.partitionBy(*group_cols)
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    return counts_df.withColumns(
        {
            "cumulative": F.sum("frequency").over(group_window.orderBy(value_col)),
            "total": F.sum("frequency").over(group_window),
        }
    )


def nearest_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate a `histogram` to the value at the sorted position nearest to (n - 1) * quantile."""
    return _value_at(value_col, F.floor((F.col("total") - 1) * quantile + 0.5))


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate a `histogram` to the linearly interpolated value at position (n - 1) * quantile."""
    position = (F.col("total") - 1) * quantile
    lower = _value_at(value_col, F.floor(position))
    upper = _value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def filter_below_quantile(df: DataFrame, value_col: str, quantile: float) -> DataFrame:
    """Keep rows where `value_col` is strictly below its nearest quantile. Returns no rows if all values are equal."""
    threshold_df = histogram(df, value_col).agg(nearest_quantile(value_col, quantile))
    return df.filter(F.col(value_col) < threshold_df.scalar())


def _value_at(value_col: str, position: Column) -> Column:
    return F.min(F.when(F.col("cumulative") > position, F.col(value_col)))
