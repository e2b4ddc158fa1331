"""Null-preserving aggregates that are deterministic regardless of partitioning.

Spark's list, set and distinct aggregates skip nulls and depend on input order. Wrapping each value in a
struct preserves nulls and provides an explicit sort order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_ordered_list(value: Column | str, order_by: str) -> Column:
    """Collect the group's values sorted by `order_by`, including duplicates and nulls."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("_value"))))[
        "_value"
    ]


def collect_sorted_set(column: str) -> Column:
    """Collect the group's distinct values in ascending order, with null first if present."""
    return F.sort_array(F.collect_set(F.struct(column)))[column]


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values, treating null as a value."""
    return F.count_distinct(F.struct(column))


def top_by_weight(weight_col: str, *columns: str) -> Column:
    """Return a struct of `columns` from the row with the highest weight, breaking ties by `columns` ascending."""
    return F.min_by(F.struct(*columns), F.struct(F.negative(weight_col), *columns))


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def to_fixed_point(fraction: Column) -> Column:
    """Cast a fraction to a fixed-point decimal so that sums are exact and independent of row order."""
    return fraction.cast("decimal(28, 18)")
