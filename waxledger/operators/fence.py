"""An optimization barrier for Spark query plans."""

from pyspark.sql import DataFrame


def optimization_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows with new column attributes, without a shuffle.

    This blocks predicate pushdown, so an expensive upstream expression is not inlined into later filters
    and evaluated again. It also discards Spark's partitioning information and blocks column pruning, so
    select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")
