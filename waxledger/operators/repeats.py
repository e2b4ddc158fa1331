"""Total and distinct row counts per key, computed with a shared shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.workspace import materialize

# Keys with more rows than this are treated as hot.
HOT_KEY_MIN_ROWS = 50_000
# Caps the hot key list. Any key beyond the cap accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50


def count_rows_by_key(
    df: DataFrame, key_cols: Sequence[str], hot_key_threshold: int = HOT_KEY_MIN_ROWS
) -> dict[str, DataFrame]:
    """Map each column in `key_cols` to a DataFrame of that column, `copies` and `originals`.

    Summed per key value, `copies` is the total row count and `originals` the distinct row count, treating nulls
    as equal. A key value may span several output rows, but hot keys are always aggregated to one. Duplicate rows
    have the same keys, so one shuffle on the first key colocates them and can be reused by a downstream join on
    that key. Only rows with hot keys are partitioned by all columns.
    """
    partition_key = key_cols[0]
    hot_keys = _find_hot_keys(df, partition_key, hot_key_threshold)
    non_null_hot_keys = [value for value in hot_keys if value is not None]
    is_hot = F.when(F.isnull(partition_key), None in hot_keys).otherwise(
        F.col(partition_key).isin(non_null_hot_keys)
    )
    window = Window.partitionBy(partition_key).orderBy(*df.columns)
    is_first_occurrence = F.rank().over(window) == F.row_number().over(window)
    counts_df = df.filter(~is_hot).select(
        *key_cols,
        F.lit(1).alias("copies"),
        is_first_occurrence.cast("int").alias("originals"),
    )
    if hot_keys:
        counts_df = counts_df.union(
            df.filter(is_hot)
            .groupBy(*df.columns)
            .count()
            .select(*key_cols, "count", F.lit(1))
        )
    sum_exprs = [F.sum(name).alias(name) for name in ("copies", "originals")]
    if len(key_cols) == 1:
        return {
            partition_key: (
                counts_df.groupBy(partition_key).agg(*sum_exprs)
                if hot_keys
                else counts_df
            )
        }
    # Aggregate all key columns in one pass and materialize, so the shuffled rows are read only once.
    unpivoted_df = counts_df.select(
        F.posexplode(F.array(*key_cols)).alias("place", "value"), "copies", "originals"
    )
    totals_df = materialize(unpivoted_df.groupBy("place", "value").agg(*sum_exprs))
    return {
        name: totals_df.filter(f"place = {index}").selectExpr(
            f"value AS {name}", "copies", "originals"
        )
        for index, name in enumerate(key_cols)
    }


def _find_hot_keys(df: DataFrame, key_col: str, hot_key_threshold: int) -> list:
    """Detect hot values of `key_col`, including null, by sampling. Sampling error only affects performance."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
    hot_keys_df = (
        df.select(key_col)
        .sample(fraction, seed=0)
        .groupBy(key_col)
        .count()
        .filter(F.col("count") > fraction * hot_key_threshold)
    )
    return [
        row[key_col]
        for row in hot_keys_df.orderBy(F.desc("count"), key_col).take(MAX_HOT_KEYS)
    ]
