"""Bloom filter anti join for removing keys from a large table without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join

# The broadcast filter is capped at 2^19 64-bit words, regardless of the number of keys.
WORD_BITS = 19
_BITS_PER_KEY = 3


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, word_bits: int = WORD_BITS
) -> DataFrame:
    """Return the rows of `df` whose `join_key` is null or absent from `keys_df` (an exact anti join).

    A Bloom filter identifies most non-matching rows map-side. Only possible matches are shuffled and
    joined, so a saturated filter affects performance but not correctness. `df` is scanned twice.
    """
    keys_df = (
        keys_df.select(
            F.col(join_key).try_cast(df.schema[join_key].dataType).alias(join_key)
        )
        .dropna()
        .distinct()
    )
    word_index = F.shiftrightunsigned(F.xxhash64(join_key), 64 - word_bits).alias(
        "_word"
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({join_key}), {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter_df = keys_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    is_absent = F.expr(
        f"{join_key} IS NULL OR _bits IS NULL OR (({bitmask_sql}) & ~_bits) <> 0"
    )
    unmatched_df, candidates_df = (
        probed_df.filter(condition).select(df.columns)
        for condition in (is_absent, ~is_absent)
    )
    # The barrier stops Spark from running the anti join before the Bloom filter.
    return unmatched_df.unionByName(
        lookup_join(optimization_barrier(candidates_df), keys_df, join_key, "left_anti")
    )
