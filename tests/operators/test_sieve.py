import pytest

from tests.support import make_df, collect_sorted
from waxledger.operators import sieve
from waxledger.plans.deliveries import replace_children


@pytest.mark.parametrize("word_bits", [1, sieve.WORD_BITS])
def test_bloom_anti_join_matches_left_anti_join_regardless_of_filter_saturation(
    spark, word_bits
):
    df = make_df(
        spark,
        [(key, "row") for key in [None, *range(-300, 300)] * 2],
        "k bigint, text string",
    )
    keys_df = make_df(spark, list(zip([None, 4, 4, *range(-200, 400, 3)])), "k int")
    assert collect_sorted(
        sieve.bloom_anti_join(df, keys_df, "k", word_bits)
    ) == collect_sorted(df.join(keys_df, "k", "left_anti"))


def test_merge_shuffles_only_stored_rows_that_may_be_replaced(spark, as_if_large):
    stored_df = spark.range(0, 20_000, 1, 1).selectExpr("id AS release_id")
    incoming_df = spark.range(0, 20_000, 20).selectExpr(
        "id AS release_id", "id AS record_id"
    )
    merged_df = replace_children(stored_df, incoming_df).selectExpr(
        "origin", "spark_partition_id() AS task"
    )
    partition_sizes = [
        size
        for _, size in merged_df.filter("origin = 'stored'")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 19_000
    assert max(partition_sizes) > 18_900
