import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan, collect_sorted
from waxledger.operators.joins import lookup_join, tiled_join
from waxledger.operators.overlaps import memberships, compute_set_overlaps


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("tile_rows", [10**6, 50, 1])
def test_tiled_join_matches_inner_join(spark, tile_rows):
    rng = random.Random(1)
    keys = [None, 1, 1, 1, 1, 2, 3, 4, 5, 6]
    a_df, b_df, c_df = (
        make_df(
            spark,
            [(rng.choice(keys), rng.choice([None, 1, 2])) for _ in range(size)],
            f"k bigint, {name} int",
        )
        for name, size in [("a", 60), ("b", 25), ("c", 12)]
    )
    keys_df = make_df(spark, [(1,), (2,), (3,), (9,)], "k bigint")
    expected_df = keys_df.join(a_df, "k").join(b_df, "k").join(c_df, "k")
    assert collect_sorted(
        tiled_join("k", [a_df, b_df, c_df], keys_df, tile_rows)
    ) == collect_sorted(expected_df)


def test_tiled_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_large
):
    left_df, right_df = (
        spark.range(0, 400, 1, 16).selectExpr("7L AS k", f"0 AS {name}")
        for name in "ab"
    )
    joined_df = tiled_join("k", [left_df, right_df], tile_rows=1000)
    assert joined_df.count() == 400 * 400
    assert largest_partition_share(joined_df) < 0.3


def test_tiled_join_tiles_hot_key_only_when_in_key_filter(spark, as_if_large):
    left_df, right_df = (
        spark.range(60).selectExpr("IF(id < 50, 0, id) AS k", f"id AS {name}")
        for name in "ab"
    )
    for keys, expected_count, is_tiled in [
        ([55, 56], 2, False),
        ([0, 55], 50 * 50 + 1, True),
    ]:
        joined_df = tiled_join(
            "k",
            [left_df, right_df],
            make_df(spark, list(zip(keys)), "k bigint"),
            tile_rows=100,
        )
        assert ("_tile" in physical_plan(joined_df)) == is_tiled
        assert joined_df.count() == expected_count


def test_lookup_join_allows_aqe_skew_join_optimization(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "id", "IF(id % 4 > 0, 0, id) AS k"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), "k")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_set_overlaps_match_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    rows = [
        (rng.randrange(40), rng.choice([0, 0, 0, 1, 1, 2, *range(3, 30)]))
        for _ in range(300)
    ]
    sets = defaultdict(set)
    for owner, element in rows:
        sets[owner].add(element)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    members_df = memberships(
        make_df(spark, [*rows, (None, 0), (1, None), (2, None)], "o int, e int"),
        "o",
        "e",
    )
    assert (
        collect_sorted(compute_set_overlaps(members_df, min_shared, tile_rows=30))
        == expected
    )
