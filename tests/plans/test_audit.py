"""Test the referential integrity audit's shuffles, and that hot keys change its plan but not its counts."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import catalog, physical_plan, collect_sorted
from waxledger.operators.repeats import count_rows_by_key
from waxledger.plans.quality import audit_referential_integrity
from waxledger.sources.catalog import Catalog


def test_each_join_side_is_shuffled_once_by_join_key_only(
    spark, awkward_dir, as_if_large
):
    plan = physical_plan(audit_referential_integrity(Catalog(spark, awkward_dir)))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert len(shuffle_keys) == 2 * 9
    assert all(re.fullmatch(r"(release|artist)_id#\d+L", key) for key in shuffle_keys)


@pytest.mark.parametrize("hot_rows", [1, 2, 100])
def test_null_and_duplicate_counts_are_independent_of_hot_key_threshold(
    spark, hot_rows
):
    tables = catalog(
        spark,
        releases=[(1,), (2,)],
        artist=[(7,), (8,), (8,), (9,)],
        release_artist=[
            (1, 7),
            (1, 7),
            (1, None),
            (3, 8),
            (3, 8),
            (None, 6),
            (None, 6),
            (None, 7),
            (None, None),
        ],
        release_genre=[
            (1, 1, "Pop"),
            (2, 1, "Pop"),
            (3, 1, "pop"),
            (4, 1, None),
            (5, 1, None),
            (6, 1, ""),
            (7, None),
        ],
    )
    actual = {
        (child, column): counts
        for child, column, *counts in collect_sorted(
            audit_referential_integrity(tables, hot_rows)
        )
    }
    assert actual["release_artist", "release_id"] == [9, 4, 2, 3, 1]
    # A duplicate parent key fans out the join, so its child rows are counted twice.
    assert actual["release_artist", "artist_id"] == [11, 2, 2, 4, 1]
    assert actual["release_genre", "release_id"] == [7, 1, 0, 2, 1]
    assert actual["release_track", "release_id"] == [0, 0, 0, 0, 2]


@pytest.mark.parametrize("hot", [0, None])
def test_hot_key_is_aggregated_to_one_row_before_join(spark, hot):
    skewed_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id")).alias("key"), "id"
    )
    counts_df = count_rows_by_key(skewed_df, ["key"])["key"]
    assert collect_sorted(counts_df.filter(F.col("key").eqNullSafe(hot))) == [
        (hot, 100_000, 100_000)
    ]
