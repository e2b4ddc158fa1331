import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, physical_plan, collect_sorted
from waxledger.operators.quantiles import (
    filter_below_quantile,
    histogram,
    interpolated_quantile,
    nearest_quantile,
)
from waxledger.operators.ranking import top_per_key, build_value_index, with_row_numbers


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large, size):
    df = spark.range(size).selectExpr("id", "IF(id % 3 = 0, 0, id % 17) AS score")
    numbered_df = with_row_numbers(df, [F.desc("score"), "id"], "place")
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert collect_sorted(numbered_df, "place", "id") == [
        (row_num, row.id) for row_num, row in enumerate(expected, 1)
    ]


def test_value_index_orders_by_code_point_with_nulls_first(spark):
    values = [None, "", "B", "a", "\uffee", "𝄞"]
    df = make_df(spark, [(value,) for value in values[::-1] * 2], "value string")
    assert collect_sorted(
        build_value_index(df, "value", "code"), "code", "value"
    ) == list(enumerate(values))


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS k"), ["k"], [F.desc("id")], 2
    )
    assert collect_sorted(top_df, "k", "rank", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=60),
    st.sampled_from([0.0, 0.5, 0.9, 0.99, 1.0]),
)
def test_histogram_quantiles_match_exact_quantiles(spark, values, quantile):
    histogram_df = histogram(
        make_df(spark, [(value,) for value in [*values, None]], "v bigint"), "v"
    )
    nearest, linear = histogram_df.agg(
        nearest_quantile("v", quantile), interpolated_quantile("v", quantile)
    ).first()
    assert nearest == sorted(values)[math.floor((len(values) - 1) * quantile + 0.5)]
    assert linear == pytest.approx(np.quantile(values, quantile))


def test_filter_below_quantile_excludes_threshold_value(spark):
    assert filter_below_quantile(spark.range(1, 161), "id", 0.99).count() == 157
    assert filter_below_quantile(
        spark.range(50).selectExpr("7 AS v"), "v", 0.99
    ).isEmpty()
