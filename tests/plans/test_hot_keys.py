"""Test that jobs scale with input size under data skew, where one key accounts for most rows."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import catalog, make_df, physical_plan, collect_sorted
from waxledger.operators.graph.pagerank import pagerank
from waxledger.operators.voting import predict_top_targets, fit_voting_model
from waxledger.plans import enrichment, refresh
from waxledger.plans.rollup import artist_rollup
from waxledger.plans.tags import artist_label_releases
from waxledger.sources.csv_records import parse_catalog_tables
from waxledger.sources.schemas import get_table_schema
from waxledger.sources.versioned import VersionedTable


def test_pagerank_handles_clique_with_five_billion_edges(spark):
    scores_df = pagerank(
        spark.range(100_000).selectExpr("id AS owner", "0L AS element")
    )
    assert scores_df.selectExpr(
        "count(*)", "min(score)", "max(score)"
    ).first() == pytest.approx((100_000, 1e-5, 1e-5))


def test_skewed_artist_label_join_is_spread_across_partitions(spark, as_if_large):
    base_df = spark.range(4_000).withColumn("release_id", F.lit(1).cast("bigint"))
    credits_df = base_df.selectExpr(
        "release_id", "1000 + id AS artist_id", "0L AS extra", "1 + id AS position"
    )
    joined_df = artist_label_releases(
        credits_df, base_df.selectExpr("release_id", "'Label ' || id AS label_name")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_000**2
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_prediction_shuffles_by_item_once_after_partial_aggregation(spark, as_if_large):
    signals_df = make_df(
        spark, [(1, "a"), (2, "a"), (2, "b")], "item bigint, signal string"
    )
    model = fit_voting_model(
        signals_df, make_df(spark, [(1, "Jazz")], "item bigint, target string")
    )
    plan_steps = re.findall(
        r"MapInArrow|(?<=Exchange hashpartitioning\()[a-z]+",
        physical_plan(predict_top_targets(signals_df, model, 1)),
    )
    assert plan_steps == ["MapInArrow", "item", "MapInArrow", "signal", "signal"]


def test_refresh_parses_only_tracks_of_affected_artists(spark, tmp_path, monkeypatch):
    base_tables = catalog(
        spark,
        releases=[(release_id, None, None, None, 0) for release_id in (1, 2, 3)],
        release_artist=[(1, 10), (2, 10), (3, 30)],
        release_track=[(1,), (2,), *[(3,)] * 100],
    )
    records = [
        (0, "release_genre.csv", "release_id,genre"),
        (1, "release_genre.csv", "2,Jazz"),
    ]
    delivery = parse_catalog_tables(
        make_df(spark, records, get_table_schema("csv_records")), refresh.ROLLUP_INPUTS
    )
    rollup_table = VersionedTable(spark, str(tmp_path), ["artist_id"])
    rollup_table.replace(artist_rollup(enrichment.detailed_releases(base_tables)))
    parsed_release_ids = []
    original_playing_times = enrichment.playing_times

    def spy_playing_times(tracks):
        parsed_release_ids.extend(collect_sorted(tracks, "release_id"))
        return original_playing_times(tracks)

    monkeypatch.setattr(enrichment, "playing_times", spy_playing_times)
    refresh.refresh_artist_rollup(rollup_table, base_tables, delivery)
    assert parsed_release_ids == [(1,), (2,)]
