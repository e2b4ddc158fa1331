"""Test that incremental updates match full rebuilds, write only changed rows and are idempotent."""

from tests.support import assert_matches_sql, catalog, make_df, collect_sorted
from waxledger.plans import deliveries, refresh
from waxledger.plans.enrichment import detailed_releases
from waxledger.plans.rollup import artist_rollup
from waxledger.queries import deliveries as queries
from waxledger.queries.editions import DEDUP_RELEASES_SQL
from waxledger.queries.tempo import release_tempo_estimates
from waxledger.sources.catalog import Catalog
from waxledger.sources.csv_records import parse_catalog_tables
from waxledger.sources.schemas import get_table_schema
from waxledger.sources.versioned import VersionedTable


def test_delivery_merge_is_idempotent(spark, awkward_dir):
    tables = Catalog(spark, awkward_dir)
    delivery = parse_catalog_tables(
        tables["csv_records"], ["releases", "release_artist"]
    )
    latest_df = deliveries.get_latest_per_id(delivery["releases"])
    releases_df = deliveries.upsert_by_id(tables["releases"], latest_df).drop("change")
    assert collect_sorted(deliveries.upsert_by_id(releases_df, latest_df)) == [
        (*row, "unchanged") for row in collect_sorted(releases_df)
    ]
    credits_df = deliveries.replace_children(
        tables["release_artist"], delivery["release_artist"]
    )
    assert collect_sorted(
        deliveries.replace_children(
            credits_df.drop("origin"), delivery["release_artist"]
        )
    ) == collect_sorted(credits_df)


def test_incremental_dedup_matches_full_rebuild(spark, awkward_dir, tmp_path):
    rebuild_sql = (
        f"WITH releases AS ({queries.MERGED_RELEASES_SQL}) {DEDUP_RELEASES_SQL}"
    )
    for _ in range(2):
        queries.dedup_refresh(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(
            VersionedTable(spark, str(tmp_path / "dedup_releases"), ["id"]).read(),
            awkward_dir,
            rebuild_sql,
        )


def test_only_affected_artists_are_inserted_updated_and_deleted(spark, tmp_path):
    base_tables = catalog(
        spark,
        releases=[
            (1, None, "1990", None, 5),
            (2, None, None, None, 0),
            (3, None, None, None, 0),
        ],
        release_artist=[(1, 10), (2, 20), (3, 30)],
    )
    records = [
        ("releases.csv", "id,released,master_id"),
        ("releases.csv", "4,1980,5"),
        ("release_artist.csv", "release_id,artist_id"),
        ("release_artist.csv", "4,40"),
        ("release_genre.csv", "release_id,genre"),
        ("release_genre.csv", "2,Jazz"),
    ]
    records_df = make_df(
        spark,
        [(ordinal, *record) for ordinal, record in enumerate(records)],
        get_table_schema("csv_records"),
    )
    rollup_table = VersionedTable(spark, str(tmp_path), ["artist_id"])
    rollup_table.replace(artist_rollup(detailed_releases(base_tables)))
    for _ in range(2):
        refresh.refresh_artist_rollup(
            rollup_table,
            base_tables,
            parse_catalog_tables(records_df, refresh.ROLLUP_INPUTS),
        )
        assert collect_sorted(rollup_table.read(), "artist_id", "genres") == [
            (20, ["Jazz"]),
            (30, []),
            (40, []),
        ]
    changes_df = spark.read.parquet(*map(str, tmp_path.glob("*-changes")))
    assert set(collect_sorted(changes_df, "artist_id")) == {(10,), (20,), (40,)}


def test_refresh_handles_releases_crossing_credit_limit_and_preserves_nulls_and_duplicates(
    spark, tmp_path
):
    over_limit_credits = [(1, artist_id) for artist_id in (10, 11, 12, 13)]
    base_tables = catalog(
        spark,
        releases=[
            (release_id, None, None, None, 0) for release_id in (1, 2, 3, 4, 4, 5)
        ],
        release_artist=[
            *over_limit_credits,
            (2, 20),
            (3, None),
            (3, None),
            (4, 10),
            (5, 50),
            (None, 10),
        ],
        release_genre=[
            (1, 1, "Rock"),
            (2, 3, "Pop"),
            (3, 4, "Folk"),
            (4, 4, None),
            (5, None, "Soul"),
        ],
    )
    files = {
        "release_artist.csv": [
            "release_id,artist_id",
            "1,10",
            "2,20",
            "2,21",
            "2,50",
            "2,",
            ",20",
        ],
        "release_genre.csv": ["release_id,genre", "3,Jazz", "3,", "3,Dub", ",Funk"],
    }
    records = [(name, line) for name, lines in files.items() for line in lines]
    records_df = make_df(
        spark,
        [(ordinal, *record) for ordinal, record in enumerate(records)],
        get_table_schema("csv_records"),
    )
    rollup_table = VersionedTable(spark, str(tmp_path), ["artist_id"])
    rollup_table.replace(artist_rollup(detailed_releases(base_tables)))
    refresh.refresh_artist_rollup(
        rollup_table,
        base_tables,
        parse_catalog_tables(records_df, refresh.ROLLUP_INPUTS),
    )
    assert collect_sorted(
        rollup_table.read(), "artist_id", "genres", "album_master_count"
    ) == [
        (None, ["Jazz", "Dub", "Jazz", "Dub"], 2),
        (10, ["Rock", "Folk", "Folk"], 3),
        (50, [], 1),
    ]


def test_catalog_merge_preserves_tables_absent_from_deliveries(
    spark, awkward_dir, tmp_path
):
    queries.catalog_merge(spark, awkward_dir, str(tmp_path))
    before_df, after_df = (
        Catalog(spark, catalog_dir)["style_attributes"]
        for catalog_dir in (awkward_dir, str(tmp_path))
    )
    assert collect_sorted(before_df, "style_genre") == collect_sorted(
        after_df, "style_genre"
    )
    assert not release_tempo_estimates(spark, str(tmp_path)).isEmpty()
