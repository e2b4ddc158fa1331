import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import make_df, collect_sorted
from waxledger.plans.enrichment import attach_genres
from waxledger.sources import versioned
from waxledger.sources.catalog import Catalog, CatalogError, load_validated_tables
from waxledger.sources.parquet import read_manifest, read_table, write_table
from waxledger.sources.versioned import VersionedTable

KEY_VALUE_SCHEMA = "k bigint, v string"


def make_failing_df(spark):
    return spark.range(0, 10, 1, 2).selectExpr(
        "id AS k", "IF(id < 9, 'x', raise_error('stopped')) AS v"
    )


def test_write_table_uses_zstd_and_row_groups_of_70000(spark, tmp_path):
    write_table(spark.range(0, 150_000, 1, 1), str(tmp_path / "t"))
    (file,) = (tmp_path / "t").glob("*.parquet")
    row_groups = pq.read_metadata(file).to_dict()["row_groups"]
    assert [group["num_rows"] for group in row_groups] == [70_000, 70_000, 10_000]
    assert row_groups[0]["columns"][0]["compression"] == "ZSTD"


def test_table_is_overwritten_only_when_write_succeeds(spark, tmp_path):
    path = str(tmp_path / "odd [name]*")
    write_table(make_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), path)
    write_table(make_df(spark, [(2, "new")], KEY_VALUE_SCHEMA), path, {"run": 2})
    assert collect_sorted(read_table(spark, path)) == [(2, "new")]
    assert read_manifest(spark, path).tags == {"run": 2}
    for target in (path, str(tmp_path / "first")):
        with pytest.raises(SparkRuntimeException):
            write_table(make_failing_df(spark), target)
    assert collect_sorted(read_table(spark, path)) == [(2, "new")]
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "_replaced",
        "odd [name]*",
    ]


def test_write_table_rejects_overwriting_its_input(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "one file.parquet")
    write_table(spark.range(1), str(tmp_path / "a folder.parquet"))
    for path in map(str, tmp_path.iterdir()):
        with pytest.raises(ValueError, match="computed from it"):
            write_table(read_table(spark, path).distinct(), path)
        assert read_table(spark, path).count() == 1


def test_missing_source_order_defaults_to_file_row_order(spark, tmp_path):
    pq.write_table(
        pa.table({"release_id": [1, 1, 1], "genre": ["b", None, "a"]}),
        tmp_path / "release_genre.parquet",
    )
    for tables in (
        Catalog(spark, str(tmp_path)),
        load_validated_tables(spark, str(tmp_path), {"release_genre": ["genre"]}),
    ):
        assert collect_sorted(
            attach_genres(spark.range(1, 2), tables["release_genre"])
        ) == [(1, ["b", None, "a"])]


def test_catalog_error_reports_missing_table_or_column(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "release.parquet")
    with pytest.raises(CatalogError, match="releases lacks the columns master_id"):
        load_validated_tables(spark, str(tmp_path), {"releases": ["id", "master_id"]})
    with pytest.raises(CatalogError, match="artist is missing"):
        Catalog(spark, str(tmp_path))["artist"]


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, str(tmp_path), ["k"])
    table.replace(
        make_df(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "n")], KEY_VALUE_SCHEMA)
    )
    return table


def test_merge_replaces_all_rows_for_matching_key(spark, table):
    table.merge(
        make_df(spark, [(1, "c"), (3, "d"), (3, "d")], KEY_VALUE_SCHEMA),
        deleted=make_df(spark, [(1,), (None,)], KEY_VALUE_SCHEMA),
    )
    assert collect_sorted(table.read()) == [(1, "c"), (2, "b"), (3, "d"), (3, "d")]
    table.merge(
        make_df(spark, [(None, "back")], KEY_VALUE_SCHEMA),
        deleted=make_df(spark, [(1,)], KEY_VALUE_SCHEMA),
    )
    assert collect_sorted(table.read()) == [
        (None, "back"),
        (2, "b"),
        (3, "d"),
        (3, "d"),
    ]
    assert table.read(before=1).count() == 4


def test_failed_update_leaves_table_readable_and_can_be_retried(spark, table):
    original_rows = collect_sorted(table.read())
    for update in (table.merge, table.replace):
        with pytest.raises(SparkRuntimeException):
            update(make_failing_df(spark))
        assert collect_sorted(table.read()) == original_rows
    table.merge(make_df(spark, [(5, "e")], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [*original_rows, (5, "e")]


def test_merge_skips_already_committed_version(spark, table):
    table.merge(make_df(spark, [(2, "first")], KEY_VALUE_SCHEMA), version=1)
    table.merge(make_df(spark, [(2, "again")], KEY_VALUE_SCHEMA), version=1)
    assert collect_sorted(table.read().filter("k = 2")) == [(2, "first")]


def test_pending_changes_are_compacted_into_snapshot(spark, table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    for value in "xy":
        table.merge(make_df(spark, [(1, value)], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [(None, "n"), (1, "y"), (2, "b")]
    assert all("2-snapshot" in file for file in table.read().inputFiles())
