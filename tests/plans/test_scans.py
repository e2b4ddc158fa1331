"""Test that multi-step jobs avoid redundant scans of large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import physical_plan
from waxledger.queries import discover_queries


@pytest.fixture
def scans(spark, awkward_dir, configure, monkeypatch):
    """Provide a helper that runs a query and returns per-table scan counts for its write and count actions."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_count = df_class.count
    write_scans, count_scans = [], []

    def get_scanned_tables(df) -> list[str]:
        return re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", physical_plan(df))

    def spy_write(writer, path):
        write_scans.extend(get_scanned_tables(writer._df))
        original_write(writer, path)

    def spy_count(df):
        count_scans.extend(get_scanned_tables(df))
        return original_count(df)

    def run_query(query_name: str) -> tuple[Counter, Counter]:
        discover_queries()[query_name](spark, awkward_dir)
        return Counter(write_scans), Counter(count_scans)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(df_class, "count", spy_count)
    return run_query


def test_initial_build_and_refresh_each_scan_child_tables_once_and_share_credits_scan(
    scans,
):
    write_scans, count_scans = scans("artist_rollup_refresh")
    assert write_scans["release_artist"] == 1
    assert [
        write_scans[f"release_{child}"]
        for child in ("genre", "style", "label", "track")
    ] == [2] * 4
    assert write_scans["csv_records"] == 6
    assert set(count_scans.values()) == {1}


def test_label_analysis_reuses_written_tables_and_counts_each_once(scans):
    write_scans, count_scans = scans("label_analysis_build")
    assert write_scans["release_facts"] == 2
    assert [
        write_scans[name]
        for name in (
            "established_labels",
            "release_profiles",
            "label_style_genre_counts",
        )
    ] == [1] * 3
    assert set(count_scans.values()) == {1}
