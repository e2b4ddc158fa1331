"""Task count must scale with table size to bound task size, regardless of the session's shuffle partition setting."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import physical_plan, write_catalog
from waxledger.operators import partitioning
from waxledger.queries import discover_queries

RELEASES = 12
TASKS_PER_ROW = 2
CATALOG_TASKS = 5 * RELEASES * TASKS_PER_ROW


def shuffle_partition_counts(plan: str, origin: str) -> set[int]:
    return set(
        map(int, re.findall(rf"Exchange hashpartitioning\(.*, (\d+)\), {origin}", plan))
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a query with a tiny ROWS_PER_TASK. Return its result and the shuffle partition counts of its writes."""
    ids = range(1, RELEASES + 1)
    tag_tables = {
        f"release_{tag}": [(key, key, tag) for key in ids]
        for tag in ("style", "genre", "label")
    }
    releases = [(key, None, None, None, 0) for key in ids]
    credits = [(key, key, 0, 1) for key in ids]
    data_dir = write_catalog(
        tmp_path, {"releases": releases, "release_artist": credits, **tag_tables}
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    def run_query(query_name: str) -> tuple[DataFrame, set[int]]:
        return discover_queries()[query_name](
            spark, data_dir
        ), shuffle_partition_counts("\n".join(plans), "ENSURE_REQUIREMENTS")

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 1 / TASKS_PER_ROW, raising=False)
    return run_query


def test_established_labels_partitions_scale_with_row_count(run):
    facts_df, partition_counts = run("established_labels")
    assert (
        partition_counts
        == shuffle_partition_counts(physical_plan(facts_df), "REPARTITION")
        == {CATALOG_TASKS}
    )
    assert facts_df.count() == RELEASES


def test_rollup_refresh_partitions_scale_with_stored_row_count(run):
    artists_df, partition_counts = run("artist_rollup_refresh")
    assert partition_counts == {CATALOG_TASKS}
    assert artists_df.count() == RELEASES


def test_label_analysis_partitions_scale_with_fact_row_count(run):
    report_df, partition_counts = run("label_analysis_build")
    assert partition_counts == {CATALOG_TASKS, RELEASES * TASKS_PER_ROW}
    assert sorted(row.row_count for row in report_df.collect()) == [
        1,
        1,
        1,
        RELEASES,
        RELEASES,
        RELEASES,
    ]


def test_fact_sizes_partitions_scale_with_row_count(run):
    sizes_df, partition_counts = run("release_facts_sizes")
    assert partition_counts == {CATALOG_TASKS}
    assert (
        sorted(row.row_count for row in sizes_df.collect()) == [0] * 6 + [RELEASES] * 2
    )
