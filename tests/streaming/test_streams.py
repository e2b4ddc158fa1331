"""Test that streaming results are independent of arrival order, batch size, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    physical_plan,
    collect_sorted,
)
from waxledger.queries import streams as stated
from waxledger.sources.catalog import Catalog
from waxledger.sources.csv_records import read_headers
from waxledger.sources.schemas import get_table_schema
from waxledger.streaming import deliveries, jobs, labels, releases
from waxledger.streaming.jobs import read_parquet_stream, open_job_table
from waxledger.workspace import materialize_bucketed, new_intermediate_path


def header(tables):
    return read_headers(tables["csv_records"], ["releases"])["releases"]


# Job name -> (source table, job factory taking the input stream, the static tables and a job directory).
JOBS = {
    "csv_ingest": (
        "csv_records",
        lambda stream_df, tables, job_dir: deliveries.ingest_releases(
            stream_df, header(tables), job_dir
        ),
    ),
    "releases_upsert": (
        "csv_records",
        lambda stream_df, tables, job_dir: deliveries.upsert_releases(
            stream_df, header(tables), tables["releases"], job_dir
        ),
    ),
    "dedup_releases": (
        "releases",
        lambda stream_df, _, job_dir: releases.deduplicate_editions(stream_df, job_dir),
    ),
    "enrich_releases": ("releases", releases.enrich),
    "release_durations": (
        "release_track",
        lambda stream_df, _, job_dir: releases.aggregate_release_durations(
            stream_df, job_dir
        ),
    ),
    "established_labels": (
        "release_label",
        lambda stream_df, _, job_dir: labels.detect_established_labels(
            stream_df, job_dir
        ),
    ),
    "style_trends": (
        "releases",
        lambda stream_df, tables, job_dir: releases.count_style_trends(
            stream_df, tables["release_style"], job_dir
        ),
    ),
}


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash after writing a batch but before committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, configure, awkward_dir, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    table_name, make_job = JOBS[name]
    rows = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_parts_and_run(*parts: int):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
            )
        stream_df = read_parquet_stream(
            spark, str(input_dir), table_name, files_per_batch=1
        )
        return make_job(
            stream_df, Catalog(spark, awkward_dir), str(tmp_path / "job")
        ).catch_up()

    write_parts_and_run(0, 1)
    delete_last_commit(tmp_path / "job")
    assert_matches_sql(
        write_parts_and_run(2),
        awkward_dir,
        getattr(stated, f"STREAM_{name.upper()}_SQL"),
    )


def test_running_job_starts_empty_and_processes_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "release_label")
    job = labels.detect_established_labels(stream_df, str(tmp_path / "job"), small=1)
    query = job.start("100 milliseconds")
    try:
        assert job.read().isEmpty()
        label_table = make_arrow_table(
            [(5, 1, "A"), (6, 1, "A"), (8, 2, "A")], get_table_schema("release_label")
        )
        pq.write_table(label_table, tmp_path / "draft")
        (tmp_path / "draft").rename(tmp_path / "inbox" / "first.parquet")
        query.processAllAvailable()
        assert collect_sorted(job.read()) == [("A", 2, 8)]
    finally:
        query.stop()


def test_backlog_is_split_into_micro_batches_without_leaking_intermediate_files(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    (tmp_path / "inbox").mkdir()
    for part, rows in enumerate([[(1, 1, "A"), (2, 1, "B")], [(3, 2, "A")]]):
        pq.write_table(
            make_arrow_table(rows, get_table_schema("release_label")),
            tmp_path / "inbox" / f"{part}.parquet",
        )
    intermediate_dir = Path(new_intermediate_path(spark).removeprefix("file:")).parent
    job_dir = tmp_path / "job"
    paths_before = set(intermediate_dir.iterdir())
    labels.detect_established_labels(
        read_parquet_stream(spark, str(tmp_path / "inbox"), "release_label"),
        str(job_dir),
        1,
    ).catch_up()
    assert collect_sorted(
        open_job_table(spark, str(job_dir), ["label_name"]).read()
    ) == [("A", 2, 3)]
    assert len(list(job_dir.glob("checkpoint/commits/[0-9]"))) == 2
    assert any(job_dir.glob("checkpoint/state/**/*.sst"))
    assert set(intermediate_dir.iterdir()) == paths_before


def test_static_side_of_join_is_not_shuffled(spark, as_if_large):
    joined_df = spark.range(5, 20).join(
        materialize_bucketed(spark.range(10), "id"), "id"
    )
    assert physical_plan(joined_df).count("Exchange") == 1
    assert joined_df.count() == 5
