import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_matches_sql
from waxledger.plans.build import STAGES, BuildOptions, build_catalog, build_tables
from waxledger.queries import build as stated
from waxledger.sources.catalog import Catalog


def get_file_mtimes(output_dir, table_names) -> dict:
    return {
        file: file.stat().st_mtime_ns
        for name in table_names
        for file in (output_dir / f"{name}.parquet").iterdir()
    }


def test_failed_build_resumes_without_reusing_stale_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    build_catalog(spark, empty_dir, str(tmp_path))
    tables = dict(Catalog(spark, awkward_dir))
    failing_df = tables["release_track"].withColumn(
        "duration", F.expr("string(raise_error(duration))")
    )
    with pytest.raises(SparkRuntimeException):
        build_tables(tables | {"release_track": failing_df}, str(tmp_path))
    mtimes_before_resume = get_file_mtimes(tmp_path, STAGES[:3])

    outputs = build_catalog(spark, awkward_dir, str(tmp_path), resume=True)
    assert [outputs[name].reused for name in STAGES] == [True] * 3 + [False] * 3
    assert get_file_mtimes(tmp_path, STAGES[:3]) == mtimes_before_resume
    for name in STAGES:
        assert_matches_sql(
            outputs[name].rows, awkward_dir, getattr(stated, f"{name.upper()}_SQL")
        )


def test_legacy_options_force_rebuild_on_resume(spark, awkward_dir, tmp_path):
    build_tables(Catalog(spark, awkward_dir), str(tmp_path), stages=STAGES[:4])
    legacy_options = BuildOptions(per_credit=True, swap_title_uri=True)
    outputs = build_catalog(
        spark, awkward_dir, str(tmp_path), legacy_options, resume=True
    )
    assert not any(table.reused for table in outputs.values())
    for name in ("release_videos", "release_durations", "artist_rollup"):
        assert_matches_sql(
            outputs[name].rows,
            awkward_dir,
            getattr(stated, f"{name.upper()}_PER_CREDIT_SQL"),
        )


def test_enabling_paged_rollup_rebuilds_only_rollup_tables(
    spark, awkward_dir, tmp_path
):
    build_catalog(spark, awkward_dir, str(tmp_path))
    outputs = build_catalog(
        spark, awkward_dir, str(tmp_path), BuildOptions(paged_rollup=True), resume=True
    )
    rebuilt_names = [name for name, table in outputs.items() if not table.reused]
    assert rebuilt_names == ["artist_rollup_pages", "artist_duration_statistics"]
    for name in rebuilt_names:
        assert_matches_sql(
            outputs[name].rows, awkward_dir, getattr(stated, f"{name.upper()}_SQL")
        )
