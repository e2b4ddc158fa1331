"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from tests.support import physical_plan
from waxledger.plans import (
    editions,
    enrichment,
    facts,
    quality,
    reports,
    rollup,
    tracks,
)
from waxledger.sources.catalog import Catalog
from waxledger.sources.csv_records import find_malformed_records

JOBS = {
    "rollup": lambda tables: rollup.artist_rollup(enrichment.detailed_releases(tables)),
    "facts": facts.release_facts,
    "drop reasons": quality.drop_reasons,
    "top artists": reports.top_artists_per_style,
    "durations by genre": reports.duration_by_genre_format,
    "cube": lambda tables: reports.catalog_cube(
        tables["releases"], tables["release_genre"]
    ),
    "quarantine": lambda tables: find_malformed_records(tables["csv_records"]),
}


@pytest.fixture
def tables(spark, awkward_dir, as_if_large):
    return Catalog(spark, awkward_dir)


def shuffle_keys(df) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", physical_plan(df)))


@pytest.mark.parametrize("name", JOBS)
def test_table_jobs_avoid_python_udfs_and_unscalable_operators(tables, name):
    unscalable_pattern = (
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Arrow|Pandas"
    )
    assert not re.findall(unscalable_pattern, physical_plan(JOBS[name](tables)))


def test_releases_without_master_use_predicate_pushdown_and_skip_shuffle(tables):
    deduped_ids_df = editions.get_deduplicated_release_ids(tables["releases"])
    assert (
        "PushedFilters: [IsNotNull(master_id), EqualTo(master_id,0)]"
        in physical_plan(deduped_ids_df)
    )
    assert shuffle_keys(deduped_ids_df) == ["master_id"]


def test_enrichment_prunes_unused_columns(tables):
    file_scans = " ".join(
        re.findall(
            r"FileScan parquet \[.*?\]",
            physical_plan(enrichment.detailed_releases(tables)),
        )
    )
    assert "duration" in file_scans
    assert not re.findall(
        "notes|added_at|credit_role|position|track_no|catno", file_scans
    )


@pytest.mark.parametrize(
    ("job", "shuffles"), [(enrichment.detailed_releases, 4), (facts.release_facts, 5)]
)
def test_each_input_is_shuffled_by_release_once(tables, job, shuffles):
    """Genres, styles and labels share one shuffle when aggregated into arrays."""
    keys = [key for key in shuffle_keys(job(tables)) if key != "master_id"]
    assert len(keys) == shuffles
    assert set(keys) <= {"id", "release_id"}


def test_track_duration_is_parsed_once(tables):
    parsed_df = tracks.parse_track_durations(tables["release_track"])
    filters = [
        line for line in physical_plan(parsed_df).splitlines() if "Filter " in line
    ]
    assert filters
    assert not any("RLIKE" in line for line in filters)
