"""Queries that run a streaming job over the available input files and return its output table.

Rerunning a query with the same `output_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from waxledger.queries.csv import CSV_READ_RELEASES_SQL
from waxledger.queries.deliveries import MERGED_RELEASES_SQL
from waxledger.queries.editions import DEDUP_RELEASES_SQL
from waxledger.queries.sql_terms import IS_REAL_LABEL
from waxledger.queries.tracks import TRACK_SECONDS_SQL
from waxledger.sources.catalog import Catalog, Tables, locate_table
from waxledger.sources.csv_records import Header, read_headers
from waxledger.sources.files import join_path
from waxledger.streaming import deliveries, labels, releases
from waxledger.streaming.jobs import read_parquet_stream
from waxledger.workspace import new_shared_path


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming release records into typed rows and append them to a Parquet table exactly once."""
    records_df = _read_table_stream(spark, data_dir, "csv_records")
    header = _read_releases_header(Catalog(spark, data_dir))
    return deliveries.ingest_releases(
        records_df, header, _folder(spark, output_dir, "ingested_releases")
    ).catch_up()


STREAM_CSV_INGEST_SQL = CSV_READ_RELEASES_SQL


def stream_releases_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected records into the release table, handling out-of-order arrival."""
    tables = Catalog(spark, data_dir)
    records_df = _read_table_stream(spark, data_dir, "csv_records")
    job_dir = _folder(spark, output_dir, "current_releases")
    return deliveries.upsert_releases(
        records_df, _read_releases_header(tables), tables["releases"], job_dir
    ).catch_up()


STREAM_RELEASES_UPSERT_SQL = (
    f"SELECT * RENAME (record_id AS last_record_id) FROM ({MERGED_RELEASES_SQL})"
)


def stream_dedup_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming releases to one edition per master."""
    job_dir = _folder(spark, output_dir, "chosen_editions")
    return releases.deduplicate_editions(
        _read_table_stream(spark, data_dir, "releases"), job_dir
    ).catch_up()


STREAM_DEDUP_RELEASES_SQL = f"""
SELECT kept.*, if(master_id = 0, 1, editions) AS edition_count
FROM ({DEDUP_RELEASES_SQL}) kept
JOIN (SELECT master_id, count(*) AS editions FROM releases GROUP BY master_id) USING (master_id)
"""


def stream_enrich_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming releases with genres, styles and credits."""
    releases_df = _read_table_stream(spark, data_dir, "releases")
    job_dir = _folder(spark, output_dir, "enriched_editions")
    return releases.enrich(releases_df, Catalog(spark, data_dir), job_dir).catch_up()


STREAM_ENRICH_RELEASES_SQL = """
SELECT id, title, released, country, master_id,
       coalesce((SELECT list(genre ORDER BY src_ord) FROM release_genre g WHERE g.release_id = id), []) AS genres,
       coalesce((SELECT list(style ORDER BY src_ord) FROM release_style s WHERE s.release_id = id), []) AS styles,
       artist_id, count(*) OVER (PARTITION BY id) AS artists_in_album
FROM releases JOIN release_artist credits ON credits.release_id = id
QUALIFY artists_in_album <= 3
"""


def stream_release_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running total of track durations per release."""
    job_dir = _folder(spark, output_dir, "playing_times")
    return releases.aggregate_release_durations(
        _read_table_stream(spark, data_dir, "release_track"), job_dir
    ).catch_up()


STREAM_RELEASE_DURATIONS_SQL = f"""
SELECT release_id, count(*) AS track_count, count(duration_seconds) AS valid_tracks,
       sum(duration_seconds)::DOUBLE AS total_duration_seconds
FROM ({TRACK_SECONDS_SQL})
WHERE release_id IS NOT NULL
GROUP BY release_id
"""


def stream_established_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect labels that exceed ten distinct releases as label entries arrive."""
    job_dir = _folder(spark, output_dir, "established_labels")
    return labels.detect_established_labels(
        _read_table_stream(spark, data_dir, "release_label"), job_dir
    ).catch_up()


STREAM_ESTABLISHED_LABELS_SQL = f"""
SELECT label_name, count(*) AS release_count, list(first_ord ORDER BY first_ord)[11] AS established_ord
FROM (
    SELECT label_name, release_id, min(src_ord) AS first_ord
    FROM release_label
    WHERE release_id IS NOT NULL AND {IS_REAL_LABEL}
    GROUP BY ALL
)
GROUP BY label_name
HAVING count(*) > 10
"""


def stream_style_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the releases added per style in sliding seven-day windows, including late-arriving rows."""
    releases_df = _read_table_stream(spark, data_dir, "releases")
    job_dir = _folder(spark, output_dir, "style_trends")
    return releases.count_style_trends(
        releases_df, Catalog(spark, data_dir)["release_style"], job_dir
    ).catch_up()


STREAM_STYLE_TRENDS_SQL = """
SELECT to_timestamp(first_day * 86400) AS window_start, to_timestamp((first_day + 7) * 86400) AS window_end,
       style, count(DISTINCT id) AS release_count
FROM (SELECT id, floor(epoch(added_at) / 86400) - unnest(range(7)) AS first_day FROM releases)
JOIN release_style ON release_id = id
WHERE first_day IS NOT NULL AND style IS NOT NULL
GROUP BY ALL
"""


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, locate_table(spark, data_dir, table), table)


def _read_releases_header(tables: Tables) -> Header:
    return read_headers(tables["csv_records"], ["releases"])["releases"]


def _folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return join_path(output_dir or new_shared_path(spark, "stream"), job)
