"""Pipeline steps that parse free-text track durations and aggregate them by release and artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.durations import normalize_duration
from waxledger.functions.text import split_part, remove_white_space
from waxledger.plans import enrichment, rollup, tracks
from waxledger.plans.editions import dedup_releases
from waxledger.queries.build import (
    ARTIST_DURATION_STATISTICS_SQL,
    ENRICHED_IDS_PER_CREDIT_SQL,
)
from waxledger.queries.tracks import TRACK_SECONDS_SQL
from waxledger.sources.catalog import Catalog


def cleaned_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's duration with all whitespace removed."""
    return _read_tracks(spark, data_dir).withColumn(
        "bare", remove_white_space("duration")
    )


BARE_DURATIONS_SQL = (
    f"SELECT release_id, track_no, duration, bare FROM ({TRACK_SECONDS_SQL})"
)


def well_formed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks whose duration fully matches `[0-9]+:[0-9]+` after removing whitespace."""
    return (
        _read_tracks(spark, data_dir)
        .withColumn("clock", normalize_duration(F.col("duration")))
        .filter("clock IS NOT NULL")
    )


CLOCK_DURATIONS_SQL = f"""
SELECT * RENAME (bare AS clock) FROM ({BARE_DURATIONS_SQL}) WHERE regexp_full_match(bare, '[0-9]+:[0-9]+')
"""


def duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first two colon-separated parts of each track's duration as strings."""
    parts = {
        "minutes": split_part("duration", ":", 0),
        "seconds": split_part("duration", ":", 1),
    }
    return _read_tracks(spark, data_dir).withColumns(parts)


DURATION_PARTS_SQL = """
SELECT release_id, track_no, duration,
       string_split(duration, ':')[1] AS minutes, string_split(duration, ':')[2] AS seconds
FROM release_track
"""


def parsed_duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's minutes and seconds as 64-bit integers, or null if they cannot be parsed."""
    return tracks.with_track_seconds(_read_tracks(spark, data_dir)).drop(
        "duration_seconds"
    )


DURATION_NUMBERS_SQL = f"SELECT release_id, track_no, duration, minutes, seconds FROM ({TRACK_SECONDS_SQL})"


def track_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track with its duration in seconds, or null if the duration is invalid."""
    return tracks.with_track_seconds(_read_tracks(spark, data_dir)).drop(
        "minutes", "seconds"
    )


TRACK_LENGTHS_SQL = f"SELECT release_id, track_no, duration, duration_seconds FROM ({TRACK_SECONDS_SQL})"


def tracks_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks of enriched releases, repeated once per credit. Legacy totals sum these rows."""
    tables = Catalog(spark, data_dir)
    release_credits = enrichment.attach_artists(
        dedup_releases(tables["releases"]), tables["release_artist"]
    )
    return _read_tracks(spark, data_dir).join(
        release_credits.selectExpr("id AS release_id"), "release_id"
    )


TRACKS_PER_CREDIT_SQL = f"""
SELECT release_id, track_no, duration FROM release_track JOIN ({ENRICHED_IDS_PER_CREDIT_SQL}) USING (release_id)
"""


def edition_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition with its total duration, or null if no track has a valid duration."""
    totals = tracks.playing_times(_read_tracks(spark, data_dir)).selectExpr(
        "release_id AS id", "total_duration_seconds"
    )
    return (
        Catalog(spark, data_dir)["releases"]
        .select("id", "title")
        .join(totals, "id", "left")
    )


EDITION_PLAYING_TIMES_SQL = f"""
SELECT id, releases.title, sum(duration_seconds)::DOUBLE AS total_duration_seconds
FROM releases LEFT JOIN ({TRACK_SECONDS_SQL}) ON release_id = id
GROUP BY id, releases.title
"""


def artist_duration_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's total release duration, or 0 if no duration is known."""
    return _compute_artist_statistic(spark, data_dir, "duration_sum")


ARTIST_DURATION_SUMS_SQL = (
    f"SELECT artist_id, duration_sum FROM ({ARTIST_DURATION_STATISTICS_SQL})"
)


def artist_duration_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's mean release duration, ignoring null durations."""
    return _compute_artist_statistic(spark, data_dir, "duration_mean")


ARTIST_DURATION_MEANS_SQL = (
    f"SELECT artist_id, duration_mean FROM ({ARTIST_DURATION_STATISTICS_SQL})"
)


def artist_duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's exact median release duration."""
    return _compute_artist_statistic(spark, data_dir, "duration_median")


ARTIST_DURATION_MEDIANS_SQL = (
    f"SELECT artist_id, duration_median FROM ({ARTIST_DURATION_STATISTICS_SQL})"
)


def _read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir)["release_track"].select(
        "release_id", "track_no", "duration"
    )


def _compute_artist_statistic(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    return rollup.artist_statistics(
        enrichment.build_credits_with_durations(Catalog(spark, data_dir))
    ).select("artist_id", column)
