"""Parsing of free-text track durations into seconds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions import durations
from waxledger.operators.fence import optimization_barrier


def with_track_seconds(tracks: DataFrame) -> DataFrame:
    """Add `minutes`, `seconds` and `duration_seconds`. The last is null if and only if the duration is invalid."""
    return (
        tracks.withColumn("_clock", durations.normalize_duration(F.col("duration")))
        .withColumns(
            {
                "minutes": durations.extract_minutes("_clock"),
                "seconds": durations.extract_seconds("_clock"),
            }
        )
        .withColumn("duration_seconds", durations.total_seconds("minutes", "seconds"))
        .drop("_clock")
    )


def parse_track_durations(tracks: DataFrame) -> DataFrame:
    """Parse `minutes:seconds` durations into seconds, dropping tracks that fail to parse."""
    parsed = with_track_seconds(tracks).select(
        "release_id", "track_no", "minutes", "seconds", "duration_seconds"
    )
    return optimization_barrier(parsed).filter("duration_seconds IS NOT NULL")


def rejected_tracks(tracks: DataFrame) -> DataFrame:
    """Return the tracks that `parse_track_durations` drops, each with its rejection `reason`."""
    parsed = with_track_seconds(tracks).select(
        "release_id", "track_no", "duration", "duration_seconds"
    )
    rejected = (
        optimization_barrier(parsed)
        .filter("duration_seconds IS NULL")
        .drop("duration_seconds")
    )
    return rejected.withColumn("reason", durations.rejection_reason("duration"))


def playing_times(tracks: DataFrame) -> DataFrame:
    """Compute each release's track count, valid track count and total seconds (null if no track is valid).

    Seconds are summed as doubles to avoid overflow on extreme durations. Also supports streaming DataFrames.
    """
    return (
        with_track_seconds(tracks.filter("release_id IS NOT NULL"))
        .groupBy("release_id")
        .agg(
            F.count("*").alias("track_count"),
            F.count("duration_seconds").alias("valid_tracks"),
            F.sum(F.col("duration_seconds").cast("double")).alias(
                "total_duration_seconds"
            ),
        )
    )
