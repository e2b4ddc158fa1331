"""Queries for free-text track durations."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import tracks, videos
from waxledger.queries.output import write_output_table
from waxledger.queries.sql_terms import CLEANED_DURATION, normalize_text_sql
from waxledger.sources.catalog import Catalog

TRACK_SECONDS_SQL = f"""
SELECT *, try_cast(minutes::HUGEINT * 60 + seconds AS BIGINT) AS duration_seconds
FROM (
    SELECT release_id, track_no, title, duration, {CLEANED_DURATION} AS bare,
           try_cast(regexp_extract(bare, '^([0-9]+):[0-9]+$', 1) AS BIGINT) AS minutes,
           try_cast(regexp_extract(bare, '^[0-9]+:([0-9]+)$', 1) AS BIGINT) AS seconds
    FROM release_track
)
"""


def parse_track_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid track durations into seconds."""
    return tracks.parse_track_durations(Catalog(spark, data_dir)["release_track"])


PARSE_TRACK_DURATIONS_SQL = f"""
SELECT release_id, track_no, minutes, seconds, duration_seconds
FROM ({TRACK_SECONDS_SQL})
WHERE duration_seconds IS NOT NULL
"""


def track_duration_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tracks with invalid durations to a quarantine table, along with the rejection reason."""
    rejected_df = tracks.rejected_tracks(Catalog(spark, data_dir)["release_track"])
    return write_output_table(rejected_df, "track_duration_rejects", output_dir)


TRACK_DURATION_REJECTS_SQL = rf"""
SELECT release_id, track_no, duration,
       CASE WHEN coalesce(bare, '') = '' THEN 'missing'
            WHEN regexp_matches(bare, '[^\P{{Nd}}0-9]') THEN 'foreign_digits'
            WHEN regexp_full_match(bare, '[0-9]+:[0-9]+:[0-9]+') THEN 'hours'
            WHEN regexp_full_match(bare, '[0-9]+:[0-9]+') THEN 'too_large'
            ELSE 'malformed' END AS reason
FROM ({TRACK_SECONDS_SQL})
WHERE duration_seconds IS NULL
"""


def video_track_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each video to a track on the same release by title and duration, retaining unmatched videos."""
    tables = Catalog(spark, data_dir)
    return videos.match_videos(tables["release_video"], tables["release_track"])


VIDEO_TRACK_MATCHES_SQL = f"""
SELECT src_ord, video.release_id, uri, track_no, track.title AS track_title,
       if(video.duration > 0, abs(video.duration - duration_seconds), NULL) AS gap_seconds
FROM (SELECT *, {normalize_text_sql("title")} AS key FROM release_video) video
LEFT JOIN (SELECT *, nullif({normalize_text_sql("title")}, '') AS key FROM ({TRACK_SECONDS_SQL})) track
  ON video.release_id = track.release_id AND contains(' ' || video.key || ' ', ' ' || track.key || ' ')
QUALIFY row_number() OVER (PARTITION BY src_ord ORDER BY gap_seconds, length(track.key) DESC, track_no, track.title) = 1
"""
