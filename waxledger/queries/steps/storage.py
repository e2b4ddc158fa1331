"""Queries that read and write full tables."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.enrichment import collect_video_lists
from waxledger.queries.output import write_output_table
from waxledger.sources.catalog import Catalog, locate_table
from waxledger.sources.parquet import read_table


def stored_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artist table with all columns present in its files."""
    return read_table(spark, locate_table(spark, data_dir, "artist"))


STORED_ARTISTS_SQL = "SELECT * FROM artist"


def credit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the two key columns of the credit table."""
    return Catalog(spark, data_dir)["release_artist"].select("release_id", "artist_id")


CREDIT_LINKS_SQL = "SELECT release_id, artist_id FROM release_artist"


def compressed_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the track table in the output format: zstd compression and 70,000 rows per row group."""
    return write_output_table(
        Catalog(spark, data_dir)["release_track"], "compressed_tracks", output_dir
    )


COMPRESSED_TRACKS_SQL = "SELECT * FROM release_track"


def nested_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each edition's videos as an array of structs."""
    return write_output_table(
        collect_video_lists(Catalog(spark, data_dir)["release_video"]),
        "nested_videos",
        output_dir,
    )


NESTED_VIDEOS_SQL = """
SELECT release_id, list(struct_pack(duration, uri, title) ORDER BY src_ord) AS release_video_info
FROM release_video
WHERE release_id IS NOT NULL
GROUP BY release_id
"""
