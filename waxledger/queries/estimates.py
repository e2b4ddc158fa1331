"""Approximate queries that trade a small, bounded error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import estimates
from waxledger.queries.output import write_output_table
from waxledger.sources.catalog import Catalog


def approx_artists_per_style_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct artist count per style and genre pair over the full fact table."""
    return estimates.artists_per_style_genre(Catalog(spark, data_dir))


def approx_artist_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per genre and year, and use them to estimate yearly and cumulative distinct artist counts."""
    tables = Catalog(spark, data_dir)
    sketches = estimates.artist_sketches(
        tables["releases"], tables["release_genre"], tables["release_artist"]
    )
    return estimates.estimate_artist_reach(
        write_output_table(sketches, "artist_sketches", output_dir)
    )


def approx_outlier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the per-artist style and genre row count, to help choose the outlier threshold."""
    return estimates.estimate_outlier_thresholds(Catalog(spark, data_dir))


def approx_track_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate track duration quantiles for each style."""
    tables = Catalog(spark, data_dir)
    return estimates.estimate_track_length_quantiles(
        tables["release_track"], tables["release_style"]
    )


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: artists, including placeholders, with at least 0.15% of all credits."""
    return estimates.find_heavy_hitter_artists(
        Catalog(spark, data_dir)["release_artist"]
    )


APPROX_HEAVY_ARTISTS_SQL = """
SELECT artist_id, count(*) AS credit_estimate, (sum(count(*)) OVER ())::BIGINT AS total_credits
FROM release_artist
WHERE artist_id IS NOT NULL
GROUP BY artist_id
QUALIFY credit_estimate >= 0.0015 * total_credits
"""
