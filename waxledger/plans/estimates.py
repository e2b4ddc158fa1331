"""Approximate aggregations using mergeable sketches, which need bounded memory regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_named_credit
from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join
from waxledger.plans.editions import get_deduplicated_release_ids
from waxledger.plans.facts import count_artist_tag_rows
from waxledger.plans.reports import get_release_years
from waxledger.plans.tags import distinct_tags
from waxledger.plans.tracks import with_track_seconds
from waxledger.sources.catalog import Tables

# HyperLogLog with 2^14 registers: at most 16 KB per group, and a standard error below 1%.
SKETCH_BITS = 14
# Quantile sketches have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

OUTLIER_QUANTILES = (0.5, 0.9, 0.95, 0.99)
HEAVY_ARTIST_SHARE = 0.0015


def artists_per_style_genre(tables: Tables) -> DataFrame:
    """Return the exact fact row count and approximate distinct artist count for each style and genre pair.

    The fact table is not built: duplicate tags and label entries multiply a count instead of fanning out rows.
    """
    release_counts = get_deduplicated_release_ids(tables["releases"])
    for table, tag_columns, count_column in [
        ("release_label", [], "labels"),
        ("release_genre", ["genre"], "genres"),
        ("release_style", ["style"], "styles"),
    ]:
        counts = (
            tables[table]
            .groupBy("release_id", *tag_columns)
            .agg(F.count("*").alias(count_column))
        )
        release_counts = release_counts.join(counts, "release_id")
    tag_pairs = release_counts.selectExpr(
        "release_id", "style", "genre", "styles * genres * labels AS rows_per_credit"
    )
    tagged_credits = lookup_join(
        tables["release_artist"].select("release_id", "artist_id"),
        tag_pairs,
        "release_id",
    )
    return tagged_credits.groupBy("style", "genre").agg(
        F.sum("rows_per_credit").alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("artist_id", SKETCH_BITS)).alias(
            "artist_estimate"
        ),
    )


def artist_sketches(
    releases: DataFrame, genres: DataFrame, credits: DataFrame
) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the credited artists for each genre and year."""
    genre_years = distinct_tags(genres, "genre").join(
        get_release_years(releases), "release_id"
    )
    named_credits = credits.filter(is_named_credit()).select("release_id", "artist_id")
    tagged_credits = lookup_join(named_credits, genre_years, "release_id")
    return tagged_credits.groupBy("genre", "year").agg(
        F.hll_sketch_agg("artist_id", SKETCH_BITS).alias("sketch")
    )


def estimate_artist_reach(sketches: DataFrame) -> DataFrame:
    """Estimate the yearly and cumulative distinct artist counts for each genre.

    Multiple sketches per genre and year are merged, so sketches from a new delivery can simply be appended.
    """
    merged = sketches.groupBy("genre", "year").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("genre").orderBy("year")
    )
    return merged.select(
        "genre",
        "year",
        F.hll_sketch_estimate("sketch").alias("year_artists"),
        F.hll_sketch_estimate(cumulative_sketch).alias("artists_so_far"),
    )


def estimate_outlier_thresholds(
    tables: Tables, quantiles: Sequence[float] = OUTLIER_QUANTILES
) -> DataFrame:
    """Estimate the fact table's outlier threshold for each of `quantiles`."""
    tag_row_counts = count_artist_tag_rows(
        tables,
        get_deduplicated_release_ids(tables["releases"]),
        tables["release_artist"],
    )
    summary = tag_row_counts.agg(
        F.lit(list(quantiles)).alias("quantile"),
        F.count("*").alias("artist_count"),
        F.percentile_approx("tag_rows", list(quantiles), RANK_ACCURACY).alias(
            "threshold"
        ),
    )
    thresholds = summary.select(
        "artist_count", F.inline(F.arrays_zip("quantile", "threshold"))
    )
    return thresholds.select("quantile", "artist_count", "threshold")


def estimate_track_length_quantiles(
    tracks: DataFrame, styles: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of track duration for each style."""
    durations = optimization_barrier(
        with_track_seconds(tracks).select("release_id", "duration_seconds")
    ).dropna()
    return (
        durations.join(distinct_tags(styles, "style"), "release_id")
        .groupBy("style")
        .agg(
            F.count("*").alias("track_count"),
            F.percentile_approx("duration_seconds", [0.1, 0.5, 0.9], accuracy).alias(
                "seconds"
            ),
        )
        .selectExpr(
            "style",
            "track_count",
            "seconds[0] AS p10_seconds",
            "seconds[1] AS p50_seconds",
            "seconds[2] AS p90_seconds",
        )
    )


def find_heavy_hitter_artists(
    credits: DataFrame, min_share: float = HEAVY_ARTIST_SHARE
) -> DataFrame:
    """Find artists that account for at least `min_share` of all credits.

    Counts are partially aggregated before the shuffle, which is as cheap as a sketch and gives exact results.
    """
    valid_credits = credits.filter("artist_id IS NOT NULL")
    return (
        valid_credits.groupBy("artist_id")
        .agg(F.count("*").alias("credit_estimate"))
        .withColumn("total_credits", valid_credits.agg(F.count("*")).scalar())
        .filter(F.col("credit_estimate") >= F.col("total_credits") * min_share)
    )
