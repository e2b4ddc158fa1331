"""Tempo and natural-sound estimates per style, and their aggregates per release and label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.functions.aggregates import sum_or_zero
from waxledger.functions.text import split_part, trim_white_space
from waxledger.functions.values import finite_or_null
from waxledger.operators.joins import lookup_join
from waxledger.operators.ranking import build_value_index
from waxledger.plans.tags import distinct_tags

PANEL_COLUMNS = 7

_PAIR_COLUMNS = ["genre", "style"]
_ESTIMATE_COLUMNS = ["estimated_bpm", "estimated_natural_sound_pct"]


def split_style_genre(
    attributes: DataFrame, output_columns: Sequence[str] = ("genre", "style")
) -> DataFrame:
    """Split `style_genre` into trimmed `output_columns` and drop it. Despite its name, the genre comes first."""
    parts = {
        name: trim_white_space(split_part("style_genre", "|", index))
        for index, name in enumerate(output_columns)
    }
    return attributes.withColumns(parts).drop("style_genre")


def tidy_style_attributes(attributes: DataFrame) -> DataFrame:
    """Return the estimates with separate genre and style columns and a 1-based `genre_code`."""
    estimates = split_style_genre(attributes)
    genre_codes = build_value_index(
        estimates.filter("genre IS NOT NULL"), "genre", "genre_code", start=1
    )
    return estimates.join(genre_codes, "genre", "left").select(
        *_PAIR_COLUMNS, "genre_code", *_ESTIMATE_COLUMNS
    )


def scatter_table(
    attributes: DataFrame, panel_columns: int = PANEL_COLUMNS
) -> DataFrame:
    """Build the data for a tempo scatter plot faceted by genre, coloured by min-max scaled natural-sound share."""
    share = finite_or_null("estimated_natural_sound_pct")
    bounds = attributes.agg(
        F.struct(F.min(share).alias("low"), F.max(share).alias("high"))
    ).scalar()
    low = F.col("extremes.low")
    high = F.col("extremes.high")
    colour = F.when(high > low, (share - low) / (high - low)).when(
        share.isNotNull(), 0.5
    )
    return (
        tidy_style_attributes(attributes)
        .withColumn("extremes", bounds)
        .withColumns(
            {
                "panel_row": F.expr(f"int((genre_code - 1) DIV {panel_columns})"),
                "panel_column": F.expr(f"(genre_code - 1) % {panel_columns}"),
                "colour_value": colour,
            }
        )
        .drop("extremes")
    )


def average_estimates_by_pair(attributes: DataFrame) -> DataFrame:
    """Average the finite estimates of each genre-style pair into `bpm` and `natural_sound_pct`."""
    means = (F.avg(finite_or_null(column)) for column in _ESTIMATE_COLUMNS)
    return (
        split_style_genre(attributes)
        .groupBy(*_PAIR_COLUMNS)
        .agg(*means)
        .toDF(*_PAIR_COLUMNS, "bpm", "natural_sound_pct")
    )


def tag_pairs(genres: DataFrame, styles: DataFrame) -> DataFrame:
    """Return each release's distinct genre-style pairs. Both inputs are deduplicated before the join."""
    return distinct_tags(genres, "genre").join(
        distinct_tags(styles, "style"), "release_id"
    )


def release_tempos(
    genres: DataFrame, styles: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Average each release's estimates over its genre-style pairs that have a match in `attributes`."""
    matched = lookup_join(
        tag_pairs(genres, styles), average_estimates_by_pair(attributes), _PAIR_COLUMNS
    )
    return matched.groupBy("release_id").agg(
        F.count("*").alias("matched_pairs"),
        F.avg("bpm").alias("bpm"),
        F.avg("natural_sound_pct").alias("natural_sound_pct"),
    )


def find_pairs_missing_tempo(
    genres: DataFrame, styles: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return the genre-style pairs in use that have no tempo estimate, with the number of affected releases."""
    pair_counts = (
        tag_pairs(genres, styles)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("release_count"))
    )
    estimates = average_estimates_by_pair(attributes).withColumn(
        "reason", F.lit("no_tempo")
    )
    missing_tempo = pair_counts.join(estimates, _PAIR_COLUMNS, "left").filter(
        "bpm IS NULL"
    )
    return missing_tempo.selectExpr(
        *_PAIR_COLUMNS, "release_count", "coalesce(reason, 'not_listed') AS reason"
    )


def label_sound_profiles(counts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute each label's mean tempo and natural-sound share, weighted by its genre-style `counts`."""

    def count_if_not_null(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.col("count"))

    def weighted_mean(column: str) -> Column:
        return F.sum(F.col(column) * F.col("count")) / F.sum(count_if_not_null(column))

    with_estimates = lookup_join(
        counts, average_estimates_by_pair(attributes), _PAIR_COLUMNS, "left"
    )
    return with_estimates.groupBy("label_name").agg(
        F.sum("count").alias("release_count"),
        sum_or_zero(count_if_not_null("bpm")).alias("tempo_releases"),
        weighted_mean("bpm").alias("mean_bpm"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
        weighted_mean("natural_sound_pct").alias("natural_sound_pct"),
    )
