"""Deduplicated tags, credits and labels per release, as used by most analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_main_credit, is_real_label
from waxledger.operators.joins import tiled_join
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.workspace import materialize


def distinct_tags(df: DataFrame, column: str) -> DataFrame:
    """Return distinct, non-null pairs of `release_id` and `column`, deduplicating map-side before the shuffle."""
    non_null = df.filter(f"release_id IS NOT NULL AND {column} IS NOT NULL")
    return non_null.select("release_id", column).distinct()


def first_tags(tables: Tables) -> DataFrame:
    """Return the first `style` and `genre` in source order, even if null, for releases present in both tables."""
    styles = (
        tables["release_style"]
        .groupBy("release_id")
        .agg(F.min_by("style", SOURCE_ORDER_COLUMN).alias("style"))
    )
    genres = (
        tables["release_genre"]
        .groupBy("release_id")
        .agg(F.min_by("genre", SOURCE_ORDER_COLUMN).alias("genre"))
    )
    return styles.join(genres, "release_id")


def main_artists(credits: DataFrame) -> DataFrame:
    return distinct_tags(credits.filter(is_main_credit()), "artist_id")


def artist_label_releases(credits: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each release's distinct pairs of main `artist_id` and non-placeholder `label_name`."""
    join_inputs = main_artists(credits), distinct_tags(
        labels.filter(is_real_label()), "label_name"
    )
    return tiled_join("release_id", [materialize(df) for df in join_inputs])
