"""Compute the size of the fact table for every filter combination without building it."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_lead_credit
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import bounded_tasks
from waxledger.operators.quantiles import histogram, nearest_quantile
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.plans.editions import get_deduplicated_release_ids
from waxledger.plans.facts import INPUT_COLUMNS, OUTLIER_QUANTILE, get_album_ids
from waxledger.sources.catalog import Tables
from waxledger.workspace import materialize

# The two filters applied before outlier detection, and their four on/off combinations.
_FILTER_FLAGS = ["albums_only", "main_artists_only"]
_FILTER_COMBINATIONS = list(product([False, True], repeat=2))


def compute_fact_table_sizes(
    tables: Tables, outlier_quantile: float = OUTLIER_QUANTILE
) -> DataFrame:
    """Return the row and release counts for each of the eight combinations of the three filters."""
    with bounded_tasks([tables[table] for table in (*INPUT_COLUMNS, "release_format")]):
        return materialize(_compute_sizes(tables, outlier_quantile))


def _compute_sizes(tables: Tables, outlier_quantile: float) -> DataFrame:
    flagged_credits = tables["release_artist"].select(
        "release_id", "artist_id", is_lead_credit().alias("is_lead")
    )
    filter_structs = ", ".join(
        f"struct({albums_only}, {main_only})"
        for albums_only, main_only in _FILTER_COMBINATIONS
    )
    credits = (
        materialize(
            lookup_join(flagged_credits, _count_rows_per_credit(tables), "release_id")
        )
        .selectExpr(
            "*", f"inline(array({filter_structs})) AS (albums_only, main_artists_only)"
        )
        .filter("(is_album OR NOT albums_only) AND (is_lead OR NOT main_artists_only)")
    )
    release_counts = (
        credits.filter("fact_rows > 0")
        .join(
            _find_non_outlier_artists(credits, outlier_quantile),
            [*_FILTER_FLAGS, "artist_id"],
            "left",
        )
        .groupBy(*_FILTER_FLAGS, "release_id")
        .agg(
            F.expr("sum(fact_rows) AS all_rows"),
            F.expr("sum(fact_rows) FILTER (WHERE ordinary) AS ordinary_rows"),
        )
    )
    # Placeholder rows ensure that filter combinations with no matches are still reported.
    placeholders = create_small_dataframe(
        credits.sparkSession,
        _FILTER_COMBINATIONS,
        "albums_only boolean, main_artists_only boolean",
    )
    size_structs = ", ".join(
        f"struct({outliers_removed} AS outliers_removed, coalesce(sum({column}), 0) AS row_count, count({column}) AS release_count)"
        for outliers_removed, column in [(False, "all_rows"), (True, "ordinary_rows")]
    )
    return (
        release_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*_FILTER_FLAGS)
        .agg(F.expr(f"inline(array({size_structs}))"))
        .selectExpr(
            *_FILTER_FLAGS,
            "outliers_removed",
            "row_count",
            "row_count / 1e6 AS million_rows",
            "release_count",
        )
    )


def _count_rows_per_credit(tables: Tables) -> DataFrame:
    """Return `is_album` and the number of tag rows and fact rows per credit for each deduplicated release."""
    release_counts = get_deduplicated_release_ids(tables["releases"])
    for table, column, join_type in [
        ("release_style", "style", "inner"),
        ("release_genre", "genre", "inner"),
        ("release_label", "label_name", "left"),
    ]:
        counts = tables[table].groupBy("release_id").agg(F.count("*"), F.count(column))
        release_counts = release_counts.join(
            counts.toDF("release_id", f"{column}_rows", f"{column}_values"),
            "release_id",
            join_type,
        )
    albums = get_album_ids(tables["release_format"]).selectExpr(
        "release_id", "true AS is_album"
    )
    return release_counts.join(albums, "release_id", "left").selectExpr(
        "release_id",
        "is_album",
        "style_values * genre_values AS tag_rows",
        "style_rows * genre_rows * coalesce(label_name_rows, 0) AS fact_rows",
    )


def _find_non_outlier_artists(credits: DataFrame, quantile: float) -> DataFrame:
    """Return the artists below the outlier threshold for each filter combination."""
    tagged_credits = credits.filter("artist_id IS NOT NULL AND tag_rows > 0")
    tag_row_counts = materialize(
        tagged_credits.groupBy(*_FILTER_FLAGS, "artist_id").agg(
            F.sum("tag_rows").alias("tag_rows")
        )
    )
    grouped_histogram = histogram(tag_row_counts, "tag_rows", _FILTER_FLAGS).groupBy(
        *_FILTER_FLAGS
    )
    thresholds = grouped_histogram.agg(
        nearest_quantile("tag_rows", quantile).alias("threshold")
    )
    # Safe to broadcast: there are at most four thresholds.
    non_outliers = tag_row_counts.join(F.broadcast(thresholds), _FILTER_FLAGS).filter(
        "tag_rows < threshold"
    )
    return non_outliers.selectExpr(*_FILTER_FLAGS, "artist_id", "true AS ordinary")
