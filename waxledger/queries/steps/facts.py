"""Intermediate queries for building the fact table and identifying outlier artists."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.operators.quantiles import (
    filter_below_quantile,
    histogram,
    nearest_quantile,
)
from waxledger.plans import facts, quality
from waxledger.plans.editions import get_deduplicated_release_ids
from waxledger.queries.editions import KEPT_IDS_SQL
from waxledger.queries.facts import (
    ORDINARY_ARTISTS_SQL,
    OUTLIER_THRESHOLD_SQL,
    RELEASE_FACTS_SQL,
)
from waxledger.sources.catalog import Catalog, Tables
from waxledger.workspace import materialize


def facts_with_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with the source order of their style, genre and label rows."""
    return facts.release_facts(Catalog(spark, data_dir), with_order=True)


ORDERED_FACTS_SQL = f"""
SELECT release_id, style, genre, artist_id, label_name,
       s.src_ord AS style_ord, g.src_ord AS genre_ord, l.src_ord AS label_ord
FROM ({KEPT_IDS_SQL})
JOIN release_style s USING (release_id)
JOIN release_genre g USING (release_id)
JOIN release_artist USING (release_id)
JOIN release_label l USING (release_id)
"""


def complete_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a non-null style, genre and artist ID."""
    return facts.release_facts(Catalog(spark, data_dir)).dropna(
        subset=["style", "genre", "artist_id"]
    )


COMPLETE_FACTS_SQL = f"""
SELECT * FROM ({RELEASE_FACTS_SQL}) WHERE style IS NOT NULL AND genre IS NOT NULL AND artist_id IS NOT NULL
"""


def fact_row_count_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unfiltered fact table's row count in millions without building the table."""
    return quality.drop_reasons(Catalog(spark, data_dir)).selectExpr(
        "coalesce(sum(fact_rows), 0) / 1e6 AS millions"
    )


FACT_MILLIONS_SQL = f"SELECT count(*) / 1e6 AS millions FROM ({RELEASE_FACTS_SQL})"


def artist_outlier_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count at or above which an artist is an outlier."""
    histogram_df = histogram(
        _build_artist_tag_rows(Catalog(spark, data_dir)), "tag_rows"
    )
    return histogram_df.agg(
        nearest_quantile("tag_rows", facts.OUTLIER_QUANTILE).alias("threshold")
    )


OUTLIER_CUT_SQL = OUTLIER_THRESHOLD_SQL


def artists_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-outlier artists with their row counts."""
    return filter_below_quantile(
        materialize(_build_artist_tag_rows(Catalog(spark, data_dir))),
        "tag_rows",
        facts.OUTLIER_QUANTILE,
    )


ARTISTS_BELOW_CUT_SQL = ORDINARY_ARTISTS_SQL


def credits_below_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits on deduplicated releases that feed the fact table after outlier removal."""
    filters = facts.FactFilters(remove_outliers=True)
    release_ids_df, credits_df = facts.select_releases_and_credits(
        Catalog(spark, data_dir), filters
    )
    return credits_df.join(release_ids_df, "release_id")


CREDITS_BELOW_CUT_SQL = f"""
SELECT release_id, artist_id
FROM release_artist JOIN ({KEPT_IDS_SQL}) USING (release_id) JOIN ({ORDINARY_ARTISTS_SQL}) USING (artist_id)
"""


def _build_artist_tag_rows(tables: Tables) -> DataFrame:
    return facts.count_artist_tag_rows(
        tables,
        get_deduplicated_release_ids(tables["releases"]),
        tables["release_artist"],
    )
