"""Queries for the fact table and its filtered variants."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import facts
from waxledger.plans.fact_sizes import compute_fact_table_sizes
from waxledger.plans.facts import FactFilters
from waxledger.queries.editions import KEPT_IDS_SQL
from waxledger.queries.output import write_output_table
from waxledger.queries.sql_terms import IS_ALBUM_FORMAT, IS_LEAD_CREDIT
from waxledger.sources.catalog import Catalog

# Filters are applied by wrapping the unfiltered query with a filtered CTE that shadows `release_artist`.
_ALBUM_PREDICATE = (
    f"release_id IN (SELECT release_id FROM release_format WHERE {IS_ALBUM_FORMAT})"
)
_CREDIT_FILTER_TEMPLATE = (
    "WITH release_artist AS (SELECT * FROM release_artist WHERE {}) SELECT * FROM ({})"
)


def release_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, with one row per deduplicated release, style, genre, credit and label entry.

    The written table also includes the ordering columns required by the label analysis.
    """
    facts_df = facts.release_facts(Catalog(spark, data_dir), with_order=True)
    return write_output_table(facts_df, "release_facts", output_dir).select(
        *facts.FACT_COLUMNS
    )


RELEASE_FACTS_SQL = f"""
SELECT release_id, style, genre, artist_id, label_name
FROM ({KEPT_IDS_SQL})
JOIN release_style USING (release_id)
JOIN release_genre USING (release_id)
JOIN release_artist USING (release_id)
JOIN release_label USING (release_id)
"""


def release_facts_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for releases with an album format."""
    return facts.release_facts(Catalog(spark, data_dir), FactFilters(albums_only=True))


RELEASE_FACTS_ALBUMS_SQL = _CREDIT_FILTER_TEMPLATE.format(
    _ALBUM_PREDICATE, RELEASE_FACTS_SQL
)


def release_facts_main_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for lead credits, excluding the placeholder artist."""
    return facts.release_facts(
        Catalog(spark, data_dir), FactFilters(main_artists_only=True)
    )


RELEASE_FACTS_MAIN_ARTISTS_SQL = _CREDIT_FILTER_TEMPLATE.format(
    IS_LEAD_CREDIT, RELEASE_FACTS_SQL
)


def release_facts_no_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for artists whose style and genre row count is below the 99th percentile."""
    return facts.release_facts(
        Catalog(spark, data_dir), FactFilters(remove_outliers=True)
    )


ARTIST_TAG_ROWS_SQL = f"""
SELECT artist_id, count(*) AS tag_rows
FROM ({KEPT_IDS_SQL})
JOIN release_style USING (release_id)
JOIN release_genre USING (release_id)
JOIN release_artist USING (release_id)
WHERE style IS NOT NULL AND genre IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist_id
"""

OUTLIER_THRESHOLD_SQL = f"""
SELECT list(tag_rows ORDER BY tag_rows)[1 + floor((count(*) - 1) * 0.99 + 0.5)::BIGINT] AS threshold
FROM ({ARTIST_TAG_ROWS_SQL})
"""

ORDINARY_ARTISTS_SQL = (
    f"SELECT * FROM ({ARTIST_TAG_ROWS_SQL}) WHERE tag_rows < ({OUTLIER_THRESHOLD_SQL})"
)

RELEASE_FACTS_NO_OUTLIERS_SQL = f"""
SELECT * FROM ({RELEASE_FACTS_SQL}) SEMI JOIN ({ORDINARY_ARTISTS_SQL}) USING (artist_id)
"""


def release_facts_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for lead credits on releases with an album format, excluding outlier artists."""
    filters = FactFilters(
        albums_only=True, main_artists_only=True, remove_outliers=True
    )
    return facts.release_facts(Catalog(spark, data_dir), filters)


RELEASE_FACTS_ALL_FILTERS_SQL = _CREDIT_FILTER_TEMPLATE.format(
    f"{_ALBUM_PREDICATE} AND {IS_LEAD_CREDIT}", RELEASE_FACTS_NO_OUTLIERS_SQL
)


def release_facts_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row and release counts for all eight filter combinations."""
    return compute_fact_table_sizes(Catalog(spark, data_dir))


RELEASE_FACTS_SIZES_SQL = " UNION ALL ".join(
    f"""
    SELECT {albums_only} AS albums_only, {main_artists_only} AS main_artists_only, {remove_outliers} AS outliers_removed,
           count(*) AS row_count, count(*) / 1e6 AS million_rows, count(DISTINCT release_id) AS release_count
    FROM ({_CREDIT_FILTER_TEMPLATE.format(f"{release_predicate} AND {credit_predicate}", query)})
    """
    for albums_only, release_predicate in [(False, "true"), (True, _ALBUM_PREDICATE)]
    for main_artists_only, credit_predicate in [(False, "true"), (True, IS_LEAD_CREDIT)]
    for remove_outliers, query in [
        (False, RELEASE_FACTS_SQL),
        (True, RELEASE_FACTS_NO_OUTLIERS_SQL),
    ]
)
