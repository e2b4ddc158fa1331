"""Queries on masters and their editions."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import editions
from waxledger.queries.sql_terms import IS_LEAD_CREDIT, YEAR, normalize_text_sql
from waxledger.sources.catalog import Catalog


def dedup_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate releases to one edition per master, keeping all masterless releases, and sort by id."""
    releases = Catalog(spark, data_dir)["releases"].select(*editions.RELEASE_COLUMNS)
    return editions.dedup_releases(releases).orderBy("id")


DEDUP_RELEASES_SQL = """
SELECT id, title, released, country, master_id
FROM releases
WHERE master_id IS NOT NULL
QUALIFY master_id = 0 OR row_number() OVER (PARTITION BY master_id ORDER BY released NULLS FIRST, id) = 1
"""

KEPT_IDS_SQL = f"SELECT id AS release_id FROM ({DEDUP_RELEASES_SQL})"


def master_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master's edition and country counts, year range, and retained and earliest dated editions."""
    return editions.master_editions(Catalog(spark, data_dir)["releases"])


MASTER_EDITIONS_SQL = f"""
SELECT master_id, count(*) AS edition_count, count(DISTINCT country) AS country_count,
       min({YEAR}) AS first_year, max({YEAR}) AS last_year,
       first(id ORDER BY released NULLS FIRST, id) AS kept_id,
       first(id ORDER BY released, id) FILTER ({YEAR} IS NOT NULL) AS earliest_dated_id
FROM releases
WHERE master_id <> 0
GROUP BY master_id
"""


def masterless_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find masterless releases that match another release on normalized title and lead artist, and suggest a master."""
    tables = Catalog(spark, data_dir)
    return editions.find_masterless_duplicates(
        tables["releases"], tables["release_artist"]
    )


MASTERLESS_DUPLICATES_SQL = f"""
WITH leads AS (
    SELECT release_id AS id, min(artist_id) AS lead_id FROM release_artist WHERE {IS_LEAD_CREDIT} GROUP BY ALL
), keyed AS (
    SELECT id, nullif(master_id, 0) AS master_id, {normalize_text_sql("title")} AS title_key, lead_id
    FROM releases JOIN leads USING (id)
    WHERE title_key <> ''
), voted AS (
    SELECT *, count(master_id) OVER (PARTITION BY title_key, lead_id, master_id) AS votes FROM keyed
), works AS (
    SELECT title_key, lead_id, min(id) AS group_id, count(*) AS group_size,
           first(master_id ORDER BY votes DESC, master_id) AS suggested_master_id
    FROM voted GROUP BY ALL
)
SELECT id, group_id, group_size, suggested_master_id
FROM keyed JOIN works USING (title_key, lead_id)
WHERE master_id IS NULL AND group_size > 1
"""
