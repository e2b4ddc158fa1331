"""Pipeline steps that count, filter and join credits."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.functions.aggregates import count_distinct_with_null
from waxledger.functions.conventions import is_lead_credit
from waxledger.operators.joins import lookup_join
from waxledger.plans import enrichment
from waxledger.queries.sql_terms import IS_LEAD_CREDIT
from waxledger.sources.catalog import Catalog


def credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count credit rows per release; rows with a null `release_id` form one group."""
    return enrichment.count_credits_per_release(
        Catalog(spark, data_dir)["release_artist"]
    )


CREDIT_COUNTS_SQL = "SELECT release_id, count(*) AS artists_in_album FROM release_artist GROUP BY release_id"


def small_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit counts for releases within the `MAX_CREDITS` limit for enrichment."""
    return credit_counts(spark, data_dir).filter(
        f"artists_in_album <= {enrichment.MAX_CREDITS}"
    )


SMALL_CREDIT_COUNTS_SQL = f"{CREDIT_COUNTS_SQL} HAVING count(*) <= 3"


def distinct_artist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct artists per release; a null `artist_id` counts as one distinct value."""
    by_release = Catalog(spark, data_dir)["release_artist"].groupBy("release_id")
    return by_release.agg(count_distinct_with_null("artist_id").alias("artist_count"))


DISTINCT_ARTIST_COUNTS_SQL = """
SELECT release_id, count(*) AS artist_count
FROM (SELECT DISTINCT release_id, artist_id FROM release_artist)
GROUP BY release_id
"""


def credits_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit to its release's credit count."""
    credits = Catalog(spark, data_dir)["release_artist"].select(
        "release_id", "artist_id"
    )
    return lookup_join(
        credits, enrichment.count_credits_per_release(credits), "release_id"
    )


SIZED_CREDITS_SQL = """
SELECT release_id, artist_id, count(*) OVER (PARTITION BY release_id) AS artists_in_album
FROM release_artist
WHERE release_id IS NOT NULL
"""


def credited_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edition's title to its credits, with no limit on the credit count."""
    tables = Catalog(spark, data_dir)
    credits = tables["release_artist"].selectExpr("release_id AS id", "artist_id")
    return tables["releases"].select("id", "title").join(credits, "id")


CREDITED_TITLES_SQL = (
    "SELECT id, title, artist_id FROM releases JOIN release_artist ON release_id = id"
)


def releases_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per credit for editions with one to three credits."""
    tables = Catalog(spark, data_dir)
    return enrichment.attach_artists(
        tables["releases"].select("id", "title"), tables["release_artist"]
    )


RELEASES_WITH_ARTISTS_SQL = f"""
SELECT id, title, artist_id, artists_in_album
FROM releases JOIN ({SIZED_CREDITS_SQL}) ON release_id = id
WHERE artists_in_album <= 3
"""


def lead_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return main credits in first position, excluding the placeholder artist."""
    return Catalog(spark, data_dir)["release_artist"].filter(is_lead_credit())


LEAD_CREDITS_SQL = f"SELECT * FROM release_artist WHERE {IS_LEAD_CREDIT}"
