"""Intermediate queries for deduplicating raw editions into releases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_album_format, release_year
from waxledger.functions.text import normalize_text
from waxledger.operators.ranking import first_per_key, with_row_numbers
from waxledger.plans import editions, facts
from waxledger.queries import sql_terms
from waxledger.queries.editions import DEDUP_RELEASES_SQL, KEPT_IDS_SQL
from waxledger.sources.catalog import Catalog


def has_master_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each release has a master. Releases with a null `master_id` are excluded."""
    releases_df = Catalog(spark, data_dir)["releases"]
    no_master_df = editions.filter_without_master(releases_df).selectExpr(
        "id", "master_id", "false AS has_master"
    )
    return no_master_df.union(
        editions.filter_with_master(releases_df).selectExpr("id", "master_id", "true")
    )


MASTER_SPLIT_SQL = "SELECT id, master_id, master_id <> 0 AS has_master FROM releases WHERE master_id NOT NULL"


def releases_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all releases in the order used for deduplication: by date string, nulls first."""
    releases_df = Catalog(spark, data_dir)["releases"].select("id", "released")
    return with_row_numbers(releases_df, editions.EDITION_ORDER, "sort_position")


RELEASES_BY_DATE_SQL = """
SELECT id, released, row_number() OVER (ORDER BY released NULLS FIRST, id) AS sort_position FROM releases
"""


def earliest_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest edition of each master, with all columns."""
    with_master_df = editions.filter_with_master(Catalog(spark, data_dir)["releases"])
    return first_per_key(with_master_df, ["master_id"], editions.EDITION_ORDER)


EARLIEST_EDITIONS_SQL = (
    f"SELECT * FROM releases WHERE master_id <> 0 AND id IN ({KEPT_IDS_SQL})"
)


def dedup_release_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated release IDs as `release_id`, the join key used by child tables."""
    return editions.get_deduplicated_release_ids(Catalog(spark, data_dir)["releases"])


KEPT_RELEASE_IDS_SQL = KEPT_IDS_SQL


def release_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each release's year and normalized title key for reporting and duplicate detection."""
    releases_df = Catalog(spark, data_dir)["releases"].select("id", "title", "released")
    return releases_df.withColumns(
        {"year": release_year(), "title_key": normalize_text("title")}
    )


RELEASE_KEYS_SQL = f"""
SELECT id, title, released, {sql_terms.YEAR} AS year, {sql_terms.normalize_text_sql("title")} AS title_key FROM releases
"""


def lowercase_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased format descriptions used by the album format check."""
    return Catalog(spark, data_dir)["release_format"].select(
        "release_id", F.lower("descriptions").alias("lowered")
    )


LOWERED_FORMATS_SQL = (
    "SELECT release_id, lower(descriptions) AS lowered FROM release_format"
)


def album_format_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each format description contains an album keyword."""
    return Catalog(spark, data_dir)["release_format"].withColumn(
        "is_album", is_album_format()
    )


ALBUM_FORMAT_FLAGS_SQL = (
    f"SELECT *, {sql_terms.IS_ALBUM_FORMAT} AS is_album FROM release_format"
)


def album_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of releases with an album-like format."""
    return facts.get_album_ids(Catalog(spark, data_dir)["release_format"])


ALBUM_IDS_SQL = (
    f"SELECT DISTINCT release_id FROM release_format WHERE {sql_terms.IS_ALBUM_FORMAT}"
)


def dedup_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated album-like releases, with one row per release even if multiple formats match."""
    tables = Catalog(spark, data_dir)
    deduplicated_df = editions.dedup_releases(tables["releases"]).select(
        *editions.RELEASE_COLUMNS
    )
    return deduplicated_df.join(
        facts.get_album_ids(tables["release_format"]).toDF("id"), "id", "left_semi"
    )


KEPT_ALBUMS_SQL = f"SELECT * FROM ({DEDUP_RELEASES_SQL}) WHERE id IN ({ALBUM_IDS_SQL})"
