"""Deduplicate editions (releases that share a master) and find likely duplicates that have no master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import NO_MASTER, is_lead_credit, release_year
from waxledger.functions.text import normalize_text
from waxledger.operators.joins import lookup_join
from waxledger.operators.ranking import first_per_key
from waxledger.workspace import materialize

RELEASE_COLUMNS = ("id", "title", "released", "country", "master_id")

# Deduplication keeps each master's first edition in this sort order. `released` is compared as a string
# with nulls first, so undated editions take precedence.
EDITION_ORDER = ("released", "id")


def filter_without_master(releases: DataFrame) -> DataFrame:
    return releases.filter(f"master_id = {NO_MASTER}")


def filter_with_master(releases: DataFrame) -> DataFrame:
    return releases.filter(f"master_id <> {NO_MASTER}")


def dedup_releases(releases: DataFrame) -> DataFrame:
    """Keep one edition per master and all masterless (`NO_MASTER`) releases. Rows with a null `master_id` are dropped.

    Masterless releases, the largest group by far, pass through without a shuffle.
    """
    return filter_without_master(releases).unionByName(
        first_per_key(filter_with_master(releases), ["master_id"], EDITION_ORDER)
    )


def get_deduplicated_release_ids(releases: DataFrame) -> DataFrame:
    """Return the `release_id` of every release that `dedup_releases` keeps."""
    return dedup_releases(releases).selectExpr("id AS release_id")


def master_editions(releases: DataFrame) -> DataFrame:
    """Summarize each master: edition and country counts, year range, and the kept and earliest dated editions."""
    sort_key = F.struct(*EDITION_ORDER)
    return (
        filter_with_master(releases)
        .withColumn("year", release_year())
        .groupBy("master_id")
        .agg(
            F.count("*").alias("edition_count"),
            F.count_distinct("country").alias("country_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min(sort_key)["id"].alias("kept_id"),
            F.min(F.when(F.col("year").isNotNull(), sort_key))["id"].alias(
                "earliest_dated_id"
            ),
        )
    )


def find_masterless_duplicates(releases: DataFrame, credits: DataFrame) -> DataFrame:
    """Find releases without a master that share a normalized title and lead artist with another release.

    Each row includes its duplicate group's minimum id, size and most frequent master.
    """
    lead_artists = (
        credits.filter(is_lead_credit())
        .groupBy("release_id")
        .min("artist_id")
        .toDF("id", "lead")
    )
    normalized = releases.select(
        "id",
        F.nullif("master_id", F.lit(NO_MASTER)).alias("master_id"),
        normalize_text("title").alias("title_key"),
    )
    candidates = materialize(normalized.join(lead_artists, "id")).filter(
        "title_key <> ''"
    )
    match_keys = ["title_key", "lead"]
    master_sort_key = F.when(
        F.col("master_id").isNotNull(), F.struct(F.negative("releases"), "master_id")
    )
    duplicate_groups = (
        candidates.groupBy(*match_keys, "master_id")
        .agg(F.count("*").alias("releases"), F.min("id").alias("least_id"))
        .groupBy(*match_keys)
        .agg(
            F.min("least_id").alias("group_id"),
            F.sum("releases").alias("group_size"),
            F.min(master_sort_key)["master_id"].alias("suggested_master_id"),
        )
        .filter("group_size > 1")
    )
    duplicates = lookup_join(
        candidates.filter("master_id IS NULL"), duplicate_groups, match_keys
    )
    return duplicates.select("id", "group_id", "group_size", "suggested_master_id")
