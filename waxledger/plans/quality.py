"""Data quality checks for referential integrity, dropped releases and inconsistent names."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.concurrency import map_concurrently
from waxledger.functions.aggregates import top_by_weight
from waxledger.functions.text import normalize_text, url_host
from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join
from waxledger.operators.repeats import HOT_KEY_MIN_ROWS, count_rows_by_key
from waxledger.plans.editions import dedup_releases
from waxledger.plans.enrichment import MAX_CREDITS
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN

# (child table, foreign key column, parent table). Each key references the parent's `id`.
FOREIGN_KEYS = (
    ("release_artist", "release_id", "releases"),
    ("release_genre", "release_id", "releases"),
    ("release_style", "release_id", "releases"),
    ("release_label", "release_id", "releases"),
    ("release_format", "release_id", "releases"),
    ("release_track", "release_id", "releases"),
    ("release_video", "release_id", "releases"),
    ("release_artist", "artist_id", "artist"),
    ("artist_url", "artist_id", "artist"),
)


def audit_referential_integrity(
    tables: Tables, hot_key_min_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Count null keys, orphan rows, duplicates and childless parents for each entry in `FOREIGN_KEYS`."""
    child_tables = {
        child: tables[child].drop(SOURCE_ORDER_COLUMN) for child, _, _ in FOREIGN_KEYS
    }

    def count_child_rows(child: str) -> dict[str, DataFrame]:
        return count_rows_by_key(
            child_tables[child],
            [column for table, column, _ in FOREIGN_KEYS if table == child],
            hot_key_min_rows,
        )

    key_counts = dict(
        zip(
            child_tables,
            map_concurrently(
                tables["releases"].sparkSession, count_child_rows, child_tables
            ),
        )
    )
    audits = (
        _audit_foreign_key(tables, child, column, parent, key_counts[child][column])
        for child, column, parent in FOREIGN_KEYS
    )
    return reduce(DataFrame.union, audits)


def _audit_foreign_key(
    tables: Tables, child: str, column: str, parent: str, key_counts: DataFrame
) -> DataFrame:
    parent_keys = tables[parent].selectExpr(f"id AS {column}", "true AS known")
    return key_counts.join(parent_keys, column, "full").selectExpr(
        f"'{child}' AS child_table",
        f"'{column}' AS child_column",
        "coalesce(sum(copies), 0) AS row_count",
        f"coalesce(sum(copies) FILTER (WHERE {column} IS NULL), 0) AS null_keys",
        f"coalesce(sum(copies) FILTER (WHERE {column} IS NOT NULL AND known IS NULL), 0) AS orphan_rows",
        "coalesce(sum(copies - originals), 0) AS repeated_rows",
        "count_if(copies IS NULL) AS childless_parents",
    )


def drop_reasons(tables: Tables, max_credits: int = MAX_CREDITS) -> DataFrame:
    """Report why each release is dropped from the enriched and fact tables, or `kept` if it is not."""
    deduped_ids = dedup_releases(tables["releases"]).selectExpr("id", "true AS kept")
    releases = (
        tables["releases"].select("id", "master_id").join(deduped_ids, "id", "left")
    )
    for table, count_column in [
        ("release_style", "styles"),
        ("release_genre", "genres"),
        ("release_artist", "credits"),
        ("release_label", "labels"),
    ]:
        releases = releases.join(
            tables[table].groupBy("release_id").count().toDF("id", count_column),
            "id",
            "left",
        )
    dedup_reason = F.when(F.isnull("master_id"), "null_master").when(
        F.isnull("kept"), "other_edition"
    )
    enrich_status = (
        dedup_reason.when(F.isnull("credits"), "no_credits")
        .when(F.col("credits") > max_credits, "too_many_credits")
        .otherwise("kept")
    )
    facts_status = (
        dedup_reason.when(F.isnull("styles"), "no_style")
        .when(F.isnull("genres"), "no_genre")
        .when(F.isnull("credits"), "no_credits")
        .when(F.isnull("labels"), "no_label")
        .otherwise("kept")
    )
    return releases.select(
        "id",
        enrich_status.alias("enrich_status"),
        facts_status.alias("facts_status"),
        F.expr(
            "IF(kept, coalesce(styles * genres * credits * labels, 0), 0) AS fact_rows"
        ),
    )


def label_name_variants(labels: DataFrame) -> DataFrame:
    """Map label names that differ only in case or whitespace to their most common spelling."""
    release_counts = labels.groupBy("label_name").agg(
        F.count_distinct("release_id").alias("release_count")
    )
    spellings = optimization_barrier(
        release_counts.withColumn("name_key", normalize_text("label_name"))
    ).filter("name_key <> ''")
    canonical = (
        spellings.groupBy("name_key")
        .agg(
            F.count("*").alias("spellings"),
            top_by_weight("release_count", "label_name").alias("commonest"),
        )
        .filter("spellings > 1")
        .selectExpr("name_key", "commonest.label_name AS canonical_name")
    )
    variants = lookup_join(spellings, canonical, "name_key")
    return variants.select("label_name", "name_key", "release_count", "canonical_name")


def url_hosts(urls: DataFrame) -> DataFrame:
    """Count URLs and distinct artists per host. Invalid URLs are counted under a null host."""
    by_host = urls.groupBy(url_host("url").alias("host"))
    return by_host.agg(
        F.count("*").alias("link_count"),
        F.count_distinct("artist_id").alias("artist_count"),
    )
