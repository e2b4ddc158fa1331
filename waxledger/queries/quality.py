"""Data quality audits of the stored catalog."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import quality
from waxledger.queries.editions import KEPT_IDS_SQL
from waxledger.queries.sql_terms import normalize_text_sql, trimmed
from waxledger.sources.catalog import Catalog


def catalog_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan rows, duplicate rows and unreferenced parent rows for each foreign key."""
    return quality.audit_referential_integrity(Catalog(spark, data_dir))


CATALOG_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
           count(*) - count({column}) AS null_keys,
           count({column}) FILTER ({column} NOT IN (SELECT id FROM {parent})) AS orphan_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c <> 'src_ord') FROM {child}))
               AS repeated_rows,
           (SELECT count(*) FROM {parent} ANTI JOIN {child} named ON named.{column} = id) AS childless_parents
    FROM {child}
    """ for child, column, parent in quality.FOREIGN_KEYS)


def release_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each release is included in the enriched and fact tables, with the reason if it is dropped."""
    return quality.drop_reasons(Catalog(spark, data_dir))


RELEASE_DROP_REASONS_SQL = f"""
SELECT id,
       coalesce(lost, CASE WHEN credits = 0 THEN 'no_credits' WHEN credits > 3 THEN 'too_many_credits'
                           ELSE 'kept' END) AS enrich_status,
       coalesce(lost, CASE 0 WHEN styles THEN 'no_style' WHEN genres THEN 'no_genre'
                             WHEN credits THEN 'no_credits' WHEN entries THEN 'no_label'
                             ELSE 'kept' END) AS facts_status,
       if(lost IS NULL, styles * genres * credits * entries, 0) AS fact_rows
FROM (
    SELECT id,
           CASE WHEN master_id IS NULL THEN 'null_master'
                WHEN id NOT IN ({KEPT_IDS_SQL}) THEN 'other_edition' END AS lost,
           (SELECT count(*) FROM release_style WHERE release_id = id) AS styles,
           (SELECT count(*) FROM release_genre WHERE release_id = id) AS genres,
           (SELECT count(*) FROM release_artist WHERE release_id = id) AS credits,
           (SELECT count(*) FROM release_label WHERE release_id = id) AS entries
    FROM releases
)
"""


def label_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label names that differ only in case or whitespace to their most frequent variant."""
    return quality.label_name_variants(Catalog(spark, data_dir)["release_label"])


LABEL_NAME_VARIANTS_SQL = f"""
SELECT *, first(label_name) OVER (PARTITION BY name_key ORDER BY release_count DESC, label_name)
              AS canonical_name
FROM (
    SELECT label_name, {normalize_text_sql("label_name")} AS name_key, count(DISTINCT release_id) AS release_count
    FROM release_label
    GROUP BY label_name
)
WHERE name_key <> ''
QUALIFY count(*) OVER (PARTITION BY name_key) > 1
"""


def artist_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links and distinct artists per URL host; invalid URLs are grouped under a null host."""
    return quality.url_hosts(Catalog(spark, data_dir)["artist_url"])


ARTIST_URL_HOSTS_SQL = rf"""
SELECT nullif(regexp_extract(lower({trimmed("url")}), '^https?://(?:www\.)?([^/?#:]*)', 1), '') AS host,
       count(*) AS link_count, count(DISTINCT artist_id) AS artist_count
FROM artist_url
GROUP BY ALL
"""
