"""Queries that merge the CSV delivery with stored tables. The input tables are not modified."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.plans import deliveries, editions, refresh
from waxledger.queries.build import ARTIST_ROLLUP_SQL
from waxledger.queries.csv import CSV_READ_RELEASES_SQL, DELIVERED_ROWS_SQL
from waxledger.queries.editions import DEDUP_RELEASES_SQL
from waxledger.sources.catalog import Catalog, Tables
from waxledger.sources.csv_records import parse_catalog_tables
from waxledger.sources.files import join_path
from waxledger.sources.versioned import VersionedTable
from waxledger.workspace import new_shared_path

NEWEST_RELEASES_SQL = f"""
SELECT * FROM ({CSV_READ_RELEASES_SQL})
WHERE id IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY id)
"""

MERGED_RELEASES_SQL = f"""
SELECT * FROM releases ANTI JOIN ({NEWEST_RELEASES_SQL}) USING (id) UNION ALL BY NAME ({NEWEST_RELEASES_SQL})
"""


def releases_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered releases by id and write the result with each row's change type."""
    tables = Catalog(spark, data_dir)
    target_table = _open_versioned_table(spark, output_dir, "releases", "id")
    target_table.replace(
        deliveries.upsert_by_id(tables["releases"], _get_latest_releases(tables))
    )
    return target_table.read()


RELEASES_UPSERT_SQL = f"""
SELECT merged.*,
       CASE WHEN stored.id IS NULL THEN 'inserted' WHEN merged IS DISTINCT FROM stored THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT * EXCLUDE (record_id) FROM ({MERGED_RELEASES_SQL})) merged
LEFT JOIN releases stored ON stored.id = merged.id
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that the delivery would make to stored releases."""
    tables = Catalog(spark, data_dir)
    return deliveries.get_field_changes(
        tables["releases"], _get_latest_releases(tables)
    )


DELIVERY_CHANGES_SQL = " UNION ALL ".join(f"""
    SELECT id, '{column}' AS column_name, stored.{column}::VARCHAR AS old_value,
           delivered.{column}::VARCHAR AS new_value, record_id
    FROM releases stored JOIN ({NEWEST_RELEASES_SQL}) delivered USING (id)
    WHERE old_value IS DISTINCT FROM new_value
    """ for column in ("title", "released", "country", "master_id"))


def release_credits_replace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace all credits of each release that has delivered credits, and write the result."""
    tables = Catalog(spark, data_dir)
    target_table = _open_versioned_table(
        spark, output_dir, "release_artist", "release_id"
    )
    target_table.replace(
        deliveries.replace_children(
            tables["release_artist"], _read_delivered_table(tables, "release_artist")
        )
    )
    return target_table.read()


REPLACED_CHILDREN_SQL = {table: f"""
    WITH delivered AS (SELECT * RENAME (record_id AS src_ord) FROM ({DELIVERED_ROWS_SQL[table]}))
    SELECT *, 'stored' AS origin FROM {table} ANTI JOIN delivered USING (release_id)
    UNION ALL BY NAME
    SELECT *, 'delivered' AS origin FROM delivered WHERE release_id IS NOT NULL
    """ for table in refresh.ROLLUP_CHILDREN}

RELEASE_CREDITS_REPLACE_SQL = (
    f"SELECT * EXCLUDE (src_ord) FROM ({REPLACED_CHILDREN_SQL['release_artist']})"
)


def dedup_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the deduplicated table (created if missing) from the delivery and return added and removed editions."""
    tables = Catalog(spark, data_dir)
    dedup_table = _open_versioned_table(spark, output_dir, "dedup_releases", "id")
    if not dedup_table.exists():
        dedup_table.replace(
            editions.dedup_releases(
                tables["releases"].select(*editions.RELEASE_COLUMNS)
            )
        )
    return refresh.refresh_dedup(
        dedup_table, tables["releases"], _read_delivered_table(tables, "releases")
    )


DEDUP_REFRESH_SQL = f"""
WITH merged AS ({MERGED_RELEASES_SQL}),
kept_before AS ({DEDUP_RELEASES_SQL}),
kept_after AS (WITH releases AS (SELECT * FROM merged) {DEDUP_RELEASES_SQL})
SELECT id, if(id IN (SELECT id FROM kept_after), 'added', 'removed') AS change,
       releases.master_id AS old_master_id, merged.master_id AS new_master_id
FROM merged LEFT JOIN releases USING (id)
WHERE (id IN (SELECT id FROM kept_before)) <> (id IN (SELECT id FROM kept_after))
"""


def artist_rollup_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the artist rollup, refresh the artists affected by the delivery, and return the updated table."""
    tables = Catalog(spark, data_dir)
    rollup_table = _open_versioned_table(
        spark, output_dir, "artist_rollup", "artist_id"
    )
    refresh.refresh_artist_rollup(
        rollup_table,
        tables,
        parse_catalog_tables(tables["csv_records"], refresh.ROLLUP_INPUTS),
    )
    return rollup_table.read()


ARTIST_ROLLUP_REFRESH_SQL = f"""
WITH releases AS ({MERGED_RELEASES_SQL}),
{", ".join(f"{table} AS ({query})" for table, query in REPLACED_CHILDREN_SQL.items())}
{ARTIST_ROLLUP_SQL}
"""


def catalog_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all raw tables merged with the delivery, and return their row counts before and after the merge."""
    tables = Catalog(spark, data_dir)
    delivered_tables = parse_catalog_tables(
        tables["csv_records"], list(deliveries.MERGE_KEYS)
    )
    merged_tables = deliveries.write_merged_catalog(
        tables, delivered_tables, output_dir or new_shared_path(spark, "merged")
    )
    row_counts = (
        df.select(F.lit(name), tables[name].groupBy().count().scalar(), F.count("*"))
        for name, df in merged_tables.items()
    )
    return reduce(DataFrame.union, row_counts).toDF(
        "table_name", "rows_before", "rows_after"
    )


CATALOG_MERGE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
           (SELECT count(*) FROM {table} ANTI JOIN ({DELIVERED_ROWS_SQL[table]}) USING ({key}))
           + count({"DISTINCT id" if key == "id" else key}) AS rows_after
    FROM ({DELIVERED_ROWS_SQL[table]})
    """ for table, key in deliveries.MERGE_KEYS.items())


def _read_delivered_table(tables: Tables, table_name: str) -> DataFrame:
    return parse_catalog_tables(tables["csv_records"], [table_name])[table_name]


def _get_latest_releases(tables: Tables) -> DataFrame:
    return deliveries.get_latest_per_id(_read_delivered_table(tables, "releases"))


def _open_versioned_table(
    spark: SparkSession, output_dir: str | None, table_name: str, key: str
) -> VersionedTable:
    return VersionedTable(
        spark,
        join_path(output_dir or new_shared_path(spark, table_name), table_name),
        [key],
    )
