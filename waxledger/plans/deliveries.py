"""Merge a delivery (an incremental batch of new and updated rows) into the stored raw tables.

Delivered rows contain the table's data columns and a `record_id`, which is higher for newer records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.concurrency import map_concurrently
from waxledger.operators.ranking import first_per_key
from waxledger.operators.sieve import bloom_anti_join
from waxledger.sources.catalog import Tables
from waxledger.sources.parquet import table_path, write_table
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN

# The merge key for each table that a delivery can update.
MERGE_KEYS = {
    "releases": "id",
    "release_artist": "release_id",
    "release_genre": "release_id",
    "release_style": "release_id",
    "release_label": "release_id",
    "release_format": "release_id",
    "release_track": "release_id",
    "release_video": "release_id",
    "artist": "id",
    "artist_url": "artist_id",
}

COMPARED_COLUMNS = ("title", "released", "country", "master_id")


def get_latest_per_id(updates: DataFrame) -> DataFrame:
    return first_per_key(
        updates.filter("id IS NOT NULL"), ["id"], [F.desc("record_id")]
    )


def upsert_by_id(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert `latest_updates` into `stored` by `id`, replacing matched rows in full.

    `change` marks each row as `inserted`, `updated` or `unchanged`. Two joins are used so that a small
    delivery can be broadcast; a full outer join would shuffle every stored row.
    """
    value_columns = [name for name in stored.columns if name != "id"]
    old_row = F.struct(*value_columns)
    new_row = F.col("_new")
    joined = stored.join(
        latest_updates.select("id", F.struct(*value_columns).alias("_new")),
        "id",
        "left",
    )
    change_type = F.when(new_row != old_row, "updated").otherwise("unchanged")
    existing = joined.select(
        "id", F.coalesce(new_row, old_row).alias("_row"), change_type.alias("change")
    )
    inserted = latest_updates.join(stored, "id", "left_anti").select(
        "id", *value_columns, F.lit("inserted")
    )
    return existing.select("id", "_row.*", "change").union(inserted)


def get_field_changes(stored: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return one row per stored release and compared column whose value the delivery would change."""
    old_values = stored.selectExpr(
        "id", *(f"string({name}) AS old_{name}" for name in COMPARED_COLUMNS)
    )
    stack_args = ", ".join(
        f"'{name}', old_{name}, string({name})" for name in COMPARED_COLUMNS
    )
    unpivot_expr = f"stack({len(COMPARED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    comparisons = latest_updates.join(old_values, "id").selectExpr(
        "id", unpivot_expr, "record_id"
    )
    return comparisons.filter("old_value IS DISTINCT FROM new_value")


def replace_children(
    stored: DataFrame, updates: DataFrame, parent_key: str = "release_id"
) -> DataFrame:
    """Replace all child rows of each parent in `updates`, setting `origin` to `delivered` or `stored`.

    Child rows have no primary key, so they are replaced together per parent. For delivered rows,
    `record_id` becomes the source order.
    """
    replacements = updates.filter(f"{parent_key} IS NOT NULL").withColumn(
        SOURCE_ORDER_COLUMN, F.col("record_id")
    )
    unchanged = bloom_anti_join(stored, replacements, parent_key)
    return unchanged.select(*stored.columns, F.lit("stored").alias("origin")).union(
        replacements.select(*stored.columns, F.lit("delivered"))
    )


def merge_table(table: str, stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge `updates` into a table listed in `MERGE_KEYS` and add each row's `origin`."""
    merge_key = MERGE_KEYS[table]
    return replace_children(
        stored, get_latest_per_id(updates) if merge_key == "id" else updates, merge_key
    )


def write_merged_catalog(
    stored: Tables, delivery: Tables, output_folder: str
) -> Tables:
    """Merge each delivered table and write a new raw catalog, usable by all jobs and the next delivery.

    Stored tables absent from the delivery are copied unchanged. Returns only the merged tables.
    """

    def merge_and_write(table: str) -> DataFrame:
        df = (
            merge_table(table, stored[table], delivery[table]).drop("origin")
            if table in delivery
            else stored[table]
        )
        return write_table(df, table_path(output_folder, table))

    unchanged_tables = [
        table
        for table in stored
        if table not in (*delivery, "csv_records") and table in stored
    ]
    return dict(
        zip(
            delivery,
            map_concurrently(
                stored["releases"].sparkSession,
                merge_and_write,
                [*delivery, *unchanged_tables],
            ),
        )
    )
