"""Streaming ingestion and upserts of raw release records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.sources.csv_records import Header, parse_typed_rows
from waxledger.sources.schemas import get_data_columns
from waxledger.streaming.jobs import (
    StreamJob,
    create_append_job,
    open_job_table,
    create_upsert_job,
)


def ingest_releases(records: DataFrame, header: Header, folder: str) -> StreamJob:
    """Parse valid records from the releases file and append the typed rows to a Parquet table."""
    return create_append_job(
        parse_typed_rows(records, header, get_data_columns("releases")), folder
    )


def upsert_releases(
    records: DataFrame, header: Header, initial_releases: DataFrame, folder: str
) -> StreamJob:
    """Upsert records, which may arrive out of order, into a table seeded from `initial_releases`.

    Streaming state holds the latest record per ID, so a late-arriving older record has no effect.
    Each micro-batch writes only the affected IDs, without looking up existing rows.
    """
    columns = get_data_columns("releases")
    table = open_job_table(initial_releases.sparkSession, folder, ["id"])
    if not table.exists():
        table.replace(
            initial_releases.selectExpr(*columns, "bigint(NULL) AS last_record_id")
        )
    values = F.struct(*(name for name in columns if name != "id"))
    latest_records = (
        parse_typed_rows(records, header, columns)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.max_by(values, "record_id").alias("newest"),
            F.max("record_id").alias("last_record_id"),
        )
        .select("id", "newest.*", "last_record_id")
    )
    return create_upsert_job(latest_records, folder, ["id"])
