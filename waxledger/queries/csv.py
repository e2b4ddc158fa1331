"""Queries that read and validate the CSV delivery stored in `csv_records`."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.queries.output import write_output_table
from waxledger.sources import csv_records
from waxledger.sources.catalog import Catalog
from waxledger.sources.schemas import CATALOG_COLUMNS, get_data_columns

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_CAST_TEMPLATES = {
    "string": "{0}",
    "boolean": "if(lower({0}) IN ('true', 'false'), true, NULL)",
    "bigint": "if(regexp_full_match({0}, '-?[0-9]+'), try_cast({0} AS BIGINT), NULL)",
    "double": r"if(regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'), try_cast({0} AS DOUBLE), NULL)",
    "timestamp": "if(length({0}) = 19, try_strptime({0}, '%Y-%m-%d %H:%M:%S'), NULL) AT TIME ZONE 'UTC'",
}

# Parses each record into unquoted `cells` (null if its quoting is malformed) and adds its file's header `names`.
RECORD_CELLS_SQL = f"""
SELECT *, first(cells) OVER in_file AS names, record_id = first(record_id) OVER in_file AS is_header
FROM (
    SELECT *, CASE WHEN regexp_full_match(record_text || ',', '(({_FIELD_PATTERN}),)+') THEN list_transform(
                  regexp_extract_all(record_text || ',', '({_FIELD_PATTERN}),', 1),
                  lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), nullif(field, ''))
              ) END AS cells
    FROM csv_records
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
)
WINDOW in_file AS (PARTITION BY file_name ORDER BY record_id)
"""

USABLE_RECORDS_SQL = f"SELECT * FROM ({RECORD_CELLS_SQL}) WHERE NOT is_header AND len(cells) <= len(names)"

# For each catalog table, a query that casts the rows of its CSV file to the table's schema.
DELIVERED_ROWS_SQL = {
    table: "SELECT record_id, {} FROM ({}) WHERE file_name = '{}.csv'".format(
        ", ".join(
            _CAST_TEMPLATES[data_type].format(f"cells[list_position(names, '{name}')]")
            + f' AS "{name}"'
            for name, data_type in get_data_columns(table).items()
        ),
        USABLE_RECORDS_SQL,
        table,
    )
    for table in CATALOG_COLUMNS
}


def csv_read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered releases with their declared schema. Invalid cells become null and their rows are kept."""
    return csv_records.parse_catalog_tables(
        Catalog(spark, data_dir)["csv_records"], ["releases"]
    )["releases"]


CSV_READ_RELEASES_SQL = DELIVERED_ROWS_SQL["releases"]


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from the first 100 records and count the cells that would fail the cast."""
    return csv_records.infer_column_types(Catalog(spark, data_dir)["csv_records"])


CSV_COLUMN_TYPES_SQL = f"""
WITH columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INTEGER AS column_no, unnest(names) AS name
    FROM ({RECORD_CELLS_SQL})
    WHERE is_header
), records AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY record_id) <= 100 AS is_leading
    FROM ({USABLE_RECORDS_SQL})
), judged AS (
    SELECT columns.*, record_id, is_leading, nullif(cells[column_no], '') AS cell,
           {_CAST_TEMPLATES["boolean"].format("cell")} IS NOT NULL AS is_boolean,
           {_CAST_TEMPLATES["bigint"].format("cell")} IS NOT NULL AS is_bigint,
           {_CAST_TEMPLATES["double"].format("cell")} IS NOT NULL AS is_double,
           is_leading AND cell IS NOT NULL AS decides
    FROM columns LEFT JOIN records USING (file_name)
)
SELECT file_name, column_no, coalesce(name, '') AS column_name,
       CASE WHEN bool_and(is_boolean) FILTER (decides) THEN 'boolean'
            WHEN bool_and(is_bigint) FILTER (decides) THEN 'bigint'
            WHEN bool_and(is_double) FILTER (decides) THEN 'double' ELSE 'string' END AS column_type,
       count(record_id) - count(cell) AS empty_cells,
       CASE column_type WHEN 'boolean' THEN count(cell) FILTER (NOT is_boolean)
                        WHEN 'bigint' THEN count(cell) FILTER (NOT is_bigint)
                        WHEN 'double' THEN count(cell) FILTER (NOT is_double) ELSE 0 END AS bad_cells
FROM judged
GROUP BY file_name, column_no, name
"""


def csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each malformed CSV record, with its reason, to a quarantine table."""
    malformed = csv_records.find_malformed_records(
        Catalog(spark, data_dir)["csv_records"]
    )
    return write_output_table(malformed, "csv_quarantine", output_dir)


CSV_QUARANTINE_SQL = f"""
SELECT record_id, file_name,
       CASE WHEN cells IS NULL THEN 'bad_quoting'
            WHEN len(cells) > len(names) THEN 'too_many_fields'
            WHEN len(cells) < len(names) THEN 'too_few_fields'
            WHEN NOT is_header AND len(list_filter(cells, lambda cell, place:
                regexp_matches(names[place], '(^|_)id$') AND cell <> '' AND {_CAST_TEMPLATES["bigint"].format("cell")} IS NULL
            )) > 0 THEN 'bad_id' END AS reason,
       record_text
FROM ({RECORD_CELLS_SQL})
WHERE reason IS NOT NULL AND (is_header OR names IS NOT NULL)
"""
