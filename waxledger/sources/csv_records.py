"""Read, profile and validate CSV files stored as a table of raw records.

The table has `file_name`, `record_id` and `record_text` columns. A file's lowest `record_id` is its header.
Records are parsed independently, so a large file can be processed in parallel across tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.csv import (
    INFERENCE_RECORDS,
    INFERRED_TYPES,
    cell_text,
    is_type_mismatch,
    split_raw_fields,
    try_cast_cell,
)
from waxledger.operators.fence import optimization_barrier
from waxledger.operators.ranking import top_per_key
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import get_data_columns
from waxledger.workspace import materialize

CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class Header:
    """A CSV header. If the file is missing or its header is malformed, `names` is empty and all records are skipped."""

    file_name: str
    record_id: int = 0
    names: Sequence[str | None] = ()


def with_fields(records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Select `keep_columns` and split each record into a raw `fields` array, null if its quoting is malformed."""
    return optimization_barrier(
        records.select(
            *keep_columns, split_raw_fields(F.col("record_text")).alias("fields")
        )
    )


def read_headers(records: DataFrame, tables: Sequence[str]) -> dict[str, Header]:
    """Read the header of each table's file in a single pass."""
    file_names = {table: table + CSV_SUFFIX for table in tables}
    headers_df = _extract_headers(
        records.filter(F.col("file_name").isin(*file_names.values()))
    )
    headers_by_file = {
        name: Header(name, record_id, names or ())
        for name, record_id, names in headers_df.collect()
    }
    return {
        table: headers_by_file.get(name, Header(name))
        for table, name in file_names.items()
    }


def parse_typed_rows(
    records: DataFrame, header: Header, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse one file's data records into `record_id` and the columns in `column_types`.

    Columns are matched by exact name. Missing columns, missing fields and invalid cells become null.
    Records with malformed quoting or extra fields are skipped. Also supports streaming DataFrames.
    """
    data_records = records.filter(
        (F.col("file_name") == header.file_name)
        & (F.col("record_id") != header.record_id)
    )
    valid_records = with_fields(data_records, ["record_id"]).filter(
        f"array_size(fields) <= {len(header.names)}"
    )
    positions = {
        name: header.names.index(name) if name in header.names else len(header.names)
        for name in column_types
    }
    return select_typed_columns(valid_records, positions, column_types)


def select_typed_columns(
    df: DataFrame, positions: Mapping[str, int], column_types: Mapping[str, str]
) -> DataFrame:
    """Select `record_id` and each column in `positions`, extracted from `fields` and cast to its type."""
    fields = F.col("fields")
    text_cols = (
        cell_text(F.get(fields, position)).alias(f"cell_{i}")
        for i, position in enumerate(positions.values())
    )
    typed_cols = (
        try_cast_cell(F.col(f"cell_{i}"), column_types[name]).alias(name)
        for i, name in enumerate(positions)
    )
    return df.select("record_id", *text_cols).select("record_id", *typed_cols)


def parse_catalog_tables(records: DataFrame, tables: Sequence[str]) -> Tables:
    """Parse each catalog table's file with `parse_typed_rows`, using the table's declared schema."""
    headers = read_headers(records, tables)
    return {
        table: parse_typed_rows(records, headers[table], get_data_columns(table))
        for table in tables
    }


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer each column's type from the first records, and count its empty and invalid cells in the whole file."""
    csv_records = _filter_top_level_csv(records)
    headers = materialize(_extract_headers(csv_records))
    valid_records = (
        with_fields(csv_records, ["file_name", "record_id"])
        .join(_get_file_layouts(headers), "file_name")
        .filter("record_id <> header_id AND array_size(fields) <= width")
    )
    sample = top_per_key(valid_records, ["file_name"], ["record_id"], INFERENCE_RECORDS)
    compatible_types = (
        F.when(F.col(f"not_{dtype}") == 0, dtype) for dtype in INFERRED_TYPES
    )
    inferred_types = _count_empty_and_invalid_cells(sample).select(
        "file_name", "place", F.coalesce(*compatible_types).alias("inferred")
    )
    invalid_count_cases = " ".join(
        f"WHEN '{dtype}' THEN not_{dtype}" for dtype in INFERRED_TYPES
    )
    return (
        headers.select("file_name", F.posexplode("names").alias("place", "name"))
        .join(inferred_types, ["file_name", "place"], "left")
        .join(
            _count_empty_and_invalid_cells(valid_records),
            ["file_name", "place"],
            "left",
        )
        .selectExpr(
            "file_name",
            "place + 1 AS column_no",
            "coalesce(name, '') AS column_name",
            "coalesce(inferred, 'string') AS column_type",
            "coalesce(empty_cells, 0) AS empty_cells",
            f"CASE inferred {invalid_count_cases} ELSE 0 END AS bad_cells",
        )
    )


def find_malformed_records(records: DataFrame) -> DataFrame:
    """Return records with malformed quoting, the wrong field count or an invalid ID, each with a `reason`."""
    csv_records = _filter_top_level_csv(records)
    layouts = materialize(_get_file_layouts(_extract_headers(csv_records)))
    field_count = F.array_size("fields")
    has_invalid_id = F.exists(
        "id_places",
        lambda position: is_type_mismatch(
            cell_text(F.get("fields", position)), "bigint"
        ),
    )
    reason = (
        F.when(F.isnull("fields"), "bad_quoting")
        .when(field_count > F.col("width"), "too_many_fields")
        .when(field_count < F.col("width"), "too_few_fields")
        .when(F.expr("record_id <> header_id") & has_invalid_id, "bad_id")
    )
    classified_records = (
        with_fields(csv_records, ["file_name", "record_id", "record_text"])
        .join(layouts, "file_name")
        .filter("width IS NOT NULL OR record_id = header_id")
        .select("record_id", "file_name", reason.alias("reason"), "record_text")
    )
    return optimization_barrier(classified_records).filter("reason IS NOT NULL")


def _filter_top_level_csv(records: DataFrame) -> DataFrame:
    return records.filter(
        f"endswith(file_name, '{CSV_SUFFIX}') AND NOT contains(file_name, '/')"
    )


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's `header_id` and column `names` (null if the header's quoting is malformed)."""
    first_records = records.groupBy("file_name").agg(
        F.min(F.struct("record_id", "record_text")).alias("first")
    )
    names = F.transform(split_raw_fields(F.col("first.record_text")), cell_text)
    return first_records.select("file_name", "first.record_id", names).toDF(
        "file_name", "header_id", "names"
    )


def _get_file_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's `header_id`, column count (`width`) and ID column positions (`id_places`)."""
    return headers.selectExpr(
        "file_name",
        "header_id",
        "array_size(names) AS width",
        "array_compact(transform(names, (name, place) -> IF(name = 'id' OR endswith(name, '_id'), place, NULL)))"
        " AS id_places",
    )


def _count_empty_and_invalid_cells(records: DataFrame) -> DataFrame:
    """Count empty cells and mismatches for each type (null if all cells are empty), per file and column."""
    text = F.col("text")
    non_empty_count = F.count_if(text != "")
    invalid_counts = (
        F.when(non_empty_count > 0, F.count_if(is_type_mismatch(text, dtype))).alias(
            f"not_{dtype}"
        )
        for dtype in INFERRED_TYPES
    )
    return (
        records.selectExpr(
            "file_name", "fields", "explode(sequence(0, width - 1)) AS place"
        )
        .select("file_name", "place", cell_text(F.get("fields", "place")).alias("text"))
        .groupBy("file_name", "place")
        .agg((F.count("*") - non_empty_count).alias("empty_cells"), *invalid_counts)
    )
