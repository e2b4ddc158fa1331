"""Read a CSV file as a typed table, with strict structural validation and permissive casting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.csv import (
    INFERENCE_RECORDS,
    INFERRED_TYPES,
    cell_text,
    try_cast_cell,
)
from waxledger.sources.csv_files import CsvFileError, read_records
from waxledger.sources.csv_records import select_typed_columns, with_fields
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN


@dataclass(frozen=True)
class CsvTable:
    """A parsed CSV file. `rows` has `src_ord` (the source order), followed by the file's `column_count` columns."""

    rows: DataFrame
    row_count: int
    column_count: int


def read_csv(
    spark: SparkSession, path: str, declared_types: Mapping[str, str]
) -> CsvTable:
    """Read a CSV file with a header. Raises `CsvFileError` on malformed quoting or extra fields.

    Types of columns not in `declared_types` are inferred from the first records. Invalid cells and
    missing trailing fields become null, and their rows are kept.
    """
    records = with_fields(read_records(spark, path), ["record_id"])
    profile = _validate_and_profile(records)
    names = _make_unique_column_names(profile.header, declared_types)
    positions = {name: position for position, name in enumerate(names)}
    column_types = {
        name: declared_types.get(name) or _infer_column_type(profile.leading, position)
        for name, position in positions.items()
    }
    typed_df = select_typed_columns(
        records.filter("record_id > 0"), positions, column_types
    )
    return CsvTable(
        typed_df.toDF(SOURCE_ORDER_COLUMN, *names), profile.records - 1, len(names)
    )


def _validate_and_profile(records: DataFrame) -> Row:
    """Validate the structure in one pass and return the record count, header and sampled cells' compatible types."""

    def get_compatible_types(field):
        text = cell_text(field)
        compatible_types = (
            F.when(try_cast_cell(text, dtype).isNotNull(), dtype)
            for dtype in INFERRED_TYPES
        )
        return F.when(text != "", F.array(*compatible_types))

    is_sampled = F.expr(f"record_id BETWEEN 1 AND {INFERENCE_RECORDS}")
    profile = records.agg(
        F.expr("count(*) AS records"),
        F.expr("min(record_id) FILTER (WHERE fields IS NULL) AS first_broken"),
        F.expr("max(struct(array_size(fields) AS width, record_id)) AS widest"),
        F.max(F.when(F.expr("record_id = 0"), F.transform("fields", cell_text))).alias(
            "header"
        ),
        F.collect_list(
            F.when(is_sampled, F.transform("fields", get_compatible_types))
        ).alias("leading"),
    ).first()
    if not profile.records:
        raise CsvFileError("there is no header")
    if profile.first_broken is not None:
        raise CsvFileError(f"broken quoting in record {profile.first_broken + 1}")
    if profile.widest.width > len(profile.header):
        raise CsvFileError(
            f"record {profile.widest.record_id + 1} has more fields than the header"
        )
    return profile


def _infer_column_type(
    sample_types: list[list[list[str] | None]], position: int
) -> str:
    cell_types = [
        record[position]
        for record in sample_types
        if position < len(record) and record[position]
    ]
    return next(
        (
            dtype
            for dtype in INFERRED_TYPES
            if cell_types and all(dtype in types for types in cell_types)
        ),
        "string",
    )


def _make_unique_column_names(
    header: Sequence[str | None], declared_types: Mapping[str, str]
) -> list[str]:
    """Make column names unique, ignoring case. Blank or conflicting names get a column number suffix."""
    used_names = {SOURCE_ORDER_COLUMN, *declared_types}
    names: list[str] = []
    for column_number, raw_name in enumerate(header, start=1):
        name = raw_name or f"column_{column_number}"
        if name not in declared_types or name in names:
            while name.lower() in used_names:
                name = f"{name}_{column_number}"
        used_names.add(name.lower())
        names.append(name)
    return names
