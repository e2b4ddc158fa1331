"""Split individual CSV records using RFC 4180 quoting rules and cast their fields.

Spark's CSV parser silently repairs malformed quoting and parses numbers and timestamps leniently.
These expressions are strict, so that errors can be counted and reported.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# The format a cell must match to be valid for each data type.
_TYPE_PATTERNS = {
    "boolean": r"\A(?i:true|false)\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z",
    "timestamp": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# For undeclared columns, schema inference picks the first type that fits all leading records, or else string.
INFERRED_TYPES = ("boolean", "bigint", "double")
INFERENCE_RECORDS = 100


def is_well_quoted(record: Column) -> Column:
    return record.rlike(_RECORD_PATTERN)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    needs_no_quoting = record.rlike(r'\A[^"\r\n]*+\z')
    return F.when(needs_no_quoting, F.split(record, ",")).when(
        is_well_quoted(record), quoted_fields
    )


def cell_text(field: Column) -> Column:
    """Unquote and unescape a raw field. An empty field becomes null unless it is quoted."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def try_cast_cell(text: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, or return null if it is invalid for that type. Timestamps are parsed as UTC."""
    if data_type == "string":
        return text
    value = F.concat(text, F.lit("Z")) if data_type == "timestamp" else text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), value.try_cast(data_type))


def is_type_mismatch(text: Column, data_type: str) -> Column:
    """Return true for a non-empty cell that would become null when cast to `data_type`."""
    return (
        F.coalesce(text != "", F.lit(False)) & try_cast_cell(text, data_type).isNull()
    )
