"""Declared schemas of the raw catalog tables."""

# A row's position in its source file. Orders lists and "first" values, since Spark does not preserve row order.
SOURCE_ORDER_COLUMN = "src_ord"

CATALOG_COLUMNS: dict[str, dict[str, str]] = {
    "releases": {
        "id": "bigint",
        "title": "string",
        "released": "string",
        "country": "string",
        "master_id": "bigint",
        "added_at": "timestamp",
        "notes": "string",
    },
    "release_artist": {
        "release_id": "bigint",
        "artist_id": "bigint",
        "extra": "bigint",
        "position": "bigint",
        "credit_role": "string",
        "credited_as": "string",
    },
    "release_genre": {
        SOURCE_ORDER_COLUMN: "bigint",
        "release_id": "bigint",
        "genre": "string",
    },
    "release_style": {
        SOURCE_ORDER_COLUMN: "bigint",
        "release_id": "bigint",
        "style": "string",
    },
    "release_label": {
        SOURCE_ORDER_COLUMN: "bigint",
        "release_id": "bigint",
        "label_name": "string",
        "catno": "string",
    },
    "release_format": {
        "release_id": "bigint",
        "medium": "string",
        "descriptions": "string",
    },
    "release_track": {
        "release_id": "bigint",
        "track_no": "bigint",
        "title": "string",
        "duration": "string",
    },
    "release_video": {
        SOURCE_ORDER_COLUMN: "bigint",
        "release_id": "bigint",
        "duration": "bigint",
        "title": "string",
        "uri": "string",
    },
    "artist": {"id": "bigint", "name": "string", "profile": "string"},
    "artist_url": {
        SOURCE_ORDER_COLUMN: "bigint",
        "artist_id": "bigint",
        "url": "string",
    },
    "style_attributes": {
        "style_genre": "string",
        "estimated_bpm": "double",
        "estimated_natural_sound_pct": "double",
    },
    "csv_records": {
        "record_id": "bigint",
        "file_name": "string",
        "record_text": "string",
    },
}

# Maps alternative file names used in catalog dumps to canonical table names.
TABLE_ALIASES = {"release": "releases"}


def get_table_schema(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in CATALOG_COLUMNS[table].items()
    )


def get_data_columns(table: str) -> dict[str, str]:
    """Return the table's CSV columns and types, excluding the source order column. Empty for unknown tables."""
    declared_types = CATALOG_COLUMNS.get(TABLE_ALIASES.get(table, table), {})
    return {
        name: dtype
        for name, dtype in declared_types.items()
        if name != SOURCE_ORDER_COLUMN
    }
