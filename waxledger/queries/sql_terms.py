"""SQL expressions shared by the DuckDB queries."""

WHITESPACE_PATTERN = r"[\s\p{Z}\x{0B}\x{85}]"
YEAR = "nullif(try_cast(regexp_extract(released, '^[0-9]{4}') AS INTEGER), 0)"
IS_MAIN_CREDIT = "extra = 0 AND release_id IS NOT NULL AND artist_id <> 194"
IS_LEAD_CREDIT = "extra = 0 AND position = 1 AND artist_id <> 194"
IS_REAL_LABEL = "NOT starts_with(label_name, 'Not On Label')"
IS_ALBUM_FORMAT = """regexp_matches(lower(descriptions), 'album|12"|lp')"""
CLEANED_DURATION = f"regexp_replace(duration, '{WHITESPACE_PATTERN}', '', 'g')"


def trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    return (
        f"trim(regexp_replace(lower({expr}), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')"
    )
