"""Clean and parse free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))
_WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def remove_white_space(text: Column | str) -> Column:
    return F.regexp_replace(text, _WHITE_SPACE_RUN, "")


def trim_white_space(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. Spark's built-in `trim` leaves tabs and no-break spaces in place."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse consecutive whitespace and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), _WHITE_SPACE_RUN, " "))


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Split on `separator` and return the part at zero-based `index`; null, not empty, if out of range."""
    return F.get(F.split(text, re.escape(separator)), index)


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host of an HTTP(S) URL without a leading `www.`, or null if there is no host."""
    host = F.regexp_extract(trim_white_space(url), r"\A(?i:https?)://([^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\Awww\.", ""), F.lit(""))
