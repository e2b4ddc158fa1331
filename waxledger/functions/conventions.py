"""The catalog's sentinel values, with predicates and derived keys over its standard column names."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders: the master ID for releases without a master, the artist ID for various or unnamed
# artists, and the label name prefix for self-released records.
NO_MASTER = 0
PLACEHOLDER_ARTIST = 194
NO_LABEL_PREFIX = "Not On Label"

# A format is album-like when its lowercased description contains one of these terms.
ALBUM_TERMS = ("album", '12"', "lp")


def is_named_credit() -> Column:
    """Match credits of any type that link a non-placeholder artist to a release."""
    return F.expr(f"release_id IS NOT NULL AND artist_id <> {PLACEHOLDER_ARTIST}")


def is_main_credit() -> Column:
    """Match named credits for main artists, as opposed to producers, engineers or guests."""
    return is_named_credit() & F.expr("extra = 0")


def is_lead_credit(placeholder: int = PLACEHOLDER_ARTIST) -> Column:
    """Match the first-listed main artist credit, excluding the placeholder artist. `release_id` may be null."""
    return F.expr("extra = 0 AND position = 1") & (F.col("artist_id") != placeholder)


def is_real_label(placeholder: str = NO_LABEL_PREFIX) -> Column:
    """Match non-null label names without the exact `placeholder` prefix. Other spellings of it are not excluded."""
    return ~F.col("label_name").startswith(placeholder)


def is_album_format(terms: Sequence[str] = ALBUM_TERMS) -> Column:
    """Match album-like formats by substring, so both `Mini-Album` and `Self-Help` match."""
    description = F.lower("descriptions")
    return reduce(operator.or_, (description.contains(term) for term in terms))


def release_year() -> Column:
    """Extract the leading year of the free-text date; null unless it is four ASCII digits other than `0000`."""
    return F.regexp_substr("released", F.lit(r"\A(?!0000)[0-9]{4}")).cast("int")


def style_genre_feature() -> Column:
    """Build the `style|genre` feature key. It is null if either part is null, which counts as a separate feature."""
    return F.concat("style", F.lit("|"), "genre")
