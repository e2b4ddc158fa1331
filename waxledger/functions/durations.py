"""Parse free-text track durations such as `3:45`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waxledger.functions.text import remove_white_space

_MINUTES_SECONDS = r"\A[0-9]+:[0-9]+\z"
_HOURS_MINUTES_SECONDS = r"\A[0-9]+:[0-9]+:[0-9]+\z"
_NON_ASCII_DIGIT = r"[\p{Nd}&&[^0-9]]"


def normalize_duration(duration: Column) -> Column:
    """Remove whitespace from `duration`, returning null unless the result is `digits:digits`.

    Most values are already clean and need only one regex match.
    """
    cleaned = F.regexp_substr(remove_white_space(duration), F.lit(_MINUTES_SECONDS))
    return F.when(duration.rlike(_MINUTES_SECONDS), duration).otherwise(cleaned)


def extract_minutes(duration: Column | str) -> Column:
    return F.substring_index(duration, ":", 1).try_cast("bigint")


def extract_seconds(duration: Column | str) -> Column:
    return F.substring_index(duration, ":", -1).try_cast("bigint")


def total_seconds(minutes: Column | str, seconds: Column | str) -> Column:
    """Compute the total seconds, returning null on 64-bit overflow instead of failing the job."""
    return F.try_add(F.try_multiply(minutes, F.lit(60)), seconds)


def rejection_reason(duration: Column | str) -> Column:
    """Classify the parse failure for a duration that is already known to be invalid."""
    text = remove_white_space(duration)
    return (
        F.when(text.isNull() | (text == ""), "missing")
        .when(text.rlike(_NON_ASCII_DIGIT), "foreign_digits")
        .when(text.rlike(_HOURS_MINUTES_SECONDS), "hours")
        .when(text.rlike(_MINUTES_SECONDS), "too_large")
        .otherwise("malformed")
    )
