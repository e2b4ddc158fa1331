"""Null-handling and conversion helpers for array and numeric columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty_array(column: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(column, F.array())


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


def look_up(values: Sequence[int], index: Column | str) -> Column:
    """Return `values[index]` as a column, for a short list such as one offset per partition.

    The list is passed as a single JSON literal because `F.lit` would make one JVM call per element.
    """
    index = F.col(index) if isinstance(index, str) else index
    array_literal = F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )
    return array_literal[index.cast("int")]
