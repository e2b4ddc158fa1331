"""Helpers for creating small DataFrames from driver-side data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow, embedding the rows in the query plan so that reading them needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(pa.table(list(zip(*rows)), schema.names), schema)
