"""Helper for writing the output tables of named queries."""

from pyspark.sql import DataFrame

from waxledger.sources.parquet import table_path, write_table
from waxledger.workspace import new_shared_path


def write_output_table(
    df: DataFrame, table_name: str, output_dir: str | None
) -> DataFrame:
    """Write `df` as `table_name`, overwriting any existing table, and return the written data."""
    return write_table(
        df,
        table_path(
            output_dir or new_shared_path(df.sparkSession, table_name), table_name
        ),
    )
