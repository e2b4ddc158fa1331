"""Convert a folder of raw CSV files to Parquet tables and build the catalog from them."""

from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.concurrency import map_concurrently
from waxledger.operators.ranking import first_per_key
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.plans.build import INPUT_COLUMNS, BuildOptions, BuiltTable, build_tables
from waxledger.sources.csv_files import CsvFileError, list_csv_files
from waxledger.sources.csv_records import CSV_SUFFIX
from waxledger.sources.csv_tables import read_csv
from waxledger.sources.files import HadoopFileClient, join_path
from waxledger.sources.parquet import read_table, table_path, write_table
from waxledger.sources.schemas import (
    SOURCE_ORDER_COLUMN,
    TABLE_ALIASES,
    get_data_columns,
)


class ConversionResult(NamedTuple):
    """The result of converting one file. `column_count` counts only the source file's columns."""

    table_name: str
    status: str
    row_count: int | None = None
    column_count: int | None = None
    error: str | None = None


def convert_folder(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> list[ConversionResult]:
    """Write `<stem>.parquet` for each CSV file directly inside `csv_folder`, continuing if a file fails.

    Each file is fully validated before writing, so an invalid file leaves no partial table.
    """
    HadoopFileClient(spark).make_folder(output_folder)

    def convert_file(file_name: str) -> ConversionResult:
        table = file_name.removesuffix(CSV_SUFFIX)
        try:
            parsed = read_csv(
                spark, join_path(csv_folder, file_name), get_data_columns(table)
            )
            write_table(parsed.rows, table_path(output_folder, table))
        except (CsvFileError, PySparkException, Py4JJavaError, OSError) as error:
            cause = str(getattr(error, "java_exception", error))
            return ConversionResult(table, "failed", error=cause.partition("\n")[0])
        return ConversionResult(table, "ok", parsed.row_count, parsed.column_count)

    return map_concurrently(spark, convert_file, list_csv_files(spark, csv_folder))


def conversion_report(
    spark: SparkSession, conversions: Sequence[ConversionResult]
) -> DataFrame:
    schema = "table_name string, status string, row_count bigint, column_count int, error string"
    return create_small_dataframe(spark, conversions, schema)


def build_from_csv(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    options: BuildOptions = BuildOptions(),
) -> tuple[list[ConversionResult], dict[str, BuiltTable]]:
    """Convert CSV files into `output_folder/raw`, then build the catalog from them in `output_folder/built`.

    A missing or failed file is treated as an empty table, even if an earlier run wrote a table with that name.
    """
    raw_folder = join_path(output_folder, "raw")
    conversions = convert_folder(spark, csv_folder, raw_folder)
    converted_tables = {
        TABLE_ALIASES.get(name, name): read_table(spark, table_path(raw_folder, name))
        for name, status, *_ in conversions
        if status == "ok"
    }
    empty_df = spark.range(0).toDF(SOURCE_ORDER_COLUMN)
    tables = {
        table: _conform_to_catalog_schema(converted_tables.get(table, empty_df), table)
        for table in INPUT_COLUMNS
    }
    return conversions, build_tables(tables, join_path(output_folder, "built"), options)


def _conform_to_catalog_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the schema's columns, filling missing ones with null. If there is an `id`, keep its last record."""
    columns = get_data_columns(table)
    select_exprs = (
        name if name in df.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in columns.items()
    )
    conformed = df.selectExpr(SOURCE_ORDER_COLUMN, *select_exprs)
    if "id" not in columns:
        return conformed
    return first_per_key(
        conformed.filter("id IS NOT NULL"), ["id"], [F.desc(SOURCE_ORDER_COLUMN)]
    ).drop(SOURCE_ORDER_COLUMN)
