"""Access to a catalog: a directory of named Parquet tables, such as `releases.parquet`."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.concurrency import map_concurrently
from waxledger.sources.files import HadoopFileClient, escape_glob
from waxledger.sources.parquet import read_table, table_path
from waxledger.sources.schemas import (
    CATALOG_COLUMNS,
    SOURCE_ORDER_COLUMN,
    TABLE_ALIASES,
    get_table_schema,
)

# Jobs that read multiple tables accept any mapping from table name to DataFrame.
Tables = Mapping[str, DataFrame]


class CatalogError(ValueError):
    """Raised when a required table or column is missing."""


class Catalog(Tables):
    """Lazily load a directory's tables using their declared schemas, without triggering a Spark job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            path = escape_glob(locate_table(self._spark, self._folder, table))
            df = self._spark.read.schema(get_table_schema(table)).parquet(path)
            self._opened[table] = _with_source_order(df, table)
        return self._opened[table]

    def __contains__(self, table: str) -> bool:
        try:
            return bool(locate_table(self._spark, self._folder, table))
        except CatalogError:
            return False

    def __iter__(self) -> Iterator[str]:
        return iter(CATALOG_COLUMNS)

    def __len__(self) -> int:
        return len(CATALOG_COLUMNS)


def locate_table(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve the path of `table` in `data_dir` by its canonical name or a known alias."""
    file_client = HadoopFileClient(spark)
    for name in [
        table,
        *(
            alias
            for alias, canonical_name in TABLE_ALIASES.items()
            if canonical_name == table
        ),
    ]:
        if file_client.exists(table_path(data_dir, name)):
            return table_path(data_dir, name)
    raise CatalogError(f"Table {table} is missing from {data_dir}")


def load_validated_tables(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Sequence[str]]
) -> Tables:
    """Load tables using their stored schemas, raising `CatalogError` if a required column is missing.

    A declared schema silently reads missing columns as nulls, which is unsafe for jobs that publish tables.
    """

    def load_and_validate(table: str) -> DataFrame:
        df = read_table(spark, locate_table(spark, data_dir, table))
        require_columns(df, table, required_columns[table])
        return _with_source_order(df, table)

    return dict(
        zip(
            required_columns,
            map_concurrently(spark, load_and_validate, required_columns),
        )
    )


def require_columns(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise CatalogError(
            f"Table {table} lacks the columns {', '.join(missing_columns)}"
        )


def _with_source_order(df: DataFrame, table: str) -> DataFrame:
    """Fill in missing source order, preserving row order within files and ordering files deterministically."""
    if SOURCE_ORDER_COLUMN not in CATALOG_COLUMNS[table]:
        return df
    fallback_order = (
        "shiftleft(xxhash64(_metadata.file_name), 32) + _metadata.row_index"
    )
    stored_order = SOURCE_ORDER_COLUMN if SOURCE_ORDER_COLUMN in df.columns else "NULL"
    return df.withColumn(
        SOURCE_ORDER_COLUMN, F.expr(f"coalesce({stored_order}, {fallback_order})")
    )
