"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waxledger.sources.schemas import CATALOG_COLUMNS, get_table_schema


def make_arrow_table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def catalog(spark: SparkSession, **tables: Sequence[Sequence]) -> dict[str, DataFrame]:
    """Create a DataFrame for every catalog table. Tables that are not provided are empty."""
    return {
        name: make_df(spark, tables.get(name, []), get_table_schema(name))
        for name in CATALOG_COLUMNS
    }


def write_catalog(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in CATALOG_COLUMNS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), get_table_schema(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view for each catalog table. Spilling to the working directory is disabled."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for name in CATALOG_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows (including duplicates) match the SQL result. Doubles may differ by rounding."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", df.toArrow())
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM actual"), connection.sql(
            "FROM expected"
        )
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        non_double_columns = [
            f'"{name}"'
            for name, dtype in zip(actual.columns, actual.types)
            if dtype != "DOUBLE"
        ]
        order_by = ", ".join(
            [*non_double_columns, *(f'"{name}"' for name in actual.columns)]
        )
        extra_rows = connection.sql(
            f"FROM (FROM actual EXCEPT ALL FROM expected) ORDER BY {order_by}"
        ).fetchall()
        missing_rows = connection.sql(
            f"FROM (FROM expected EXCEPT ALL FROM actual) ORDER BY {order_by}"
        ).fetchall()
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, missing {missing_rows[:3]}"
    for found, wanted in zip(extra_rows, missing_rows):
        assert all(map(_is_close, found, wanted)), f"found {found}, wanted {wanted}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted
