"""Named queries: functions that take a SparkSession and a catalog directory and return a DataFrame.

Each query passes the catalog tables to a job in `waxledger.plans` or `waxledger.streaming`. Where the result
can be expressed in SQL, a `<NAME>_SQL` constant next to the query holds a DuckDB reference implementation over
views named after the tables. It is written for clarity, not speed, and the tests validate the query against it.

Queries that write output take an optional `output_dir`, which defaults to a new directory on shared storage.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Find all public functions in this package's modules whose first parameters are `spark` and `data_dir`."""
    queries = {}
    for module_info in pkgutil.walk_packages(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
