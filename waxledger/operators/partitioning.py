"""Partition sizing based on workload rather than Spark's default of compressed input size."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame

from waxledger.workspace import default_setting

# Target row count for a sort or aggregation task.
ROWS_PER_TASK = 1_000_000

# IDs and tags take a few bytes per row in files and shuffles, but 20x that in a sort or hash table.
_NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.autoBroadcastJoinThreshold": "2m",
}


def repartition_by_key(df: DataFrame, *key: str, tasks: float = math.inf) -> DataFrame:
    """Repartition by `key` into `tasks` partitions, capped at `spark.sql.shuffle.partitions`."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, math.ceil(min(tasks, max_partitions))), *key)


def estimate_task_count(tables: Iterable[DataFrame]) -> int:
    """Estimate the number of tasks needed from the total row count of the materialized `tables`."""
    return math.ceil(
        reduce(DataFrame.union, (table.select() for table in tables)).count()
        / ROWS_PER_TASK
    )


@contextmanager
def bounded_tasks(tables: Sequence[DataFrame]) -> Iterator[int]:
    """Temporarily configure Spark so that task count, not task size, scales with the materialized `tables`.

    User-configured settings are preserved. Yields the result of `estimate_task_count` for the tables.
    """
    spark = tables[0].sparkSession
    tasks = estimate_task_count(tables)
    num_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = _NARROW_ROW_SETTINGS | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(default_setting(spark, name, value))
        yield tasks
