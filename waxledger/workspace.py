"""Manage temporary folders on shared storage and materialize DataFrames to truncate lineage."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from waxledger.sources.files import HadoopFileClient, join_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediate_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waxledger-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return join_path(
        get_checkpoint_dir(spark), f"waxledger-{purpose}-{uuid.uuid4().hex}"
    )


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique shared storage path, cleaned up when the application or enclosing `scratch` context exits."""
    return join_path(
        _scratch_folder.get() or _get_intermediate_folder(spark), uuid.uuid4().hex
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write them to shared storage and read them back.

    Unlike a cache, the result survives executor loss. It also has accurate size statistics, so Spark
    broadcasts it only when it is actually small, and the truncated lineage keeps iterative plans short.
    Upstream shuffle files are no longer needed, so they are cleaned up eagerly.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Materialize `rows` bucketed and sorted by `join_key`, so joins on that key shuffle only the other side."""
    spark = rows.sparkSession
    table_name = f"waxledger_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        rows.repartition(num_buckets, join_key)
        .write.bucketBy(num_buckets, join_key)
        .sortBy(join_key)
    )
    with default_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=HadoopFileClient(spark).qualified(new_intermediate_path(spark)),
        )
    bucketed_df = spark.table(table_name)
    # The plan already has the bucket spec, so drop the catalog entry. The table is external, so its files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized by this thread in a temporary folder that is removed when the context exits."""
    with HadoopFileClient(spark).temporary_folder(
        _get_intermediate_folder(spark)
    ) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config value, unless the user has already set it."""
    with _defaults_lock:
        use_default = (spark, name) in _default_ref_counts or spark.conf.get(
            name, None
        ) is None
        if use_default:
            _default_ref_counts[spark, name] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _defaults_lock:
            if use_default:
                _default_ref_counts[spark, name] -= 1
                if not _default_ref_counts[spark, name]:
                    del _default_ref_counts[spark, name]
                    spark.conf.unset(name)


def _get_intermediate_folder(spark: SparkSession) -> str:
    """Get or create this application's folder for intermediate tables. It is removed when the application exits."""
    sc = spark.sparkContext
    if sc not in _intermediate_folders:
        _intermediate_folders[sc] = HadoopFileClient(spark).make_temporary_folder(
            get_checkpoint_dir(spark)
        )
    return _intermediate_folders[sc]
