"""Sources and sinks shared by the streaming jobs.

Each job has its own folder containing its `table` and `checkpoint`. A job restarted with the same
folder resumes from the checkpoint with exactly-once semantics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from waxledger.operators.small_tables import create_small_dataframe
from waxledger.sources.files import HadoopFileClient, join_path, escape_glob
from waxledger.sources.parquet import WRITE_OPTIONS
from waxledger.sources.schemas import get_table_schema
from waxledger.sources.versioned import VersionedTable
from waxledger.workspace import default_setting, scratch

# Maximum input size per micro-batch. A file above this limit is processed in its own batch.
BATCH_BYTES = 8 << 30
# State grows with releases and labels, so store it off-heap unless the session configures another provider.
_STATE_STORE = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)

# Commits a micro-batch as the given table version, unless that version already exists.
CommitFn = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job, with a `read` function that returns its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query, polling for new files every `interval`."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger_options) -> StreamingQuery:
        with default_setting(self.spark, *_STATE_STORE):
            return self.writer.trigger(**trigger_options).start()


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at `path` as a stream with the declared schema of `table`."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    reader = spark.readStream.schema(get_table_schema(table)).options(**rate_limit)
    # A literal path must be a folder, so wrap the name in a `{name}` glob to also support a single file.
    parent, _, name = escape_glob(str(path).rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def create_append_job(df: DataFrame, folder: str) -> StreamJob:
    """Create a job that appends `df` to a Parquet table. The file sink's metadata log ensures exactly-once output."""
    spark = df.sparkSession
    path = join_path(folder, "table")
    HadoopFileClient(spark).make_folder(path)
    writer = (
        _create_stream_writer(df, folder)
        .format("parquet")
        .options(path=path, **WRITE_OPTIONS)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(escape_glob(path))
    )


def open_job_table(
    spark: SparkSession, folder: str, key: Sequence[str]
) -> VersionedTable:
    """Open the output table that `create_upsert_job` uses in `folder`."""
    return VersionedTable(spark, join_path(folder, "table"), key)


def create_upsert_job(updates: DataFrame, folder: str, key: Sequence[str]) -> StreamJob:
    """Create a job that upserts each micro-batch into a table by `key`. Version 0 is reserved for the initial load."""
    table = open_job_table(updates.sparkSession, folder, key)
    return create_foreach_batch_job(
        updates,
        folder,
        table,
        updates.schema,
        lambda batch_df, version: table.merge(batch_df, version=version),
    )


def create_foreach_batch_job(
    updates: DataFrame,
    folder: str,
    table: VersionedTable,
    schema: StructType | str,
    commit_fn: CommitFn,
) -> StreamJob:
    """Create a job that passes each micro-batch to `commit_fn`, which must write `table` last.

    Intermediate tables are deleted after each batch.
    """
    spark = updates.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id + 1):
            # A replayed batch must still be fully consumed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch(spark):
            commit_fn(batch_df, batch_id + 1)

    writer = (
        _create_stream_writer(updates, folder)
        .outputMode("update")
        .foreachBatch(process_batch)
    )
    return StreamJob(
        spark,
        writer,
        lambda: (
            table.read()
            if table.exists()
            else create_small_dataframe(spark, [], schema)
        ),
    )


def _create_stream_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", join_path(folder, "checkpoint"))
