"""Write binary files to shared storage from Spark tasks and read them by byte range.

Each task attempt writes to unique file names and reports them in rows that Spark commits. Readers use only those
rows, so files from failed or speculative attempts are never read and cannot overwrite other output.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waxledger.operators.partitioning import repartition_by_key
from waxledger.sources.files import HadoopFileClient, resolve_arrow_path, join_path

# Limits a store's manifest of files and key ranges, which is collected and broadcast to route keys.
MAX_FILES = 1_000_000
# Approximate size of a coalesced read of adjacent ranges, and of each record batch returned to Spark.
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class StorageDirectory:
    """A directory that tasks access through PyArrow: local or mounted, HDFS, S3, GCS or Azure."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        return cls(HadoopFileClient(spark).uri(path))

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a file with a name unique to this task attempt, and return the name and output stream."""
        name = f"shard-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{suffix}"
        return name, self.write(name)

    def write(self, name: str) -> pa.NativeFile:
        fs, path = resolve_arrow_path(self.uri)
        fs.create_dir(path)
        return fs.open_output_stream(
            join_path(path, name), compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        fs, path = resolve_arrow_path(self.uri)
        return fs.open_input_file(join_path(path, name))


def read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the bytes of each `(offset, length)` range, coalescing adjacent reads. No other bytes are read."""
    start, end, lengths = 0, 0, []
    for offset, length in ranges:
        if offset != end or end - start > _CHUNK_BYTES:
            yield from _read_adjacent(file, start, lengths)
            start, lengths = offset, []
        lengths.append(length)
        end = offset + length
    yield from _read_adjacent(file, start, lengths)


def _read_adjacent(
    file: pa.NativeFile, start: int, lengths: list[int]
) -> Iterator[bytes]:
    return (
        map(pa.BufferReader(file.read_at(sum(lengths), start)).read, lengths)
        if lengths
        else iter(())
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples, converting each Arrow batch in small slices."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(start, 256).columns)
            )


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches and return its rows to Spark in batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def _to_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if hasattr(value, "__len__") else 8 for value in row
        )
        if buffer_size >= _CHUNK_BYTES:
            yield pa.record_batch(
                [list(column) for column in zip(*buffer)], schema=schema
            )
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch([list(column) for column in zip(*buffer)], schema=schema)


def group_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[tuple]]]:
    """Group consecutive rows by the file name in their first column."""
    return groupby(iter_rows(batches), key=itemgetter(0))


def assign_keys_to_files(keys: DataFrame, manifest: DataFrame) -> DataFrame:
    """Pair each distinct `key` with every `file` whose `[first, last]` key range contains it, using binary search.

    The files must be consecutive parts of one sorted table. The result is grouped by file and sorted by key.
    """
    manifest_rows = (
        manifest.where("last IS NOT NULL")
        .select("first", "last", "file")
        .limit(MAX_FILES + 1)
        .collect()
    )
    if len(manifest_rows) > MAX_FILES:
        raise ValueError(
            f"The store has more than {MAX_FILES} files; write it with larger ones"
        )
    broadcast_ranges = keys.sparkSession.sparkContext.broadcast(
        sorted(map(tuple, manifest_rows))
    )

    @F.arrow_udf("array<string>")
    def find_files(lookup_keys: pa.Array) -> pa.Array:
        ranges, files_per_key = broadcast_ranges.value, []
        for key in lookup_keys.to_pylist():
            matches = ranges[
                bisect_left(ranges, key, key=itemgetter(1)) : bisect_right(
                    ranges, key, key=itemgetter(0)
                )
            ]
            files_per_key.append([file for _, _, file in matches])
        return pa.array(files_per_key, pa.list_(pa.string()))

    file_keys = (
        keys.select("key")
        .dropna()
        .distinct()
        .select(F.explode_outer(find_files("key")).alias("file"), "key")
    )
    return repartition_by_key(file_keys.dropna(), "file").sortWithinPartitions(
        "file", "key"
    )
