"""Compressed storage for token ids, with random access to individual documents.

A store is a directory of seekable Zstandard files with one frame per document. Token ids are little-endian 16-bit
integers, or 32-bit for larger vocabularies. Each file's metadata frame lists its document ids. The `manifest.parquet`
table is written last, and records each file's sort position, document id range and starting token offset.
"""

import struct
from array import array
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waxledger.llm.binary_files import (
    StorageDirectory,
    group_by_file,
    map_partition_rows,
    assign_keys_to_files,
    iter_rows,
)
from waxledger.llm.seekable import SeekableReader, SeekableWriter
from waxledger.llm.texts import plain, slice_by_bytes
from waxledger.llm.tokenization import TOKEN_SLICE_BYTES, Encoder, encoder_for
from waxledger.operators.partitioning import repartition_by_key
from waxledger.sources.parquet import read_table, table_path, write_table
from waxledger.workspace import materialize

FILE_BYTES = 256 << 20

# The metadata header holds the bytes per token id and the number of leading documents with a null id.
_METADATA_HEADER = struct.Struct("<II")
_FILE_SCHEMA = "file string, partition long, number long, first long, last long, n_docs long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    path: str,
    definition: str,
    end_id: int,
    level: int = 1,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each full text with the `tokenizers` JSON `definition`, append `end_id`, and store it in `doc_id` order.

    A null or empty text is stored as just `end_id`. Every row is stored, including duplicates. Null ids sort first,
    and texts that share an id are ordered by their hash. Empty input produces a store with no data files. The texts
    are shuffled once, and each task streams its range partition into files of about `file_bytes`. Returns the manifest.
    """
    spark = docs.sparkSession
    directory = StorageDirectory.at(spark, path)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = encoder_for(broadcast_definition.value)
        documents = _encode_documents(batches, encoder, end_id)
        for file_index, first_doc in enumerate(documents):
            name, file = directory.create(".zst")
            with file:
                writer = SeekableWriter(file, level)
                summary = _write_until_full(
                    writer,
                    chain([first_doc], documents),
                    encoder.id_type.itemsize,
                    file_bytes,
                )
            yield name, TaskContext.get().partitionId(), file_index, *summary

    sorted_docs = docs.select(F.col("doc_id").cast("long"), "text").orderBy(
        "doc_id", F.xxhash64("text")
    )
    files = map_partition_rows(sorted_docs, write_files, _FILE_SCHEMA)
    # The unpartitioned window is cheap because it processes one row per file, not per document.
    start = F.sum("n_tokens").over(Window.orderBy("partition", "number")) - F.col(
        "n_tokens"
    )
    return write_table(
        materialize(files).withColumn("start", start), table_path(path, "manifest")
    )


def read_token_store(
    spark: SparkSession,
    path: str,
    selected_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return the `doc_id`, `start` (token offset in the store), `n_tokens` and `ids` of the stored documents.

    If `selected_ids`, a DataFrame of `doc_id`, is given, only those documents' frames are read; null and unknown ids
    are ignored. `ids` is an array of integers, or their little-endian unsigned 32-bit encoding if `packed` is true.
    A frame checksum mismatch fails the job.
    """
    directory = StorageDirectory.at(spark, path)
    manifest = read_table(spark, table_path(path, "manifest"))

    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, start in iter_rows(batches):
            with directory.open(name) as file:
                token_file = _TokenFile(file, start, packed)
                yield from token_file.documents(range(len(token_file)))

    def read_selected(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, rows in group_by_file(batches):
            with directory.open(name) as file:
                while chunk := list(islice(rows, 1 << 18)):
                    token_file = _TokenFile(file, chunk[0][2], packed)
                    yield from token_file.documents(
                        [
                            index
                            for _, key, _ in chunk
                            for index in token_file.frames_of(key)
                        ]
                    )

    if selected_ids is None:
        read_requests = repartition_by_key(manifest.select("file", "start"), "file")
        read_partition = read_all
    else:
        file_keys = assign_keys_to_files(
            selected_ids.select(F.col("doc_id").cast("long").alias("key")), manifest
        )
        read_requests = file_keys.join(
            F.broadcast(manifest.select("file", "start")), "file"
        )
        read_partition = read_selected
    return map_partition_rows(
        read_requests,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    end_token = np.array([end_id], encoder.id_type).tobytes()
    for batch in batches:
        texts = plain(batch["text"])
        for chunk in slice_by_bytes(texts, TOKEN_SLICE_BYTES):
            for doc_id, token_ids in zip(
                batch["doc_id"][chunk].to_pylist(), encoder.encode(texts[chunk])
            ):
                yield doc_id, token_ids + end_token


def _write_until_full(
    writer: SeekableWriter,
    documents: Iterator[tuple[int | None, bytes]],
    id_bytes: int,
    file_bytes: int,
) -> tuple:
    """Write documents until the file reaches `file_bytes`. Return its min and max id, and document and token counts."""
    doc_ids, n_docs, n_bytes = array("q"), 0, 0
    for doc_id, token_ids in documents:
        writer.add(token_ids)
        n_docs = n_docs + 1
        n_bytes = n_bytes + len(token_ids)
        if doc_id is not None:
            doc_ids.append(doc_id)
        if writer.size >= file_bytes:
            break
    writer.finish(
        _METADATA_HEADER.pack(id_bytes, n_docs - len(doc_ids))
        + np.array(doc_ids, "<i8").tobytes()
    )
    return (
        min(doc_ids, default=None),
        max(doc_ids, default=None),
        n_docs,
        n_bytes // id_bytes,
    )


class _TokenFile:
    def __init__(self, file: pa.NativeFile, start: int, packed: bool):
        self._reader = SeekableReader(file)
        self._packed = packed
        self._id_bytes, self._unnamed = _METADATA_HEADER.unpack_from(self._reader.note)
        self._doc_ids = np.frombuffer(
            self._reader.note, "<i8", offset=_METADATA_HEADER.size
        )
        token_counts = self._reader.sizes // self._id_bytes
        self._starts = start + np.cumsum(token_counts) - token_counts

    def __len__(self) -> int:
        return len(self._starts)

    def frames_of(self, doc_id: int) -> range:
        return range(
            *(
                self._unnamed + np.searchsorted(self._doc_ids, doc_id, side)
                for side in ("left", "right")
            )
        )

    def documents(self, frame_indices: Sequence[int]) -> Iterator[tuple]:
        for index, content in zip(frame_indices, self._reader.frames(frame_indices)):
            doc_id = (
                int(self._doc_ids[index - self._unnamed])
                if index >= self._unnamed
                else None
            )
            token_ids = np.frombuffer(content, f"<u{self._id_bytes}").astype("<i4")
            yield doc_id, int(self._starts[index]), len(token_ids), (
                token_ids.tobytes() if self._packed else token_ids
            )
