"""Read and write web archives: WARC files with deduplicated payloads and a URL index."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.binary_files import (
    StorageDirectory,
    group_by_file,
    map_partition_rows,
    read_ranges,
    iter_rows,
)
from waxledger.llm.capture_index import (
    BLOCK_LINES,
    ENTRY_SCHEMA,
    look_up_captures,
    write_capture_index,
)
from waxledger.llm.warc_records import (
    Capture,
    decode_capture,
    encode_capture,
    encode_info,
)
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key
from waxledger.sources.files import join_path
from waxledger.workspace import materialize

FILE_BYTES = 1 << 30
CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, refers_to_url string, payload binary"
)

# Spark's base-32 digits and the corresponding RFC 4648 alphabet.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Records that start within the same byte range of a file are read by the same task.
_READ_RANGE_BYTES = 1 << 20


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Write and index one WARC record per (`page_id`, `url`, `html`) row, and return the index entries.

    The payload is the full HTML in UTF-8, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id becomes the response and the others become revisits of it. Null ids
    sort lowest, and rows that tie for the largest id are all responses. A null or empty URL is read back as null.

    The index is committed last, so readers never see a partial archive from an interrupted job.
    """
    records_dir = StorageDirectory.at(pages.sparkSession, join_path(path, "records"))
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_date = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        captures = map(Capture._make, iter_rows(batches))
        for first_capture in captures:
            file_name, file = records_dir.create(".warc.gz")
            with file:
                offset = file.write(encode_info(file_name, warc_date))
                for capture in chain([first_capture], captures):
                    length = file.write(encode_capture(capture, warc_date))
                    yield capture.url, capture.page_id, capture.payload_digest, file_name, offset, length
                    if (offset := offset + length) >= file_bytes:
                        break

    entries = materialize(
        map_partition_rows(
            _build_captures(pages, min_revisit_bytes), write_partition, ENTRY_SCHEMA
        )
    )
    write_capture_index(
        entries, join_path(path, "index"), f"{timestamp:%Y%m%d%H%M%S}", block_lines
    )
    return entries


def read_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return each record whose index key matches a `url` in `urls` exactly once, with schema `CAPTURE_SCHEMA`.

    Only the byte ranges of those records are read. A payload that does not match its digest fails the job.
    """
    return _read_records(look_up_captures(urls, join_path(path, "index")), path)


def replay_pages(urls: DataFrame, path: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for the `read_captures` records, resolving revisits to their responses."""
    captures = materialize(read_captures(urls, path))
    revisits = captures.filter("record_type = 'revisit'").drop("payload")
    references = revisits.selectExpr(
        "refers_to_url AS url", "refers_to AS page_id", "payload_digest AS digest"
    ).distinct()
    entries = look_up_captures(references, join_path(path, "index")).join(
        references, ["page_id", "digest"], "left_semi"
    )
    originals = _read_records(entries.dropDuplicates(["digest"]), path).select(
        "payload_digest", "payload"
    )
    resolved = captures.filter("record_type = 'response'").unionByName(
        revisits.join(originals, "payload_digest")
    )
    return resolved.selectExpr("page_id", "url", "string(payload) AS html")


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Convert pages to response and revisit rows.

    Duplicates are detected from digests alone, so copies of a common payload are never shuffled to a single task.
    """
    base32_chunks = [
        F.lpad(F.conv(F.substring("sha1", start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    digest = F.translate(F.concat(*base32_chunks), _BASE32_DIGITS, _BASE32_ALPHABET)
    hashed_pages = (
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        .selectExpr(
            "*", "bigint(length(payload)) AS payload_bytes", "sha1(payload) AS sha1"
        )
        .withColumn("identity", F.struct("page_id", "sha1"))
    )
    digests = materialize(
        hashed_pages.filter(F.col("payload_bytes") >= min_revisit_bytes).drop("payload")
    )
    originals = digests.groupBy("sha1").agg(
        F.expr("max(struct(page_id, url)) AS original"), F.expr("count(*) AS n")
    )
    revisits = materialize(
        lookup_join(digests, originals.filter("n > 1"), "sha1")
        .filter("page_id IS DISTINCT FROM original.page_id")
        .selectExpr(
            *digests.columns,
            "original.page_id AS refers_to",
            "original.url AS refers_to_url",
        )
    )
    responses = hashed_pages.join(revisits.select("identity"), "identity", "left_anti")
    records = responses.withColumn("record_type", F.lit("response")).unionByName(
        revisits.withColumn("record_type", F.lit("revisit")), allowMissingColumns=True
    )
    return records.withColumn("payload_digest", digest).select(*Capture._fields)


def _read_records(entries: DataFrame, path: str) -> DataFrame:
    records_dir = StorageDirectory.at(entries.sparkSession, join_path(path, "records"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Capture]:
        for file_name, rows in group_by_file(batches):
            with records_dir.open(file_name) as file:
                yield from map(
                    decode_capture, read_ranges(file, (row[1:3] for row in rows))
                )

    locations = entries.selectExpr(
        "filename", "offset", "length", f"offset DIV {_READ_RANGE_BYTES} AS stretch"
    )
    sorted_locations = repartition_by_key(
        locations, "filename", "stretch"
    ).sortWithinPartitions("filename", "offset")
    return map_partition_rows(sorted_locations, read_partition, CAPTURE_SCHEMA)
