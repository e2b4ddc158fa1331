"""A two-level index from URLs to archived records.

Captures are CDXJ lines, sorted by a key that starts with the reversed host and packed into gzip blocks. Each index
file has a sparse index sidecar with the first key and byte range of every block. A lookup binary-searches the sidecar
and reads only the blocks that may contain the key. The `files.parquet` manifest lists the key range of each file.
"""

import gzip
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.binary_files import (
    StorageDirectory,
    group_by_file,
    map_partition_rows,
    assign_keys_to_files,
    iter_rows,
)
from waxledger.sources.parquet import read_table, table_path, write_table

BLOCK_LINES = 1_000
FILE_BLOCKS = 4_096
# Schema of the JSON capture metadata in each CDXJ line.
ENTRY_SCHEMA = (
    "url string, page_id long, digest string, filename string, offset long, length long"
)

# Skips the scheme and user info, which keys omit, and captures the host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]/]*\]|[^/?#:]*)(?::(\d*))?([^?#]*)\??([^#]*)"
_DEFAULT_PORTS = ("", "80", "443")
_DIRECTORY_SUFFIX = ".idx"
_get_key = itemgetter(0)


def url_key(url: Column | str) -> Column:
    """`https://www.Blog.example.org/a?y=2&x=1#top` has the key `org,example,blog)/a?x=1&y=2`.

    The captures of a domain and all its subdomains thus lie together. Null has the key of the empty URL.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))),
        r"[\x00-\x20\x7f]|%[01][0-9a-f]|%7f",
        "%20",
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(*_DEFAULT_PORTS), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def write_capture_index(
    entries: DataFrame,
    path: str,
    timestamp: str,
    block_lines: int = BLOCK_LINES,
    file_blocks: int = FILE_BLOCKS,
) -> DataFrame:
    """Index `entries`, a materialized table with `ENTRY_SCHEMA`, and return the manifest of index files.

    The sort key includes each record's filename and offset, so the captures of a hot URL spread across many files.
    """
    storage = StorageDirectory.at(entries.sparkSession, path)

    def write_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, str]]:
        rows = iter_rows(batches)
        blocks = iter(lambda: list(islice(rows, block_lines)), [])
        for first_block in blocks:
            name, file = storage.create(".cdxj.gz")
            with file, storage.write(name + _DIRECTORY_SUFFIX) as sparse_index:
                offset = 0
                for block in chain([first_block], islice(blocks, file_blocks - 1)):
                    text = "".join(
                        f"{key} {timestamp} {entry}\n" for key, entry in block
                    )
                    length = file.write(gzip.compress(text.encode(), 6, mtime=0))
                    sparse_index.write(f"{block[0][0]} {offset} {length}\n".encode())
                    offset += length
            yield name, first_block[0][0], block[-1][0]

    keyed_df = entries.select(url_key("url").alias("key"), F.struct("*").alias("entry"))
    sorted_df = keyed_df.orderBy("key", "entry.filename", "entry.offset").select(
        "key", F.to_json("entry").alias("entry")
    )
    manifest = map_partition_rows(
        sorted_df, write_files, "file string, first string, last string"
    )
    return write_table(manifest, table_path(path, "files"))


def look_up_captures(urls: DataFrame, path: str) -> DataFrame:
    """Return one `ENTRY_SCHEMA` row for each capture whose key matches the key of any `url` in `urls`."""
    spark = urls.sparkSession
    storage = StorageDirectory.at(spark, path)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str]]:
        for name, key_rows in group_by_file(batches):
            with storage.open(name) as file, storage.open(
                name + _DIRECTORY_SUFFIX
            ) as sparse_index:
                index = IndexFile(file, sparse_index.read())
                yield from (
                    (entry,) for _, key in key_rows for entry in index.entries(key)
                )

    file_keys = assign_keys_to_files(
        urls.select(url_key("url").alias("key")),
        read_table(spark, table_path(path, "files")),
    )
    matches = map_partition_rows(file_keys, search_partition, "entry string")
    return matches.select(F.inline(F.array(F.from_json("entry", ENTRY_SCHEMA))))


class IndexFile:
    """Reader for one index file and its sparse index. Lookups in key order read each block at most once."""

    def __init__(self, file: pa.NativeFile, sparse_index: bytes):
        self._file = file
        self._directory = _split_lines(sparse_index)
        self._block = lru_cache(maxsize=2)(self._read_block)

    def entries(self, key: str) -> Iterator[str]:
        # Start one block early, because the preceding block may end with this key.
        start_block = max(bisect_left(self._directory, key, key=_get_key) - 1, 0)
        for block_id in range(
            start_block, bisect_right(self._directory, key, key=_get_key)
        ):
            lines = self._block(block_id)
            for _, _, entry in lines[
                bisect_left(lines, key, key=_get_key) : bisect_right(
                    lines, key, key=_get_key
                )
            ]:
                yield entry

    def _read_block(self, block_id: int) -> list[list[str]]:
        _, offset, length = self._directory[block_id]
        return _split_lines(
            gzip.decompress(self._file.read_at(int(length), int(offset)))
        )


def _split_lines(data: bytes) -> list[list[str]]:
    return [line.split(" ", 2) for line in data.decode().split("\n")[:-1]]
