"""Detect and remove documents that contain exact or approximate matches of benchmark passages."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.binary_files import StorageDirectory
from waxledger.llm.passage_search import MatchConfig, PassageIndex
from waxledger.llm.texts import map_texts, plain, slice_by_bytes
from waxledger.workspace import new_intermediate_path

# The benchmark is indexed in blocks of about this size. Each task keeps one block's index in memory at a time.
BLOCK_BYTES = 4 << 20
# Benchmarks up to this size are broadcast. For larger ones, tasks read the blocks from shared storage.
MAX_BROADCAST_BYTES = 256 << 20

_MATCHES = "array<struct<item_id: long, coverage: double, edits: long, start: long, end: long>>"
# Block indexes are swapped for every chunk of texts, so process each Spark batch as a single chunk.
_WHOLE_BATCH = 1 << 40

_BlockLoader = Callable[[], pa.Table]


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each row of `docs` against `benchmark` (`item_id`, `text`); return `doc_id`, `contaminated` and `matches`.

    Each match has the `item_id`, the `coverage` (fraction of the item's passages found), the minimum `edits` among
    those passages, and the `start` and `end` character offsets that span them. The filter has no false negatives
    under `config`, regardless of passage position or text length. The corpus is scanned once and never shuffled.

    Null and empty texts in either table never match, and an empty benchmark flags no documents. Benchmark rows are
    deduplicated. Duplicate documents and documents with null IDs are searched like any other.
    """
    matches = _build_matches_column(benchmark, config, block_bytes)
    matches_df = docs.select(
        "doc_id", F.explode(F.array(F.sort_array(matches))).alias("matches")
    )
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of `docs` for which `find_benchmark_passages` finds no matches."""
    return docs.filter(
        F.size(_build_matches_column(benchmark, config, block_bytes)) == 0
    )


def _build_matches_column(
    benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> Column:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text <> ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    count = max(math.ceil(total_bytes / block_bytes), 1)
    items = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    )
    block_loaders = (
        _broadcast_blocks(items, count)
        if total_bytes <= MAX_BROADCAST_BYTES
        else _write_blocks(items)
    )
    return map_texts(
        _BenchmarkSearcher(block_loaders, config).matches,
        "text",
        _MATCHES,
        _WHOLE_BATCH,
    )


def _broadcast_blocks(items: DataFrame, count: int) -> list[_BlockLoader]:
    def broadcast_block(block_id: int) -> _BlockLoader:
        broadcast_table = items.sparkSession.sparkContext.broadcast(
            items.filter(f"block = {block_id}").toArrow()
        )
        return lambda: broadcast_table.value

    return [broadcast_block(block_id) for block_id in range(count)]


def _write_blocks(items: DataFrame) -> list[_BlockLoader]:
    """Write one file per block on the executors and return their loaders. Only the file names are collected."""
    storage = StorageDirectory.at(
        items.sparkSession, new_intermediate_path(items.sparkSession)
    )

    def write_block(block: pa.Table) -> pa.Table:
        name, file = storage.create(".parquet")
        with file:
            pq.write_table(block, file)
        return pa.table({"name": [name]})

    def read_block(name: str) -> pa.Table:
        with storage.open(name) as file:
            return pq.read_table(file)

    return [
        partial(read_block, row.name)
        for row in items.groupBy("block")
        .applyInArrow(write_block, "name string")
        .collect()
    ]


class _BenchmarkSearcher:
    """Matches texts against one benchmark block at a time, caching the most recently built index."""

    def __init__(self, block_loaders: list[_BlockLoader], config: MatchConfig):
        self._blocks = block_loaders
        self._matching = config
        self._indexes: dict[int, tuple[pa.ChunkedArray, PassageIndex]] = {}

    def matches(self, texts: pa.Array) -> pa.Array:
        text_index_chunks, match_tables = [], []
        for block_id, load_block in enumerate(self._blocks):
            if block_id not in self._indexes:
                self._indexes.clear()
                block = load_block()
                self._indexes[block_id] = block["item_id"], PassageIndex(
                    plain(block["text"]), self._matching
                )
            item_ids, index = self._indexes[block_id]
            for chunk in slice_by_bytes(texts):
                chunk_matches = index.search(texts[chunk])
                text_index_chunks.append(chunk_matches["text"].to_numpy() + chunk.start)
                matches_with_ids = chunk_matches.add_column(
                    0, "item_id", item_ids.take(chunk_matches["item"])
                )
                match_tables.append(matches_with_ids.drop_columns(["text", "item"]))
        text_indices = np.concatenate(text_index_chunks)
        order = np.argsort(text_indices, kind="stable")
        sorted_table = pa.concat_tables(match_tables).take(order)
        records = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in sorted_table],
            sorted_table.column_names,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices[order], np.arange(len(texts) + 1)), records
        )
