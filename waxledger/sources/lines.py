"""Read a text file by input split, with the metadata needed to restore line order."""

from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from waxledger.sources.files import HadoopFileClient, resolve_arrow_path, escape_glob

# Spark writes this marker after all part files are complete.
SUCCESS_MARKER = "_SUCCESS"
_RANGE_BYTES = 32 << 20


def read_lines(
    spark: SparkSession, path: str, range_bytes: int = _RANGE_BYTES
) -> DataFrame:
    """Read each `line` with its split's `part` file and `start` offset, and a consecutive `slot` within the split.

    `path` is a file, or a folder of `part-*` files that form one file when concatenated.
    """
    file_client = HadoopFileClient(spark)
    file_name = str(path).rpartition("/")[2]
    is_multipart = file_client.is_folder(path)
    if not is_multipart and (file_name.startswith(("_", ".")) or ":" in file_name):
        return _read_by_byte_range(spark, file_client.uri(path), range_bytes)
    lines = spark.read.text(
        escape_glob(path),
        lineSep="\n",
        pathGlobFilter="part-*" if is_multipart else None,
    )
    return lines.selectExpr(
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS slot",
        "value AS line",
    )


def _read_by_byte_range(spark: SparkSession, uri: str, range_bytes: int) -> DataFrame:
    """Read byte ranges with PyArrow, for file names that Spark treats as hidden or as having a URI scheme.

    Each line belongs to the range in which it starts.
    """
    fs, path = resolve_arrow_path(uri)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            with BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                file.seek(max(start - 1, 0))
                offset, lines = start and start - 1 + len(file.readline()), []
                while offset < start + range_bytes and (line := file.readline()):
                    lines.append(
                        line.removesuffix(b"\n").decode(
                            "utf-8" if offset else "utf-8-sig", "replace"
                        )
                    )
                    offset += len(line)
            if lines:
                yield pa.record_batch(
                    {
                        "start": [start] * len(lines),
                        "slot": range(len(lines)),
                        "line": lines,
                    }
                )

    start_offsets = spark.range(0, fs.get_file_info(path).size, range_bytes)
    return start_offsets.mapInArrow(
        read_ranges, "start bigint, slot bigint, line string"
    ).selectExpr("'' AS part", "*")
