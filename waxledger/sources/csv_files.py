"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's `multiLine` option reads each file in a single task. This module instead reads each input split
as lines. A line ends inside a quoted field if and only if the cumulative quote count is odd, so
one count per split is enough to determine each task's initial quote state.
"""

from functools import reduce
from itertools import accumulate
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from waxledger.concurrency import map_concurrently
from waxledger.functions.aggregates import collect_ordered_list
from waxledger.functions.csv import is_well_quoted
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.sources.csv_records import CSV_SUFFIX
from waxledger.sources.files import HadoopFileClient, join_path
from waxledger.sources.lines import SUCCESS_MARKER, read_lines
from waxledger.sources.schemas import get_table_schema
from waxledger.workspace import materialize

_SPLIT_KEY_COLUMNS = ("part", "start")
_config_lock = Lock()


class CsvFileError(ValueError):
    """Raised when a file cannot be parsed as CSV."""


def list_csv_files(spark: SparkSession, input_dir: str) -> list[str]:
    """List CSV files and committed part-file directories directly under `input_dir`. The suffix is case-sensitive."""
    file_client = HadoopFileClient(spark)
    csv_entries = [
        (name, is_file)
        for name, is_file in file_client.entries(input_dir)
        if name.endswith(CSV_SUFFIX)
    ]
    return [
        name
        for name, is_file in csv_entries
        if is_file or file_client.exists(join_path(input_dir, name, SUCCESS_MARKER))
    ]


def read_folder(
    spark: SparkSession, input_dir: str, damaged_as_lines: bool = False
) -> DataFrame:
    """Read a directory's CSV files into one DataFrame of raw records, the format used to merge deliveries.

    Raises `CsvFileError` if a file's record boundaries cannot be determined. With `damaged_as_lines`, each
    line of that file is treated as a record instead, so validation can report the malformed lines.
    """

    def read_file(file_name: str) -> DataFrame:
        try:
            records_df = read_records(spark, join_path(input_dir, file_name))
        except CsvFileError as error:
            if not damaged_as_lines:
                raise CsvFileError(f"{file_name}: {error}") from error
            records_df = read_records(
                spark, join_path(input_dir, file_name), quoted_line_breaks=False
            )
        return records_df.withColumn("file_name", F.lit(file_name))

    file_dfs = map_concurrently(spark, read_file, list_csv_files(spark, input_dir))
    return reduce(
        DataFrame.unionByName,
        file_dfs,
        create_small_dataframe(spark, [], get_table_schema("csv_records")),
    )


def read_records(
    spark: SparkSession, path: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read a file's records as a zero-based `record_id` and `record_text` without the line terminator.

    Supports LF and CRLF. Raises `CsvFileError` if malformed quoting makes record boundaries ambiguous.
    """
    _pin_split_boundaries(spark)
    lines_df = read_lines(spark, path).withColumn(
        "toggles",
        F.expr("""(octet_length(line) - octet_length(replace(line, '"'))) % 2"""),
    )
    splits = _collect_split_stats(
        lines_df,
        *map(
            F.expr,
            ["min(slot) AS slot", "count(*) AS lines", "sum(toggles) AS toggles"],
        ),
    )
    offsets = [
        lines_before - split.slot
        for lines_before, split in zip(_exclusive_prefix_sums(splits, "lines"), splits)
    ]
    numbered_df = _join_split_values(
        lines_df,
        splits,
        shift=offsets,
        toggles_before=_exclusive_prefix_sums(splits, "toggles"),
    )
    numbered_df = numbered_df.withColumn("line_no", F.expr("slot + shift")).drop(
        "slot", "shift"
    )
    if not (quoted_line_breaks and any(split.toggles for split in splits)):
        return numbered_df.select("line_no", _strip_carriage_return("line")).toDF(
            "record_id", "record_text"
        )
    if sum(split.toggles for split in splits) % 2:
        raise CsvFileError("a quote is stray or never closed")
    return _assemble_records(numbered_df)


def _pin_split_boundaries(spark: SparkSession) -> None:
    """Ensure every scan of a file uses the same split boundaries.

    If unset, `minPartitionNum` defaults to the number of available cores, which changes when an executor is lost.
    """
    config_key = "spark.sql.files.minPartitionNum"
    with _config_lock:
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, spark.sparkContext.defaultParallelism)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Validate each line's quoting before concatenating lines into records."""
    running_window = (
        Window.partitionBy(*_SPLIT_KEY_COLUMNS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    annotated_df = materialize(
        lines_df.withColumn(
            "ends_open",
            (F.col("toggles_before") + F.sum("toggles").over(running_window)) % 2 == 1,
        )
        .withColumn("starts_open", F.expr("ends_open <> (toggles = 1)"))
        .withColumn(
            "records_begun", F.count_if(F.expr("NOT starts_open")).over(running_window)
        )
    )
    opening_quote = F.expr("""IF(starts_open, '"', '')""")
    closed_line = F.when(F.col("ends_open"), F.concat("line", F.lit('"'))).otherwise(
        _strip_carriage_return("line")
    )
    first_error_line = F.min(
        F.when(~is_well_quoted(F.concat(opening_quote, closed_line)), F.col("line_no"))
    )
    splits = _collect_split_stats(
        annotated_df,
        F.max("records_begun").alias("records"),
        first_error_line.alias("fault"),
    )
    error_lines = [split.fault for split in splits if split.fault is not None]
    if error_lines:
        raise CsvFileError(f"broken quoting on line {min(error_lines) + 1}")

    annotated_df = _join_split_values(
        annotated_df, splits, records_before=_exclusive_prefix_sums(splits, "records")
    )
    annotated_df = annotated_df.withColumn(
        "record_id", F.expr("records_before + records_begun - 1")
    )
    single_line_df = annotated_df.filter("NOT (starts_open OR ends_open)").select(
        "record_id", "line"
    )
    fragments_df = annotated_df.filter("starts_open OR ends_open")
    multiline_df = fragments_df.groupBy("record_id").agg(
        F.array_join(collect_ordered_list("line", "line_no"), "\n").alias("line")
    )
    return single_line_df.union(multiline_df).select(
        "record_id", _strip_carriage_return("line").alias("record_text")
    )


def _strip_carriage_return(column: str) -> Column:
    return F.expr(
        f"IF(endswith({column}, chr(13)), left({column}, length({column}) - 1), {column})"
    )


def _collect_split_stats(lines_df: DataFrame, *aggregations: Column) -> list[Row]:
    """Collect one aggregate row per split, in file order. Part files are numbered, so shorter names sort first."""
    splits = lines_df.groupBy(*_SPLIT_KEY_COLUMNS).agg(*aggregations).collect()
    return sorted(splits, key=lambda split: (len(split.part), split.part, split.start))


def _exclusive_prefix_sums(splits: list[Row], column: str) -> list[int]:
    """For each split, return the sum of `column` over all preceding splits."""
    return list(accumulate((split[column] for split in splits), initial=0))[:-1]


def _join_split_values(
    lines_df: DataFrame, splits: list[Row], **column_values: list[int]
) -> DataFrame:
    """Join per-split values onto each line. The broadcast table has only one row per split."""
    rows = [
        (split.part, split.start, *values)
        for split, *values in zip(splits, *column_values.values())
    ]
    schema = ", ".join(
        ["part string", *(f"{name} bigint" for name in ("start", *column_values))]
    )
    return lines_df.join(
        F.broadcast(create_small_dataframe(lines_df.sparkSession, rows, schema)),
        list(_SPLIT_KEY_COLUMNS),
    )
