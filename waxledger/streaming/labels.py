"""Detect established labels from a stream of label entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_real_label
from waxledger.operators.ranking import top_per_key
from waxledger.plans.labels import SMALL_LABEL_RELEASES
from waxledger.sources.files import join_path
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.sources.versioned import VersionedTable
from waxledger.streaming.jobs import StreamJob, create_foreach_batch_job, open_job_table
from waxledger.workspace import materialize


def detect_established_labels(
    entries: DataFrame, folder: str, small: int = SMALL_LABEL_RELEASES
) -> StreamJob:
    """Track labels with more than `small` distinct releases, and the entry at which each crossed that threshold.

    Streaming state is keyed by label and release to avoid skew from very large labels. A separate
    `progress` table stores a bounded summary of each label: its release count and earliest releases.
    """
    # The timestamp is constant within a micro-batch, even on replay. A pair is new if it has only one timestamp.
    label_releases = (
        entries.filter(is_real_label() & F.isnotnull("release_id"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("label_name", "release_id")
        .agg(
            F.min(SOURCE_ORDER_COLUMN).alias("ord"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    established_table = open_job_table(entries.sparkSession, folder, ["label_name"])
    progress_table = VersionedTable(
        entries.sparkSession, join_path(folder, "progress"), ["label_name"]
    )

    def commit_batch(batch_df: DataFrame, version: int) -> None:
        previous_summaries = (
            progress_table.read(before=version)
            if progress_table.exists(before=version)
            else None
        )
        summaries = materialize(
            _update_label_summaries(batch_df, previous_summaries, small + 1)
        )
        progress_table.merge(summaries, version=version)
        established_labels = summaries.filter(f"release_count > {small}")
        established_ord = F.expr(f"get(earliest, {small}).ord AS established_ord")
        established_table.merge(
            established_labels.select("label_name", "release_count", established_ord),
            version=version,
        )

    schema = "label_name string, release_count bigint, established_ord bigint"
    return create_foreach_batch_job(
        label_releases, folder, established_table, schema, commit_batch
    )


def _update_label_summaries(
    batch_df: DataFrame, previous_summaries: DataFrame | None, max_releases: int
) -> DataFrame:
    """Return the updated release count and earliest `max_releases` releases for each label in `batch_df`."""
    label_releases = materialize(batch_df)
    counts = label_releases.groupBy("label_name").agg(
        F.count_if("is_new").alias("release_count")
    )
    candidates = label_releases.select("label_name", "ord", "release_id")
    if previous_summaries is not None:
        affected_summaries = previous_summaries.join(counts, "label_name", "left_semi")
        counts = counts.union(affected_summaries.select("label_name", "release_count"))
        counts = counts.groupBy("label_name").agg(
            F.sum("release_count").alias("release_count")
        )
        candidates = candidates.union(
            affected_summaries.select("label_name", F.inline("earliest"))
        )
        candidates = candidates.groupBy("label_name", "release_id").agg(
            F.min("ord").alias("ord")
        )
    grouped_releases = top_per_key(
        candidates, ["label_name"], ["ord"], max_releases
    ).groupBy("label_name")
    earliest_releases = grouped_releases.agg(
        F.sort_array(F.collect_list(F.struct("ord", "release_id"))).alias("earliest")
    )
    return counts.join(earliest_releases, "label_name")
