"""Streaming jobs that deduplicate and enrich releases, and aggregate their durations and style trends."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import NO_MASTER
from waxledger.operators.lists import attach_child_lists
from waxledger.plans.editions import (
    EDITION_ORDER,
    RELEASE_COLUMNS,
    filter_with_master,
    filter_without_master,
)
from waxledger.plans.enrichment import (
    ENRICHED_COLUMNS,
    MAX_CREDITS,
    filter_by_credit_count,
    tag_lists,
)
from waxledger.plans.tags import distinct_tags
from waxledger.plans.tracks import playing_times
from waxledger.sources.catalog import Tables
from waxledger.streaming.jobs import StreamJob, create_append_job, create_upsert_job
from waxledger.workspace import materialize_bucketed


def deduplicate_editions(releases: DataFrame, folder: str) -> StreamJob:
    """Maintain the preferred edition and `edition_count` per master, plus all releases without a master.

    Rows are upserted by master, so a higher-ranked edition replaces the current one. Releases without
    a master bypass deduplication and need no streaming state.
    """
    preferred_edition = F.min_by(
        F.struct(*RELEASE_COLUMNS), F.struct(*EDITION_ORDER)
    ).alias("chosen")
    per_master = (
        filter_with_master(releases)
        .groupBy("master_id")
        .agg(preferred_edition, F.count("*").alias("edition_count"))
    )
    deduplicated_releases = per_master.select("chosen.*", "edition_count").union(
        filter_without_master(releases).selectExpr(*RELEASE_COLUMNS, "1L")
    )
    keyed_releases = deduplicated_releases.withColumn(
        "masterless_id", F.expr(f"IF(master_id = {NO_MASTER}, id, NULL)")
    )
    job = create_upsert_job(keyed_releases, folder, ["master_id", "masterless_id"])
    return replace(job, read=lambda: job.read().drop("masterless_id"))


def enrich(
    releases: DataFrame, tables: Tables, folder: str, max_credits: int = MAX_CREDITS
) -> StreamJob:
    """Enrich each incoming edition with its tags and append one row per credit.

    The static child tables are pre-aggregated and bucketed at startup, so each micro-batch needs a
    single stream-static join that shuffles only the streaming side.
    """
    artist_credits = filter_by_credit_count(
        tables["release_artist"], max_credits
    ).withColumnRenamed("release_id", "id")
    release_details = materialize_bucketed(
        attach_child_lists(artist_credits, *tag_lists(tables)), "id"
    )
    return create_append_job(
        releases.join(release_details, "id").select(*ENRICHED_COLUMNS), folder
    )


def aggregate_release_durations(tracks: DataFrame, folder: str) -> StreamJob:
    """Maintain track counts and total duration per release, regardless of how late its tracks arrive."""
    return create_upsert_job(playing_times(tracks), folder, ["release_id"])


def count_style_trends(
    releases: DataFrame, styles: DataFrame, folder: str, window_days: int = 7
) -> StreamJob:
    """Count releases added per style in sliding windows of `window_days` days, starting at each UTC midnight.

    No watermark is used because late data must always be counted. State stays manageable because it
    grows with the number of days and styles, not releases.
    """
    style_tags = materialize_bucketed(distinct_tags(styles, "style"), "release_id")
    added_releases = releases.filter("added_at IS NOT NULL").selectExpr(
        "id AS release_id", "added_at"
    )
    counts = (
        added_releases.join(style_tags, "release_id")
        .groupBy(F.window("added_at", f"{window_days} days", "1 day"), "style")
        .count()
    )
    flattened_counts = counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "style",
        "count AS release_count",
    )
    return create_upsert_job(flattened_counts, folder, ["window_start", "style"])
