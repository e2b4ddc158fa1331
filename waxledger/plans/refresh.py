"""Incremental refresh of derived tables, recomputing only the rows that a delivery can affect."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import bounded_tasks
from waxledger.plans import enrichment
from waxledger.plans.deliveries import get_latest_per_id, replace_children
from waxledger.plans.editions import (
    RELEASE_COLUMNS,
    dedup_releases,
    filter_with_master,
    filter_without_master,
)
from waxledger.plans.rollup import artist_rollup
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.sources.versioned import VersionedTable
from waxledger.workspace import materialize

# Columns that the rollup reads from each child table, in addition to `release_id`.
_ROLLUP_CHILD_COLUMNS = {
    "release_artist": ("artist_id",),
    "release_genre": ("genre", SOURCE_ORDER_COLUMN),
    "release_style": ("style", SOURCE_ORDER_COLUMN),
    "release_label": ("label_name",),
    "release_track": ("duration",),
}
ROLLUP_CHILDREN = tuple(_ROLLUP_CHILD_COLUMNS)
ROLLUP_INPUTS = ("releases", *ROLLUP_CHILDREN)


def refresh_dedup(
    table: VersionedTable, stored: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Merge a delivery into `table`, the deduplicated form of `stored`, and return the added and removed editions."""
    changes = materialize(
        _compute_edition_changes(stored, _get_latest_releases(delivered))
    )
    table.merge(
        changes.filter("kept_after AND (delivered OR NOT kept_before)").select(
            *RELEASE_COLUMNS
        ),
        deleted=changes.filter("kept_before AND NOT kept_after"),
    )
    return changes.filter("kept_before <> kept_after").selectExpr(
        "id",
        "IF(kept_after, 'added', 'removed') AS change",
        "old_master_id",
        "master_id AS new_master_id",
    )


def refresh_artist_rollup(
    table: VersionedTable, stored: Tables, delivery: Tables
) -> None:
    """Incrementally update `table`, the artist rollup of `stored`, to match a full rebuild after `delivery`.

    If the table does not exist, it is first built from `stored`. Then only the artists credited on a changed
    release are recomputed and written.
    """
    inputs = {name: stored[name] for name in ROLLUP_INPUTS}
    with bounded_tasks(list(inputs.values())):
        # A delivery replaces all of a release's credits at once, so stored credits over the limit can never count.
        eligible_credits = enrichment.filter_by_credit_count(inputs["release_artist"])
        inputs["release_artist"] = materialize(
            _select_rollup_columns(eligible_credits, "release_artist")
        )
        if not table.exists():
            table.replace(artist_rollup(enrichment.build_detailed_credits(inputs)))
        _refresh_artists(table, inputs, delivery)


def _refresh_artists(table: VersionedTable, stored: Tables, delivery: Tables) -> None:
    """Recompute and merge the affected artists. Credits in `stored` must already be filtered by credit count."""
    latest_releases = _get_latest_releases(delivery["releases"])
    child_updates = {
        name: materialize(_select_rollup_columns(delivery[name], name))
        for name in ROLLUP_CHILDREN
    }
    added_or_removed_ids = (
        _compute_edition_changes(stored["releases"], latest_releases)
        .filter("kept_before <> kept_after")
        .select("id")
    )
    changed_ids = reduce(
        DataFrame.union,
        [
            *(df.select("release_id") for df in child_updates.values()),
            added_or_removed_ids,
        ],
    )
    old_credits = lookup_join(
        stored["release_artist"], changed_ids.distinct(), "release_id", "left_semi"
    )
    new_credits = enrichment.filter_by_credit_count(child_updates["release_artist"])
    affected_artists = materialize(
        old_credits.select("artist_id")
        .union(new_credits.select("artist_id"))
        .distinct()
    )

    # Delivered credits stay unfiltered for the later credit count check. Those that pass have only affected artists.
    affected_credits = stored["release_artist"].join(
        affected_artists.toDF("wanted"), F.expr("artist_id <=> wanted"), "left_semi"
    )
    credits = materialize(
        replace_children(affected_credits, child_updates["release_artist"]).drop(
            "origin"
        )
    )
    releases = (
        stored["releases"]
        .join(latest_releases, "id", "left_anti")
        .select(*RELEASE_COLUMNS)
        .union(latest_releases)
    )
    rollup_credits = materialize(_get_rollup_credits(credits, releases))
    table.merge(
        _recompute_rollup(rollup_credits, stored, child_updates),
        deleted=affected_artists,
    )


def _select_rollup_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Prune a stored or delivered child table to the columns that the rollup needs."""
    columns = ("record_id", "release_id", *_ROLLUP_CHILD_COLUMNS[table_name])
    return df.select(*(name for name in columns if name in df.columns))


def _get_latest_releases(delivered: DataFrame) -> DataFrame:
    return materialize(get_latest_per_id(delivered).select(*RELEASE_COLUMNS))


def _compute_edition_changes(
    stored: DataFrame, latest_releases: DataFrame
) -> DataFrame:
    """Compare deduplication results before and after a delivery, for the releases that it can affect.

    These are the delivered releases and all editions of their old and new masters. Each row has
    the new values, `old_master_id`, and the flags `delivered`, `kept_before` and `kept_after`.
    """
    stored = stored.select(*RELEASE_COLUMNS)
    replaced = stored.join(latest_releases, "id", "left_semi")
    affected_masters = (
        filter_with_master(replaced.union(latest_releases))
        .select("master_id")
        .distinct()
    )
    unchanged_editions = lookup_join(
        filter_with_master(stored), affected_masters, "master_id", "left_semi"
    ).join(latest_releases, "id", "left_anti")
    candidates = materialize(
        unchanged_editions.selectExpr(
            *RELEASE_COLUMNS, "true AS before", "true AS after"
        )
        .union(replaced.selectExpr("*", "true", "false"))
        .union(latest_releases.selectExpr("*", "false", "true"))
    )
    before = candidates.filter("before")
    after = candidates.filter("after")
    return (
        after.join(before.selectExpr("id", "master_id AS old_master_id"), "id", "left")
        .join(
            dedup_releases(before).selectExpr("id", "true AS won_before"), "id", "left"
        )
        .join(dedup_releases(after).selectExpr("id", "true AS won_after"), "id", "left")
        .selectExpr(
            *RELEASE_COLUMNS,
            "old_master_id",
            "NOT before AS delivered",
            "won_before IS NOT NULL AS kept_before",
            "won_after IS NOT NULL AS kept_after",
        )
    )


def _get_rollup_credits(credits: DataFrame, releases: DataFrame) -> DataFrame:
    """Return `id` and `artist_id` of the `credits` included in the rollup, deduplicating only their masters."""
    release_ids = credits.selectExpr("release_id AS id").distinct()
    # The barrier stops Spark from running the join separately for the stored and the delivered rows.
    credited_releases = materialize(
        optimization_barrier(releases.select("id", "master_id")).join(
            release_ids, "id", "left_semi"
        )
    )
    # Whether a release survives deduplication depends on the other editions of its master.
    master_editions = lookup_join(
        filter_with_master(releases),
        credited_releases.select("master_id").distinct(),
        "master_id",
        "left_semi",
    )
    editions = filter_without_master(credited_releases).unionByName(
        master_editions, allowMissingColumns=True
    )
    return enrichment.build_credited_releases(
        {"releases": editions, "release_artist": credits}
    ).select("id", "artist_id")


def _recompute_rollup(
    rollup_credits: DataFrame, stored: Tables, delivered: Tables
) -> DataFrame:
    """Compute the rollup of `rollup_credits` from their releases' post-delivery tags, labels and tracks.

    A merge scans its input twice, so each table is first filtered to these releases and materialized. The merged
    tables are materialized too; otherwise the driver would hold the broadcast filters of all merges at once.
    """
    release_ids = rollup_credits.selectExpr("id AS release_id")

    def merge_child_table(name: str) -> DataFrame:
        filtered = materialize(
            _select_rollup_columns(stored[name], name).join(
                release_ids, "release_id", "left_semi"
            )
        )
        return materialize(replace_children(filtered, delivered[name]).drop("origin"))

    details = {
        name: merge_child_table(name)
        for name in ROLLUP_CHILDREN
        if name != "release_artist"
    }
    return artist_rollup(enrichment.attach_details(rollup_credits, details))
