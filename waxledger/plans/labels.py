"""Label analysis over the fact table.

The fact table fans out across four child tables, but these jobs need only a release's labels and its first
tags. They start from `build_label_entries`, which computes just those and avoids the join fan-out.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.aggregates import (
    count_distinct_with_null,
    top_by_weight,
    collect_sorted_set,
)
from waxledger.functions.conventions import NO_LABEL_PREFIX, is_real_label
from waxledger.operators.fence import optimization_barrier
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import bounded_tasks
from waxledger.operators.quantiles import histogram
from waxledger.operators.ranking import with_row_numbers
from waxledger.plans.editions import get_deduplicated_release_ids
from waxledger.plans.facts import INPUT_COLUMNS, ORDER_COLUMNS, release_facts
from waxledger.plans.tags import distinct_tags, first_tags
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.workspace import materialize

# A label with more releases than this is established.
SMALL_LABEL_RELEASES = 10


def build_label_entries(
    tables: Tables, no_label_prefix: str = NO_LABEL_PREFIX
) -> DataFrame:
    """Return one row per label and release in the fact table, excluding placeholder labels.

    `style` and `genre` are the release's first in source order, and `label_ord` is the label's first position.
    """
    credited_ids = tables["release_artist"].select("release_id").distinct()
    releases = (
        first_tags(tables)
        .join(get_deduplicated_release_ids(tables["releases"]), "release_id")
        .join(credited_ids, "release_id")
    )
    valid_labels = tables["release_label"].filter(is_real_label(no_label_prefix))
    release_labels = valid_labels.groupBy("release_id", "label_name").agg(
        F.min(SOURCE_ORDER_COLUMN).alias("label_ord")
    )
    return materialize(lookup_join(release_labels, releases, "release_id"))


def build_label_entries_from_facts(
    facts: DataFrame, no_label_prefix: str = NO_LABEL_PREFIX
) -> DataFrame:
    """Compute the output of `build_label_entries` from a fact table that includes its order columns."""
    first_tag_exprs = (
        F.min_by(tag, ORDER_COLUMNS[tag]).alias(tag) for tag in ("style", "genre")
    )
    grouped = facts.filter(is_real_label(no_label_prefix)).groupBy(
        "release_id", "label_name"
    )
    return materialize(
        grouped.agg(F.min("label_ord").alias("label_ord"), *first_tag_exprs)
    )


def count_releases_per_label(entries: DataFrame) -> DataFrame:
    return entries.groupBy("label_name").agg(F.count("*").alias("release_count"))


def get_established_label_names(
    entries: DataFrame, small: int = SMALL_LABEL_RELEASES
) -> DataFrame:
    return (
        count_releases_per_label(entries)
        .filter(f"release_count > {small}")
        .select("label_name")
    )


def build_established_label_facts(
    tables: Tables, small: int = SMALL_LABEL_RELEASES
) -> DataFrame:
    """Build the fact rows for established labels, filtering label rows before the join fan-out."""
    required_tables = ("release_style", "release_genre", "release_artist")
    flag_dfs = (
        tables[table].selectExpr("release_id", f"{1 << bit} AS mark")
        for bit, table in enumerate(required_tables)
    )
    bitmasks = (
        reduce(DataFrame.union, flag_dfs)
        .groupBy("release_id")
        .agg(F.bit_or("mark").alias("marks"))
    )
    complete_releases = bitmasks.filter(f"bit_count(marks) = {len(required_tables)}")
    # Without the barrier, releases with and without a master would each be joined to all of `complete_releases`.
    release_ids = optimization_barrier(
        get_deduplicated_release_ids(tables["releases"])
    ).join(complete_releases, "release_id", "left_semi")
    release_labels = distinct_tags(
        tables["release_label"].filter(is_real_label()), "label_name"
    )
    with bounded_tasks([tables[table] for table in INPUT_COLUMNS]):
        established_names = materialize(
            get_established_label_names(
                lookup_join(release_labels, release_ids, "release_id"), small
            )
        )
    filtered_tables = {table: tables[table] for table in INPUT_COLUMNS}
    filtered_tables["release_label"] = tables["release_label"].join(
        established_names, "label_name", "left_semi"
    )
    return release_facts(filtered_tables)


def build_release_profiles(
    entries: DataFrame, small: int = SMALL_LABEL_RELEASES
) -> DataFrame:
    """Return one row per release on an established label, with its first style, genre and established label."""
    established_entries = lookup_join(
        entries, get_established_label_names(entries, small), "label_name", "left_semi"
    )
    first_entry = F.min(F.struct("label_ord", "label_name", "style", "genre")).alias(
        "first"
    )
    profiles = established_entries.groupBy("release_id").agg(first_entry)
    return profiles.select(
        "release_id", "first.style", "first.genre", "first.label_name"
    )


def with_artists(profiles: DataFrame, credits: DataFrame) -> DataFrame:
    """Add `artists`, a sorted array of the distinct artists credited on the release. An unknown artist is null."""
    profile_credits = lookup_join(
        credits.select("release_id", "artist_id"), profiles, "release_id"
    )
    return profile_credits.groupBy(*profiles.columns).agg(
        collect_sorted_set("artist_id").alias("artists")
    )


def artists_per_style_genre(
    profiles: DataFrame, credits: DataFrame | None = None
) -> DataFrame:
    """Count the distinct artists per style-genre pair, ranked by descending count in `sort_position`.

    If `profiles` is the output of `with_artists`, omit `credits` to avoid repeating the join.
    """
    if credits is None:
        profile_credits = profiles.select(
            "style", "genre", F.explode("artists").alias("artist_id")
        )
    else:
        profile_credits = lookup_join(
            credits.select("release_id", "artist_id"),
            profiles.drop("label_name"),
            "release_id",
        )
    counts = profile_credits.groupBy("style", "genre").agg(
        count_distinct_with_null("artist_id").alias("artist_count")
    )
    return with_row_numbers(
        counts, [F.desc("artist_count"), "style", "genre"], "sort_position"
    )


def style_genre_counts(
    entries: DataFrame, small: int = SMALL_LABEL_RELEASES
) -> DataFrame:
    """Return the `count` of release profiles per established label, style and genre."""
    return (
        build_release_profiles(entries, small)
        .groupBy("label_name", "style", "genre")
        .count()
    )


def build_label_counts(tables: Tables, small: int = SMALL_LABEL_RELEASES) -> DataFrame:
    """Compute `style_genre_counts` directly from the raw tables."""
    return style_genre_counts(build_label_entries(tables), small)


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add `sort_position`, ranking the output of `style_genre_counts` by descending count."""
    return with_row_numbers(
        counts, [F.desc("count"), "label_name", "style", "genre"], "sort_position"
    )


def size_distribution(
    entries: DataFrame, small: int = SMALL_LABEL_RELEASES
) -> DataFrame:
    """Return a histogram of releases per label, flagging release counts above `small` as `established`."""
    return histogram(count_releases_per_label(entries), "release_count").selectExpr(
        "release_count",
        "frequency AS label_count",
        "cumulative / total AS cumulative_share",
        f"release_count > {small} AS established",
    )


def style_diversity(counts: DataFrame) -> DataFrame:
    """Return each label's most frequent style-genre pair and effective number of pairs (the exponential of entropy)."""
    totals = counts.groupBy("label_name").agg(
        F.sum("count").alias("release_count"),
        F.count("*").alias("pair_count"),
        F.sum(F.col("count") * F.ln("count")).alias("log_mass"),
        F.max("count").alias("top_count"),
        top_by_weight("count", "style", "genre").alias("top"),
    )
    return totals.selectExpr(
        "label_name",
        "release_count",
        "pair_count",
        "least(greatest(release_count / exp(log_mass / release_count), 1), pair_count) AS effective_pairs",
        "top.style AS top_style",
        "top.genre AS top_genre",
        "top_count / release_count AS top_share",
    )
