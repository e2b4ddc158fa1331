"""Queries that cluster record labels by style and genre."""

import logging

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import label_clusters as scenes
from waxledger.plans.facts import write_release_facts
from waxledger.plans.label_analysis import analyse_labels, analysis_report
from waxledger.plans.labels import (
    build_label_counts,
    build_label_entries,
    style_genre_counts,
)
from waxledger.queries import labels
from waxledger.queries.facts import RELEASE_FACTS_SQL
from waxledger.sources.catalog import Catalog
from waxledger.sources.parquet import table_path
from waxledger.workspace import materialize, new_shared_path

_log = logging.getLogger(__name__)


def label_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster established labels by style and genre distribution and sort by cluster; -1 marks noise."""
    return scenes.cluster_labels(build_label_counts(Catalog(spark, data_dir))).orderBy(
        "cluster", "label_name"
    )


def label_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels, clusters and labels classified as noise."""
    return scenes.cluster_summary(
        scenes.cluster_labels(build_label_counts(Catalog(spark, data_dir)))
    )


def clustered_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels assigned to a cluster, numbered in cluster order."""
    return scenes.cluster_listing(
        scenes.cluster_labels(build_label_counts(Catalog(spark, data_dir)))
    )


def label_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's members and its top style and genre."""
    counts = materialize(build_label_counts(Catalog(spark, data_dir)))
    return scenes.cluster_profiles(scenes.cluster_labels(counts), counts)


def label_cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster hierarchy with sizes, density levels and stability scores."""
    return scenes.cluster_hierarchy(
        scenes.label_tree(build_label_counts(Catalog(spark, data_dir)))
    )


def label_cluster_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's cluster membership strength, to distinguish core from peripheral members."""
    return scenes.membership_strengths(
        scenes.label_tree(build_label_counts(Catalog(spark, data_dir)))
    )


def small_label_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each label with too few releases for clustering to its best-matching cluster."""
    entries = build_label_entries(Catalog(spark, data_dir))
    counts = materialize(style_genre_counts(entries))
    return scenes.assign_small_labels(entries, counts, scenes.cluster_labels(counts))


def label_analysis_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table, run the full label analysis on it, and return summary counts for the six output tables."""
    analysis_dir = output_dir or new_shared_path(spark, "label-analysis")
    facts_df = write_release_facts(spark, data_dir, analysis_dir)
    tables = analyse_labels(
        spark, table_path(analysis_dir, "release_facts"), analysis_dir
    )
    _log.info(
        "%d labels: %d clusters, %d noise labels",
        *scenes.cluster_summary(tables["label_clusters"]).first(),
    )
    return analysis_report({"release_facts": facts_df} | tables)


_LABELS = "count(DISTINCT label_name)"
_PAIRS = "count(DISTINCT (style, genre))"
_CLUSTERED_SQL = (
    f"SELECT DISTINCT label_name FROM ({labels.LABEL_STYLE_GENRE_COUNTS_SQL})"
)

LABEL_ANALYSIS_BUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, {label_count_expr}::BIGINT AS label_count,
           {pair_count_expr}::BIGINT AS pair_count, {f"coalesce(sum({item_count_expr}), 0)" if item_count_expr else "NULL"}::BIGINT AS item_total
    FROM ({query})
    """
    for table, query, label_count_expr, pair_count_expr, item_count_expr in [
        ("release_facts", RELEASE_FACTS_SQL, _LABELS, _PAIRS, None),
        ("established_labels", labels.ESTABLISHED_LABELS_SQL, _LABELS, _PAIRS, None),
        (
            "release_profiles",
            labels.RELEASE_PROFILES_SQL,
            _LABELS,
            _PAIRS,
            "len(artists)",
        ),
        (
            "artists_per_style_genre",
            labels.ARTISTS_PER_STYLE_GENRE_SQL,
            "NULL",
            _PAIRS,
            "artist_count",
        ),
        (
            "label_style_genre_counts",
            labels.LABEL_STYLE_GENRE_COUNTS_SQL,
            _LABELS,
            _PAIRS,
            "count",
        ),
        ("label_clusters", _CLUSTERED_SQL, _LABELS, "NULL", None),
    ]
)
