"""End-to-end label analysis pipeline: reads the fact table and writes five output tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waxledger.concurrency import map_concurrently
from waxledger.functions.conventions import NO_LABEL_PREFIX
from waxledger.operators.partitioning import bounded_tasks
from waxledger.plans import labels
from waxledger.plans.facts import read_release_facts
from waxledger.plans.label_clusters import ClusterOptions, cluster_labels
from waxledger.sources.parquet import table_path, write_table
from waxledger.workspace import materialize

# SQL expressions for the item count of a row, keyed by the column they require.
_ITEM_COUNT_EXPRS = {
    "artists": "array_size(artists)",
    "artist_count": "artist_count",
    "count": "count",
}


def analyse_labels(
    spark: SparkSession,
    facts_path: str,
    output_folder: str,
    options: ClusterOptions = ClusterOptions(),
    small: int = labels.SMALL_LABEL_RELEASES,
    no_label_prefix: str = NO_LABEL_PREFIX,
) -> dict[str, DataFrame]:
    """Write the five analysis tables, overwriting existing ones, and return them by name. No raw table is read.

    A label is established if it has more than `small` releases and does not start with `no_label_prefix`.
    """
    facts = read_release_facts(spark, facts_path)
    with bounded_tasks([facts]):
        return _write_analysis(facts, output_folder, options, small, no_label_prefix)


def _write_analysis(
    facts: DataFrame,
    output_folder: str,
    options: ClusterOptions,
    small: int,
    no_label_prefix: str,
) -> dict[str, DataFrame]:
    """Write the artist and label tables in two concurrent branches.

    Within a branch, each table builds on the previous output to avoid rescanning the fact table.
    """
    entries = labels.build_label_entries_from_facts(facts, no_label_prefix)
    established_names = materialize(labels.get_established_label_names(entries, small))
    profiles = materialize(labels.build_release_profiles(entries, small))

    def write(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: write_table(df, table_path(output_folder, name))}

    def write_artist_tables() -> dict[str, DataFrame]:
        outputs = write(
            "established_labels",
            facts.join(established_names, "label_name", "left_semi").select(
                facts.columns
            ),
        )
        credits = (
            outputs["established_labels"].select("release_id", "artist_id").distinct()
        )
        outputs |= write("release_profiles", labels.with_artists(profiles, credits))
        return outputs | write(
            "artists_per_style_genre",
            labels.artists_per_style_genre(outputs["release_profiles"]),
        )

    def write_label_tables() -> dict[str, DataFrame]:
        counts = profiles.groupBy("label_name", "style", "genre").count()
        outputs = write("label_style_genre_counts", labels.rank_counts(counts))
        clusters = cluster_labels(outputs["label_style_genre_counts"], options)
        return outputs | write(
            "label_clusters", clusters.orderBy("cluster", "label_name")
        )

    artist_tables, label_tables = map_concurrently(
        facts.sparkSession, lambda fn: fn(), [write_artist_tables, write_label_tables]
    )
    return artist_tables | label_tables


def analysis_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table's rows, labels, style-genre pairs and items. A metric is null if its columns are absent."""

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        item_exprs = (
            f"coalesce(sum({expr}), 0)"
            for column, expr in _ITEM_COUNT_EXPRS.items()
            if column in df.columns
        )
        metrics = {
            "row_count": "count(*)",
            "label_count": (
                "count(DISTINCT label_name)" if "label_name" in df.columns else "NULL"
            ),
            "pair_count": (
                "count(DISTINCT struct(style, genre))"
                if "style" in df.columns
                else "NULL"
            ),
            "item_total": next(item_exprs, "NULL"),
        }
        metric_exprs = (
            f"bigint({expr}) AS {metric}" for metric, expr in metrics.items()
        )
        return df.selectExpr(f"'{name}' AS table_name", *metric_exprs)

    return reduce(
        DataFrame.union, (summarize_table(name, df) for name, df in tables.items())
    )
