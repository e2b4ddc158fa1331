"""The denormalized fact table: one row per release, style, genre, credit and label entry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.conventions import (
    PLACEHOLDER_ARTIST,
    is_album_format,
    is_lead_credit,
)
from waxledger.operators.joins import lookup_join, tiled_join
from waxledger.operators.partitioning import bounded_tasks, estimate_task_count
from waxledger.operators.quantiles import filter_below_quantile
from waxledger.plans.editions import get_deduplicated_release_ids
from waxledger.sources.catalog import (
    CatalogError,
    Tables,
    load_validated_tables,
    require_columns,
)
from waxledger.sources.files import HadoopFileClient
from waxledger.sources.parquet import read_table, table_path, write_table
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.workspace import materialize

FACT_COLUMNS = ("release_id", "style", "genre", "artist_id", "label_name")
ORDER_COLUMNS = {"style": "style_ord", "genre": "genre_ord", "label_name": "label_ord"}

INPUT_COLUMNS = {
    "releases": ("id", "released", "master_id"),
    "release_style": ("release_id", "style"),
    "release_genre": ("release_id", "genre"),
    "release_artist": ("release_id", "artist_id", "extra", "position"),
    "release_label": ("release_id", "label_name"),
}

# Artists at or above this quantile of the per-artist row counts are outliers.
OUTLIER_QUANTILE = 0.99


@dataclass(frozen=True)
class FactFilters:
    """Filter options for the fact table. Outlier detection runs after the other two filters."""

    albums_only: bool = False
    main_artists_only: bool = False
    remove_outliers: bool = False
    outlier_quantile: float = OUTLIER_QUANTILE
    placeholder_artist: int = PLACEHOLDER_ARTIST


def release_facts(
    tables: Tables,
    filters: FactFilters = FactFilters(),
    with_order: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return the Cartesian product of each selected release's style, genre, credit and label rows.

    Duplicate input rows multiply the output, and releases missing any of the four are dropped. `with_order`
    adds the `ORDER_COLUMNS`, so that downstream readers can identify each release's first style, genre and
    label. Pass `tasks` to reuse an existing `estimate_task_count` result for the tables.
    """
    release_ids, credits = select_releases_and_credits(tables, filters)
    tag_dfs = [
        tables[table].selectExpr(
            "release_id", column, f"{SOURCE_ORDER_COLUMN} AS {ORDER_COLUMNS[column]}"
        )
        for table, column in [
            ("release_genre", "genre"),
            ("release_label", "label_name"),
            ("release_style", "style"),
        ]
    ]
    if tasks is None:
        tasks = estimate_task_count(tables[table] for table in INPUT_COLUMNS)
    facts = tiled_join(
        "release_id", [*tag_dfs, credits], within=release_ids, tasks=tasks
    )
    return facts.select(*FACT_COLUMNS, *(ORDER_COLUMNS.values() if with_order else ()))


def write_release_facts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    filters: FactFilters = FactFilters(),
) -> DataFrame:
    """Check the raw tables of `input_folder` and write `release_facts.parquet`, with its order columns."""
    format_columns = (
        {"release_format": ("release_id", "descriptions")}
        if filters.albums_only
        else {}
    )
    tables = load_validated_tables(spark, input_folder, INPUT_COLUMNS | format_columns)
    with bounded_tasks(list(tables.values())) as tasks:
        facts = release_facts(tables, filters, with_order=True, tasks=tasks)
        return write_table(facts, table_path(output_folder, "release_facts"))


def read_release_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table at `path`. Raise `CatalogError` if the table or a required column is missing."""
    if not HadoopFileClient(spark).exists(path):
        raise CatalogError(f"The fact table {path} is missing")
    facts = read_table(spark, path)
    require_columns(facts, "release_facts", [*FACT_COLUMNS, *ORDER_COLUMNS.values()])
    return facts


def select_releases_and_credits(
    tables: Tables, filters: FactFilters
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct release ids and the credit rows that pass `filters`."""
    release_ids = get_deduplicated_release_ids(tables["releases"])
    credits = tables["release_artist"]
    if filters.albums_only:
        release_ids = release_ids.join(
            get_album_ids(tables["release_format"]), "release_id"
        )
    if filters.main_artists_only:
        credits = credits.filter(is_lead_credit(filters.placeholder_artist))
    credits = credits.select("release_id", "artist_id")
    if filters.remove_outliers:
        row_counts = materialize(count_artist_tag_rows(tables, release_ids, credits))
        inliers = materialize(
            filter_below_quantile(
                row_counts, "tag_rows", filters.outlier_quantile
            ).select("artist_id")
        )
        credits = credits.join(inliers, "artist_id", "left_semi")
    return release_ids, credits


def get_album_ids(formats: DataFrame) -> DataFrame:
    """Return the distinct `release_id` values that have an album-like format."""
    return formats.filter(is_album_format()).select("release_id").distinct()


def count_artist_tag_rows(
    tables: Tables, release_ids: DataFrame, credits: DataFrame
) -> DataFrame:
    """Count each artist's combinations of a credit with a non-null style and genre of its release, as `tag_rows`.

    Per-release counts are multiplied to avoid materializing the combinations. Artists with none are omitted.
    """
    style_counts = (
        tables["release_style"]
        .groupBy("release_id")
        .agg(F.count("style").alias("styles"))
    )
    genre_counts = (
        tables["release_genre"]
        .groupBy("release_id")
        .agg(F.count("genre").alias("genres"))
    )
    rows_per_credit = (
        release_ids.join(style_counts, "release_id")
        .join(genre_counts, "release_id")
        .selectExpr("release_id", "styles * genres AS tag_rows")
        .filter("tag_rows > 0")
    )
    weighted_credits = lookup_join(
        credits.filter("artist_id IS NOT NULL"), rows_per_credit, "release_id"
    )
    return weighted_credits.groupBy("artist_id").agg(
        F.sum("tag_rows").alias("tag_rows")
    )
