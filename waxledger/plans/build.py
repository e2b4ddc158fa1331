"""Build the six published catalog tables from nine raw tables. Builds can be resumed per table."""

import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from waxledger.concurrency import map_concurrently
from waxledger.plans import enrichment, rollup
from waxledger.sources.catalog import Tables, load_validated_tables
from waxledger.sources.parquet import read_manifest, read_table, table_path, write_table

INPUT_COLUMNS = {
    "releases": ("id", "title", "released", "country", "master_id"),
    "release_artist": ("release_id", "artist_id"),
    "release_genre": ("release_id", "genre"),
    "release_style": ("release_id", "style"),
    "release_label": ("release_id", "label_name"),
    "release_track": ("release_id", "duration"),
    "release_video": ("release_id", "duration", "title", "uri"),
    "artist": ("id",),
    "artist_url": ("artist_id", "url"),
}

# Tables in a group depend only on earlier groups, so they are written concurrently.
_STAGE_GROUPS = (
    ("enrich_releases", "artists_with_urls"),
    ("release_videos", "release_durations"),
    ("releases_with_duration_labels",),
    ("artist_rollup",),
)
STAGES = tuple(name for stage_group in _STAGE_GROUPS for name in stage_group)
# Tables that replace the final stage when `paged_rollup` is enabled.
PAGED_STAGES = {
    "artist_rollup_pages": rollup.artist_pages,
    "artist_duration_statistics": rollup.artist_statistics,
}


@dataclass(frozen=True)
class BuildOptions:
    """Catalog build options. `per_credit` and `swap_title_uri` reproduce legacy output.

    `paged_rollup` splits the artist rollup into two tables, paginated arrays and statistics, for catalogs
    where an artist has too many releases to fit in one row.
    """

    max_credits: int = enrichment.MAX_CREDITS
    per_credit: bool = False
    swap_title_uri: bool = False
    paged_rollup: bool = False


@dataclass(frozen=True)
class BuiltTable:
    rows: DataFrame
    reused: bool


def build_catalog(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    options: BuildOptions = BuildOptions(),
    resume: bool = False,
) -> dict[str, BuiltTable]:
    """Validate the raw tables in `input_folder` and write all `STAGES` to `output_folder`."""
    return build_tables(
        load_validated_tables(spark, input_folder, INPUT_COLUMNS),
        output_folder,
        options,
        resume,
    )


def build_tables(
    tables: Tables,
    output_folder: str,
    options: BuildOptions = BuildOptions(),
    resume: bool = False,
    stages: Collection[str] = STAGES,
) -> dict[str, BuiltTable]:
    """Write `stages`, which must be a prefix of `STAGES`, overwriting existing output.

    With `resume`, a table is reused if its manifest shows that the build being resumed completed it
    with the same options. Stale output from older builds is never reused, but the caller must ensure
    that the input has not changed.
    """
    spark = tables["releases"].sparkSession
    # Pagination affects only the final stage, so a build that failed there can be resumed with it enabled.
    tags = {
        "build": uuid.uuid4().hex,
        "options": asdict(replace(options, paged_rollup=False)),
    }
    previous_manifest = (
        read_manifest(spark, table_path(output_folder, STAGES[0])) if resume else None
    )
    if previous_manifest and previous_manifest.tags.get("options") == tags["options"]:
        tags = previous_manifest.tags
    built_tables: dict[str, BuiltTable] = {}

    def build_or_reuse_table(name: str) -> BuiltTable:
        path = table_path(output_folder, name)
        manifest = read_manifest(spark, path)
        if manifest and manifest.tags == tags:
            return BuiltTable(read_table(spark, path), reused=True)
        return BuiltTable(
            write_table(_build_stage(name, tables, built_tables, options), path, tags),
            reused=False,
        )

    for stage_group in _STAGE_GROUPS:
        names = [name for name in stage_group if name in stages]
        if options.paged_rollup and STAGES[-1] in names:
            names = list(PAGED_STAGES)
        built_tables.update(
            zip(names, map_concurrently(spark, build_or_reuse_table, names))
        )
    return built_tables


def build_report(built_tables: dict[str, BuiltTable]) -> DataFrame:
    """Report whether each table was built or reused, with its row, distinct key and array element counts."""

    def summarize_table(name: str, table: BuiltTable) -> DataFrame:
        array_columns = [
            field.name
            for field in table.rows.schema
            if isinstance(field.dataType, ArrayType)
        ]
        item_count_expr = " + ".join(
            [
                "0L",
                *(f"coalesce(array_size(`{column}`), 0)" for column in array_columns),
            ]
        )
        return table.rows.selectExpr(
            f"{list(built_tables).index(name) + 1} AS stage_no",
            f"'{name}' AS table_name",
            f"'{'reused' if table.reused else 'built'}' AS action",
            "count(*) AS row_count",
            f"count(DISTINCT `{table.rows.columns[0]}`) AS key_count",
            f"coalesce(sum({item_count_expr}), 0) AS list_items",
        )

    return reduce(
        DataFrame.union,
        (summarize_table(name, table) for name, table in built_tables.items()),
    )


def _build_stage(
    name: str,
    tables: Tables,
    built_tables: dict[str, BuiltTable],
    options: BuildOptions,
) -> DataFrame:
    if name == "enrich_releases":
        return enrichment.enrich_releases(tables, options.max_credits)
    if name == "artists_with_urls":
        return enrichment.artists_with_urls(tables["artist"], tables["artist_url"])
    enriched = built_tables["enrich_releases"].rows
    if name == "release_videos":
        ids = enrichment.extract_enriched_ids(enriched)
        videos = tables["release_video"]
        return enrichment.release_videos(
            ids, videos, options.per_credit, options.swap_title_uri
        )
    if name == "release_durations":
        ids = enrichment.extract_enriched_ids(enriched)
        tracks = tables["release_track"]
        return enrichment.release_durations(ids, tracks, options.per_credit)
    if name == "releases_with_duration_labels":
        durations = built_tables["release_durations"].rows
        return enrichment.attach_duration_labels(
            enriched, durations, tables["release_label"]
        )
    return PAGED_STAGES.get(name, rollup.artist_rollup)(
        built_tables["releases_with_duration_labels"].rows
    )
