"""Intermediate queries for aggregating videos, labels and tags into arrays and structs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.aggregates import collect_sorted_set
from waxledger.functions.values import coalesce_empty_array
from waxledger.plans import enrichment, rollup
from waxledger.plans.enrichment import VIDEO_FIELDS
from waxledger.queries.build import ARTIST_ROLLUP_SQL
from waxledger.queries.steps.storage import NESTED_VIDEOS_SQL
from waxledger.sources.catalog import Catalog


def video_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each video's fields into a struct."""
    return Catalog(spark, data_dir)["release_video"].select(
        "release_id", F.struct(*VIDEO_FIELDS).alias("video")
    )


VIDEO_RECORDS_SQL = (
    "SELECT release_id, struct_pack(duration, uri, title) AS video FROM release_video"
)


def video_field_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's videos as parallel arrays, one per field."""
    video_lists_df = enrichment.collect_video_lists(
        Catalog(spark, data_dir)["release_video"]
    )
    return video_lists_df.select(
        "release_id", *(f"release_video_info.{field}" for field in VIDEO_FIELDS)
    )


VIDEO_FIELD_LISTS_SQL = """
SELECT release_id, list(duration ORDER BY src_ord) AS duration, list(uri ORDER BY src_ord) AS uri,
       list(title ORDER BY src_ord) AS title
FROM release_video
WHERE release_id IS NOT NULL
GROUP BY release_id
"""


def zipped_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip the parallel video field arrays into an array of structs."""
    video_info_col = F.arrays_zip(*VIDEO_FIELDS).alias("release_video_info")
    return video_field_lists(spark, data_dir).select("release_id", video_info_col)


ZIPPED_VIDEOS_SQL = NESTED_VIDEOS_SQL


def label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect sorted distinct label names, including null, for each release that has label entries."""
    labels_df = Catalog(spark, data_dir)["release_label"].filter(
        "release_id IS NOT NULL"
    )
    return (
        labels_df.groupBy("release_id")
        .agg(collect_sorted_set("label_name"))
        .toDF("id", "label_name")
    )


LABEL_SETS_SQL = """
SELECT release_id AS id, list(DISTINCT label_name ORDER BY label_name NULLS FIRST) AS label_name
FROM release_label
WHERE release_id IS NOT NULL
GROUP BY release_id
"""


def edition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label names for every edition, defaulting to an empty array."""
    joined_df = Catalog(spark, data_dir)["releases"].join(
        label_sets(spark, data_dir), "id", "left"
    )
    return joined_df.select(
        "id", coalesce_empty_array("label_name").alias("label_name")
    )


EDITION_LABELS_SQL = f"""
SELECT id, coalesce(label_name, []) AS label_name FROM releases LEFT JOIN ({LABEL_SETS_SQL}) USING (id)
"""


def artist_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre, style and label arrays, each concatenated across an artist's releases."""
    rollup_df = rollup.artist_rollup(
        enrichment.build_detailed_credits(Catalog(spark, data_dir))
    )
    return rollup_df.select("artist_id", *rollup.LIST_COLUMNS)


ARTIST_TAG_LISTS_SQL = (
    f"SELECT artist_id, genres, styles, label_name FROM ({ARTIST_ROLLUP_SQL})"
)
