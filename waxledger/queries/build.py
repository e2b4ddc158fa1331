"""Queries for the full catalog build and for each of its six tables."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import build, enrichment, rollup
from waxledger.queries.editions import DEDUP_RELEASES_SQL
from waxledger.queries.output import write_output_table
from waxledger.queries.tracks import PARSE_TRACK_DURATIONS_SQL
from waxledger.sources.catalog import Catalog
from waxledger.workspace import new_shared_path


def enrich_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated releases that have one to three credits, with their tags, one row per credit."""
    return write_output_table(
        enrichment.enrich_releases(Catalog(spark, data_dir)),
        "enrich_releases",
        output_dir,
    )


ENRICH_RELEASES_SQL = f"""
SELECT kept.*,
       coalesce((SELECT list(genre ORDER BY src_ord) FROM release_genre g WHERE g.release_id = id), []) AS genres,
       coalesce((SELECT list(style ORDER BY src_ord) FROM release_style s WHERE s.release_id = id), []) AS styles,
       artist_id, artists_in_album
FROM ({DEDUP_RELEASES_SQL}) kept
JOIN (SELECT *, count(*) OVER (PARTITION BY release_id) AS artists_in_album FROM release_artist) credits
  ON credits.release_id = kept.id
WHERE artists_in_album <= 3
"""

ENRICHED_IDS_SQL = f"SELECT DISTINCT id AS release_id FROM ({ENRICH_RELEASES_SQL})"
ENRICHED_IDS_PER_CREDIT_SQL = f"SELECT id AS release_id FROM ({ENRICH_RELEASES_SQL})"


def artists_with_urls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every artist with its list of URLs."""
    tables = Catalog(spark, data_dir)
    artists = enrichment.artists_with_urls(tables["artist"], tables["artist_url"])
    return write_output_table(artists, "artists_with_urls", output_dir)


ARTISTS_WITH_URLS_SQL = """
SELECT *, (SELECT list(url ORDER BY src_ord) FROM artist_url WHERE artist_id = id) AS urls FROM artist
"""


def release_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of video records for each enriched release."""
    tables = Catalog(spark, data_dir)
    videos = enrichment.release_videos(
        enrichment.get_enriched_ids(tables), tables["release_video"]
    )
    return write_output_table(videos, "release_videos", output_dir)


RELEASE_VIDEOS_SQL = f"""
SELECT release_id, list(struct_pack(duration, uri, title) ORDER BY src_ord) AS release_video_info
FROM release_video JOIN ({ENRICHED_IDS_SQL}) USING (release_id)
GROUP BY release_id
"""


def release_videos_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy video table, with videos duplicated per credit and `title` and `uri` swapped."""
    tables = Catalog(spark, data_dir)
    release_ids = enrichment.get_enriched_ids(tables)
    return enrichment.release_videos(
        release_ids, tables["release_video"], per_credit=True, swap_title_uri=True
    )


RELEASE_VIDEOS_PER_CREDIT_SQL = f"""
SELECT release_id, list(struct_pack(duration, uri := title, title := uri) ORDER BY src_ord) AS release_video_info
FROM release_video JOIN ({ENRICHED_IDS_PER_CREDIT_SQL}) USING (release_id)
GROUP BY release_id
"""


def release_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the total duration of each enriched release."""
    tables = Catalog(spark, data_dir)
    durations = enrichment.release_durations(
        enrichment.get_enriched_ids(tables), tables["release_track"]
    )
    return write_output_table(durations, "release_durations", output_dir)


RELEASE_DURATIONS_SQL = f"""
SELECT release_id, sum(duration_seconds)::DOUBLE AS total_duration_seconds
FROM ({PARSE_TRACK_DURATIONS_SQL}) JOIN ({ENRICHED_IDS_SQL}) USING (release_id)
GROUP BY release_id
"""


def release_durations_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy duration table, which counts every track once per credit."""
    tables = Catalog(spark, data_dir)
    return enrichment.release_durations(
        enrichment.get_enriched_ids(tables), tables["release_track"], per_credit=True
    )


RELEASE_DURATIONS_PER_CREDIT_SQL = f"""
SELECT release_id, sum(duration_seconds)::DOUBLE AS total_duration_seconds
FROM ({PARSE_TRACK_DURATIONS_SQL}) JOIN ({ENRICHED_IDS_PER_CREDIT_SQL}) USING (release_id)
GROUP BY release_id
"""


def releases_with_duration_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched releases with their total duration and distinct labels."""
    detailed = enrichment.detailed_releases(Catalog(spark, data_dir))
    return write_output_table(detailed, "releases_with_duration_labels", output_dir)


RELEASES_WITH_DURATION_LABELS_SQL = f"""
SELECT enriched.*, total_duration_seconds, coalesce(names, []) AS label_name, coalesce(named, 0) AS label_count
FROM ({ENRICH_RELEASES_SQL}) enriched
LEFT JOIN ({RELEASE_DURATIONS_SQL}) durations ON durations.release_id = id
LEFT JOIN (
    SELECT release_id, list(label_name ORDER BY label_name NULLS FIRST) AS names, count(label_name) AS named
    FROM (SELECT DISTINCT release_id, label_name FROM release_label)
    GROUP BY release_id
) listed ON listed.release_id = id
"""


def artist_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each artist's genres, styles, labels, duration statistics and release count."""
    detailed = enrichment.build_detailed_credits(Catalog(spark, data_dir))
    return write_output_table(
        rollup.artist_rollup(detailed), "artist_rollup", output_dir
    )


_JOINED_LISTS = """
    list_filter(flatten(list(genres ORDER BY id)), lambda tag: tag IS NOT NULL) AS genres,
    list_filter(flatten(list(styles ORDER BY id)), lambda tag: tag IS NOT NULL) AS styles,
    list_filter(flatten(list(label_name ORDER BY id)), lambda tag: tag IS NOT NULL) AS label_name
"""
_DURATION_STATISTICS = """
    avg(total_duration_seconds) AS duration_mean, median(total_duration_seconds) AS duration_median,
    coalesce(sum(total_duration_seconds), 0) AS duration_sum, count(*) AS album_master_count
"""

ARTIST_ROLLUP_SQL = f"""
SELECT artist_id, {_JOINED_LISTS}, {_DURATION_STATISTICS}
FROM ({RELEASES_WITH_DURATION_LABELS_SQL})
GROUP BY artist_id
"""


def artist_rollup_per_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy artist table, with duration statistics computed from the per-credit totals."""
    detailed = enrichment.build_detailed_credits(Catalog(spark, data_dir))
    return rollup.artist_rollup(enrichment.to_per_credit_durations(detailed))


ARTIST_ROLLUP_PER_CREDIT_SQL = f"""
SELECT artist_id, {_JOINED_LISTS}, {_DURATION_STATISTICS}
FROM (
    SELECT * REPLACE (total_duration_seconds * artists_in_album AS total_duration_seconds)
    FROM ({RELEASES_WITH_DURATION_LABELS_SQL})
)
GROUP BY artist_id
"""


def artist_rollup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's lists in pages of bounded size, for lists that would exceed the row size limit."""
    return rollup.artist_pages(
        enrichment.build_detailed_credits(Catalog(spark, data_dir))
    )


ARTIST_ROLLUP_PAGES_SQL = f"""
SELECT artist_id, id >> 16 AS page, {_JOINED_LISTS}, list(total_duration_seconds ORDER BY id) AS durations
FROM ({RELEASES_WITH_DURATION_LABELS_SQL})
GROUP BY artist_id, page
"""


def artist_duration_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's duration statistics and release count, without the list columns."""
    return rollup.artist_statistics(
        enrichment.build_credits_with_durations(Catalog(spark, data_dir))
    )


ARTIST_DURATION_STATISTICS_SQL = (
    f"SELECT * EXCLUDE (genres, styles, label_name) FROM ({ARTIST_ROLLUP_SQL})"
)


def catalog_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all six tables and return the row, distinct key and list item counts of each."""
    output_tables = build.build_catalog(
        spark, data_dir, output_dir or new_shared_path(spark, "catalog")
    )
    return build.build_report(output_tables).select(
        "table_name", "row_count", "key_count", "list_items"
    )


CATALOG_BUILD_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS key_count,
           coalesce(sum({item_count_expr}), 0)::BIGINT AS list_items
    FROM ({table_sql})
    """
    for name, key, item_count_expr, table_sql in [
        ("enrich_releases", "id", "len(genres || styles)", ENRICH_RELEASES_SQL),
        ("artists_with_urls", "id", "len(urls)", ARTISTS_WITH_URLS_SQL),
        ("release_videos", "release_id", "len(release_video_info)", RELEASE_VIDEOS_SQL),
        ("release_durations", "release_id", "0", RELEASE_DURATIONS_SQL),
        (
            "releases_with_duration_labels",
            "id",
            "len(genres || styles || label_name)",
            RELEASES_WITH_DURATION_LABELS_SQL,
        ),
        (
            "artist_rollup",
            "artist_id",
            "len(genres || styles || label_name)",
            ARTIST_ROLLUP_SQL,
        ),
    ]
)
