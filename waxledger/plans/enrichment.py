"""Enrich releases and artists with tags, credits, videos, durations, labels and URLs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.functions.aggregates import collect_ordered_list
from waxledger.operators.lists import ChildList, attach_child_lists
from waxledger.operators.ranking import top_per_key
from waxledger.plans.editions import (
    RELEASE_COLUMNS,
    dedup_releases,
    get_deduplicated_release_ids,
)
from waxledger.plans.tracks import playing_times
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN

# Releases with more credit rows than this are excluded because they are not representative of any one artist.
MAX_CREDITS = 3

ENRICHED_COLUMNS = (
    *RELEASE_COLUMNS,
    "genres",
    "styles",
    "artist_id",
    "artists_in_album",
)
VIDEO_FIELDS = ("duration", "uri", "title")


def genre_list(genres: DataFrame) -> ChildList:
    return ChildList("genres", genres, "release_id", "genre", SOURCE_ORDER_COLUMN)


def style_list(styles: DataFrame) -> ChildList:
    return ChildList("styles", styles, "release_id", "style", SOURCE_ORDER_COLUMN)


def label_set(labels: DataFrame) -> ChildList:
    return ChildList("label_name", labels, "release_id", "label_name", order=None)


def tag_lists(tables: Tables) -> list[ChildList]:
    return [genre_list(tables["release_genre"]), style_list(tables["release_style"])]


def attach_genres(releases: DataFrame, genres: DataFrame) -> DataFrame:
    """Add a `genres` array in source order, empty for releases with no genres."""
    return attach_child_lists(releases, genre_list(genres))


def attach_styles(releases: DataFrame, styles: DataFrame) -> DataFrame:
    """Add a `styles` array in source order, empty for releases with no styles."""
    return attach_child_lists(releases, style_list(styles))


def filter_by_credit_count(
    credits: DataFrame, max_credits: int = MAX_CREDITS
) -> DataFrame:
    """Keep the credits of releases with at most `max_credits` credits, adding the count as `artists_in_album`.

    `max_credits + 1` rows are enough to exclude a release, so each task shuffles at most that many per release.
    """
    valid_credits = credits.filter("release_id IS NOT NULL").select(
        "release_id", "artist_id"
    )
    capped_credits = top_per_key(
        valid_credits, ["release_id"], ["artist_id"], max_credits + 1
    ).drop("rank")
    with_counts = capped_credits.withColumn(
        "artists_in_album", F.count("*").over(Window.partitionBy("release_id"))
    )
    return with_counts.filter(f"artists_in_album <= {max_credits}")


def attach_artists(
    releases: DataFrame, credits: DataFrame, max_credits: int = MAX_CREDITS
) -> DataFrame:
    """Return one row per release and credit, dropping releases with no credits or more than `max_credits`."""
    return releases.join(
        filter_by_credit_count(credits, max_credits).withColumnRenamed(
            "release_id", "id"
        ),
        "id",
    )


def build_credited_releases(
    tables: Tables, max_credits: int = MAX_CREDITS
) -> DataFrame:
    """Return the rows of `enrich_releases` without the tag columns."""
    deduplicated = dedup_releases(tables["releases"].select(*RELEASE_COLUMNS))
    return attach_artists(deduplicated, tables["release_artist"], max_credits)


def enrich_releases(tables: Tables, max_credits: int = MAX_CREDITS) -> DataFrame:
    """Return deduplicated releases with their tags, one row per credit.

    Deduplication runs first, so a master is dropped if its selected edition has no credits or too many.
    """
    return attach_child_lists(
        build_credited_releases(tables, max_credits), *tag_lists(tables)
    ).select(*ENRICHED_COLUMNS)


def count_credits_per_release(credits: DataFrame) -> DataFrame:
    """Count the credit rows per `release_id` as `artists_in_album`."""
    return credits.groupBy("release_id").agg(F.count("*").alias("artists_in_album"))


def get_enriched_ids(tables: Tables, max_credits: int = MAX_CREDITS) -> DataFrame:
    """Return `release_id` and `artists_in_album` for each release in `enrich_releases`, without building it."""
    eligible = count_credits_per_release(tables["release_artist"]).filter(
        f"artists_in_album <= {max_credits}"
    )
    return eligible.join(get_deduplicated_release_ids(tables["releases"]), "release_id")


def extract_enriched_ids(enriched: DataFrame) -> DataFrame:
    """Return the same result as `get_enriched_ids` from already enriched releases."""
    return enriched.selectExpr("id AS release_id", "artists_in_album").distinct()


def release_videos(
    ids: DataFrame,
    videos: DataFrame,
    per_credit: bool = False,
    swap_title_uri: bool = False,
) -> DataFrame:
    """Collect an array of video records for each release in `ids` that has videos.

    The flags reproduce legacy output, which repeats each video per credit and swaps `title` and `uri`.
    """
    matched_videos = videos.join(ids, "release_id")
    if per_credit:
        matched_videos = matched_videos.withColumn(
            "_credit", F.explode(F.sequence(F.lit(1), "artists_in_album"))
        )
    if swap_title_uri:
        matched_videos = matched_videos.withColumns(
            {"uri": F.col("title"), "title": F.col("uri")}
        )
    return collect_video_lists(matched_videos)


def collect_video_lists(videos: DataFrame) -> DataFrame:
    """Collect each release's video records into the `release_video_info` array, in source order."""
    video_list = collect_ordered_list(
        F.struct(*VIDEO_FIELDS), SOURCE_ORDER_COLUMN
    ).alias("release_video_info")
    return videos.filter("release_id IS NOT NULL").groupBy("release_id").agg(video_list)


def release_durations(
    ids: DataFrame, tracks: DataFrame, per_credit: bool = False
) -> DataFrame:
    """Return the total duration in seconds of each release in `ids` that has a valid track duration.

    `per_credit` reproduces legacy output, which counts every track once per credit.
    """
    totals = (
        playing_times(tracks)
        .filter("total_duration_seconds IS NOT NULL")
        .join(ids, "release_id")
    )
    return (to_per_credit_durations(totals) if per_credit else totals).select(
        "release_id", "total_duration_seconds"
    )


def to_per_credit_durations(durations: DataFrame) -> DataFrame:
    """Multiply each total duration by the credit count to match legacy output."""
    return durations.withColumn(
        "total_duration_seconds", F.expr("total_duration_seconds * artists_in_album")
    )


def attach_durations(releases: DataFrame, durations: DataFrame) -> DataFrame:
    return releases.join(
        durations.selectExpr("release_id AS id", "total_duration_seconds"), "id", "left"
    )


def attach_duration_labels(
    releases: DataFrame,
    durations: DataFrame,
    labels: DataFrame,
    extra_lists: Sequence[ChildList] = (),
) -> DataFrame:
    """Add the total duration (null if unknown), the distinct labels and the count of non-null labels.

    `extra_lists` are aggregated in the same pass as the labels.
    """
    with_labels = attach_child_lists(
        attach_durations(releases, durations), *extra_lists, label_set(labels)
    )
    return with_labels.withColumn(
        "label_count", F.size(F.array_compact("label_name")).cast("bigint")
    )


def attach_details(credited_releases: DataFrame, tables: Tables) -> DataFrame:
    """Add tags, total duration and labels from the raw tables."""
    durations = playing_times(tables["release_track"])
    return attach_duration_labels(
        credited_releases, durations, tables["release_label"], tag_lists(tables)
    )


def detailed_releases(tables: Tables, max_credits: int = MAX_CREDITS) -> DataFrame:
    """Build enriched releases with durations and labels directly from the raw tables."""
    with_details = attach_details(build_credited_releases(tables, max_credits), tables)
    return with_details.select(
        *ENRICHED_COLUMNS, "total_duration_seconds", "label_name", "label_count"
    )


def build_detailed_credits(tables: Tables, max_credits: int = MAX_CREDITS) -> DataFrame:
    """Return the rows of `detailed_releases` with only the columns the artist rollup needs."""
    credits = build_credited_releases(tables, max_credits).select(
        "id", "artist_id", "artists_in_album"
    )
    return attach_details(credits, tables)


def build_credits_with_durations(
    tables: Tables, max_credits: int = MAX_CREDITS
) -> DataFrame:
    """Return the rows of `detailed_releases` without tags or labels, to avoid reading those tables."""
    return attach_durations(
        build_credited_releases(tables, max_credits),
        playing_times(tables["release_track"]),
    )


def artists_with_urls(artists: DataFrame, urls: DataFrame) -> DataFrame:
    """Add a `urls` array to each artist, null for artists with no URLs."""
    matched_urls = urls.join(
        artists.selectExpr("id AS artist_id"), "artist_id", "left_semi"
    )
    url_lists = matched_urls.groupBy("artist_id").agg(
        collect_ordered_list("url", SOURCE_ORDER_COLUMN)
    )
    return artists.join(url_lists.toDF("id", "urls"), "id", "left")
