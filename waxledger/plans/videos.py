"""Matching of videos to tracks by title and duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.text import normalize_text
from waxledger.operators.joins import lookup_join
from waxledger.operators.ranking import first_per_key
from waxledger.plans.tracks import with_track_seconds
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.workspace import materialize


def match_videos(videos: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each video with the `track_no`, `track_title` and `gap_seconds` of its best match, or nulls if none.

    A track on the same release matches if its title appears in the video title as whole words, ignoring case and
    whitespace. Matches are ranked by closest duration, then longest title, then ascending track number and title.

    To avoid a cross join of videos and tracks within a release, video titles are split into word n-grams with
    the same word counts as the release's track titles, and the n-grams are equi-joined to those titles.
    """
    candidate_tracks = lookup_join(
        tracks, videos.select("release_id").distinct(), "release_id", "left_semi"
    )
    normalized_tracks = (
        with_track_seconds(candidate_tracks)
        .withColumn("phrase", normalize_text("title"))
        .filter("phrase <> ''")
    )
    track_order = [F.asc_nulls_last("track_no"), "title"]
    track_titles = materialize(
        first_per_key(
            normalized_tracks, ["release_id", "phrase", "duration_seconds"], track_order
        )
    )
    ngram_sizes = track_titles.groupBy("release_id").agg(
        F.collect_set(F.size(F.split("phrase", " "))).alias("widths")
    )

    tokenized_videos = videos.select(
        SOURCE_ORDER_COLUMN,
        "release_id",
        F.expr("IF(duration > 0, duration, NULL) AS length"),
        F.split(normalize_text("title"), " ").alias("words"),
    )
    ngrams_expr = "transform(sequence(1, size(words) - width + 1), first -> array_join(slice(words, first, width), ' '))"
    video_ngrams = (
        lookup_join(tokenized_videos, ngram_sizes, "release_id")
        .withColumn("width", F.explode("widths"))
        .filter("width <= size(words)")
        .selectExpr(
            SOURCE_ORDER_COLUMN,
            "release_id",
            "length",
            f"explode(array_distinct({ngrams_expr})) AS phrase",
        )
    )
    matches = video_ngrams.join(track_titles, ["release_id", "phrase"]).withColumn(
        "gap", F.expr("abs(length - duration_seconds)")
    )
    best_matches = first_per_key(
        matches,
        [SOURCE_ORDER_COLUMN],
        [F.asc_nulls_last("gap"), F.length("phrase").desc(), *track_order],
    )
    matched_tracks = best_matches.selectExpr(
        SOURCE_ORDER_COLUMN, "track_no", "title AS track_title", "gap AS gap_seconds"
    )
    return videos.select(SOURCE_ORDER_COLUMN, "release_id", "uri").join(
        matched_tracks, SOURCE_ORDER_COLUMN, "left"
    )
