"""Test the models for row coverage, holdout accuracy and target leakage."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import catalog, collect_sorted, fetch_sql_rows
from waxledger.plans.models import playing_time, recommendations, segments, tagging
from waxledger.queries import models
from waxledger.queries.sql_terms import IS_MAIN_CREDIT, IS_REAL_LABEL
from waxledger.queries.streams import STREAM_RELEASE_DURATIONS_SQL
from waxledger.sources.catalog import Catalog

# Accuracy is evaluated only on catalogs with at least this many holdout rows.
MIN_ROWS = 500

STYLE_SETS_SQL = """
SELECT release_id, list(DISTINCT style ORDER BY style) AS styles
FROM release_style WHERE release_id IS NOT NULL AND style IS NOT NULL GROUP BY release_id
"""


def split(release_id: int, target) -> str:
    return "unlabelled" if target is None else "train" if release_id % 5 else "test"


def corrupt_holdout_rows(df, column: str, value: str):
    return df.withColumn(
        column,
        F.expr(f"IF(release_id % 5 = 0 AND {column} IS NOT NULL, '{value}', {column})"),
    )


def test_genre_from_styles(spark, data_dir):
    styles = dict(fetch_sql_rows(data_dir, STYLE_SETS_SQL))
    genres = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT release_id, arg_min(genre, src_ord) FROM release_genre GROUP BY ALL",
        )
    )
    actual = collect_sorted(models.predict_genre_from_styles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (key, split(key, genres.get(key)), genres.get(key)) for key in sorted(styles)
    ]
    train_counts = Counter(
        genre for _, split_name, genre, _ in actual if split_name == "train"
    )
    assert {row[3] for row in actual} <= set(train_counts)
    assert len({(*styles[row[0]], row[3]) for row in actual}) == len(
        set(map(tuple, styles.values()))
    )
    test_rows = [row[2:] for row in actual if row[1] == "test"]
    if len(test_rows) >= MIN_ROWS:
        baseline = fmean(
            genre == train_counts.most_common(1)[0][0] for genre, _ in test_rows
        )
        assert (
            fmean(genre == predicted for genre, predicted in test_rows)
            >= baseline + 0.25
        )


def test_style_suggestions(spark, data_dir):
    styles_sql = f"SELECT id, styles FROM releases LEFT JOIN ({STYLE_SETS_SQL}) ON release_id = id"
    styles = dict(fetch_sql_rows(data_dir, styles_sql))
    actual = collect_sorted(models.missing_style_suggestions(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (key, split(key, styles[key])) for key in sorted(styles)
    ]
    train_counts = Counter(
        style
        for key, split_name, _ in actual
        if split_name == "train"
        for style in styles[key]
    )
    assert all(
        len(suggested) == len(set(suggested) & set(train_counts)) == 3
        for *_, suggested in actual
    )
    test_rows = [
        (set(styles[key]), suggested)
        for key, split_name, suggested in actual
        if split_name == "test"
    ]
    if len(test_rows) >= MIN_ROWS:
        baseline = fmean(
            not true_styles.isdisjoint(dict(train_counts.most_common(3)))
            for true_styles, _ in test_rows
        )
        assert (
            fmean(
                not true_styles.isdisjoint(suggested)
                for true_styles, suggested in test_rows
            )
            >= baseline + 0.2
        )


def test_duration_model(spark, data_dir):
    select_list = "release_id, track_count, if(valid_tracks = track_count, total_duration_seconds, NULL)"
    expected = fetch_sql_rows(
        data_dir,
        f"SELECT {select_list} FROM ({STREAM_RELEASE_DURATIONS_SQL}) ORDER BY release_id",
    )
    actual = collect_sorted(models.release_duration_model(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (key, split(key, duration), track_count, duration)
        for key, track_count, duration in expected
    ]
    assert all(0 <= row[4] < math.inf for row in actual)
    test_rows = [row[3:] for row in actual if row[1] == "test"]
    if len(test_rows) >= MIN_ROWS:
        train_median = median(row[3] for row in actual if row[1] == "train")
        baseline = fmean(abs(duration - train_median) for duration, _ in test_rows)
        assert (
            fmean(abs(duration - predicted) for duration, predicted in test_rows)
            <= 0.75 * baseline
        )


def test_label_recommendations(spark, data_dir):
    artist_labels_sql = f"""
        SELECT artist_id, list(label_name ORDER BY debut DESC, label_name)
        FROM (
            SELECT artist_id, label_name, min(release_id) AS debut
            FROM release_artist JOIN release_label USING (release_id)
            WHERE {IS_MAIN_CREDIT} AND {IS_REAL_LABEL} GROUP BY ALL
        )
        GROUP BY artist_id ORDER BY artist_id
    """
    labels = dict(fetch_sql_rows(data_dir, artist_labels_sql))
    holdout_labels = {
        artist: names.pop(0) if len(names) >= 3 else None
        for artist, names in labels.items()
    }
    labels_by_popularity = [
        name
        for name, _ in Counter(
            name for names in labels.values() for name in names
        ).most_common()
    ]
    actual = collect_sorted(models.artist_label_recommendations(spark, data_dir))
    assert [row[:2] for row in actual] == list(holdout_labels.items())
    hit_deltas = []
    for artist, holdout_label, recommended in actual:
        eligible = [name for name in labels_by_popularity if name not in labels[artist]]
        assert (
            len(recommended)
            == len(set(recommended) & set(eligible))
            == min(10, len(eligible))
        )
        if holdout_label is not None:
            hit_deltas.append(
                (holdout_label in recommended) - (holdout_label in eligible[:10])
            )
    if len(hit_deltas) >= MIN_ROWS:
        assert fmean(hit_deltas) >= 0.05


def test_style_segments(spark, data_dir):
    counts = defaultdict(Counter)
    for artist, style, count in fetch_sql_rows(
        data_dir,
        f"""
        SELECT artist_id, style, count(DISTINCT release_id) FROM release_artist JOIN release_style USING (release_id)
        WHERE {IS_MAIN_CREDIT} AND style IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    ):
        counts[artist][style] = count
    actual = collect_sorted(models.artist_style_segments(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (artist, len(styles)) for artist, styles in counts.items()
    ]
    if not actual:
        return
    vocabulary = sorted(set().union(*counts.values()))
    matrix = np.array(
        [[styles[style] for style in vocabulary] for styles in counts.values()],
        dtype=float,
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    segment_ids, distances = (
        np.array([row[index] for row in actual]) for index in (2, 3)
    )
    assert list(dict.fromkeys(segment_ids)) == list(range(segment_ids.max() + 1))
    assert segment_ids.max() < 20
    centroids = [
        matrix[segment_ids == segment_id].mean(axis=0)
        for segment_id in np.unique(segment_ids)
    ]
    centroid_distances = np.array(
        [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids]
    )
    np.testing.assert_allclose(
        distances, centroid_distances[segment_ids, np.arange(len(actual))], atol=1e-7
    )
    assert np.mean(distances <= centroid_distances.min(axis=0) + 1e-7) >= 0.98
    if len(actual) >= MIN_ROWS:
        assert (distances**2).sum() <= 1.3 * brute_force.best_k_means_cost(matrix, 20)


def test_holdout_genres_do_not_leak_into_predictions(spark, awkward_dir):
    tables = Catalog(spark, awkward_dir)
    original, corrupted = (
        collect_sorted(
            tagging.predict_genres(tables["release_style"], genres_df),
            "release_id",
            "predicted_genre",
        )
        for genres_df in (
            tables["release_genre"],
            corrupt_holdout_rows(tables["release_genre"], "genre", "Polka"),
        )
    )
    assert original == corrupted


def test_holdout_styles_do_not_leak_into_suggestions(spark, awkward_dir):
    tables = dict(Catalog(spark, awkward_dir))
    corrupted_tables = tables | {
        "release_style": corrupt_holdout_rows(tables["release_style"], "style", "Polka")
    }
    assert collect_sorted(tagging.suggest_styles(tables)) == collect_sorted(
        tagging.suggest_styles(corrupted_tables)
    )


def test_holdout_durations_do_not_leak_into_predictions(spark, awkward_dir):
    tables = dict(Catalog(spark, awkward_dir))
    corrupted_tables = tables | {
        "release_track": corrupt_holdout_rows(
            tables["release_track"], "duration", "99:00"
        )
    }
    original, corrupted = (
        collect_sorted(
            playing_time.predict_playing_times(input_tables),
            "release_id",
            "predicted_seconds",
        )
        for input_tables in (tables, corrupted_tables)
    )
    assert original == corrupted


@pytest.mark.parametrize(
    ("model", "table"),
    [
        (segments.style_segments, "release_style"),
        (recommendations.recommend_labels, "release_label"),
    ],
)
def test_results_are_independent_of_input_partitioning(
    spark, sample_dir, configure, model, table
):
    tables = Catalog(spark, sample_dir)
    expected = collect_sorted(model(tables["release_artist"], tables[table]))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted(
            model(tables["release_artist"].repartition(5), tables[table].repartition(3))
        )
        == expected
    )


def test_nothing_is_predicted_without_training_rows(spark):
    tables = catalog(
        spark,
        releases=[(5,)],
        release_style=[(1, 5, "Punk")],
        release_genre=[(1, 5, "Rock")],
        release_track=[(5, 1, None, "1:00")],
    )
    genres_df = tagging.predict_genres(tables["release_style"], tables["release_genre"])
    suggestions_df = tagging.suggest_styles(tables)
    assert collect_sorted(genres_df) == [(5, "test", "Rock", None)]
    assert collect_sorted(suggestions_df) == [(5, "test", [])]
    assert dict(suggestions_df.dtypes)["suggested_styles"] == "array<string>"
    assert collect_sorted(playing_time.predict_playing_times(tables)) == [
        (5, "test", 1, 60.0, None)
    ]


def test_predicts_with_single_training_row(spark):
    tables = catalog(
        spark,
        release_track=[(1, 1, None, "2:00"), (2, 1, None, None), (2, 2, None, "?")],
    )
    assert collect_sorted(
        playing_time.predict_playing_times(tables), "predicted_seconds"
    ) == [(120.0,), (240.0,)]


def test_style_suggestions_use_extra_credits_and_rare_styles(spark):
    styles = [(key, key, "Pop") for key in range(101, 200)] + [
        (key, key, "Dub") for key in range(201, 250)
    ]
    credits = [(key, 7, 1) for key in (5, 1, *range(201, 250))]
    ids = [(key,) for key in (1, 5, 10, *range(101, 250))]
    tables = catalog(
        spark,
        releases=ids,
        release_style=[*styles, (1, 1, "Ska")],
        release_artist=credits,
    )
    suggested = dict(
        collect_sorted(tagging.suggest_styles(tables), "release_id", "suggested_styles")
    )
    assert (suggested[5], suggested[10]) == (
        ["Dub", "Ska", "Pop"],
        ["Pop", "Dub", "Ska"],
    )


def test_recommendations_use_least_frequent_label_of_artist(spark):
    """All artists share the same top three labels, so only the fourth distinguishes the 40 artist groups."""
    label_history = {
        artist: [*"ABC" * 2, f"d{artist % 40}", f"e{artist % 40}", "last"]
        for artist in range(200, 600)
    }
    label_history |= {artist: [*"ABC" * 2, f"d{artist}", "last"] for artist in (0, 1)}
    rows = [
        (10 * artist + index, artist, name)
        for artist in label_history
        for index, name in enumerate(label_history[artist])
    ]
    tables = catalog(
        spark,
        release_artist=[(release, artist, 0) for release, artist, _ in rows],
        release_label=[(release, release, name) for release, _, name in rows],
    )
    actual = collect_sorted(
        recommendations.recommend_labels(
            tables["release_artist"], tables["release_label"], count=1
        )
    )
    assert actual[:2] == [(0, "last", ["e0"]), (1, "last", ["e1"])]
