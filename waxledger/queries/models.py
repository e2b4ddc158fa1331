"""Queries that train a model on the catalog and apply it to every row."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans.models import playing_time, recommendations, segments, tagging
from waxledger.sources.catalog import Catalog


def predict_genre_from_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each release's genre from its styles, to impute missing genres and flag likely errors."""
    tables = Catalog(spark, data_dir)
    return tagging.predict_genres(tables["release_style"], tables["release_genre"])


def missing_style_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three styles for every release based on its genres, labels and artists."""
    return tagging.suggest_styles(Catalog(spark, data_dir))


def release_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each release's duration from its track count, formats and tags."""
    return playing_time.predict_playing_times(Catalog(spark, data_dir))


def artist_label_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new labels for each main artist."""
    tables = Catalog(spark, data_dir)
    return recommendations.recommend_labels(
        tables["release_artist"], tables["release_label"]
    )


def artist_style_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all main artists into twenty segments by style distribution."""
    tables = Catalog(spark, data_dir)
    return segments.style_segments(tables["release_artist"], tables["release_style"])
