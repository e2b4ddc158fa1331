"""Prediction of missing release genres and styles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_main_credit
from waxledger.operators.voting import predict_top_targets, fit_voting_model
from waxledger.plans.models.splits import is_held_out, assign_split
from waxledger.plans.tags import distinct_tags
from waxledger.sources.catalog import Tables
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN
from waxledger.workspace import materialize

SUGGESTED_STYLES = 3
# Secondary credits (producers, guests, etc.) are numerous and less predictive of style than main artists.
OTHER_CREDIT_WEIGHT = 0.25


def predict_genres(styles: DataFrame, genres: DataFrame) -> DataFrame:
    """For each release with a style, return its first `genre` and a `predicted_genre` from a voting model on styles."""
    features = materialize(distinct_tags(styles, "style").toDF("item", "signal"))
    first_genres = (
        genres.filter("genre IS NOT NULL")
        .groupBy("release_id")
        .agg(F.min_by("genre", SOURCE_ORDER_COLUMN))
    )
    releases = materialize(
        features.selectExpr("item AS release_id")
        .distinct()
        .join(first_genres.toDF("release_id", "genre"), "release_id", "left")
        .select(
            "release_id", assign_split(F.isnotnull("genre")).alias("split"), "genre"
        )
    )
    targets = releases.filter("split = 'train'").selectExpr(
        "release_id AS item", "genre AS target"
    )
    model = fit_voting_model(features, targets)
    predictions = predict_top_targets(features, model, seats=1).withColumnRenamed(
        "item", "release_id"
    )
    fallback = F.lit(next(iter(model.targets), None))
    predicted_genre = F.coalesce(F.get("elected", 0), fallback).alias("predicted_genre")
    return releases.join(predictions, "release_id", "left").select(
        *releases.columns, predicted_genre
    )


def suggest_styles(tables: Tables, count: int = SUGGESTED_STYLES) -> DataFrame:
    """Predict the top styles for every release, best first, using a voting model on its genres, labels and credits.

    If too few styles receive votes, the list is padded with the most frequent styles.
    """
    release_ids = tables["releases"].selectExpr("id AS release_id")
    styles = materialize(
        distinct_tags(tables["release_style"], "style").join(
            release_ids, "release_id", "left_semi"
        )
    )
    targets = styles.filter(~is_held_out()).toDF("item", "target")
    # The feature type is a suffix, because Spark sorts strings much faster when their leading bytes differ.
    sources = [
        ("release_genre", "genre", F.lit(":genre")),
        ("release_label", "label_name", F.lit(":label")),
        (
            "release_artist",
            "artist_id",
            F.when(is_main_credit(), ":main").otherwise(":other"),
        ),
    ]
    feature_dfs = (
        tables[name].select("release_id", F.concat(*parts).alias("signal"))
        for name, *parts in sources
    )
    features = materialize(
        distinct_tags(reduce(DataFrame.union, feature_dfs), "signal").toDF(
            "item", "signal"
        )
    )
    model = fit_voting_model(
        features, targets, f"IF(endswith(signal, ':other'), {OTHER_CREDIT_WEIGHT}D, 1)"
    )
    predictions = predict_top_targets(features, model, count)
    suggestions = F.coalesce("elected", F.lit(model.targets[:count]))
    return (
        release_ids.join(
            styles.selectExpr("release_id", "true AS tagged").distinct(),
            "release_id",
            "left",
        )
        .join(predictions.withColumnRenamed("item", "release_id"), "release_id", "left")
        .select(
            "release_id",
            assign_split(F.isnotnull("tagged")).alias("split"),
            suggestions.alias("suggested_styles"),
        )
    )
