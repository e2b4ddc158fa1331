"""Playing time prediction for releases with missing or invalid track durations."""

from functools import reduce

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.functions.values import coalesce_empty_array
from waxledger.plans.models.splits import assign_split
from waxledger.plans.tracks import playing_times
from waxledger.sources.catalog import Tables
from waxledger.workspace import materialize

_RIDGE_REG_PARAM = 0.01
# Limits the size of the vocabulary, which is collected to the driver and broadcast.
MAX_FEATURES = 1_000_000


def predict_playing_times(tables: Tables) -> DataFrame:
    """Return `predicted_seconds` for each release with tracks, and `actual_seconds` if all its durations are valid.

    A ridge regression on formats, genres and styles predicts the log of the mean track duration,
    so that extreme outliers do not skew the fit. The predicted duration is multiplied by the track count.
    """
    is_complete = F.expr("valid_tracks = track_count")
    actual_seconds = F.when(is_complete, F.col("total_duration_seconds")).alias(
        "actual_seconds"
    )
    track_count_bucket = _feature_token(
        "tracks", F.expr("floor(2 * log2(track_count))")
    )
    release_features = materialize(
        playing_times(tables["release_track"])
        .select(
            "release_id",
            assign_split(is_complete).alias("split"),
            "track_count",
            actual_seconds,
        )
        .join(_extract_features(tables), "release_id", "left")
        .withColumn(
            "traits", F.array_append(coalesce_empty_array("traits"), track_count_bucket)
        )
    )
    vocabulary = _build_vocabulary(release_features.filter("split = 'train'"))
    if vocabulary:
        vectorized = CountVectorizerModel.from_vocabulary(
            vocabulary, "traits", "features"
        ).transform(release_features)
        training = vectorized.filter("split = 'train'").withColumn(
            "label", F.expr("log1p(actual_seconds / track_count)")
        )
        predictions = (
            LinearRegression(regParam=_RIDGE_REG_PARAM)
            .fit(training)
            .transform(vectorized)
        )
    else:
        predictions = release_features.withColumn(
            "prediction", F.lit(None).cast("double")
        )
    return predictions.selectExpr(
        "release_id",
        "split",
        "track_count",
        "actual_seconds",
        "round(track_count * expm1(IF(prediction < 0, 0, prediction))) AS predicted_seconds",
    )


def _extract_features(tables: Tables) -> DataFrame:
    """Return each release's distinct feature tokens for media, format terms, genres and styles."""
    formats = tables["release_format"]
    sources = {
        "medium": formats,
        "term": formats.selectExpr(
            "release_id", "explode(split(descriptions, ' *; *')) AS term"
        ),
        "genre": tables["release_genre"],
        "style": tables["release_style"],
    }
    token_dfs = (
        df.select("release_id", _feature_token(column, F.col(column)))
        for column, df in sources.items()
    )
    return (
        reduce(DataFrame.union, token_dfs)
        .groupBy("release_id")
        .agg(F.collect_set("trait").alias("traits"))
    )


def _feature_token(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(f"{prefix}:"), value).alias("trait")


def _build_vocabulary(release_features: DataFrame) -> list[str]:
    """Return the sorted distinct tokens in `traits`. Each token maps to its own feature."""
    tokens = (
        release_features.select(F.explode("traits"))
        .distinct()
        .limit(MAX_FEATURES + 1)
        .collect()
    )
    if len(tokens) > MAX_FEATURES:
        raise ValueError(
            f"Formats and tags have more than {MAX_FEATURES} different values"
        )
    return sorted(token for (token,) in tokens)
