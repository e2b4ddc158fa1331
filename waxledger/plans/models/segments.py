"""K-means segmentation of artists by style distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waxledger.functions.aggregates import to_fixed_point
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.operators.vectors.sparse import build_count_matrix
from waxledger.plans.tags import distinct_tags, main_artists
from waxledger.workspace import materialize

DEFAULT_SEGMENTS = 20
_ARTISTS_PER_TASK = 2_000
_MAX_ITERATIONS = 50
_CENTROID_TOLERANCE = 0.002


def style_segments(
    credits: DataFrame,
    styles: DataFrame,
    segments: int = DEFAULT_SEGMENTS,
    seed: int = 42,
) -> DataFrame:
    """Return each main artist's k-means `segment` and `distance` from its centroid.

    Segments are numbered in order of their minimum artist id.
    """
    artist_styles = main_artists(credits).join(
        distinct_tags(styles, "style"), "release_id"
    )
    matrix = build_count_matrix(
        artist_styles.selectExpr("artist_id", "style AS feature", "1 AS count"),
        "artist_id",
    )
    assignments = materialize(
        _run_kmeans(materialize(matrix.unit_vectors()), matrix.width, segments, seed)
    )
    return _compute_centroid_distances(_assign_segment_ids(assignments))


def _assign_segment_ids(assignments: DataFrame) -> DataFrame:
    """Add `segment` and its number of `members`. One row per segment is collected to the driver and broadcast."""
    segment_stats = assignments.groupBy("prediction").agg(
        F.min("artist_id").alias("least"), F.count("*").alias("members")
    )
    sorted_stats = sorted(segment_stats.collect(), key=lambda row: row.least)
    rows = [
        (row.prediction, segment_id, row.members)
        for segment_id, row in enumerate(sorted_stats)
    ]
    segment_lookup = create_small_dataframe(
        assignments.sparkSession, rows, "prediction int, segment int, members bigint"
    )
    return assignments.join(F.broadcast(segment_lookup), "prediction")


def _compute_centroid_distances(assignments: DataFrame) -> DataFrame:
    feature_weights = assignments.selectExpr(
        "artist_id",
        "segment",
        "members",
        "inline(arrays_zip(indices, weights)) AS (feature, weight)",
    )
    mean_weight = F.sum(to_fixed_point(F.col("weight"))).cast("double") / F.max(
        "members"
    )
    centroids = feature_weights.groupBy("segment", "feature").agg(
        mean_weight.alias("mean")
    )
    centroids = centroids.withColumn(
        "mean_square",
        F.sum(to_fixed_point(F.pow("mean", 2))).over(Window.partitionBy("segment")),
    )
    dot_product = F.sum(to_fixed_point(F.expr("weight * mean"))).cast("double")
    squared_distance = 1 - 2 * dot_product + F.max("mean_square").cast("double")
    return (
        lookup_join(feature_weights, centroids, ["segment", "feature"])
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("style_count"),
            F.max("segment").alias("segment"),
            F.sqrt(F.abs(F.round(squared_distance, 14))).alias("distance"),
        )
    )


def _run_kmeans(
    vectors: DataFrame, num_features: int, segments: int, seed: int
) -> DataFrame:
    """Add each vector's `prediction`. Initialization samples by position, so rows are ordered deterministically."""
    if not num_features:
        return vectors.withColumn("prediction", F.lit(0))
    features = vectors.withColumn("features", _to_ml_vector(num_features))
    training = repartition_by_key(
        features, "artist_id", tasks=vectors.count() / _ARTISTS_PER_TASK
    ).sortWithinPartitions("artist_id")
    model = KMeans(
        k=segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CENTROID_TOLERANCE
    ).fit(training)
    return model.transform(features).drop("features")


def _to_ml_vector(num_features: int) -> Column:
    """Convert `indices` and `weights` to an MLlib sparse vector.

    MLlib has no built-in conversion from arrays to a sparse vector, but one can be parsed from JSON inside the JVM.
    """
    vector_struct = F.expr(
        f"struct(struct(0 AS type, {num_features} AS size, indices, weights AS values) AS vector)"
    )
    return F.from_json(
        F.to_json(vector_struct), StructType().add("vector", VectorUDT())
    )["vector"]
