"""Label recommendations for artists, using collaborative filtering on artist-label pairs."""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.aggregates import top_by_weight, collect_ordered_list
from waxledger.functions.values import coalesce_empty_array
from waxledger.operators.ranking import build_value_index
from waxledger.operators.vectors.neighbours import find_top_inner_products
from waxledger.plans.tags import artist_label_releases
from waxledger.workspace import materialize

RECOMMENDED_LABELS = 10
# For artists with at least this many labels, the most recently joined label is held out for evaluation.
MIN_LABELS_TO_HOLD_OUT = 3
ALS_PARAMS = {"rank": 64, "maxIter": 8, "alpha": 40.0, "regParam": 10.0, "seed": 42}

_PAIRS_PER_BLOCK = 2_000_000
# At each checkpoint, Spark cleans up the shuffle files from earlier iterations.
_ITERATIONS_PER_CHECKPOINT = 2


def recommend_labels(
    credits: DataFrame, labels: DataFrame, count: int = RECOMMENDED_LABELS
) -> DataFrame:
    """Return each main artist's `held_out_label` and a `recommended` array of new labels, best first.

    All artist-label pairs that are not held out train an implicit-feedback ALS model (Hu, Koren and
    Volinsky, 2008). Training cost is linear in the number of pairs.
    """
    grouped = artist_label_releases(credits, labels).groupBy("artist_id", "label_name")
    pairs = materialize(grouped.agg(F.min("release_id").alias("debut")))
    held_out_label = F.when(
        F.count("*") >= MIN_LABELS_TO_HOLD_OUT,
        top_by_weight("debut", "label_name")["label_name"],
    )
    artists = pairs.groupBy("artist_id").agg(held_out_label.alias("held_out_label"))
    if pairs.isEmpty():
        return artists.withColumn("recommended", F.array().cast("array<string>"))

    artists = materialize(
        artists.join(build_value_index(pairs, "artist_id", "user"), "artist_id")
    )
    training_pairs = materialize(
        pairs.join(artists, "artist_id").filter(
            "label_name IS DISTINCT FROM held_out_label"
        )
    )
    label_index = build_value_index(training_pairs, "label_name", "item")
    training = materialize(
        training_pairs.join(label_index, "label_name").selectExpr(
            "user", "item", "1F AS rating"
        )
    )
    num_blocks = 1 + math.ceil(training.count() / _PAIRS_PER_BLOCK)
    execution_params = {
        "numUserBlocks": num_blocks,
        "numItemBlocks": num_blocks,
        "checkpointInterval": _ITERATIONS_PER_CHECKPOINT,
    }
    model = ALS(implicitPrefs=True, **execution_params, **ALS_PARAMS).fit(training)

    seen_items = training.groupBy(F.col("user").alias("id")).agg(
        F.collect_list("item").alias("barred")
    )
    top_items = find_top_inner_products(
        model.userFactors.join(seen_items, "id"), model.itemFactors, count
    )
    top_labels = top_items.toDF("user", "rank", "item").join(label_index, "item")
    recommendations = top_labels.groupBy("user").agg(
        collect_ordered_list("label_name", "rank").alias("recommended")
    )
    recommended_col = coalesce_empty_array("recommended").alias("recommended")
    return artists.join(recommendations, "user", "left").select(
        "artist_id", "held_out_label", recommended_col
    )
