"""Clustering labels into scenes by their style and genre mix, and describing the scenes.

`counts` is the result of `labels.style_genre_counts`, and `clusters` that of `cluster_labels`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.aggregates import to_fixed_point, top_by_weight
from waxledger.functions.conventions import style_genre_feature
from waxledger.functions.values import finite_or_null
from waxledger.operators.joins import lookup_join
from waxledger.operators.ranking import with_row_numbers
from waxledger.operators.vectors.cells import SearchOptions
from waxledger.operators.vectors.density import (
    NOISE,
    CondensedTree,
    assign_cluster_ids,
    build_condensed_tree,
)
from waxledger.operators.vectors.neighbours import find_best_matches
from waxledger.operators.vectors.sparse import (
    hashed_unit_vectors,
    with_l2_normalized_weights,
)
from waxledger.plans.label_vectors import (
    DEFAULT_COMPONENTS,
    SEED,
    embed_labels,
    build_label_vectors,
)
from waxledger.plans.labels import SMALL_LABEL_RELEASES, count_releases_per_label
from waxledger.workspace import materialize

MIN_CLUSTER_SIZE = 5


@dataclass(frozen=True)
class ClusterOptions:
    """`probes` makes the neighbour search approximate, for when there are too many labels for an exact one."""

    components: int = DEFAULT_COMPONENTS
    min_cluster_size: int = MIN_CLUSTER_SIZE
    seed: int = SEED
    probes: int | None = None


def label_tree(
    counts: DataFrame, options: ClusterOptions = ClusterOptions()
) -> CondensedTree:
    """Scale, reduce and arrange the labels in their tree of density clusters."""
    embedded = embed_labels(counts, options.components, options.seed)
    search = SearchOptions(probes=options.probes, seed=options.seed)
    return build_condensed_tree(
        embedded, "label_name", options.min_cluster_size, search
    )


def cluster_labels(
    counts: DataFrame, options: ClusterOptions = ClusterOptions()
) -> DataFrame:
    """Each `label_name` with its `cluster`, which is -1 for noise."""
    return label_tree(counts, options).assignments()


def cluster_summary(clusters: DataFrame) -> DataFrame:
    return clusters.selectExpr(
        "count(*) AS label_count",
        f"count(DISTINCT nullif(cluster, {NOISE})) AS cluster_count",
        f"count_if(cluster = {NOISE}) AS noise_count",
    )


def drop_noise(clusters: DataFrame) -> DataFrame:
    return clusters.filter(f"cluster <> {NOISE}")


def cluster_listing(clusters: DataFrame) -> DataFrame:
    """The clustered labels with `cluster_size`, numbered cluster by cluster in `sort_position`."""
    listed = with_row_numbers(
        drop_noise(clusters), ["cluster", "label_name"], "sort_position"
    )
    sizes = listed.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return lookup_join(listed, sizes, "cluster").select(
        "label_name", "cluster", "cluster_size", "sort_position"
    )


def cluster_profiles(clusters: DataFrame, counts: DataFrame) -> DataFrame:
    """Each cluster's members and its leading style and genre.

    `labels` puts a whole cluster in one row. Drop that column and it is never built; `cluster_listing`
    has the same members as rows.
    """
    members = materialize(drop_noise(clusters))
    rosters = members.groupBy("cluster").agg(
        F.sort_array(F.collect_list("label_name")).alias("labels"),
        F.count("*").alias("label_count"),
    )
    pairs = (
        counts.join(members, "label_name")
        .groupBy("cluster", "style", "genre")
        .agg(F.sum("count").alias("count"))
    )
    sounds = pairs.groupBy("cluster").agg(
        F.sum("count").alias("release_count"),
        top_by_weight("count", "style", "genre").alias("top"),
        F.expr("max(count) / sum(count) AS top_share"),
    )
    return rosters.join(sounds, "cluster").selectExpr(
        *rosters.columns,
        "release_count",
        "top.style AS top_style",
        "top.genre AS top_genre",
        "top_share",
    )


def cluster_hierarchy(tree: CondensedTree) -> DataFrame:
    """Every scene and sub-scene of a `label_tree`, numbered from the root down.

    `selected` marks the final clusters, and `cluster` is the one that a scene is or lies in.
    `exemplar` is the label that stays longest among those that belong to none of its sub-scenes.
    """
    members = materialize(tree.memberships())
    scenes = with_row_numbers(tree.candidates, ["node"], "scene_id", start=0)
    longest = members.groupBy("node").agg(
        top_by_weight("density", "point")["point"].alias("point")
    )
    return (
        scenes.join(
            scenes.selectExpr("node AS parent", "scene_id AS parent_id"),
            "parent",
            "left",
        )
        .join(assign_cluster_ids(members), "owner", "left")
        .join(
            longest.join(tree.points.names("point", "exemplar"), "point"),
            "node",
            "left",
        )
        .selectExpr(
            "scene_id",
            "parent_id",
            "int(depth) AS depth",
            "size AS label_count",
            "birth AS birth_density",
            "death AS death_density",
            "round(stability, 6) AS stability",
            "owner <=> node AS selected",
            "cluster",
            "exemplar",
        )
    )


def membership_strengths(tree: CondensedTree) -> DataFrame:
    """Each label's `cluster` and how firmly it belongs there.

    `strength` is the density at which the label drops out, as a share of that at which its cluster
    ends: 1 in the core, less on the fringe, and 0 for noise. Labels with equal vectors never drop out,
    so a cluster that ends in such a group is measured by the last of its other labels.
    """
    members = materialize(tree.memberships())
    ends = tree.candidates.selectExpr("node AS owner", "death")
    ends = ends.join(
        members.groupBy("owner").agg(F.max(finite_or_null("density")).alias("last")),
        "owner",
    )
    ends = ends.withColumn(
        "death", F.coalesce(finite_or_null("death"), "last", "death")
    )
    clusters = assign_cluster_ids(members).join(ends, "owner")
    placed = tree.points.names("point", "label_name").join(
        lookup_join(members, clusters, "owner"), "point", "left"
    )
    return placed.selectExpr(
        "label_name",
        f"coalesce(cluster, {NOISE}) AS cluster",
        "CASE WHEN cluster IS NULL THEN 0 WHEN density >= death THEN 1 ELSE density / death END AS strength",
    )


def assign_small_labels(
    entries: DataFrame,
    counts: DataFrame,
    clusters: DataFrame,
    small: int = SMALL_LABEL_RELEASES,
) -> DataFrame:
    """Place each label with at most `small` releases in the cluster whose centre is most like it."""
    sizes = count_releases_per_label(entries).filter(f"release_count <= {small}")
    newcomers = (
        lookup_join(entries, sizes, "label_name", "left_semi")
        .groupBy("label_name", "style", "genre")
        .count()
    )
    members = counts.groupBy("label_name", style_genre_feature().alias("feature")).agg(
        F.sum("count").alias("count")
    )
    clustered = with_l2_normalized_weights(members, "label_name").join(
        drop_noise(clusters), "label_name"
    )
    # The sum of a cluster's vectors points the same way as their mean.
    sums = clustered.groupBy("cluster", "feature").agg(
        F.sum(to_fixed_point(F.col("weight"))).alias("count")
    )
    closest = find_best_matches(
        build_label_vectors(newcomers),
        "label_name",
        hashed_unit_vectors(sums, "cluster"),
        "cluster",
    )
    return sizes.join(closest, "label_name", "left").fillna(
        {"cluster": NOISE, "similarity": 0.0}
    )
