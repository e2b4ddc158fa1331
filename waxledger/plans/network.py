"""Graph analysis of artist collaborations and of labels that share artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_main_credit, is_named_credit
from waxledger.operators.graph.communities import detect_communities
from waxledger.operators.graph.components import connected_components
from waxledger.operators.graph.hops import shortest_path_lengths, node_degrees
from waxledger.operators.graph.pagerank import pagerank
from waxledger.operators.joins import lookup_join
from waxledger.operators.overlaps import (
    memberships,
    compute_set_overlaps,
    count_shared_elements,
)
from waxledger.plans.tags import artist_label_releases, distinct_tags, main_artists
from waxledger.workspace import materialize

MIN_SHARED_ARTISTS = 3


def collaborations(credits: DataFrame) -> DataFrame:
    """Return the pairs of main artists who share a release, with their shared and individual release counts."""
    pairs = compute_set_overlaps(_main_artist_memberships(credits))
    return pairs.toDF(
        "artist_a", "artist_b", "shared_releases", "releases_a", "releases_b"
    )


def artist_components(credits: DataFrame) -> DataFrame:
    """Return the connected components of main artists linked by shared releases.

    Linking each artist to the release's minimum artist id yields the same components as linking all pairs.
    """
    main_credits = materialize(main_artists(credits))
    min_artist_ids = main_credits.groupBy("release_id").agg(
        F.min("artist_id").alias("a")
    )
    components = connected_components(
        lookup_join(main_credits, min_artist_ids, "release_id").selectExpr(
            "a", "artist_id AS b"
        )
    )
    artists = (
        main_credits.selectExpr("artist_id AS node")
        .distinct()
        .join(components, "node", "left")
    )
    return _with_group_id_and_size(
        artists.selectExpr("node", "coalesce(component, node) AS component"),
        "component",
    )


def artist_pagerank(credits: DataFrame) -> DataFrame:
    """Compute PageRank for each artist with at least one collaborator. Edges are weighted by shared releases."""
    artist_releases = _main_artist_memberships(credits)
    partner_counts = (
        count_shared_elements(artist_releases)
        .selectExpr("explode(array(a, b)) AS owner")
        .groupBy("owner")
        .count()
    )
    return partner_counts.join(pagerank(artist_releases), "owner").toDF(
        "artist_id", "partner_count", "score"
    )


def artist_communities(credits: DataFrame) -> DataFrame:
    """Detect communities of artists who collaborate mostly with each other."""
    edges = count_shared_elements(_main_artist_memberships(credits)).withColumnRenamed(
        "shared", "weight"
    )
    return _with_group_id_and_size(detect_communities(edges), "community")


def artist_hops(credits: DataFrame) -> DataFrame:
    """Return each artist's shortest path length from the artist with the most releases, or null if unreachable."""
    artist_releases = materialize(
        distinct_tags(credits.filter(is_named_credit()), "artist_id").toDF(
            "grouping_key", "node"
        )
    )
    degrees = node_degrees(artist_releases)
    top_artist = degrees.orderBy(F.desc("degree"), "node").first()
    source_id = top_artist.node if top_artist else None
    distances = degrees.join(
        shortest_path_lengths(source_id, artist_releases), "node", "left"
    )
    return distances.select("node", F.lit(source_id).cast("bigint"), "hops").toDF(
        "artist_id", "source_id", "hops"
    )


def roster_overlap(
    credits: DataFrame, labels: DataFrame, min_shared: int = MIN_SHARED_ARTISTS
) -> DataFrame:
    """Return the label pairs with at least `min_shared` main artists in common, and their Jaccard similarity."""
    rosters = memberships(
        artist_label_releases(credits, labels), owner="label_name", element="artist_id"
    )
    pairs = compute_set_overlaps(rosters, min_shared).toDF(
        "label_a", "label_b", "shared_artists", "roster_a", "roster_b"
    )
    return pairs.withColumn(
        "jaccard", F.expr("shared_artists / (roster_a + roster_b - shared_artists)")
    )


def _main_artist_memberships(credits: DataFrame) -> DataFrame:
    return memberships(
        credits.filter(is_main_credit()), owner="artist_id", element="release_id"
    )


def _with_group_id_and_size(members: DataFrame, group_col: str) -> DataFrame:
    """Return each `node` as `artist_id`, with the id (minimum node) and size of its group in `group_col`."""
    members = materialize(members)
    group_stats = members.groupBy(group_col).agg(
        F.min("node").alias(f"{group_col}_id"), F.count("*").alias(f"{group_col}_size")
    )
    return (
        lookup_join(members, group_stats, group_col)
        .drop(group_col)
        .withColumnRenamed("node", "artist_id")
    )
