"""A self-join on the Jaccard similarity of word shingles, using MinHash LSH banding with exact verification.

Pairs are never materialized as rows, because one group of duplicates can make up a large share of the corpus:

1. Documents with the same shingle set collapse into one *node*, identified by their minimum ID.
2. Nodes are shuffled by band hash. Nodes that share no LSH *bucket* with another node need no further comparison.
3. The remaining nodes are grouped by a *pivot* from their buckets and compared with the group's consensus shingle set.
   Those within half the maximum distance form a *core*. By the triangle inequality they are all linked, so a large
   group of near-duplicates costs one comparison per member.
4. Nodes are partitioned into *blocks* of bounded size. For each pair of blocks that share a bucket, one task verifies
   all candidate pairs and emits only link counts and a spanning forest. Each node pair is in exactly one block pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.minhash import SimilarityConfig
from waxledger.llm.texts import map_texts, plain, slice_by_bytes
from waxledger.operators.graph.components import connected_components
from waxledger.operators.joins import lookup_join
from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.ranking import first_per_key, top_per_key
from waxledger.workspace import materialize

# Target number of nodes per block. Blocks get fewer nodes if they would otherwise exceed BLOCK_SHINGLES shingles.
BLOCK_NODES = 256
BLOCK_SHINGLES = 1 << 19
# Number of nodes sampled for a consensus set. Any set gives the same result, but a central one saves the most work.
_NUM_WITNESSES = 5


class _SimilarityGraph(NamedTuple):
    documents: DataFrame
    nodes: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id` and `n_links` for each document.

    `n_links` counts the other documents that meet the similarity threshold, including exact duplicates. A cluster is a
    connected component, and its `class_id` is its minimum document ID. Links have no false positives, and
    `config.recall` is the probability of finding a true link. Texts are compared in full, regardless of length.

    Texts that are null or contain no words have no links. Rows with a null ID are dropped. Rows with the same ID are
    treated as one document; if their texts differ, the text hash determines which one is used.
    """
    graph = _build_similarity_graph(docs, config, block_nodes)
    link_counts = graph.links.groupBy("node").agg(F.sum("n_links").alias("near"))
    nodes = _with_cluster_ids(graph).join(link_counts, "node", "left")
    node_stats = nodes.selectExpr(
        "fingerprint", "class_id", "copies - 1 + coalesce(near, 0) AS n_links"
    )
    return lookup_join(graph.documents, node_stats, "fingerprint", "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest-ID row of each `jaccard_join` cluster and all rows with a null ID."""
    graph = _build_similarity_graph(docs, config, block_nodes)
    duplicate_nodes = (
        _with_cluster_ids(graph)
        .filter("copies > 1 OR class_id <> node")
        .select("fingerprint", "class_id")
    )
    duplicate_ids = (
        lookup_join(graph.documents, duplicate_nodes, "fingerprint")
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    keyed_df = docs.filter("doc_id IS NOT NULL").select(
        *_document_key_columns(), F.struct("*").alias("row")
    )
    deduped_df = first_per_key(
        keyed_df.join(materialize(duplicate_ids), "doc_id", "left_anti"),
        ["doc_id"],
        ["version"],
    )
    return deduped_df.select("row.*").union(docs.filter("doc_id IS NULL"))


def _document_key_columns() -> list:
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("version")]


def _build_similarity_graph(
    docs: DataFrame, config: SimilarityConfig, block_nodes: int
) -> _SimilarityGraph:
    """Build the graph. Each `links` row has a `node`, a `root` connected to it, and a partial `n_links` count."""
    signature = map_texts(
        config.signatures, "text", "fingerprint binary, size long, bands array<long>"
    )
    keyed_df = docs.filter("doc_id IS NOT NULL").select(
        *_document_key_columns(), "text"
    )
    signatures_df = keyed_df.select("doc_id", "version", F.inline(F.array(signature)))
    documents = materialize(first_per_key(signatures_df, ["doc_id"], ["version"]))
    nodes = materialize(
        documents.filter("size > 0")
        .groupBy("fingerprint", "size", "bands")
        .agg(
            *map(
                F.expr,
                [
                    "min(doc_id) AS node",
                    "min_by(version, doc_id) AS version",
                    "count(*) AS copies",
                ],
            )
        )
    )
    memberships = _find_shared_buckets(nodes)
    texts = keyed_df.withColumnRenamed("doc_id", "node")
    candidates = _with_core_flag(_assign_pivots(nodes, memberships, texts), config)
    blocks = _blocks(candidates, block_nodes)
    core_links = blocks.filter("circle.core").selectExpr(
        "node", "least AS root", "others AS n_links"
    )
    verified_links = _verify(
        candidates.join(_assign_block_pairs(memberships, blocks), "node"), config
    )
    return _SimilarityGraph(
        documents.select("doc_id", "fingerprint"),
        nodes,
        materialize(core_links.union(verified_links)),
    )


def _with_cluster_ids(graph: _SimilarityGraph) -> DataFrame:
    components = connected_components(graph.links.selectExpr("node AS a", "root AS b"))
    return graph.nodes.join(components, "node", "left").withColumn(
        "class_id", F.coalesce("component", "node")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` and shared `bucket`, with the bucket's minimum node ID (`least`) and size (`members`)."""
    memberships = nodes.select("node", F.explode("bands").alias("bucket"))
    bucket_stats = memberships.groupBy("bucket").agg(
        F.min("node").alias("least"), F.count("*").alias("members")
    )
    return materialize(
        lookup_join(memberships, bucket_stats.filter("members > 1"), "bucket")
    )


def _assign_pivots(
    nodes: DataFrame, memberships: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the nodes in shared buckets with their `text` and `pivot`.

    Each of a node's buckets votes for its minimum node ID, weighted by bucket size, so large buckets have few pivots.
    """
    votes = (
        memberships.repartition("node")
        .groupBy("node", "least")
        .agg(F.sum("members").alias("votes"))
    )
    pivots = first_per_key(votes, ["node"], [F.desc("votes"), "least"]).selectExpr(
        "node", "least AS pivot"
    )
    candidates = (
        nodes.drop("fingerprint")
        .withColumnRenamed("version", "wanted")
        .join(pivots, "node")
    )
    # Compare with XOR: an equality would make the version a second join key and cost another shuffle.
    candidates_with_text = (
        candidates.join(texts, "node")
        .filter("version ^ wanted = 0")
        .drop("version", "wanted")
    )
    return materialize(candidates_with_text.dropDuplicates(["node"]))


def _with_core_flag(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add a `core` flag indicating whether each node is in its pivot's core, based on its full shingle set."""

    @F.arrow_udf("binary")
    def compute_consensus(samples: pa.Array) -> pa.Array:
        return pa.array(
            [config.consensus(plain(texts.values)) for texts in samples], pa.binary()
        )

    @F.arrow_udf("double")
    def compute_similarity(texts: pa.Array, consensus_sets: pa.Array) -> pa.Array:
        texts = plain(texts)
        return pa.array(
            np.concatenate(
                [
                    config.to_sets(texts[chunk], consensus_sets[chunk])
                    for chunk in slice_by_bytes(texts)
                ]
            )
        )

    samples = top_per_key(
        candidates.select("pivot", "node", "text"),
        ["pivot"],
        [F.xxhash64("node")],
        _NUM_WITNESSES,
    )
    pivot_texts = samples.groupBy("pivot").agg(F.collect_list("text").alias("texts"))
    joined_df = lookup_join(
        candidates,
        pivot_texts.select("pivot", compute_consensus("texts").alias("centre")),
        "pivot",
    )
    is_core = compute_similarity("text", "centre") >= (1 + config.threshold) / 2
    return materialize(joined_df.withColumn("core", is_core).drop("centre"))


def _blocks(candidates: DataFrame, block_nodes: int) -> DataFrame:
    """Hash-partition each pivot's core and non-core groups, identified by `circle`, into blocks.

    `least` is the group's minimum node ID, and `others` counts the documents in the group's other nodes.
    """
    members = candidates.select("node", "size", "copies", "pivot", "core")
    node_weight = F.greatest(F.col("size"), F.lit(BLOCK_SHINGLES // block_nodes))
    group_stats = members.groupBy("pivot", "core").agg(
        F.ceil(F.sum(node_weight) / BLOCK_SHINGLES).alias("parts"),
        F.sum("copies").alias("documents"),
        F.min("node").alias("least"),
    )
    return materialize(
        lookup_join(members, group_stats, ["pivot", "core"]).selectExpr(
            "node",
            "least",
            "documents - copies AS others",
            "struct(pivot, core) AS circle",
            "struct(pivot, core, pmod(xxhash64(node), parts) AS part) AS block",
        )
    )


def _assign_block_pairs(memberships: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each `node` and its `block` with every `other` block that it must be compared against."""
    bucket_nodes = materialize(
        memberships.join(blocks, "node").select("bucket", "node", "circle", "block")
    )
    bucket_blocks = materialize(
        bucket_nodes.selectExpr(
            "bucket", "circle AS other_circle", "block AS other"
        ).distinct()
    )
    bucket_groups = materialize(bucket_blocks.drop("other").distinct())
    # Join nodes to groups before expanding to blocks. This avoids a cross product of blocks within a core, and
    # expands other groups only once, no matter how many buckets they share.
    needs_verification = "NOT (circle.core AND circle = other_circle)"
    node_group_pairs = (
        bucket_nodes.join(bucket_groups, "bucket")
        .filter(needs_verification)
        .drop("bucket")
        .distinct()
    )
    group_block_pairs = (
        bucket_groups.toDF("bucket", "circle")
        .join(bucket_blocks, "bucket")
        .filter(needs_verification)
        .drop("bucket")
        .distinct()
    )
    return lookup_join(
        node_group_pairs, group_block_pairs, ["circle", "other_circle"]
    ).select("node", "block", "other")


def _verify(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    def verify_block_pair(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        doc_counts = table["copies"].to_numpy()
        left = np.flatnonzero(table["left"].to_numpy())
        right = np.flatnonzero(table["right"].to_numpy())
        adjacency = np.zeros((len(left), len(right)), bool)
        for band in (
            table["bands"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(nodes), -1)
            .T
        ):
            adjacency |= band[left, None] == band[right]
        adjacency &= left[:, None] != right
        if adjacency.any():
            adjacency &= config.linked(plain(table["text"]), left, right)
        n_links = np.zeros(len(nodes), np.int64)
        n_links[left], n_links[right] = (
            adjacency @ doc_counts[right],
            doc_counts[left] @ adjacency,
        )
        rows, columns = np.nonzero(adjacency)
        roots = _min_component_ids(nodes, left[rows], right[columns])
        return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    block_pairs = candidates.selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS left",
        "block >= other AS right",
        *("node", "copies", "bands", "text"),
    )
    by_block_pair = repartition_by_key(block_pairs, "low", "high").groupBy(
        "low", "high"
    )
    return by_block_pair.applyInArrow(
        verify_block_pair, "node long, root long, n_links long"
    )


def _min_component_ids(
    node_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum ID in each node's connected component. Edge endpoints `src` and `dst` index `node_ids`."""
    component_ids = node_ids.copy()
    while (component_ids[src] != component_ids[dst]).any():
        np.minimum.at(component_ids, src, component_ids[dst])
        np.minimum.at(component_ids, dst, component_ids[src])
    return component_ids
