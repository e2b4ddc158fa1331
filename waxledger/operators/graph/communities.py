"""Community detection by greedy modularity optimization, with parallel merges and node moves.

Modularity and gains are scaled by `total_weight`, the summed weight of the arcs (each edge in both directions).
"""

from itertools import count

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from waxledger.operators.graph.components import connected_components
from waxledger.operators.graph.edges import symmetrize_edges, relabel_nodes
from waxledger.operators.joins import lookup_join
from waxledger.workspace import materialize

# Hash buckets per target community and priority class, so that no task has to sort all of a target's proposals.
_QUEUE_BUCKETS = 1024
# Gains below this threshold are treated as rounding noise.
_GAIN_TOLERANCE = 1e-6
_CHECKPOINT_INTERVAL = 8


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` of `edges` (`a`, `b`, `weight`) to a `community`, labeled with one member's id.

    Adjacent communities are merged until no merge improves modularity, then individual nodes are moved until
    no move does. Modularity never decreases. Every community is connected, and the result is deterministic.
    """
    arcs = materialize(symmetrize_edges(edges))
    total_weight = arcs.agg(F.sum("weight")).first()[0] or 1
    return _refine_communities(
        arcs, total_weight, materialize(_merge_communities(arcs, total_weight))
    )


def _merge_communities(arcs: DataFrame, total_weight: int) -> DataFrame:
    """Repeatedly merge each community into its highest-gain neighbor, if that one is larger and not itself moving."""
    assignments = arcs.selectExpr("a AS node", "a AS community").distinct()
    for iteration in count(1):
        proposals = materialize(_propose_merges(arcs, total_weight, iteration))
        if proposals.isEmpty():
            return assignments
        # Drop about half of the proposals in a chain; otherwise only the last one could be applied.
        drop_condition = F.expr(f"b = mover AND xxhash64(a, '{-iteration}') < 0")
        proposals = proposals.join(
            proposals.selectExpr("a AS mover"), drop_condition, "left_anti"
        )
        merges = materialize(
            _accept_merges(
                proposals.join(
                    proposals.selectExpr("a AS mover"), F.expr("b = mover"), "left_anti"
                )
            )
        )
        arcs = materialize(
            relabel_nodes(arcs, merges)
            .groupBy("a", "b")
            .agg(F.expr("sum(weight) AS weight"))
        )
        assignments = relabel_nodes(assignments, merges, ["community"])
        if iteration % _CHECKPOINT_INTERVAL == 0:
            assignments = materialize(assignments)


def _propose_merges(arcs: DataFrame, total_weight: int, iteration: int) -> DataFrame:
    """Return proposals to merge community `a` into community `b`.

    `volume` is the volume of `a`, and `room` is how much `b` can grow before the merge stops improving
    modularity. A community's self-loop holds its internal weight.
    """
    volumes = arcs.groupBy("a").agg(F.sum("weight"))
    for endpoint in ("a", "b"):
        arcs = lookup_join(arcs, volumes.toDF(endpoint, f"volume_{endpoint}"), endpoint)
    size_a, size_b = (
        f"array(volume_{endpoint}, xxhash64({endpoint}, '{iteration}'), {endpoint})"
        for endpoint in ("a", "b")
    )
    scored_arcs = arcs.selectExpr(
        "*", f"weight - double(volume_a) * volume_b / {total_weight} AS gain"
    )
    best_neighbor = F.expr(
        f"max(struct(gain, {size_b} AS size, b, {size_b} > {size_a} AS is_larger)) AS best"
    )
    proposals = (
        scored_arcs.filter(f"a <> b AND gain > {_GAIN_TOLERANCE}")
        .groupBy("a", "volume_a")
        .agg(best_neighbor)
        .filter("best.is_larger")
    )
    return proposals.selectExpr(
        "a",
        "best.b",
        "volume_a AS volume",
        f"best.gain * {total_weight} / volume_a AS room",
    )


def _accept_merges(proposals: DataFrame) -> DataFrame:
    """Accept the proposals that still improve modularity even if all higher-priority ones are accepted.

    Proposals are bucketed by `room`, highest first. Within a bucket, the smallest community id goes first
    and each of the others is conservatively assumed to go last.
    """
    bucket_expr = f"struct(-floor(4 * log2(room)) AS class, pmod(xxhash64(a), {_QUEUE_BUCKETS}) AS number)"
    bucketed = proposals.withColumn("lane", F.expr(bucket_expr))
    bucket_totals = bucketed.groupBy("b", "lane").agg(
        F.sum("volume").alias("load"), F.min("a").alias("first")
    )
    bucket_totals = bucket_totals.withColumn(
        "through", F.sum("load").over(Window.partitionBy("b").orderBy("lane"))
    )
    return (
        bucketed.join(bucket_totals, ["b", "lane"])
        .filter("through - IF(a = first, load, volume) < room")
        .select("a", "b")
    )


def _refine_communities(
    arcs: DataFrame, total_weight: int, assignments: DataFrame
) -> DataFrame:
    """Refine communities by moving nodes in parallel.

    Concurrent moves can conflict, so an iteration that does not improve modularity is rolled back. It is
    retried with fewer nodes, down to the single highest-gain node, whose move is guaranteed to improve it.
    """
    proposals = initial_proposals = materialize(
        _propose_moves(arcs, total_weight, assignments)
    )
    totals = _aggregate_move_totals(proposals)
    sample_modulus = 1
    for iteration in count():
        if not totals.wishing:
            break
        is_single_move = sample_modulus > totals.wishing
        sample_condition = f"NOT {is_single_move} AND possible > {_GAIN_TOLERANCE} AND pmod(xxhash64(node, '{iteration}'), {sample_modulus}) = 0"
        community_expr = f"IF(node = {totals.keenest} OR {sample_condition}, best, community) AS community"
        trial_proposals = materialize(
            _propose_moves(
                arcs, total_weight, proposals.selectExpr("node", community_expr)
            )
        )
        trial_totals = _aggregate_move_totals(trial_proposals)
        if (
            is_single_move
            or trial_totals.modularity > totals.modularity + _GAIN_TOLERANCE
        ):
            proposals = trial_proposals
            totals = trial_totals
            sample_modulus = min(sample_modulus, 2)
        else:
            sample_modulus *= 2
    return (
        assignments
        if proposals is initial_proposals
        else _split_disconnected_communities(
            arcs, proposals.select("node", "community")
        )
    )


def _propose_moves(
    arcs: DataFrame, total_weight: int, assignments: DataFrame
) -> DataFrame:
    """Return each node's current `community`, `best` community, `modularity` contribution and `possible` gain."""
    own_community_links = assignments.selectExpr(
        "node AS a", "community AS b", "0 AS weight", "community"
    )
    links = relabel_nodes(arcs, assignments, ["b"]).unionByName(
        own_community_links, allowMissingColumns=True
    )
    link_weights = links.groupBy("a", "b").agg(
        F.expr("sum(weight) AS weight"), F.expr("max(community) AS community")
    )
    with_totals = link_weights
    for endpoint, total_col in [("a", "degree"), ("b", "volume")]:
        with_totals = lookup_join(
            with_totals,
            link_weights.groupBy(endpoint).agg(F.sum("weight").alias(total_col)),
            endpoint,
        )
    own_community_filter = "FILTER (WHERE b = community)"
    return (
        with_totals.selectExpr(
            "*",
            f"weight - double(degree) * (volume - IF(b = community, degree, 0)) / {total_weight} AS fit",
        )
        .groupBy(F.col("a").alias("node"))
        .agg(
            F.expr("max(community) AS community"),
            F.expr("max(struct(fit, b)).b AS best"),
            F.expr(
                f"max(fit - pow(degree, 2) / {total_weight}) {own_community_filter} AS modularity"
            ),
            F.expr(f"2 * (max(fit) - max(fit) {own_community_filter}) AS possible"),
        )
    )


def _split_disconnected_communities(
    arcs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Split communities disconnected by node moves into their components. This can only increase modularity."""
    labeled_arcs = relabel_nodes(
        arcs.selectExpr("a", "b", "a AS home_a", "b AS home_b"),
        assignments,
        ["home_a", "home_b"],
    )
    components = connected_components(labeled_arcs.filter("home_a = home_b"))
    return relabel_nodes(
        assignments.selectExpr("node", "node AS community"), components, ["community"]
    )


def _aggregate_move_totals(proposals: DataFrame) -> Row:
    """Return the total modularity, the number of nodes with an improving move, and the highest-gain node.

    Modularity is summed in fixed point, so that the decision to continue does not depend on row order.
    """
    return proposals.selectExpr(
        "double(sum(CAST(modularity AS decimal(28, 12)))) AS modularity",
        f"count_if(possible > {_GAIN_TOLERANCE}) AS wishing",
        "max(struct(possible, node)).node AS keenest",
    ).first()
