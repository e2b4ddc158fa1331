"""PageRank over a graph of owners linked by shared elements."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import lookup_join
from waxledger.workspace import materialize

DAMPING = 0.85

# Iterations chained in one job before the scores are materialized and checked for convergence.
_STEPS_PER_JOB = 3
# Elements with more owners than this aggregate their owners' scores instead of generating pairwise links.
_MAX_LINKED_OWNERS = 5
# Per-node state columns and their initial values.
_STATE = {"score": 1, "previous": 1, "gain": 1, "last_gain": 2}


def pagerank(
    memberships: DataFrame, damping: float = DAMPING, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the PageRank `score` of each `owner` that shares an `element` with another. Scores sum to 1.

    `memberships` must be deduplicated and materialized. The weight of a link is the number of elements its two
    owners share. Explicit links are built only for elements with few owners, where they halve the shuffles per
    iteration. For larger elements, scores are summed per element and joined back to the owners, minus each
    owner's own contribution. Each iteration is therefore linear in the size of `memberships`.

    The total error is at most `tolerance`, which is also the approximate relative error of each score. The
    transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration (Golub and
    Varga, 1961) applies and needs less than a third of the steps of power iteration.
    """
    shared_memberships = materialize(
        lookup_join(
            memberships,
            memberships.groupBy("element").count().filter("count > 1"),
            "element",
        )
    )
    nodes = materialize(
        shared_memberships.groupBy("owner").agg(F.expr("sum(count - 1) AS strength"))
    )
    large_memberships = materialize(
        shared_memberships.filter(f"count > {_MAX_LINKED_OWNERS}").select(
            "owner", "element"
        )
    )
    links = materialize(
        _build_weighted_links(
            shared_memberships, large_memberships, nodes
        ).sortWithinPartitions("owner")
    )
    has_large_elements = not large_memberships.isEmpty()
    passthrough_exprs = [
        f"IF(owner = partner, {name}, NULL) AS {name}" for name in ("strength", *_STATE)
    ]

    # Scores are scaled to a mean of 1 until the final normalization.
    state = nodes.selectExpr(
        "*", *(f"{value}D AS {name}" for name, value in _STATE.items())
    )
    element_total_expr = F.expr("sum(score / strength) AS pool")
    next_state = _next_state(damping)
    for _ in range(_max_jobs(damping, tolerance)):
        for _ in range(_STEPS_PER_JOB):
            contributions = links.join(state, "owner").selectExpr(
                "partner", "weight * score / strength AS flow", *passthrough_exprs
            )
            if has_large_elements:
                element_totals = (
                    large_memberships.join(state, "owner")
                    .groupBy("element")
                    .agg(element_total_expr)
                )
                element_contributions = lookup_join(
                    large_memberships, element_totals, "element"
                ).selectExpr("owner AS partner", "pool AS flow")
                contributions = contributions.unionByName(
                    element_contributions, allowMissingColumns=True
                )
            # Unpacking the state also acts as an optimization barrier, so AQE can split a hub's skewed partition.
            state = (
                contributions.groupBy("partner")
                .agg(next_state)
                .selectExpr("inline(array(state))")
            )
        state = materialize(state)
        node_count, residual = state.selectExpr("count(*)", "max(residual)").first()
        if not node_count or residual <= tolerance * (1 - damping):
            return state.selectExpr("owner", f"score / {max(node_count, 1)} AS score")
    raise ArithmeticError(
        f"PageRank cannot reach a tolerance of {tolerance}; the residual stays at {residual}"
    )


def _build_weighted_links(
    shared_memberships: DataFrame, seats: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the link `weight` from each `owner` to each `partner` that shares a small element with it.

    Every owner also gets a self-loop, which carries its state and cancels its own contribution to the totals
    of large elements. `seats` holds the memberships of those large elements.
    """
    small_memberships = shared_memberships.filter(f"count <= {_MAX_LINKED_OWNERS}")
    owner_lists = small_memberships.groupBy("element").agg(
        F.collect_list("owner").alias("owners")
    )
    pairs = owner_lists.selectExpr("explode(owners) AS owner", "owners").selectExpr(
        "owner", "explode(owners) AS partner"
    )
    links = pairs.filter("owner <> partner").selectExpr("*", "1 AS weight")
    self_loops = nodes.selectExpr("owner", "owner AS partner", "0").union(
        seats.selectExpr("owner", "owner", "-1")
    )
    return (
        links.union(self_loops)
        .groupBy("owner", "partner")
        .agg(F.sum("weight").alias("weight"))
    )


def _next_state(damping: float) -> Column:
    """Build the aggregate expression that computes an owner's next state from its incoming contributions.

    It applies one power iteration step, extrapolated by `gain` from the previous score. The `residual` is
    relative, since rounding error alone would keep a large hub's absolute residual above any fixed threshold.
    """
    score, previous, gain, last_gain = (f"max({name})" for name in _STATE)
    power_step = f"({1 - damping}D + {damping}D * sum(flow))"
    next_gain = f"1 / (1 - {damping**2 / 4}D * {last_gain})"
    return F.expr(f"""
        struct(
            partner AS owner,
            max(strength) AS strength,
            {previous} + {gain} * ({power_step} - {previous}) AS score,
            {score} AS previous,
            {next_gain} AS gain,
            {next_gain} AS last_gain,
            abs({power_step} - {score}) / greatest({score}, {1 - damping}D) AS residual
        ) AS state
    """)


def _max_jobs(damping: float, tolerance: float) -> int:
    """Return a job limit high enough for plain power iteration to converge on a graph of any size.

    Exhausting it means that rounding error is preventing convergence.
    """
    return math.ceil(math.log(tolerance * 1e-12) / math.log(damping) / _STEPS_PER_JOB)
