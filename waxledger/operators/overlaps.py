"""Set overlap joins, such as finding pairs of artists that share releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.joins import TILE_ROWS, lookup_join, tiled_join
from waxledger.operators.ranking import top_per_key
from waxledger.workspace import materialize


def memberships(df: DataFrame, owner: str, element: str) -> DataFrame:
    """Materialize the distinct, non-null pairs of two columns as `owner` and `element`."""
    return materialize(
        df.selectExpr(f"{owner} AS owner", f"{element} AS element").dropna().distinct()
    )


def count_shared_elements(
    memberships_df: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each pair of owners `a` < `b` with common elements, and the intersection size as `shared`.

    The self-join on `element` only generates pairs that overlap. Skewed elements are distributed
    across multiple tasks.
    """
    join_inputs = [
        memberships_df.selectExpr("element", f"owner AS {side}") for side in ("a", "b")
    ]
    pairs_df = tiled_join("element", join_inputs, tile_rows=tile_rows).filter("a < b")
    return pairs_df.groupBy("a", "b").agg(F.count("*").alias("shared"))


def compute_set_overlaps(
    memberships_df: DataFrame, min_shared: int = 1, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return owner pairs with a `shared` count of at least `min_shared`, plus set sizes `size_a` and `size_b`."""
    if min_shared > 1:
        pairs_df = _prefix_filtered_overlaps(memberships_df, min_shared, tile_rows)
    else:
        pairs_df = count_shared_elements(memberships_df, tile_rows)
    set_sizes_df = memberships_df.groupBy("owner").count()
    for side in ("a", "b"):
        pairs_df = lookup_join(pairs_df, set_sizes_df.toDF(side, f"size_{side}"), side)
    return pairs_df.select("a", "b", "shared", "size_a", "size_b")


def _prefix_filtered_overlaps(
    memberships_df: DataFrame, min_shared: int, tile_rows: int
) -> DataFrame:
    """Compute exact overlaps using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    Two owners with `min_shared` common elements still share at least one after each excludes its
    `min_shared - 1` most frequent elements (its suffix). These hot elements can be skipped during
    candidate generation and looked up afterwards to complete the count.
    """
    frequencies_df = memberships_df.groupBy("element").agg(F.count("*").alias("owners"))
    with_frequency_df = lookup_join(memberships_df, frequencies_df, "element")
    most_frequent_df = top_per_key(
        with_frequency_df, ["owner"], [F.desc("owners"), "element"], min_shared - 1
    )
    suffix_df = materialize(most_frequent_df.select("owner", "element"))
    candidates_df = materialize(
        count_shared_elements(
            memberships_df.join(suffix_df, ["owner", "element"], "left_anti"), tile_rows
        )
    )

    directed_pairs_df = candidates_df.selectExpr(
        "a", "b", "stack(2, a, b, b, a) AS (holder, owner)"
    )
    suffix_matches_df = (
        directed_pairs_df.join(suffix_df.toDF("holder", "element"), "holder")
        .join(memberships_df, ["owner", "element"], "left_semi")
        .select("a", "b", "element")
        .distinct()
        .selectExpr("a", "b", "1L AS shared")
    )
    totals_df = (
        candidates_df.unionByName(suffix_matches_df)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals_df.filter(F.col("shared") >= min_shared)
