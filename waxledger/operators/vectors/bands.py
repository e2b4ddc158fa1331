"""Exact maximum inner product search that scans targets in descending order of norm.

An inner product is bounded by the product of the two norms, so a query terminates early once the remaining targets
cannot improve its top k (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). Pruning works best when norms vary widely,
as they do for learned factors. If all norms are equal, every target is compared.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.ranking import with_row_numbers
from waxledger.operators.vectors.tiles import apply_in_tiles
from waxledger.workspace import materialize

# Batch size for both queries and targets in each matrix multiplication.
_SCAN_BATCH_ROWS = 512
# Round inner products so that results do not depend on which block computed them.
_DECIMALS = 13
_CANDIDATE_SCHEMA = "site bigint, rank int, other bigint, place bigint, product double"


def find_inner_product_candidates(
    queries: DataFrame, targets: DataFrame, count: int, band_rows: int
) -> DataFrame:
    """Return candidate targets (`other`) for each query (`site`), including its top `count` by `product`.

    `place` is the target's index by descending norm, and each band holds `band_rows` consecutive targets. Every
    query is scored against the first band, then replicated only to bands that could still improve its result.
    """
    norm = F.expr("sqrt(aggregate(features, 0D, (total, x) -> total + double(x) * x))")
    with_norm_df = targets.select(
        F.expr("bigint(id) AS other"), "features", norm.alias("length")
    )
    ranked_df = with_row_numbers(
        with_norm_df, [F.desc("length"), "other"], "site", start=0
    )
    banded_df = ranked_df.withColumn("part", F.expr(f"int(site DIV {band_rows})"))
    # Collects only one row per band.
    max_norms = [
        norm for _, norm in sorted(banded_df.groupBy("part").max("length").collect())
    ]
    unit = max(max_norms, default=0) or 1.0
    kernel = partial(_top_k_in_band, count=count, unit=unit)

    queries_df = materialize(
        queries.selectExpr("bigint(id) AS site", "features", "barred")
    )
    initial_queries_df = queries_df.selectExpr(
        "*", "double('-inf') AS floor", "0 AS part"
    )
    first_pass_df = apply_in_tiles(
        initial_queries_df,
        banded_df.filter("part = 0"),
        band_rows,
        kernel,
        _CANDIDATE_SCHEMA,
    )
    if len(max_norms) <= 1:
        return first_pass_df
    first_pass_df = materialize(first_pass_df)
    thresholds_df = first_pass_df.filter(f"rank = {count}").selectExpr(
        "site", "product AS floor"
    )
    can_improve = (
        f"floor < IF(exists(features, x -> x <> 0), double('{max_norms[1] / unit}'), 0)"
    )
    active_queries_df = (
        queries_df.join(thresholds_df, "site", "left")
        .fillna({"floor": -np.inf})
        .filter(can_improve)
    )
    upper_bounds = F.posexplode(F.lit(np.array(max_norms) / unit)).alias(
        "part", "ceiling"
    )
    probes_df = materialize(
        active_queries_df.select("*", upper_bounds)
        .filter("part > 0 AND ceiling > floor")
        .drop("ceiling")
    )
    return first_pass_df.union(
        apply_in_tiles(probes_df, banded_df, band_rows, kernel, _CANDIDATE_SCHEMA)
    )


def _top_k_in_band(
    queries: pa.Table, band: pa.Table, count: int, unit: float
) -> pa.Table:
    """Return each query's top targets above its `floor`. Queries are L2-normalized and targets scaled by 1 / `unit`."""
    targets = _to_feature_matrix(band) / unit
    upper_bounds = band["length"].to_numpy() / unit
    target_ids = band["other"].combine_chunks()
    norm_ranks = band["site"].combine_chunks()
    results = []
    for start in range(0, queries.num_rows, _SCAN_BATCH_ROWS):
        batch = queries.slice(start, _SCAN_BATCH_ROWS)
        scores, top_indices = _scan_top_k(
            batch, targets, upper_bounds, target_ids, count
        )
        rows, ranks = np.nonzero(top_indices >= 0)
        target_rows = top_indices[rows, ranks]
        matches = {
            "other": target_ids.take(target_rows),
            "place": norm_ranks.take(target_rows),
            "product": scores[rows, ranks],
        }
        results.append(
            pa.table(
                {
                    "site": batch["site"].take(rows),
                    "rank": (ranks + 1).astype(np.int32),
                    **matches,
                }
            )
        )
    return pa.concat_tables(results)


def _scan_top_k(
    queries: pa.Table,
    targets: np.ndarray,
    upper_bounds: np.ndarray,
    target_ids: pa.Array,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top inner products and their row indices in `targets`, with -1 for unfilled ranks."""
    vectors = _to_feature_matrix(queries)
    norms = np.linalg.norm(vectors, axis=1)
    vectors /= np.where(norms > 0, norms, 1)[:, None]
    excluded_ids = queries["barred"].combine_chunks()
    exclusion_query_rows = np.repeat(
        np.arange(len(vectors)), excluded_ids.value_lengths()
    )
    exclusion_target_rows = (
        pc.index_in(excluded_ids.flatten(), target_ids).fill_null(-1).to_numpy()
    )
    top_scores = np.repeat(queries["floor"].to_numpy()[:, None], count, axis=1)
    top_indices = np.full(top_scores.shape, -1)
    for start in range(0, len(targets), _SCAN_BATCH_ROWS):
        is_active = top_scores[:, -1] < upper_bounds[start] * (norms > 0)
        rows = np.flatnonzero(is_active)
        if not len(rows):
            break
        scores = vectors[rows] @ targets[start : start + _SCAN_BATCH_ROWS].T
        in_batch = (
            is_active[exclusion_query_rows]
            & (exclusion_target_rows >= start)
            & (exclusion_target_rows < start + _SCAN_BATCH_ROWS)
        )
        scores[
            np.searchsorted(rows, exclusion_query_rows[in_batch]),
            exclusion_target_rows[in_batch] - start,
        ] = -np.inf
        improved = scores.max(axis=1) > top_scores[rows, -1]
        rows = rows[improved]
        local_rows = np.arange(improved.sum())
        candidate_scores = np.hstack(
            [top_scores[rows], scores[improved].round(_DECIMALS)]
        )
        previous_indices = top_indices[rows]
        for rank in range(count):
            # `argmax` returns the first maximum, so ties go to the target with the lowest `place`.
            best = candidate_scores.argmax(axis=1)
            target_rows = np.where(
                best < count,
                previous_indices[local_rows, np.minimum(best, count - 1)],
                start + best - count,
            )
            top_scores[rows, rank] = candidate_scores[local_rows, best]
            top_indices[rows, rank] = np.where(
                top_scores[rows, rank] > -np.inf, target_rows, -1
            )
            candidate_scores[local_rows, best] = -np.inf
    return top_scores, top_indices


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(table["features"])
        .to_numpy()
        .astype(float)
        .reshape(table.num_rows, -1)
    )
