"""Truncated singular value decomposition of a tall sparse matrix, without centring."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.vectors.blocks import (
    CHUNK_ROWS,
    VECTOR_SCHEMA,
    to_vector_columns,
    to_block,
)
from waxledger.workspace import materialize

# With up to this many features, the Gram matrix (128 MB at most) is decomposed directly.
MAX_GRAM_FEATURES = 4096

_MIN_OVERSAMPLES = 10
MAX_ITERATIONS = 500
# Maximum residual |Gv - ev| of each eigenpair (e, v) of the Gram matrix G, relative to the largest eigenvalue.
TOLERANCE = 1e-6
# Eigenvalues below this fraction of the largest are rounding noise.
_NOISE_FLOOR = 1e-13
_DENSE_ROWS = 1024


@dataclass(frozen=True)
class SvdResult:
    """The leading `singular_values`, and the `vectors` projected onto the corresponding right singular vectors."""

    singular_values: np.ndarray
    vectors: DataFrame


def truncated_svd(
    vectors: DataFrame,
    key: str,
    num_components: int,
    seed: int = 42,
    max_gram_features: int = MAX_GRAM_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> SvdResult:
    """Reduce vectors to `num_components` dimensions, capped at the number of distinct features.

    With few features, the Gram matrix is aggregated in a single pass. Above `max_gram_features`,
    the basis stays distributed and is computed by subspace iteration, initialized from `seed`.
    In both cases `ArithmeticError` is raised if the residuals exceed `TOLERANCE`.
    Coordinates beyond the rank of the matrix are 0. `vectors` is read more than once.
    """
    features = vectors.select(F.explode("indices").alias("feature")).distinct()
    # Collect only enough features to choose the algorithm.
    feature_ids = np.sort(
        features.limit(max(max_gram_features + 1, num_components))
        .toArrow()["feature"]
        .to_numpy()
    )
    num_components = min(num_components, len(feature_ids))
    if len(feature_ids) > max_gram_features:
        return _subspace_iteration(
            vectors, key, features, num_components, seed, max_iterations
        )
    gram = _gram_matrix(vectors, feature_ids)
    eigenvalues, eigenvectors = _top_eigenpairs(gram, num_components)
    if not _has_converged(eigenvalues, ((gram @ eigenvectors) ** 2).sum(axis=0)):
        raise ArithmeticError(f"The decomposition misses its tolerance of {TOLERANCE}")
    return SvdResult(
        np.sqrt(eigenvalues),
        _multiply_by_matrix(vectors, key, feature_ids, eigenvectors),
    )


def _subspace_iteration(
    vectors: DataFrame,
    key: str,
    features: DataFrame,
    num_components: int,
    seed: int,
    max_iterations: int,
) -> SvdResult:
    """Run randomized SVD (Halko, Martinsson and Tropp, 2011). Only `width` x `width` matrices are collected."""
    width = num_components + max(num_components, _MIN_OVERSAMPLES)
    entries = materialize(
        vectors.selectExpr(
            key, "inline(arrays_zip(indices, weights)) AS (feature, weight)"
        )
    )
    random_weights_expr = f"transform(sequence(1, {width}), axis -> xxhash64(feature, axis, {seed}) / 1e19) AS weights"
    basis = features.selectExpr("feature", random_weights_expr)
    dimensions = np.arange(width)
    for iteration in range(max_iterations):
        projected = materialize(
            _multiply_by_table(entries, basis, "feature", key, width)
        )
        gram_product = materialize(
            _multiply_by_table(entries, projected, key, "feature", width)
        )
        gram_squared = _gram_matrix(gram_product, dimensions)
        # Only the initial random basis is not orthonormal.
        if iteration:
            eigenvalues, eigenvectors = _top_eigenpairs(
                _gram_matrix(projected, dimensions), num_components
            )
            if _has_converged(
                eigenvalues, (gram_squared @ eigenvectors * eigenvectors).sum(axis=0)
            ):
                return SvdResult(
                    np.sqrt(eigenvalues),
                    _multiply_by_matrix(projected, key, dimensions, eigenvectors),
                )
        squared_norms, rotation = _top_eigenpairs(gram_squared, width)
        norms = np.sqrt(np.where(squared_norms > 0, squared_norms, 1))
        basis = _multiply_by_matrix(
            gram_product, "feature", dimensions, rotation / norms
        )
    raise ArithmeticError(
        f"The decomposition misses its tolerance of {TOLERANCE} after {max_iterations} iterations"
    )


def _has_converged(eigenvalues: np.ndarray, squared_norms: np.ndarray) -> bool:
    """Check residuals against `TOLERANCE`. For a unit vector v with e = v'Gv, the squared residual is |Gv|^2 - e^2."""
    return bool(
        (
            squared_norms - eigenvalues**2
            <= (TOLERANCE * eigenvalues.max(initial=0)) ** 2
        ).all()
    )


def _top_eigenpairs(gram: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `count` eigenvalues and eigenvectors, each signed so its largest-magnitude entry is positive."""
    if not count:
        return np.zeros(0), np.zeros((len(gram), 0))
    values, vectors = np.linalg.eigh(gram)
    values = values[::-1][:count]
    vectors = vectors[:, ::-1][:, :count]
    is_significant = values > _NOISE_FLOOR * values[0]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
    return np.where(is_significant, values, 0), vectors * signs * is_significant


def _gram_matrix(vectors: DataFrame, features: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix over `features`, which must be in ascending order. Only the lower triangle is summed."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DENSE_ROWS):
                block = to_block(batch.slice(start, _DENSE_ROWS))
                active_features = np.unique(block.columns)
                matrix = block.dense(active_features)
                positions = np.searchsorted(features, active_features)
                for chunk_start in range(0, len(active_features), CHUNK_ROWS):
                    chunk_end = chunk_start + CHUNK_ROWS
                    products = np.tril(
                        matrix[:, chunk_start:chunk_end].T @ matrix[:, :chunk_end],
                        chunk_start,
                    )
                    row, column = np.nonzero(products)
                    entries = {
                        "row": positions[chunk_start + row],
                        "column": positions[column],
                        "value": products[row, column],
                    }
                    yield pa.record_batch(entries)

    sums = vectors.select("indices", "weights").mapInArrow(
        compute_partial_sums, "row bigint, column bigint, value double"
    )
    row, column, value = map(
        np.asarray, sums.groupBy("row", "column").sum("value").toArrow().columns
    )
    gram = np.zeros((len(features), len(features)))
    gram[row, column] = gram[column, row] = value
    return gram


def _multiply_by_matrix(
    vectors: DataFrame, key: str, features: np.ndarray, matrix: np.ndarray
) -> DataFrame:
    """Multiply by a matrix with one row per feature (at most `MAX_GRAM_FEATURES`), broadcast to avoid a shuffle."""
    broadcast_matrix = vectors.sparkSession.sparkContext.broadcast(matrix.T)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = to_block(batch)
            positions = np.searchsorted(features, block.columns)
            sums = [
                np.bincount(
                    block.rows, block.weights * component[positions], block.size
                )
                for component in broadcast_matrix.value
            ]
            yield pa.record_batch(
                {
                    key: batch[key],
                    **to_vector_columns(np.column_stack(sums), np.arange(len(sums))),
                }
            )

    return vectors.mapInArrow(
        multiply,
        f"{key} {vectors.schema[key].dataType.simpleString()}, {VECTOR_SCHEMA}",
    )


def _multiply_by_table(
    entries: DataFrame, factors: DataFrame, join_key: str, group_key: str, width: int
) -> DataFrame:
    """Multiply sparse matrix entries by a dense table of any size, summing over `join_key`."""
    sum_exprs = ", ".join(f"sum(weight * weights[{index}])" for index in range(width))
    product = (
        entries.join(factors, join_key)
        .groupBy(group_key)
        .agg(F.expr(f"array({sum_exprs}) AS weights"))
    )
    return product.selectExpr(
        group_key, f"sequence(0, {width - 1}) AS indices", "weights"
    )
