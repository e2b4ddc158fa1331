"""Centroids for partitioning vectors, fitted on a bounded sample."""

import numpy as np
import pyarrow as pa

from waxledger.operators.vectors.blocks import (
    to_vector_columns,
    to_block,
    squared_distances,
)

SAMPLES_PER_CENTROID = 16
# Added to every search radius so that rounding error never prunes a cell containing an equidistant vector.
DISTANCE_TOLERANCE = 1e-4

_MAX_DIMENSIONS = 1024
_ITERATIONS = 5


def fit_centroids(shuffled_sample: pa.Table, count: int) -> pa.Table:
    """Fit up to `count` centroids with a few k-means iterations on the most frequent dimensions of a shuffled sample."""
    sample = to_block(shuffled_sample)
    if not sample.size:
        return pa.table(to_vector_columns(np.zeros((1, 1)), np.zeros(1)))
    dimensions, frequencies = np.unique(sample.columns, return_counts=True)
    columns = np.sort(
        dimensions[np.argsort(-frequencies, kind="stable")[:_MAX_DIMENSIONS]]
    )
    matrix = sample.dense(columns)
    centroids = matrix[:count]
    for _ in range(_ITERATIONS):
        labels = ((centroids**2).sum(axis=1) - 2 * matrix @ centroids.T).argmin(axis=1)
        centroids = np.stack(
            [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pa.table(to_vector_columns(centroids, columns))


def spans(centroids: pa.Table) -> np.ndarray:
    """Return twice the pairwise centroid distances. Clamping tiny distances upward only loosens the pruning bounds."""
    block = to_block(centroids)
    return 2 * np.maximum(np.sqrt(squared_distances(block, block)), 1e-3)
