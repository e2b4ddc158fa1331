"""NumPy helpers for processing a bounded block of sparse vectors within a task.

Each vector is a row with two list columns: `indices` (its dimensions, in ascending order) and `weights`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VECTOR_SCHEMA = "indices array<bigint>, weights array<double>"

# Maximum number of dimensions to densify at once, regardless of vocabulary size.
_CHUNK_COLUMNS = 1024
# Maximum number of rows in intermediate matrices, regardless of Spark's batch size.
CHUNK_ROWS = 256


class Block(NamedTuple):
    """A block of `size` sparse vectors in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix restricted to the dimensions in `columns`, which must be sorted ascending."""
        mask = np.isin(self.columns, columns)
        matrix = np.zeros((self.size, len(columns)))
        matrix[self.rows[mask], np.searchsorted(columns, self.columns[mask])] = (
            self.weights[mask]
        )
        return matrix

    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, self.weights**2, minlength=self.size)

    def strip(self, rows: slice) -> "Block":
        """Return a contiguous slice of rows as a new block."""
        entries = slice(*np.searchsorted(self.rows, [rows.start, rows.stop]))
        return Block(
            rows.stop - rows.start,
            self.rows[entries] - rows.start,
            self.columns[entries],
            self.weights[entries],
        )


def to_block(vectors: pa.Table | pa.RecordBatch) -> Block:
    rows = np.repeat(
        np.arange(vectors.num_rows), pc.list_value_length(vectors["indices"]).to_numpy()
    )
    columns, weights = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("indices", "weights")
    )
    return Block(vectors.num_rows, rows, columns, weights)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_masked_list_array(mask: np.ndarray, values: pa.Array) -> pa.Array:
    """Build one Arrow list per row of the boolean `mask` from the `values` of its true entries, in row-major order."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_vector_columns(matrix: np.ndarray, columns: np.ndarray) -> dict[str, pa.Array]:
    """Convert a dense matrix over the dimensions in `columns` to `indices` and `weights` arrays."""
    return {
        "indices": to_list_array(np.tile(columns.astype(np.int64), (len(matrix), 1))),
        "weights": to_list_array(matrix),
    }


def squared_distances(left: Block, right: Block) -> np.ndarray:
    """Return pairwise squared Euclidean distances as a matrix of shape `(left.size, right.size)`."""
    sq_distances = np.add.outer(left.squared_lengths(), right.squared_lengths()).astype(
        float, copy=False
    )
    shared_dims = np.intersect1d(left.columns, right.columns)
    for start in range(0, len(shared_dims), _CHUNK_COLUMNS):
        chunk_dims = shared_dims[start : start + _CHUNK_COLUMNS]
        doubled_right = right.dense(chunk_dims).T
        doubled_right *= 2
        for rows in _iter_chunk_slices(left.size):
            sq_distances[rows] -= left.strip(rows).dense(chunk_dims) @ doubled_right
    return np.maximum(sq_distances, 0, out=sq_distances)


def iter_distance_chunks(
    left: Block, right: Block
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield `squared_distances` in row chunks, as (row slice of `left`, distance matrix) pairs."""
    shared_dims = np.intersect1d(left.columns, right.columns)
    if len(shared_dims) > _CHUNK_COLUMNS:
        yield from (
            (rows, squared_distances(left.strip(rows), right))
            for rows in _iter_chunk_slices(left.size)
        )
        return
    doubled_right = right.dense(shared_dims).T
    right_sq_norms = right.squared_lengths()
    doubled_right *= 2
    for rows in _iter_chunk_slices(left.size):
        chunk = left.strip(rows)
        sq_distances = np.add.outer(chunk.squared_lengths(), right_sq_norms).astype(
            float, copy=False
        )
        sq_distances -= chunk.dense(shared_dims) @ doubled_right
        yield rows, np.maximum(sq_distances, 0, out=sq_distances)


def _iter_chunk_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, min(start + CHUNK_ROWS, size))
        for start in range(0, size, CHUNK_ROWS)
    )
