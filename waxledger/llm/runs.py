"""Ragged arrays with one row per text, stored in a flat buffer so that NumPy can vectorize across texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def parts(self) -> list[np.ndarray]:
        return np.split(self.values, self.bounds[1:])[:-1]

    def sums(self, terms: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Return the per-row sums of `terms`, which must be aligned with `values`."""
        totals = np.zeros(len(self.bounds) - 1, dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            terms, self.bounds[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each sliding window of `width` values that fits within one row."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.sizes - width + 1, 0))

    def ngrams(self, width: int) -> Self:
        """Return a 64-bit hash of each n-gram of `width` values. Only the high bits are well mixed."""
        count = max(len(self.values) - width + 1, 0)
        hashes = np.full(count, width, np.uint64)
        for offset in range(width):
            hashes += self.values[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
        return RaggedArray.of(
            hashes.take(self.windows(width)), np.maximum(self.sizes - width + 1, 0)
        )

    def sets(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows.parts():
            row.sort()
        is_first_occurrence = changes(sorted_rows.values)
        is_first_occurrence[self.bounds[:-1][self.sizes > 0]] = True
        return RaggedArray.of(
            sorted_rows.values[is_first_occurrence], self.sums(is_first_occurrence)
        )

    def lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list array, optionally substituting other `values` at the same offsets."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values if values is None else values
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each pair of start and length."""
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    indices = np.repeat(starts - offsets, lengths)
    indices += np.arange(len(indices))
    return indices


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit hash in which every output bit depends on every input bit."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)
