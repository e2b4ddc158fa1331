"""Word shingling, banded MinHash (LSH) signatures and exact Jaccard similarity of shingle sets."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.llm.ngrams import Words
from waxledger.llm.runs import RaggedArray, changes, concat_ranges, mix64

# Number of shared shingles (columns) per block of the matrix product.
_PRODUCT_COLUMNS = 4096
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two texts match if their sets of `width`-word shingles have a Jaccard similarity of at least `threshold`. A pair at
    the threshold is found with a probability of at least `recall`, and the probability increases with similarity.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    ignore_case: bool = False
    seed: int = 0

    @cached_property
    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), using the most rows that still meet `recall` to minimize false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(self.max_hashes, 0, -1):
            collision_prob = self.threshold**rows
            if 1 - (1 - collision_prob) ** (self.max_hashes // rows) >= self.recall:
                return (
                    math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
                    if collision_prob < 1
                    else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's set of 64-bit shingle hashes. A text with 1 to `width` words yields a single shingle."""
        words = Words(pc.utf8_lower(texts) if self.ignore_case else texts).hashes
        sizes = np.where(words.sizes > 0, np.maximum(words.sizes, self.width), 0)
        padded = RaggedArray.of(np.zeros(sizes.sum(), np.uint64), sizes)
        padded.values[concat_ranges(padded.bounds[:-1], words.sizes)] = words.values
        return padded.ngrams(self.width).sets()

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return a 128-bit `fingerprint` of each text's shingle set, the set's `size`, and one hash per band."""
        bands, rows = self.banding
        sets = self.shingles(texts)
        mixed = mix64(sets.values)
        non_empty = sets.sizes > 0
        hashes32 = mixed.astype(np.uint32)
        starts = sets.bounds[:-1][non_empty]
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(rows, bands), dtype=np.uint32
            )
            | 1
        )
        band_hashes = np.tile(mix64(np.arange(bands)), (len(texts), 1))
        for row in multipliers:
            min_hashes = np.column_stack(
                [
                    np.minimum.reduceat(hashes32 * multiplier, starts)
                    for multiplier in row
                ]
            )
            band_hashes[non_empty] = mix64(band_hashes[non_empty] ^ min_hashes)
        fingerprints = np.column_stack(
            [sets.sums(mixed, np.uint64), sets.sums(mix64(mixed), np.uint64)]
        )
        fields = {
            "fingerprint": pa.array(
                [fingerprint.tobytes() for fingerprint in fingerprints], pa.binary()
            ),
            "size": pa.array(sets.sizes),
            "bands": RaggedArray.of(
                band_hashes.view(np.int64).ravel(), np.full(len(texts), bands)
            ).lists(),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def consensus(self, texts: pa.Array) -> bytes:
        """Return the serialized set of shingles that occur in more than half of the texts."""
        hashes, counts = np.unique(self.shingles(texts).values, return_counts=True)
        return hashes[2 * counts > len(texts)].tobytes()

    def to_sets(self, texts: pa.Array, serialized_sets: pa.Array) -> np.ndarray:
        """Return the Jaccard similarity of each text to the corresponding serialized shingle set."""
        similarities = []
        for shingles, reference in zip(self.shingles(texts).parts(), serialized_sets):
            reference = np.frombuffer(reference.as_py(), np.uint64)
            intersection = len(np.intersect1d(shingles, reference, assume_unique=True))
            similarities.append(
                intersection / max(len(shingles) + len(reference) - intersection, 1)
            )
        return np.array(similarities, np.float64)

    def linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold, for text indices `left` (rows) and `right` (columns)."""
        sets = self.shingles(texts)
        intersection = _intersection_sizes(sets, left, right)
        union = sets.sizes[left, None] + sets.sizes[right] - intersection
        return intersection >= (self.threshold - _ROUNDING_TOLERANCE) * union


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of incidence matrices.

    Only values present in at least two sets are counted, so the result is not valid for a set paired with itself.
    """
    order = np.argsort(sets.values)
    is_first = changes(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = sets.owners[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(left), len(right)))
    for start in range(0, columns.max(initial=-1) + 1, _PRODUCT_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + _PRODUCT_COLUMNS])
        incidence = np.zeros(
            (len(sets.sizes), columns[high - 1] - start + 1), np.float32
        )
        incidence[set_indices[low:high], columns[low:high] - start] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes
