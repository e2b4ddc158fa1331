"""Vectorized word tokenization and hashed n-gram features over bytes, words and word shapes."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waxledger.llm.runs import RaggedArray, changes, concat_ranges, mix64

# Word shapes distinguish uppercase, lowercase and digits, and preserve punctuation. Non-ASCII bytes map to lowercase.
_SHAPE_SOURCE_BYTES = (
    string.ascii_uppercase + string.digits + string.ascii_lowercase
).encode() + bytes(range(128, 256))
_BYTE_SHAPES = np.array(
    list(bytes.maketrans(_SHAPE_SOURCE_BYTES, b"A" * 26 + b"0" * 10 + b"a" * 154)),
    np.uint64,
)
_MAX_SHAPE_LENGTH = 12


class Words:
    """A batch of texts tokenized on ASCII whitespace, using byte offsets to avoid allocating a string per word."""

    def __init__(self, texts: pa.Array):
        delimited = pc.binary_join_element_wise(texts, "", " ")
        sizes = pc.binary_length(delimited).to_numpy()
        data = np.frombuffer(delimited.buffers()[2] or b"", np.uint8, sizes.sum())
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.bytes = RaggedArray.of(data, sizes)
        self.in_word = in_word
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.bytes.bounds)

    @cached_property
    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        padded = np.concatenate([self.bytes.values, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = RaggedArray.of(
            concat_ranges(0, chunk_counts) << 3, chunk_counts
        )
        remaining_bytes = np.repeat(self.lengths, chunk_counts) - chunk_offsets.values
        excess_bits = (np.maximum(8 - remaining_bytes, 0) << 3).astype(np.uint64)
        chunks = (
            windows[np.repeat(self.starts, chunk_counts) + chunk_offsets.values]
            << excess_bits
        )
        return RaggedArray(
            chunk_offsets.sums(mix64(chunks ^ mix64(remaining_bytes)), np.uint64),
            self.bounds,
        )

    @cached_property
    def shapes(self) -> RaggedArray:
        """Hash each word's capped length, its first and last byte classes, and whether it repeats the previous word."""
        first, last = (
            _BYTE_SHAPES[self.bytes.values[offsets]]
            for offsets in (self.starts, self.starts + self.lengths - 1)
        )
        is_run_start = changes(self.hashes.values) | changes(self.hashes.owners)
        length = np.minimum(self.lengths, _MAX_SHAPE_LENGTH).astype(np.uint64)
        return RaggedArray(
            mix64(first << 24 | last << 16 | length << 1 | is_run_start), self.bounds
        )


@dataclass(frozen=True)
class NgramFeatures:
    """Feature hashing for n-grams of the given widths. All n-gram types share the same `2 ** bits` buckets."""

    byte_widths: tuple[int, ...] = ()
    word_widths: tuple[int, ...] = ()
    shape_widths: tuple[int, ...] = ()
    bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.bits

    def buckets(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the bucket indices of each text's n-grams, one array per n-gram type and width."""
        words = Words(texts)
        widths_by_type = {
            "bytes": self.byte_widths,
            "hashes": self.word_widths,
            "shapes": self.shape_widths,
        }
        for ngram_type, widths in widths_by_type.items():
            for width in widths:
                hashes, bounds = getattr(words, ngram_type).ngrams(width)
                hashes >>= 64 - self.bits
                yield RaggedArray(hashes.view(np.int64), bounds)

    def indicators(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct bucket indices of each text."""
        feature_groups = list(self.buckets(texts))
        sizes = sum(group.sizes for group in feature_groups)
        merged = RaggedArray.of(np.empty(sizes.sum(), np.int32), sizes)
        write_offsets = merged.bounds[:-1].copy()
        for group in feature_groups:
            merged.values[concat_ranges(write_offsets, group.sizes)] = group.values
            write_offsets += group.sizes
        return merged.sets()
