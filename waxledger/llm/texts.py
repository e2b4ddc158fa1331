"""Helpers for applying vectorized functions to a text column in size-bounded slices."""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from waxledger.llm.runs import RaggedArray

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Working memory is a small multiple of this size, or of the longest text if that is larger.
SLICE_BYTES = 1 << 19


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array at text boundaries into slices of at most `max_bytes`, excluding each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a contiguous string array with nulls replaced by empty strings."""
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return combined.cast(pa.string()).fill_null("")


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func`, which returns one value per text, as an Arrow UDF. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        texts = plain(texts)
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    return map_batch(text)


def to_string_list(texts: pa.Array) -> list[str]:
    """Convert to a list of Python strings, several times faster than `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def normalize_code_points(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Normalize case, punctuation and whitespace, returning each text's code points and their original offsets.

    Letters, marks and digits are lowercased and kept. Each sequence of other characters that follows them, including
    the end of the text, collapses to a single space.
    """
    lengths = pc.utf8_length(texts).to_numpy() + 1
    original = RaggedArray.of(
        np.frombuffer(
            " ".join([*to_string_list(texts), ""]).encode("utf-32-le"), np.uint32
        ),
        lengths,
    )
    code_points = _build_normalization_table().take(original.values)
    keep_mask = code_points != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    indices = np.flatnonzero(keep_mask)
    normalized = RaggedArray(
        code_points.take(indices), np.searchsorted(indices, original.bounds)
    )
    return normalized, indices - np.repeat(original.bounds[:-1], normalized.sizes)


@cache
def _build_normalization_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in characters
    )
    return np.fromiter(map(ord, normalized), np.uint32)
