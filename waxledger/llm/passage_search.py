"""Approximate search for passages of known items in texts, using a q-gram filter followed by banded alignment.

By the q-gram lemma, a passage of w characters and a substring within e edits of it share at least
w + 1 - q(e + 1) q-grams, and these lie on e + 1 adjacent diagonals. See Rasmussen, Stoye and Myers, "Efficient
q-gram Filters for Finding All Epsilon-Matches over a Given Length" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waxledger.llm.runs import RaggedArray, changes, concat_ranges
from waxledger.llm.texts import normalize_code_points

# Batch size limits for q-gram hits and passage alignments, to bound memory usage.
_MAX_HITS = 1 << 20
_MAX_ALIGNMENTS = 1 << 13
# Bands that pass the filter are verified together if they start within this many diagonals.
_BAND_STEP = 8
# An odd 32-bit hash multiplier derived from the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("text", "item", "passage", "edits", "end")]
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching an item's passages against a text, after normalizing case, punctuation and whitespace.

    Passages are sliding windows of `passage_chars` characters that start every `stride` characters, with the last
    aligned to the item's end. A shorter item is a single passage. Items under `min_chars` never match, since they could
    occur by chance. A match allows up to `error_rate` edits per passage character, rounded down.
    """

    passage_chars: int = 64
    stride: int = 16
    error_rate: float = 0.08
    q: int = 8
    min_chars: int = 16

    def __post_init__(self):
        lengths = np.arange(
            min(self.min_chars, self.passage_chars), self.passage_chars + 1
        )
        if self.stride < 1 or self.shared_qgrams(lengths).min() < 1:
            raise ValueError(
                "The stride must be positive, and q small enough that every match keeps a q-gram"
            )

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_qgrams(self, lengths: np.ndarray) -> np.ndarray:
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)


class PassageIndex:
    """A hash index of the items' q-grams. Hash collisions only add false positives, which alignment rejects."""

    def __init__(self, items: pa.Array, config: MatchConfig):
        self._matching = config
        normalized, _ = normalize_code_points(items)
        self._codes = normalized.values
        self._starts = normalized.bounds[:-1]
        self._lengths = np.maximum(normalized.sizes - 1, 0)
        self._widths = np.minimum(self._lengths, config.passage_chars)
        self._budgets, self._needed = config.edit_budget(
            self._widths
        ), config.shared_qgrams(self._widths)
        self._passages = -((self._widths - self._lengths) // config.stride) + 1
        self._max_edits = int(self._budgets.max(initial=0))

        counts = np.where(
            self._lengths >= config.min_chars, self._lengths - config.q + 1, 0
        )
        positions = concat_ranges(self._starts, counts)
        self._bits = min(len(positions).bit_length() + 5, 24)
        buckets = self._buckets(self._codes)[positions]
        order = np.argsort(buckets)
        self._item = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[order]
        self._offset = (positions[order] - self._starts[self._item]).astype(np.int32)
        self._first = np.cumsum(
            np.bincount(buckets + 1, minlength=(1 << self._bits) + 1), dtype=np.int32
        )
        self._occupied = np.diff(self._first) > 0

    def search(self, texts: pa.Array) -> pa.Table:
        """Return one row per (`text`, `item`) index pair with a matching passage, sorted by text and then item.

        `coverage` is the fraction of the item's passages that matched, and `edits` is their minimum edit distance.
        `start` and `end` are character offsets spanning the matches in the text, accurate to within the edit budget.
        """
        normalized, original_positions = normalize_code_points(texts)
        candidates = (
            regions
            for hits in self._hits(normalized)
            for regions in self._filter(normalized, *hits)
        )
        matches = [self._verify(normalized, *regions) for regions in candidates]
        aggregations = [
            ("passage", "count_distinct"),
            ("edits", "min"),
            ("end", "min"),
            ("end", "max"),
        ]
        pairs = pa.Table.from_batches(matches, _MATCH_SCHEMA).group_by(
            ["text", "item"], use_threads=False
        )
        pairs = pairs.aggregate(aggregations).sort_by(
            [("text", "ascending"), ("item", "ascending")]
        )
        text = pairs["text"].to_numpy()
        item = pairs["item"].to_numpy()
        text_bounds = normalized.bounds[text], normalized.bounds[text + 1] - 2
        return pa.table(
            {
                "text": text,
                "item": item,
                "coverage": pairs["passage_count_distinct"].to_numpy()
                / self._passages[item],
                "edits": pairs["edits_min"],
                "start": original_positions[
                    np.clip(
                        pairs["end_min"].to_numpy() - self._widths[item], *text_bounds
                    )
                ],
                "end": original_positions[
                    np.clip(pairs["end_max"].to_numpy() - 1, *text_bounds)
                ]
                + 1,
            }
        )

    def _buckets(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._matching.q + 1, 0), np.uint32)
        for offset in range(self._matching.q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes >> (32 - self._bits)

    def _hits(self, normalized: RaggedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and index entries of q-gram hits, in batches that overlap by the maximum match length."""
        buckets = self._buckets(normalized.values)
        positions = np.flatnonzero(self._occupied.take(buckets))
        entry_starts = self._first.take(buckets[positions])
        counts = self._first.take(buckets[positions] + 1) - entry_starts
        for batch in _slice_by_weight(counts, _MAX_HITS):
            overlap_end = (
                positions[batch.stop - 1]
                + self._matching.passage_chars
                + self._max_edits
            )
            batch = slice(batch.start, np.searchsorted(positions, overlap_end))
            yield np.repeat(positions[batch], counts[batch]), concat_ranges(
                entry_starts[batch], counts[batch]
            )

    def _filter(
        self, normalized: RaggedArray, positions: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text, item and first diagonal of each band with enough hits to satisfy the q-gram lemma.

        Hits are sorted by item, text and diagonal, and each hit starts a candidate band. A band that requires n hits
        passes if its nth hit is still within the edit budget of its first diagonal.
        """
        margin = int(self._lengths.max()) + self._max_edits + _BAND_STEP
        shifts = margin * (2 * np.arange(len(normalized.bounds)) + 1)
        origins = normalized.bounds + shifts - margin
        span = origins[-1]
        hit_shifts = np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, normalized.bounds))
        )
        keys = np.sort(
            self._item.take(entries) * span
            + hit_shifts
            + positions
            - self._offset.take(entries)
        )
        item = keys // span
        last_hit = np.arange(len(keys)) + self._needed.take(item) - 1
        has_enough_hits = (last_hit < len(keys)) & (
            keys.take(last_hit, mode="clip") - keys <= self._budgets.take(item)
        )
        bands = keys[has_enough_hits] // _BAND_STEP * _BAND_STEP
        item, shifted_diagonals = np.divmod(bands[changes(bands)], span)
        text = np.searchsorted(origins, shifted_diagonals, side="right") - 1
        for batch in _slice_by_weight(self._passages[item], _MAX_ALIGNMENTS):
            yield text[batch], item[batch], shifted_diagonals[batch] - shifts[
                text[batch]
            ]

    def _verify(
        self,
        normalized: RaggedArray,
        text: np.ndarray,
        item: np.ndarray,
        diagonal: np.ndarray,
    ) -> pa.RecordBatch:
        """Align each candidate item's passages to the text in its band and return matches within the edit budget."""
        counts = self._passages[item]
        passage = concat_ranges(0, counts)
        text, item, diagonal = (
            np.repeat(column, counts) for column in (text, item, diagonal)
        )
        widths = self._widths[item]
        offset = np.minimum(
            passage * self._matching.stride, self._lengths[item] - widths
        )
        patterns = self._codes.take(
            self._starts[item] + offset + np.arange(widths.max())[:, None], mode="clip"
        )
        window_starts = diagonal + offset - self._max_edits
        positions = (
            window_starts
            + np.arange(len(patterns) + _BAND_STEP + 2 * self._max_edits)[:, None]
        )
        in_bounds = (positions >= normalized.bounds[text]) & (
            positions < normalized.bounds[text + 1]
        )
        edits, ends = banded_edit_distances(
            patterns, widths, normalized.values.take(positions, mode="clip") * in_bounds
        )
        alignments = pa.record_batch(
            [text, item, passage, edits, window_starts + ends], schema=_MATCH_SCHEMA
        )
        return alignments.filter(edits <= self._budgets[item])


def banded_edit_distances(
    patterns: np.ndarray, widths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to any substring of its text window, and that substring's end offset.

    A pattern is the first `widths` code points of its column. Windows are longer by the band width, and the alignment
    is restricted to those diagonals. The computation is vectorized across columns, one pattern character at a time.
    """
    band_width = len(windows) - len(patterns)
    band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
    costs = np.zeros((band_width, len(widths)), np.int32)
    final_costs = costs.copy()
    for row, code_points in enumerate(patterns):
        deletion_costs = costs[1:] + 1
        costs += windows[row : row + band_width] != code_points
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        costs = np.minimum.accumulate(costs - band_offsets) + band_offsets
        is_last_row = widths == row + 1
        final_costs[:, is_last_row] = costs[:, is_last_row]
    return final_costs.min(axis=0).astype(np.int64), final_costs.argmin(axis=0) + widths


def _slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split into consecutive slices, each with a total weight of at most `limit` excluding its first element."""
    starts = np.flatnonzero(
        changes(np.cumsum(weights, dtype=np.int64) // limit)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(weights)])
    ]
