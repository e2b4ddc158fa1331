"""Count BPE tokens without materializing them, as the number of initial symbols minus the number of merges."""

import json
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.texts import map_texts, to_string_list
from waxledger.llm.tokenization import (
    PLAIN_LETTERS,
    TOKEN_SLICE_BYTES,
    WordCache,
    is_literal,
    is_wordwise,
    load_tokenizer,
)

# BPE model options that affect tokenization in ways this module does not implement.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_PIECE_CACHE_SIZE = 1 << 16
_BLANK = -1


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row of `docs`, with no shuffle.

    `definition` is the content of a `tokenizers` JSON file with a BPE model. Counts match that library's, with no
    special tokens added and no truncation; a special token that appears in a text counts as one. Null and empty texts
    have 0 bytes and 0 tokens. Duplicate rows and null ids are counted like any other row.
    """
    _validate_tokenizer_settings(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_get_token_counter(broadcast_definition.value).count(texts))

    n_tokens = map_texts(count_batch, "text", "long", TOKEN_SLICE_BYTES)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


def count_merges(
    symbols: list[int],
    ranks: Sequence[Mapping[int, int]],
    merged_symbols: Sequence[int],
) -> int:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no merge applies. Return the number of merges.

    A pair's rank is `ranks[left][right]`, and it merges into `merged_symbols[rank]`. Symbols are stored in a linked
    list and candidate pairs in a heap, so even a very long word takes O(n log n). Stale heap entries, whose symbols
    have changed since they were pushed, no longer match their rank and are skipped.
    """
    heap = [
        (ranks[a][b], left)
        for left, (a, b) in enumerate(pairwise(symbols))
        if b in ranks[a]
    ]
    heapify(heap)
    # The trailing sentinel never merges, and serves as the neighbour of both the first and the last symbol.
    symbols = [*symbols, _BLANK]
    prev_index = [*range(-1, len(symbols))]
    next_index = [*range(1, len(symbols))]
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks[symbols[left]].get(symbols[right]) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = merged_symbols[rank]
        symbols[right] = _BLANK
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := ranks[symbols[prev_index[left]]].get(merged)) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks[merged].get(symbols[successor])) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens with `count_merges`, using `tokenizers` only for normalization and pre-tokenization."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        model = settings["model"]
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        # Allocate one rank table per symbol, plus an empty one for the `_BLANK` sentinel.
        self._ranks = [{} for _ in range(max(vocabulary.values()) + 2)]
        self._results = []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
            self._results.append(vocabulary[left + right])
        self._inner = {
            token: symbol for token, symbol in vocabulary.items() if len(token) == 1
        }
        self._final = {
            token[:1]: symbol
            for token, symbol in vocabulary.items()
            if token[1:] == word_suffix
        }

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._piece_tokens = lru_cache(_PIECE_CACHE_SIZE)(self._count_piece)
        self._memo = WordCache(self._count_words) if is_wordwise(settings) else None
        self._spelling = str.maketrans(
            {letter: "".join(self._pieces(letter)) for letter in PLAIN_LETTERS}
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._memo is None:
            return np.array(
                [self._count_text(text) for text in to_string_list(texts)], np.int64
            )
        counts, word_indices = self._memo.look_up(texts)
        return word_indices.sums(np.array(counts, np.int64).take(word_indices.values))

    def _count_words(
        self, alphabetic_words: list[str], other_words: list[str]
    ) -> list[int]:
        pieces = (word.translate(self._spelling) for word in alphabetic_words)
        return [*map(self._count_piece, pieces), *map(self._count_text, other_words)]

    def _count_text(self, text: str) -> int:
        segments = self._added.split(text)
        return (
            len(segments)
            - 1
            + sum(
                self._piece_tokens(piece)
                for segment in segments
                for piece in self._pieces(segment)
            )
        )

    def _pieces(self, text: str) -> list[str]:
        normalized = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)]

    def _count_piece(self, piece: str) -> int:
        symbols = [*map(self._inner.get, piece[:-1]), self._final.get(piece[-1:])]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        return len(symbols) - count_merges(symbols, self._ranks, self._results)


def _validate_tokenizer_settings(settings: dict) -> None:
    model = settings["model"]
    if (
        model.get("type") != "BPE"
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not settings.get("pre_tokenizer")
    ):
        raise ValueError(
            f"Expected a byte-pair model with a pre-tokenizer and without {', '.join(_UNSUPPORTED_OPTIONS)}"
        )
    if not all(map(is_literal, settings["added_tokens"])):
        raise ValueError("Added tokens must match literally")


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)
