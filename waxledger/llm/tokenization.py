"""Tokenizer loading and encoding, with per-word caching for tokenizers that support it."""

import json
import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waxledger.llm.runs import RaggedArray
from waxledger.llm.texts import to_string_list

Value = TypeVar("Value", int, bytes)

# Larger slices contain more repeated words, so they benefit more from deduplication.
TOKEN_SLICE_BYTES = 8 << 20
# A worker clears its word cache when the entry count or total character count exceeds these limits.
MAX_KNOWN_WORDS = 600_000
MAX_KNOWN_CHARS = 16 << 20
_RUNS_PER_CALL = 256

# Pipeline config of a tokenizer that lowercases text, drops whitespace and tokenizes each letter run independently.
_WORDWISE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin-1 letters, which that pipeline only lowercases, and the suffixes that cannot affect their tokens.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LETTERS_AND_REST = re.compile(
    f"([{PLAIN_LETTERS}]+)([{re.escape(string.punctuation + string.digits)}].*|)"
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Jobs ship it to the executors, so they do not need the file.

    A relative `name` is resolved against `directory`, which defaults to the `TOKENIZER_DIR` environment variable.
    """
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_text(
        encoding="utf-8"
    )


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_wordwise(config: dict) -> bool:
    """Return whether tokenizing word by word is guaranteed to match tokenizing the whole text."""
    return (
        all(config.get(step) == expected for step, expected in _WORDWISE_STEPS.items())
        and config["model"].get("end_of_word_suffix") == "</w>"
        and all(
            re.fullmatch(r"<\S+>", token["content"]) and is_literal(token)
            for token in config["added_tokens"]
        )
    )


def is_literal(added_token: dict) -> bool:
    """Return whether an added token is matched verbatim, regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


class WordCache(Generic[Value]):
    """Cache of per-word token counts or packed token ids for a wordwise tokenizer.

    `compute` takes a list of lowercase `PLAIN_LETTERS` runs, each a single pre-token, and a list of other strings.
    It returns their values in that order.
    """

    def __init__(self, compute: Callable[[list[str], list[str]], list[Value]]):
        self._compute = compute
        self._known: dict[str, Value] = {}
        self._known_chars = 0

    def look_up(self, texts: pa.Array) -> tuple[list[Value], RaggedArray]:
        """Return the values of the distinct words, and each text's words as indices into that list."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return self._values(to_string_list(encoded.dictionary)), RaggedArray(
            encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
        )

    def _values(self, words: list[str]) -> list[Value]:
        if len(self._known) > MAX_KNOWN_WORDS or self._known_chars > MAX_KNOWN_CHARS:
            self._known, self._known_chars = {}, 0
        cache = self._known
        values = list(map(cache.get, words))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        # Split off suffixes so that "Word," and "word." reuse the cache entries for "word", "," and ".".
        prefixes, suffixes = [], []
        for index in miss_indices:
            match = _LETTERS_AND_REST.fullmatch(words[index])
            prefixes.append(match[1].lower() if match else "")
            suffixes.append(match[2] if match else words[index])
        new_prefixes = [
            prefix for prefix in set(prefixes) if prefix and prefix not in cache
        ]
        new_suffixes = [suffix for suffix in {"", *suffixes} if suffix not in cache]
        cache.update(
            zip(
                new_prefixes + new_suffixes,
                self._compute(new_prefixes, new_suffixes),
                strict=True,
            )
        )
        self._known_chars += sum(map(len, new_prefixes + new_suffixes))
        for index, prefix, suffix in zip(miss_indices, prefixes, suffixes):
            values[index] = cache[prefix] + cache[suffix]
        return values


class Encoder:
    """Encodes texts to the same ids as the tokenizers library, packed as `id_type`, without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith("</w>")
            ]
        ] = True
        self.id_type = np.dtype("<u2" if len(self._ends_word) <= 1 << 16 else "<u4")
        self._memo = (
            WordCache(self._encode_words)
            if is_wordwise(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo is None:
            return [self._ids(text).tobytes() for text in to_string_list(texts)]
        packed_ids, word_indices = self._memo.look_up(texts)
        return pc.binary_join(
            word_indices.lists(
                pa.array(packed_ids, pa.binary()).take(word_indices.values)
            ),
            b"",
        ).to_pylist()

    def _encode_words(
        self, letter_runs: list[str], other_strings: list[str]
    ) -> list[bytes]:
        encoded_runs = [
            packed_ids
            for runs in batched(letter_runs, _RUNS_PER_CALL)
            for packed_ids in self._encode_runs(runs)
        ]
        return encoded_runs + [self._ids(text).tobytes() for text in other_strings]

    def _encode_runs(self, runs: tuple[str, ...]) -> list[bytes]:
        """Encode a batch of letter runs in one tokenizer call, then split the ids at end-of-word tokens."""
        ids = self._ids(" ".join(runs))
        packed_ids = ids.tobytes()
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        if len(end_offsets) != len(runs):
            return [self._ids(run).tobytes() for run in runs]
        return [
            packed_ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
