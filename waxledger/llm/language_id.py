"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.sampling import sample_by_label
from waxledger.llm.texts import normalize_code_points, map_texts, slice_by_bytes

# The ISO 639 code for an undetermined language.
UNDETERMINED = "und"
# Characters per compressed chunk. Without chunking, a long text would match against itself instead of the dictionary.
_CHUNK_CHARS = 2048


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content zstd dictionary per language, ordered by descending language frequency."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]

    def compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes per text (row) and dictionary (column), ignoring case and punctuation."""
        chunks = list(_pieces(texts))
        text_indices = np.array([text_index for text_index, _ in chunks], np.int64)
        sizes = np.zeros((len(texts), len(self.languages)))
        for column, compressor in enumerate(_build_compressors(self.dictionaries)):
            sizes[:, column] = np.bincount(
                text_indices,
                [len(compressor.compress(chunk)) for _, chunk in chunks],
                len(texts),
            )
        return sizes

    def choose(self, texts: pa.Array) -> pa.Array:
        """Return the best-compressing language for each text and its relative size reduction over the second best."""
        if len(self.languages) < 2:
            best = np.zeros(len(texts), np.int64)
            margin = np.full(len(texts), float(len(self.languages)))
        else:
            sizes = self.compressed_sizes(texts)
            smallest, second_smallest = np.sort(sizes)[:, :2].T
            best = sizes.argmin(axis=1)
            margin = (second_smallest - smallest) / np.maximum(second_smallest, 1)
        labels = pa.array(self.languages or [UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays(
            [labels, pa.array(margin)], ["nearest", "margin"]
        )


def fit_language_model(
    docs: DataFrame,
    dictionary_bytes: int = 1 << 16,
    max_rows: int = 2_000,
    max_bytes: int = 1 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Build a compression dictionary for each non-null `lang` from the words that occur in the most text chunks.

    Words are counted over a seeded sample of at most `max_rows` distinct texts and `max_bytes` per language. A
    language is skipped if its sample has no letters or digits. Word lists make better dictionaries than raw text,
    where a single boilerplate line can dominate the score of a short document.
    """
    sample = sample_by_label(docs, F.col("lang"), max_rows, max_bytes, seed)
    dictionaries = {}
    for language in sorted(sample, key=lambda name: (-sample[name][1], name)):
        texts = sample[language][0]
        chunks = (
            chunk
            for batch in slice_by_bytes(texts)
            for _, chunk in _pieces(texts[batch])
        )
        chunk_frequency = Counter(
            word for chunk in chunks for word in set(chunk.split())
        )
        if chunk_frequency:
            # Put frequent words last, since references to the end of a dictionary are the cheapest to encode.
            words = sorted(
                chunk_frequency,
                key=lambda word: (chunk_frequency[word], xxhash.xxh64_intdigest(word)),
            )
            dictionaries[language] = b" ".join(words)[-dictionary_bytes:]
    return LanguageModel(tuple(dictionaries), tuple(dictionaries.values()))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Predict the language of each row of `docs` from its full text, without a shuffle.

    Duplicate rows and null ids are preserved. Returns `doc_id` and:

    - `nearest`: the language that compresses the text best. Ties resolve to the more frequent language.
    - `margin`: the relative size reduction over the second-best language, from 0 to 1; 1 if there is only one language.
    - `language`: the same as `nearest`, or `und` if the margin is below `min_margin`.

    Null texts and texts without letters get `und` with a margin of 0, as do all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        lambda texts: broadcast_model.value.choose(texts),
        "text",
        "nearest string, margin double",
    )
    fallback = F.struct(
        F.lit(UNDETERMINED).alias("nearest"), F.lit(0.0).alias("margin")
    )
    result = F.when(F.col("text").rlike(r"\p{L}"), prediction).otherwise(fallback)
    language = F.when(F.col("margin") >= min_margin, F.col("nearest")).otherwise(
        UNDETERMINED
    )
    return docs.select("doc_id", F.inline(F.array(result))).withColumn(
        "language", language
    )


def _pieces(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """Normalize and chunk each text, yielding (text index, UTF-8 chunk) pairs."""
    for text_index, code_points in enumerate(normalize_code_points(texts)[0].parts()):
        text = code_points.tobytes().decode("utf-32-le")
        for start in range(0, len(text), _CHUNK_CHARS):
            yield text_index, text[start : start + _CHUNK_CHARS].encode()


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> list[zstandard.ZstdCompressor]:
    """Build one zstd compressor per dictionary.

    Short matches are enabled because they carry most of the signal. Frame headers carry none, so they are minimized.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        6,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    compressors = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors
