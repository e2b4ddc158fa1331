"""Quality rules based on text statistics and a hashed n-gram likelihood ratio between trusted and raw text.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023). Here it is averaged over a text's n-grams and compared to a fixed threshold, so selection is deterministic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.llm.ngrams import NgramFeatures, Words
from waxledger.llm.runs import RaggedArray, changes, mix64
from waxledger.llm.texts import map_texts, plain, slice_by_bytes
from waxledger.workspace import materialize

FEATURES = NgramFeatures(byte_widths=(3,), shape_widths=(1, 2))
# Characters that are common in markup, tables and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8
# Broadcast up to this many ids (32 MB). Larger id sets fall back to a shuffle join.
MAX_BROADCAST_IDS = 4_000_000

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class LikelihoodRatio:
    """`log P(bucket | target) - log P(bucket | raw)` for every bucket of `features`."""

    features: NgramFeatures
    log_ratios: np.ndarray

    def mean(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio in nats per n-gram, or 0 if it has no n-grams."""
        total = np.zeros(len(texts))
        count = np.zeros(len(texts))
        for buckets in self.features.buckets(texts):
            total += buckets.sums(self.log_ratios.take(buckets.values), np.float64)
            count += buckets.sizes
        return total / np.maximum(count, 1)


def select_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `selected_ids`, such as the trusted subset of a corpus."""
    ids = materialize(selected_ids.select("doc_id").distinct())
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids,
        "doc_id",
        "left_semi",
    )


def fit_likelihood_ratio(
    target: DataFrame,
    raw: DataFrame,
    features: NgramFeatures = FEATURES,
    prior: float = 1.0,
) -> LikelihoodRatio:
    """Fit the ratio from the n-gram counts of `text` in both tables. Only bucket totals are shuffled and collected.

    Each bucket's target count is divided by its raw count rescaled to the target's size, with `prior` added to both
    for smoothing. This shrinks the log ratios of rare buckets toward 0. If either table is empty, all are 0.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.size, np.int64)
        for batch in batches:
            texts = plain(batch["text"])
            for chunk in slice_by_bytes(texts):
                for buckets in features.buckets(texts[chunk]):
                    np.add.at(totals, buckets.values, 1)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": totals[nonzero_buckets]})

    def collect_bucket_counts(docs: DataFrame) -> np.ndarray:
        partial_counts = docs.select("text").mapInArrow(
            count_partition, "bucket long, n long"
        )
        counts = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        return np.bincount(
            counts["bucket"].to_numpy(), counts["n"].to_numpy(), features.size
        )

    target_counts = collect_bucket_counts(target)
    raw_counts = collect_bucket_counts(raw)
    expected_counts = (
        raw_counts * (target_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else target_counts
    )
    return LikelihoodRatio(
        features, np.log((target_counts + prior) / (expected_counts + prior))
    )


def apply_quality_rules(
    docs: DataFrame,
    ratio: LikelihoodRatio,
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return quality statistics and flags for each row of `docs`, including duplicates and null ids, with no shuffle.

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters in `SYMBOLS`).
    - `n_dup_lines`: non-blank lines that duplicate an earlier line of the text.
    - `n_repeat_words`: words covered by an eight-word window that occurs more than once in the text.
    - `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of them repeated.
    - `kept`: passes the base rules, and `log_ratio` is at least `min_log_ratio`. Text similar to the target scores
      0 or more on average, so the default threshold is slightly below 0.

    A null text is treated as empty: all its statistics are 0 and it fails. Long texts are not truncated.
    """
    broadcast_ratio = docs.sparkSession.sparkContext.broadcast(ratio)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [*_compute_statistics(texts), broadcast_ratio.value.mean(texts)],
            [*STATISTICS, "log_ratio"],
        )

    schema = ", ".join([*(f"{name} long" for name in STATISTICS), "log_ratio double"])
    metrics = docs.select(
        "doc_id", F.inline(F.array(map_texts(compute_metrics, "text", schema)))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passed = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = Words(texts)
    utf8_bytes = words.bytes.values
    is_char_start = (utf8_bytes & 0xC0) != 0x80
    encoded_texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [
        words.hashes.sizes,
        words.bytes.sums(words.in_word & is_char_start),
        words.bytes.sums(_IS_SYMBOL.take(utf8_bytes)),
        np.fromiter(map(_count_duplicate_lines, encoded_texts), np.int64, len(texts)),
        _count_repeated_words(words.hashes),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    ngrams = words.ngrams(REPEAT_WINDOW)
    keys = ngrams.values + np.repeat(mix64(np.arange(len(ngrams.sizes))), ngrams.sizes)
    order = np.argsort(keys)
    is_duplicate = ~changes(keys[order])
    is_duplicate[:-1] |= is_duplicate[1:]
    starts = words.windows(REPEAT_WINDOW)[order[is_duplicate]]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return words.sums(is_covered)
