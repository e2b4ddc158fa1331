import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose, shouting
from tests.support import physical_plan, collect_sorted
from waxledger.llm import queries
from waxledger.llm.ngrams import NgramFeatures, Words
from waxledger.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    fit_likelihood_ratio,
)
from waxledger.llm.texts import WORD_PATTERN


def expected_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


@given(st.lists(st.text("ab \n\x00\x1cé", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = Words(pa.array(texts, pa.string())).hashes
    words_per_text = [re.findall(WORD_PATTERN, text) for text in texts]
    assert hashes.sizes.tolist() == [len(words) for words in words_per_text]
    pairs = set(
        zip(
            hashes.values.tolist(), (word for words in words_per_text for word in words)
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_statistics_match_reference_implementation(spark):
    phrase = prose(1, 9)
    texts = [f"{phrase} {prose(2, num_words)} {phrase}" for num_words in (41, 42)] + [
        "la " * 9,
        phrase,
        prose(3, 20),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(100)]
    docs_df = documents(spark, rows)
    result_df = apply_quality_rules(docs_df, fit_likelihood_ratio(docs_df, docs_df))
    expected = sort_rows((doc_id, *expected_statistics(text)) for doc_id, text in rows)
    assert collect_sorted(result_df, "doc_id", *STATISTICS, "base_failed") == expected
    assert [row[-1] for row in expected[1:6]] == [True, False, True, True, False]
    assert result_df.filter("base_failed AND kept OR isnan(log_ratio)").isEmpty()


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    target_df = documents(spark, [(1, "a a a b")])
    raw_df = documents(spark, [(1, "a a b b"), (2, "b b b b")])
    ratio = fit_likelihood_ratio(target_df, raw_df, NgramFeatures(word_widths=(1,)))
    a = math.log((3 + 1) / (1 + 1))
    b = math.log((1 + 1) / (3 + 1))
    assert ratio.mean(pa.array(["a a b", "b unseen", ""])) == pytest.approx(
        [(2 * a + b) / 3, b / 2, 0]
    )


def test_keeps_only_text_similar_to_target_regardless_of_length(spark):
    clean_rows = [(seed, prose(seed, 30 + 40 * seed)) for seed in range(40)]
    docs_df = documents(
        spark, [*clean_rows, *((seed, shouting(seed, 300)) for seed in range(40, 50))]
    )
    result_df = apply_quality_rules(
        docs_df,
        fit_likelihood_ratio(docs_df.filter("doc_id BETWEEN 10 AND 29"), docs_df),
    )
    assert collect_sorted(result_df.filter("kept"), "doc_id") == [
        (doc_id,) for doc_id, _ in clean_rows
    ]
    plan = physical_plan(result_df.filter("kept"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_only_base_rules_apply_when_target_is_empty(spark):
    df = documents(spark, [(1, shouting(1, 30)), (2, None)])
    empty_df = documents(spark, [])
    assert collect_sorted(
        apply_quality_rules(df, fit_likelihood_ratio(empty_df, df)), "kept"
    ) == [(False,), (True,)]
    assert apply_quality_rules(
        empty_df, fit_likelihood_ratio(empty_df, empty_df)
    ).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    df = queries.quality_verdicts(spark, sample_dir).join(
        queries.read_quality_labels(spark, sample_dir), "doc_id"
    )
    assert (
        df.filter("NOT base_failed")
        .selectExpr("avg(int(int(kept) = label))")
        .first()[0]
        >= 0.98
    )
