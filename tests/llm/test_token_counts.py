import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sort_rows, make_edge_case_rows
from tests.support import physical_plan, collect_sorted
from waxledger.llm import queries, tokenization
from waxledger.llm.token_counts import TokenCounter, count_merges, count_tokens
from waxledger.llm.tokenization import (
    Encoder,
    is_wordwise,
    load_tokenizer,
    read_tokenizer,
)

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [
    "'s",
    "'LL",
    "'",
    "the",
    "The",
    "É",
    "J",
    "̌",
    "̸",
    "Σ",
    " ",
    " ",
    "7",
    "!",
    "<",
    "<|endoftext|>",
]


@cache
def tools(name: str) -> tuple:
    definition = read_tokenizer(name)
    return load_tokenizer(definition), TokenCounter(definition), Encoder(definition)


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    a, b, c, ab, bc, aa, aaa = range(7)
    ranks = [{b: 1, a: 2}, {c: 0}, {}, {c: 3}, {}, {a: 4}, {}, {}]
    merged_ids = [bc, ab, aa, aaa, aaa]
    assert count_merges([a, b, c], ranks, merged_ids) == 1
    assert count_merges([a, a, a], ranks, merged_ids) == 2
    assert (
        count_merges([a], ranks, merged_ids) == count_merges([], ranks, merged_ids) == 0
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_counts_and_ids_match_reference_tokenizer(name, texts):
    _, counter, encoder = tools(name)
    expected = [reference_token_ids(name, text) for text in texts]
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        len(ids) for ids in expected
    ]
    packed_ids = encoder.encode(pa.array(texts, pa.string()))
    assert [
        np.frombuffer(ids, encoder.id_type).tolist() for ids in packed_ids
    ] == expected


def test_word_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_KNOWN_WORDS", 2)
    assert [is_wordwise(json.loads(read_tokenizer(name))) for name in TOKENIZERS] == [
        True,
        False,
    ]
    for text in filter(None, EDGE_CASE_TEXTS):
        counts = tools(TOKENIZERS[0])[1].count(pa.array(["", text])[1:])
        assert counts.tolist() == [len(reference_token_ids(TOKENIZERS[0], text))]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, name):
    rows = make_edge_case_rows(0)
    counts_df = count_tokens(documents(spark, rows), read_tokenizer(name))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in rows
    ]
    assert collect_sorted(counts_df) == sort_rows(expected)
    assert "Exchange" not in physical_plan(counts_df)


def test_rejects_tokenizer_with_byte_fallback(spark):
    definition = json.loads(read_tokenizer(TOKENIZERS[0]))
    definition["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(documents(spark, []), json.dumps(definition))


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    texts = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len(reference_token_ids(queries.TOKENIZER, text)))
        for doc_id, text in texts
    ]
    actual = collect_sorted(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == [
        (doc_id, count, count > 2048) for doc_id, count in expected_counts
    ]
