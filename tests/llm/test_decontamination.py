import random

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edit_distance,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df, physical_plan, collect_sorted
from waxledger.llm import decontamination, passage_search, queries
from waxledger.llm.decontamination import drop_contaminated, find_benchmark_passages
from waxledger.llm.passage_search import MatchConfig, PassageIndex

# Synthetic benchmark items.
BENCHMARK_ITEMS = [prose(500 + i, 40) for i in range(6)]


def benchmark(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random character insertions, deletions and substitutions to `text`."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("max_hits", [1 << 20, 300])
def test_filtered_banded_search_matches_full_alignment(monkeypatch, max_hits):
    monkeypatch.setattr(passage_search, "_MAX_HITS", max_hits)
    rng = random.Random(max_hits)
    config = MatchConfig(
        passage_chars=24, stride=10, error_rate=0.15, q=4, min_chars=12
    )

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcé", k=length))

    items = [random_text(length) for length in (5, 12, 20, 24, 25, 47)] + ["ab" * 15]
    variants = [
        apply_random_edits(rng.choice(items), rng.randint(0, 9), rng)
        for _ in range(120)
    ]
    texts = [
        random_text(rng.choice([0, 9])) + variant + random_text(rng.choice([0, 9]))
        for variant in variants
    ]
    texts += [items[3][:12], items[3][12:], "", items[1] + items[2]]
    expected = []
    for text_idx, text in enumerate(texts):
        for item_idx, item in list(enumerate(items))[1:]:
            last_start = max(len(item) - 24, 0)
            passages = [
                item[start : start + 24]
                for start in [*range(0, last_start, 10), last_start]
            ]
            distances = [
                edit_distance(passage, text, anywhere=True) for passage in passages
            ]
            if match_distances := [
                edits for edits in distances if edits <= 0.15 * len(passages[0])
            ]:
                expected.append(
                    (
                        text_idx,
                        item_idx,
                        len(match_distances) / len(passages),
                        min(match_distances),
                    )
                )
    result = PassageIndex(pa.array(items), config).search(pa.array(texts))
    assert (
        list(
            zip(
                *result.select(["text", "item", "coverage", "edits"])
                .to_pydict()
                .values()
            )
        )
        == expected
    )
    assert 40 < len(expected) < 110


def test_rejects_config_that_violates_qgram_lemma():
    with pytest.raises(ValueError, match="q small enough"):
        MatchConfig(error_rate=0.2)


@pytest.mark.parametrize(
    ("block_bytes", "broadcast"), [(1 << 20, True), (400, True), (400, False)]
)
def test_detects_exact_and_fuzzy_matches_and_keeps_clean_rows(
    spark, monkeypatch, block_bytes, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", 0)
    prefix = prose(1, 100_000) + " é "
    contaminated_rows = [
        (1, f"{prefix}{BENCHMARK_ITEMS[0]} {prose(2, 50)}"),
        (2, BENCHMARK_ITEMS[1].upper().replace(" ", " **\n")),
        (3, apply_random_edits(BENCHMARK_ITEMS[2], 12, random.Random(0))),
        (4, f"{prose(3, 20)} {BENCHMARK_ITEMS[3][70:160]} {prose(4, 20)}"),
        (None, f"{BENCHMARK_ITEMS[5]} {BENCHMARK_ITEMS[4]}"),
    ]
    clean_rows = [
        (5, BENCHMARK_ITEMS[0][:40]),
        (6, "too short"),
        *make_edge_case_rows(100),
    ]
    docs = documents(spark, contaminated_rows + clean_rows)
    edge_case_items = [
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[5]),
        (7, None),
        (8, ""),
        (9, "too short"),
    ]
    benchmark_df = benchmark(spark, [*enumerate(BENCHMARK_ITEMS[:5]), *edge_case_items])
    result_df = find_benchmark_passages(docs, benchmark_df, block_bytes=block_bytes)
    matches = {
        row.doc_id: row.matches for row in result_df.filter("contaminated").collect()
    }
    assert {
        doc_id: [match.item_id for match in rows] for doc_id, rows in matches.items()
    } == {1: [0], 2: [1], 3: [2], 4: [3], None: [None, 4]}
    assert tuple(matches[1][0]) == (
        0,
        1.0,
        0,
        len(prefix),
        len(prefix) + len(BENCHMARK_ITEMS[0].rstrip(".")),
    )
    assert 0 < matches[4][0].coverage < 0.5
    assert "Exchange" not in physical_plan(result_df)

    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
    assert sort_rows(clean_df.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_sorted(
        find_benchmark_passages(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark(spark, [])
        )
    ) == [(1, False, [])]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        (item_id, text.lower())
        for item_id, text in collect_sorted(
            queries.read_corpus_table(spark, sample_dir, "benchmark")
        )
    ]
    texts = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "documents").selectExpr(
            "doc_id", "lower(text)"
        )
    )
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert (
        collect_sorted(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "matches.item_id"
        )
        == expected
    )
