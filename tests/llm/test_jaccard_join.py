import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests import brute_force
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import collect_sorted
from waxledger.llm import queries
from waxledger.llm.jaccard_join import drop_near_duplicates, jaccard_join
from waxledger.llm.minhash import SimilarityConfig
from waxledger.llm.texts import WORD_PATTERN


def mutate_words(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = f"other{rng.random()}"
    return " ".join(words)


def shingles(words: list[str]) -> set[str]:
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    }


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(rows) -> list[tuple]:
    words_by_id = {
        doc_id: re.findall(WORD_PATTERN, text or "")
        for doc_id, text in rows
        if doc_id is not None
    }
    shingle_sets = {
        doc_id: shingles(words) for doc_id, words in words_by_id.items() if words
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    cluster_ids = brute_force.components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, cluster_ids.get(doc_id, doc_id), degrees[doc_id])
        for doc_id in sorted(words_by_id)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a dense cluster, a transitive chain, exact duplicates, a shared passage and pairs around the threshold."""
    rng = random.Random(0)
    base_text = prose(1, 150)
    boundary_words = prose(2, 14).split()
    chain = [prose(3, 80)]
    for _ in range(12):
        chain.append(mutate_words(chain[-1], 1, rng))
    texts = [
        *(mutate_words(base_text, rng.randint(0, 4), rng) for _ in range(120)),
        *chain,
        *[prose(4, 40), "Too short.", " Too\nshort. ", "", None] * 15,
        *(f"{prose(5, 60)} {prose(100 + seed, 10)}" for seed in range(30)),
        *(
            " ".join(words)
            for words in (boundary_words, boundary_words[:12], boundary_words[3:])
        ),
    ]
    rng.shuffle(texts)
    edge_case_rows = make_edge_case_rows(1_000)
    return [
        *enumerate(texts, -20),
        *edge_case_rows,
        (2_000, mutate_words(edge_case_rows[-4][1], 500, rng)),
    ]


def test_lsh_banding_meets_target_recall_at_threshold():
    bands, rows_per_band = SimilarityConfig().banding
    assert (
        1 - (1 - 0.8**rows_per_band) ** bands
        >= 0.9999
        > 1 - (1 - 0.8**rows_per_band) ** (bands - 1)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(max_hashes=3).signatures(pa.array(["text"]))


def test_band_collision_rate_at_threshold_matches_target_recall():
    config = SimilarityConfig(recall=0.9)
    texts = [prose(seed, 104) for seed in range(2_000)]
    full_bands, truncated_bands = (
        config.signatures(pa.array(batch)).field("bands").to_pylist()
        for batch in (texts, [text.split(maxsplit=20)[-1] for text in texts])
    )
    assert (
        0.88
        <= sum(not set(a).isdisjoint(b) for a, b in zip(full_bands, truncated_bands))
        / len(texts)
        <= 0.94
    )


@pytest.mark.parametrize("block_nodes", [256, 16])
def test_clusters_and_link_counts_match_brute_force(
    spark, as_if_large, side_by_side, rows, block_nodes
):
    result_df = side_by_side(
        lambda block_nodes: jaccard_join(
            documents(spark, rows), block_nodes=block_nodes
        )
    )
    assert collect_sorted(result_df) == brute_force_clusters(rows)


def test_keeps_lowest_id_per_cluster_and_preserves_schema(spark, rows):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, block_nodes=16)
    assert deduped_df.dtypes == docs.dtypes
    canonical_ids = [
        (doc_id,)
        for doc_id, cluster_id, _ in brute_force_clusters(rows)
        if doc_id == cluster_id
    ]
    assert collect_sorted(deduped_df, "doc_id") == [(None,), *canonical_ids]


def test_keeps_one_text_per_duplicate_id(spark):
    docs = documents(
        spark,
        [(1, prose(1, 30)), (1, prose(2, 30)), (2, prose(1, 30)), (3, prose(2, 30))],
    )
    assert collect_sorted(drop_near_duplicates(docs), "text") == sorted(
        [(prose(1, 30),), (prose(2, 30),)]
    )


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(texts)
