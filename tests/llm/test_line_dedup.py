import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import documents, prose
from tests.support import physical_plan, collect_sorted
from waxledger.llm import line_dedup, queries
from waxledger.llm.line_dedup import deduplicate_lines
from waxledger.workspace import materialize


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    """Add random typos to `line`, biased towards its start and end."""
    for _ in range(num_edits):
        pos = rng.choice([0, len(line), *[rng.randint(0, len(line))] * 3])
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check the edit distance bound by recursively trying each edit operation at the first mismatch."""
    if left == right or not max_edits:
        return left == right
    pos = next(i for i in range(len(left) + 1) if left[i : i + 1] != right[i : i + 1])
    return any(
        is_within_edit_distance(left[pos + di :], right[pos + dj :], max_edits - 1)
        for di, dj in [(1, 1), (1, 0), (0, 1)]
    )


def brute_force_line_dedup(rows, max_edits: int) -> list[tuple]:
    seen_by_length, result = defaultdict(set), []
    for doc_id, text in sorted(rows):
        output_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            if not line.strip():
                output_lines.append(line)
                continue
            if line in seen_by_length[len(line)]:
                n_exact += 1
            elif any(
                is_within_edit_distance(line, other, max_edits)
                for length in lengths
                for other in seen_by_length[length]
            ):
                n_near += 1
            else:
                output_lines.append(line)
            seen_by_length[len(line)].add(line)
        result.append(
            (doc_id, "\n".join(output_lines), text.count("\n") + 1, n_exact, n_near)
        )
    return result


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 20), (1, 250), (2, 33)])
def test_drops_only_lines_within_max_edits_of_earlier_line(spark, max_edits, longest):
    rng = random.Random(max_edits)
    bases = [
        "",
        " ",
        "a" * 16,
        "abababab",
        *(prose(length, 99)[:length] for length in (1, 3, 7, 8, 15, 24, longest)),
    ]
    lines = [add_typos(rng.choice(bases), rng.randint(0, 3), rng) for _ in range(300)]
    rows = [(40 - i, "\n".join(lines[i::60])) for i in range(60)]
    assert collect_sorted(
        deduplicate_lines(documents(spark, rows), max_edits)
    ) == brute_force_line_dedup(rows, max_edits)


def test_handles_edge_case_rows_and_very_long_lines(spark):
    long_line = prose(1, 60_000)
    two_edit_line = f"#{long_line[1:100_000]}#{long_line[100_001:]}"
    rows = [
        *[(1, "repeated row\nrepeated row")] * 2,
        (None, "without an id"),
        (2, "without an id!\n\n \t\n"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, f"{long_line[:200_000]}{long_line[200_001:]}"),
        (7, two_edit_line),
        (8, "first text\nrepeated row"),
        (8, "repeated row\nanother one"),
    ]
    assert collect_sorted(deduplicate_lines(documents(spark, rows))) == [
        (None, "without an id", 1, 0, 0),
        *[(1, "repeated row", 2, 1, 0)] * 2,
        (2, "\n \t\n", 4, 0, 1),
        (3, None, 0, 0, 0),
        (4, "", 1, 0, 0),
        (5, long_line, 1, 0, 0),
        (6, "", 1, 0, 1),
        (7, two_edit_line, 1, 0, 0),
        (8, "another one", 2, 1, 0),
        (8, "first text", 2, 1, 0),
    ]


def test_deduplicates_large_cluster_without_python_udfs_or_cross_joins(
    spark, as_if_large, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df: plans.append(physical_plan(df)) or materialize(df),
    )
    rows = [
        (doc_id, f"Page {chr(0x4E00 + doc_id)} of the same site\nThe same footer")
        for doc_id in range(20_000)
    ]
    deduped_df = deduplicate_lines(documents(spark, rows))
    assert collect_sorted(deduped_df.where("text <> ''"), "doc_id", "text") == rows[:1]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(deduped_df)]),
    )


def test_sample_line_dedup_matches_brute_force(spark, sample_dir):
    texts = collect_sorted(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.deduplicated_lines(spark, sample_dir)
    ) == brute_force_line_dedup(texts, 1)
