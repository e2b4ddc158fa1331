"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "score",
    "kept",
    "count",
    "copies",
    "row",
    "kind",
    "lane",
    "draw",
    "label",
    "node",
    "version",
    "key",
    "line",
    "place",
    "doc",
    "matches",
    "start",
    "n_tokens",
    "payload",
    "sha1",
    "target",
    "with.dot",
)

# Synthetic inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\nsame\nsame\n \n \nsame \n",
    "x",
    "12345 67,890 !!! ### <b>|</b>",
    "It's DON'T they'RE o'clock 'tis ''s",
    "no break　wide line\x85next\x1csep\x00nul",
    "J̌ é ́a Ǆ İstanbul ΟΔΟΣ STRAẞE ÿÀ×÷",
    "日本語のテキスト 😀👩‍👩‍👧 नमस्ते दुनिया",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 5_000,
]


def prose(
    seed: int,
    words: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu za",
) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    tokens = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def shouting(seed: int, words: int) -> str:
    """Generate low-quality text: uppercase words separated by exclamation marks."""
    return "!! ".join(prose(seed, words).upper().split())


def documents(
    spark: SparkSession, rows: Sequence[Sequence], num_partitions: int = 2
) -> DataFrame:
    """Create a `DOCUMENT_SCHEMA` DataFrame with an extra column for each of the `CONFLICTING_COLUMN_NAMES`."""
    return with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA).coalesce(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows for `EDGE_CASE_TEXTS`, plus a very long text, a duplicate row and a row with a null id."""
    texts = [*EDGE_CASE_TEXTS, prose(-first_id - 1, 100_000), prose(10**6, 30)]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, prose(10**6 + 1, 30))]


def sort_rows(rows) -> list[tuple]:
    """Sort rows by all columns with nulls first, matching `collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute Levenshtein distance over the full DP table. With `anywhere`, match the closest substring of `text`."""
    costs = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs) if anywhere else costs[-1]
