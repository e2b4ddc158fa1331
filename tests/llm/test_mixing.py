import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import collect_sorted
from waxledger.llm import queries
from waxledger.llm.mixing import (
    MixConfig,
    allocate_budget,
    mix_documents,
    plan_mix,
    source_names,
    subset_sum,
)


def corpus() -> list[tuple]:
    """Generate a skewed corpus in which a third of the rows share the same source and size."""
    rng = random.Random(0)
    random_rows = [
        ("w " * rng.randint(1, 60), None, rng.choice(["a", "B", "é", None]))
        for _ in range(2_000)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*random_rows, *[("w " * 9, None, "a")] * 1_000])
    ]


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 200),
)
def test_subset_sum_finds_total_closest_to_budget(counts_by_size, budget):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    selected_counts = subset_sum(sizes, counts, budget)
    sums = {
        int(sizes @ choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_allocates_large_budget_exactly_and_preserves_size_distribution():
    sizes = np.arange(3, 20_000, 7)
    counts = np.full(2857, 10**6)
    budget = int(sizes @ counts) * 3 // 10 + 1
    selected_counts = allocate_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert np.abs(selected_counts / counts - 0.3).max() < 0.03


def test_redistributes_excess_until_no_source_exceeds_cap():
    config = MixConfig({"a": 5, "b": 2, "c": 1, None: 1, "absent": 9})
    targets = config.targets({"a": 10, "b": 100, "c": 400, None: 480, "unweighted": 10})
    assert targets == {"a": 30, "b": 300, "c": 335, None: 335, "unweighted": 0}
    assert MixConfig({"a": 1}, share=9).targets({"a": 10}) == {"a": 30}
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1}).targets({"a": 1})


def test_meets_source_targets_regardless_of_partitioning(spark, as_if_large):
    docs = documents(spark, corpus())
    assert source_names(docs) == ["B", "a", "é", None]
    config = queries.default_mix_config(docs)
    plan = plan_mix(docs, config)
    totals = plan.groupBy("source", "target").agg(
        F.sum("taken"), F.max("copies") - F.min("copies"), F.max("copies")
    )
    for _, target, sampled_size, copies_range, max_copies in totals.collect():
        assert (
            abs(sampled_size - target) <= 0.5 and copies_range <= 1 and max_copies <= 3
        )
    assert collect_sorted(
        plan_mix(documents(spark, corpus()[::-1]).repartition(5), config)
    ) == collect_sorted(plan)
    assert collect_sorted(
        plan_mix(docs, MixConfig(config.weights, seed=1))
    ) != collect_sorted(plan)


def test_resamples_edge_case_rows_as_planned_and_preserves_schema(spark):
    rows = [
        *corpus()[:50],
        *((*row, None, "odd") for row in make_edge_case_rows(5_000)),
        (-1, None, None, "wordless"),
    ]
    docs = documents(spark, rows)
    config = MixConfig({"a": 1, None: 1, "odd": 1, "wordless": 1}, share=2.5)
    plan = plan_mix(docs, config).collect()
    assert len(plan) == len(rows)
    assert all(row.copies == 0 for row in plan if row.size == 0 or row.source == "B")
    assert all(row.copies == 3 for row in plan if row.source is None)
    mixed_df = mix_documents(docs, config)
    assert mixed_df.dtypes == docs.dtypes
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_supports_custom_size_column(spark):
    docs = documents(spark, [(size, "text", None, "a") for size in (3, 5, 7, 9)])
    plan = plan_mix(docs, MixConfig({"a": 1}, share=2 / 3), size=F.col("doc_id"))
    assert collect_sorted(plan, "doc_id", "taken") == [(3, 0), (5, 0), (7, 7), (9, 9)]


def test_sample_mix_preserves_total_size(spark, sample_dir):
    per_source = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    totals = per_source.agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken")
    ).collect()
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row.size for row in totals)
    )
    assert all(
        row.size == row.source_size
        and abs(row.taken - row.target) <= 0.002 * row.target
        for row in totals
    )
