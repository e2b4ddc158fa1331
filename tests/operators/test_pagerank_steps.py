import pytest

from tests.support import make_df, physical_plan, collect_sorted
from waxledger.operators.graph import pagerank


def test_iterations_over_small_groups_do_not_shuffle_by_element(
    spark, as_if_large, monkeypatch
):
    ring = [
        (owner % 6, element) for element in range(6) for owner in (element, element + 1)
    ]
    plans = []
    original_materialize = pagerank.materialize

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(pagerank, "materialize", materialize_spy)
    scores_df = pagerank.pagerank(make_df(spark, ring, "owner bigint, element bigint"))
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        dict.fromkeys(range(6), 1 / 6)
    )
    assert "residual" in plans[-1]
    assert "hashpartitioning(element" not in plans[-1]
