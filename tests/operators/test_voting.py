import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support import make_df, collect_sorted
from waxledger.operators import voting

SIGNALS = "item bigint, signal string"
TARGETS = "item bigint, target string"


def test_votes_of_shared_signal_are_not_replicated_per_item(spark):
    signals_df = make_df(spark, [(item, "everywhere") for item in range(300)], SIGNALS)
    model = voting.fit_voting_model(
        signals_df,
        make_df(spark, [(item, f"t{item:03}") for item in range(300)], TARGETS),
    )
    assert signals_df.join(model.ballots, "signal").toArrow().nbytes < 300 * 100
    assert collect_sorted(voting.predict_top_targets(signals_df, model, 2)) == [
        (item, ["t000", "t001"]) for item in range(300)
    ]


@pytest.mark.parametrize("common_ballots", [0, 5, 1000])
def test_predictions_are_independent_of_broadcast_limit(
    spark, monkeypatch, common_ballots
):
    rng = random.Random(1)
    targets = {item: f"t{item % 7 * item % 11}" for item in range(150)}
    signals = {(rng.randrange(200), f"s{rng.randrange(60)}") for _ in range(500)} | {
        (999, f"s{n}") for n in range(60)
    }
    target_counts = Counter(targets.values())
    cooccurrences = defaultdict(Counter)
    scores = defaultdict(Counter)
    for item, signal in signals:
        cooccurrences[signal].update([targets[item]] if item in targets else [])
    for item, signal in signals:
        for target, count in cooccurrences[signal].items():
            scores[item][target] += math.ceil(
                count * (1e6 / (cooccurrences[signal].total() + voting.PRIOR_SIGHTINGS))
            )
    expected = [
        (
            item,
            sorted(
                target_counts, key=lambda t: (-scores[item][t], -target_counts[t], t)
            )[:3],
        )
        for item in sorted(scores)
    ]

    monkeypatch.setattr(voting, "_COMMON_CELLS", common_ballots * len(target_counts))
    signals_df = make_df(spark, sorted(signals), SIGNALS)
    model = voting.fit_voting_model(
        signals_df, make_df(spark, list(targets.items()), TARGETS)
    )
    assert collect_sorted(voting.predict_top_targets(signals_df, model, 3)) == expected
