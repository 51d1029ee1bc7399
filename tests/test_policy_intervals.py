import numpy as np
import pytest

from tickwise.plans import scoring

SCORED = "impression_id long, ts string, best_arm string, template_id string, is_clicked long"


def impressions():
    """Made-up scored impressions of two batches; in the second the policy never agrees with the log."""
    draw = np.random.default_rng(4)
    rows = []
    for i in range(3000):
        shown, best = "abc"[draw.choice(3, p=[0.6, 0.3, 0.1])], "abc"[draw.integers(3)]
        rows.append((i, "20240305010000", best, shown, int(draw.random() < {"a": 0.1, "b": 0.2, "c": 0.4}[shown])))
    return rows + [(i, "20240305020000", "a", None if i % 2 else "b", i % 3 or None) for i in range(5000, 5050)]


def estimate(rows):
    """Each match weighs the inverse of how often its template was shown."""
    shown, match, click = rows
    size = np.bincount(shown, minlength=3)
    weight = match / size[shown]
    return (weight * click).sum() / weight.sum()


def test_intervals_agree_with_resampling_single_impressions(spark):
    rows = impressions()
    found = {r.ts: r for r in scoring.policy_intervals(spark.createDataFrame(rows, SCORED), draws=4000).collect()}
    first = [r for r in rows if r[1] == "20240305010000"]
    data = np.array([["abc".index(r[3]) for r in first], [r[2] == r[3] for r in first], [r[4] for r in first]])
    draw = np.random.default_rng(9)
    plain = [estimate(data[:, draw.integers(len(first), size=len(first))]) for _ in range(4000)]
    got = found["20240305010000"]
    assert got.policy_ctr == pytest.approx(estimate(data)) and got.logged_ctr == pytest.approx(data[2].mean())
    assert (got.low, got.high) == pytest.approx(tuple(np.quantile(plain, [0.025, 0.975])), abs=0.006)
    assert got.low < got.policy_ctr < got.high and got.better > 0.95


def test_estimates_equal_the_policy_value_and_repeat(spark):
    scored = spark.createDataFrame(impressions(), SCORED)
    values = sorted((r.ts, r.policy_ctr, r.logged_ctr) for r in scoring.ucb_policy_value(scored).collect())
    once = sorted(scoring.policy_intervals(scored).collect())
    for r, expected in zip(once, values, strict=True):
        assert r.ts == expected[0] and (r.policy_ctr, r.logged_ctr) == pytest.approx(expected[1:])
    assert once == sorted(scoring.policy_intervals(scored.repartition(5)).collect())
    silent = once[-1]
    assert silent.ts == "20240305020000" and (silent.policy_ctr, silent.low, silent.high, silent.better) == (None,) * 4
    assert scoring.policy_intervals(scored.where("false")).count() == 0
