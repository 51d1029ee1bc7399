"""Repaired plans and stale snapshots against plain loops and hand-made tables."""

from collections import defaultdict

import pytest

from tickwise.jobs import pacing, scheduled
from tickwise.operators import quality
from tickwise.sources.tables import read_table
from tests.conftest import data_folder
from tests.helpers import df


def repaired_by_loop(rows):
    days = defaultdict(list)
    for r in rows:
        days[r.job_id, r.ds].append(r)
    out = []
    for (job, ds), part in days.items():
        cap = max((r.num for r in part if r.num is not None), default=None)
        some, latest = any(r.target_num is not None for r in part), 0
        for slot in range(96):
            hh, mm = slot // 4, slot % 4 * 15
            target = max((r.target_num for r in part if (r.hh, r.mm) == (hh, mm) and r.target_num is not None), default=None)
            latest = latest if target is None else target
            out.append((job, latest if some else None, cap, ds, hh, mm, target is None))
    return sorted(out, key=str)


def test_repaired_plans_equal_a_plain_loop_and_stay_as_they_are(spark, scratch):
    folder = data_folder("odd")
    # A day without any target, and one that begins late.
    extra = df(spark, "allocation_plan", [(-1, None, 5, "20240301", 3, 0), (-2, 7, None, "20240301", 9, 45), (-2, 4, None, "20240301", 12, 0)])
    plan = read_table(spark, folder, "allocation_plan").union(extra)
    once = quality.plan_repair(plan)
    rows = sorted(map(tuple, once.collect()), key=str)
    assert rows == repaired_by_loop(plan.collect())
    assert sorted((tuple(r)[:6] for r in quality.plan_repair(once.drop("filled")).collect()), key=str) == [r[:6] for r in rows]
    both = pacing.plan_repair(spark, folder, f"{scratch}/repaired")
    assert {r.plan for r in both.select("plan").distinct().collect()} == {"allocation_plan", "pacing_plan"}
    assert read_table(spark, f"{scratch}/repaired", "pacing_plan").count() == both.where("plan = 'pacing_plan'").count()
    with pytest.raises(Exception, match="already exists"):
        pacing.plan_repair(spark, folder, f"{scratch}/repaired")


def test_stale_rows_are_missing_surplus_and_different_ones(spark):
    schema = "job_id long, dual double, theta array<double>, n long, ts string"
    fresh = [(1, 1.0, [1.0, 2.0], 5, "a"), (2, None, None, None, "a"), (1, 100.0, [1.0], 1, "b"), (2, 1.0, [1.0, None], 1, "b"), (1, 1.0, [], 1, "c"), (2, 1.0, [1.0], 1, "d"), (1, 1.0, [3.0], 1, "e")]
    stored = [(1, 1.0 + 1e-9, [1.0, 2.0], 5, "a"), (2, None, None, None, "a"), (1, 100.000001, [1.0], 1, "b"), (2, 1.0, [1.0, None], 1, "b"), (2, 1.0, [], 1, "c"), (2, 1.0, [1.0, 1.0], 1, "d"), (1, None, [3.0], 1, "e")]
    found = scheduled.stale_rows(spark.createDataFrame(stored, schema), spark.createDataFrame(fresh, schema), ["job_id"])
    assert {r.ts: r.rows for r in found.collect()} == {"c": 2, "d": 1, "e": 1}
