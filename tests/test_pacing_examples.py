import pytest

from tickwise import schemas
from tickwise.operators import pacing
from tickwise.plans import ticks
from tests.helpers import close, df, state

CONFIG = [("10:0.5:0.25:2:100",)]
TICK = "20240111040000"  # local 2024-01-10 12:00, plan day 20240108
MIDNIGHT = "20240110160000"  # local 2024-01-10 00:00


def _bwk(spark, tick, plan_rows, cons_rows, prev_rows):
    out = ticks.bwk_update(df(spark, "allocation_plan", plan_rows), df(spark, "segment_config", CONFIG),
                           df(spark, "consumption", cons_rows), state(spark, schemas.BWK_STATE, prev_rows), tick)
    return {r.job_id: r for r in out.collect()}


def test_bwk_worked_example(spark):
    plan = [(j, 10000, num, "20240108", 23, 45) for j, num in [(1, 20000), (2, 20000), (3, 4000), (4, 20000)]]
    plan.append((1, 5, 20000, "20240108", 12, 0))  # another slot of job 1: N stays 4
    cons = [(1, 10, 40, "20240111", 4, 0), (3, 10, 40, "20240111", 4, 0), (4, 10, 105, "20240111", 4, 0)]
    prev = [(j, 0, 0.8, 0.1, 5.0, 10, "20240111034500") for j in (1, 3, 4)]
    prev.append((1, 0, 0.1, 0.1, 5.0, 10, "20240111033000"))  # older snapshot is ignored
    got = _bwk(spark, TICK, plan, cons, prev)
    expect = {
        1: (60, 0.152002980, 0.694442648, 3.272708030),
        2: (100, 0.117741002, 0.894661642, 9.493218003),
        3: (60, 0.152002980, 0.0, 1.0),
        4: (-5, 0.0, 0.8, 5.0),
    }
    for j, (need, eps, theta, dual) in expect.items():
        r = got[j]
        assert r.need_sent_cnt == need and r.iscons == 10 and r.ts == TICK
        assert close(r.epsilon, eps, 1e-8) and close(r.theta, theta, 1e-8) and close(r.dual, dual, 1e-8)


def test_bwk_reset_zero_persists_and_singular(spark):
    plan = [(j, 10000, num, "20240108", 23, 45) for j, num in [(1, 20000), (2, 4000), (3, 20000), (4, 20000)]]
    cons = [(1, 10, 40, "20240110", 16, 0), (2, 10, 40, "20240110", 16, 0), (4, 10, 120, "20240110", 16, 0)]
    prev = [(1, 0, 0.8, 0.1, 5.0, 10, "20240110154500"), (2, 0, 0.8, 0.1, 5.0, 10, "20240110154500")]
    got = _bwk(spark, MIDNIGHT, plan, cons, prev)
    assert close(got[1].theta, 0.868053310, 1e-8) and close(got[1].dual, 7.578818376, 1e-8)
    assert got[2].theta == 0.0 and got[2].dual == 1.0  # exhaustion beats the reset
    got = _bwk(spark, TICK, [(1, 10000, 20000, "20240108", 23, 45), (2, 10000, 20000, "20240108", 23, 45)],
               [(1, 10, 40, "20240111", 4, 0), (2, 10, 120, "20240111", 4, 0)],
               [(1, 0, 0.0, 0.0, 1.0, 10, "20240111034500")])
    assert got[1].theta == 0.0 and got[1].dual == 1.0  # zero persists until midnight
    assert got[2].theta == 1.0 and got[2].dual is None  # singular dual is NULL


def test_bwk_target_rounds_up_and_null_num_never_exhausts(spark):
    plan = [(1, 2401, 20000, "20240108", 23, 45), (2, 10000, None, "20240108", 23, 45),
            (3, 1, 1, "20240108", 0, 0), (4, 1, 1, "20240108", 0, 0)]
    got = _bwk(spark, TICK, plan, [(2, 10, 999999, "20240111", 4, 0)], [])
    assert got[1].need_sent_cnt == 25 and close(got[1].epsilon, 0.235482005, 1e-8)
    assert close(got[1].theta, 0.809400701, 1e-8) and close(got[1].dual, 5.246609001, 1e-8)
    assert got[2].theta == 1.0 and got[2].dual is None


def _pid(spark, tick, plan_rows, cons_rows, prev_rows):
    out = ticks.pid_update(df(spark, "pacing_plan", plan_rows), df(spark, "segment_config", CONFIG),
                           df(spark, "consumption", cons_rows), state(spark, schemas.PID_STATE, prev_rows), tick)
    return {r.job_id: r for r in out.collect()}


def test_pid_worked_example(spark):
    plan = [(j, 10000, num, "20240108", 12, 0) for j, num in [(1, 20000), (2, 20000), (3, 4000), (4, 20000), (5, 20000)]]
    cons = [(1, 10, 40, "20240111", 4, 0), (3, 10, 40, "20240111", 4, 0), (4, 10, 130, "20240111", 4, 0),
            (5, 10, 40, "20240111", 4, 0)]
    prev = [(1, 3.0, 50, 0, 10, "20240111034500"), (3, 3.0, 50, 0, 10, "20240111034500"),
            (4, 3.0, 50, 0, 10, "20240111034500"), (5, 0.0, 60, 0, 10, "20240111034500")]
    got = _pid(spark, TICK, plan, cons, prev)
    expect = {1: (60, 10, 35.5), 2: (100, 100, 77.0), 3: (60, 10, 0.0), 4: (-30, -80, -32.0), 5: (60, 0, 30.0)}
    for j, (p, d, dual) in expect.items():
        assert (got[j].p_t, got[j].d_t) == (p, d) and close(got[j].dual, dual)


def test_pid_reset_and_null_target(spark):
    plan = [(1, 10000, 20000, "20240108", 0, 0), (2, None, 20000, "20240108", 0, 0)]
    cons = [(1, 10, 40, "20240110", 16, 0)]
    prev = [(1, 3.0, 50, 0, 10, "20240110154500")]
    got = _pid(spark, MIDNIGHT, plan, cons, prev)
    assert (got[1].p_t, got[1].d_t) == (60, 0) and close(got[1].dual, 32.0)
    assert got[2].p_t is None and got[2].dual is None


def test_config_must_have_five_numeric_fields(spark):
    bad = df(spark, "segment_config", [("10:0.5:0.25:2:100,20:0.1:x:0:5",)])
    with pytest.raises(Exception, match="malformed pacing config record"):
        pacing.parse_segments(bad).collect()
    good = pacing.parse_segments(df(spark, "segment_config", [(" 10:0.5:0.25:2:100 , 20:1e-6:2E-6:-1:.5",)]))
    rows = sorted(good.collect())
    assert rows[1].iscons == 20 and rows[1].kp == 1e-6 and rows[1].dual0 == -1.0 and rows[1].divisor == 0.5


def test_pacing_gap_left_join_multiplicity(spark):
    plan = df(spark, "allocation_plan", [(1, 10000, 20000, "20240108", 23, 45), (2, 10000, 20000, "20240108", 23, 45)])
    cons = df(spark, "consumption", [(1, 10, 40, "20240111", 4, 0), (1, 10, 40, "20240111", 4, 0),
                                     (2, 10, None, "20240111", 4, 0)])
    rows = ticks.bwk_gap_rows(plan, df(spark, "segment_config", CONFIG), cons, TICK).collect()
    assert sorted((r.job_id, r.consumed, r.gap) for r in rows) == [(1, 40, 60), (1, 40, 60), (2, 0, 100)]
    assert all(r.exhausted is False for r in rows)


def test_previous_state_is_newest_snapshot_strictly_before_the_tick(spark):
    plan = [(1, 10000, 20000, "20240108", 23, 45), (2, 1, 1, "20240108", 0, 0), (3, 1, 1, "20240108", 0, 0),
            (4, 1, 1, "20240108", 0, 0)]
    cons = [(1, 10, 40, "20240111", 4, 0)]
    prev = [(1, 0, 0.8, 0.1, 5.0, 10, "20240111034500"), (1, 0, 0.2, 0.1, 5.0, 10, "20240111041500")]
    got = _bwk(spark, TICK, plan, cons, prev)
    assert close(got[1].theta, 0.694442648, 1e-8)  # from 0.8, not from the later 0.2
