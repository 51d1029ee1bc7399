"""Bridged feed gaps, and the scheduled run over lasting state tables."""

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tests.helpers import df
from tests.test_state_tables import _bytes, _rows
from tickwise import schemas
from tickwise.jobs import models, pacing, scheduled
from tickwise.operators import quality
from tickwise.sources.snapshots import read_state


def test_gaps_repeat_the_latest_count_of_the_pacing_day(spark):
    # Los Angeles midnight is 16:00 GMT+8 until 2024-03-10 and 15:00 from the day after.
    rows = [(1, 10, 5, "20240305", 15, 0), (1, 10, 5, "20240305", 15, 0), (1, 10, None, "20240305", 15, 15), (1, 10, 3, "20240305", 15, 30),
            (1, 10, 2, "20240305", 16, 15), (1, 10, 4, "20240305", 16, 15), (2, 20, 7, "20240311", 14, 30), (3, 20, None, "20240311", 15, 30)]
    got = quality.consumption_repair(df(spark, "consumption", rows))
    slots = {(r.job_id, r.ds, r.hh, r.mm): (r.consumed_uv_num, r.filled) for r in got.collect()}
    assert len(slots) == got.count()
    assert {k[1:]: v for k, v in slots.items() if k[0] == 1 and (k[1], k[2]) <= ("20240305", 16)} == {
        ("20240305", 15, 0): (5, False), ("20240305", 15, 15): (5, True), ("20240305", 15, 30): (3, False), ("20240305", 15, 45): (3, True),
        ("20240305", 16, 15): (4, False), ("20240305", 16, 30): (4, True), ("20240305", 16, 45): (4, True)}
    assert max(k[1:] for k in slots if k[0] == 1) == ("20240306", 15, 45)
    assert {k: v for k, v in slots.items() if k[0] > 1} == {(2, "20240311", 14, 30): (7, False), (2, "20240311", 14, 45): (7, True)}


def test_repaired_table_replaces_the_raw_one(spark, scratch):
    first = pacing.consumption_repair(spark, data_folder("odd"), f"{scratch}/a")
    again = pacing.consumption_repair(spark, f"{scratch}/a", f"{scratch}/b")
    assert first.where("filled").count() > 0 and again.where("filled").isEmpty()
    assert _rows(first.drop("filled")) == _rows(again.drop("filled"))


def test_catch_up_ends_equal_to_the_replays(spark, scratch):
    folder, start = data_folder("sf0.001"), "20240316040000"
    report = scheduled.tick_catch_up(spark, folder, start, scratch)
    rows = {(r.controller, r.ts): r for r in report.collect()}
    assert {c for c, _ in rows} == {"bwk", "pid", "linucb"} and min(t for _, t in rows) > start
    assert all(r.previous_ts < r.ts and (r.previous_ts <= start or (r.controller, r.previous_ts) in rows) for r in rows.values())
    files = _bytes(scratch)
    assert scheduled.tick_catch_up(spark, folder, start, scratch).isEmpty() and _bytes(scratch) == files
    for name, job, schema in (("bwk", pacing.bwk_replay, schemas.BWK_STATE), ("pid", pacing.pid_replay, schemas.PID_STATE),
                              ("linucb", models.linucb_replay, schemas.MODEL_STATE)):
        value = "param_theta" if name == "linucb" else "dual"
        keys = ["template_id", "ts"] if name == "linucb" else ["job_id", "iscons", "ts"]
        rounded = F.transform(value, lambda x: F.round(x, 6)) if name == "linucb" else F.round(value, 6)
        digest = lambda t: _rows(t.select(*keys, rounded.cast("string")))
        assert digest(read_state(spark, f"{scratch}/{name}", schema)) == digest(job(spark, folder))
