"""State tables that last over calls, and the schemas of what jobs write and read back."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from tickwise import schemas
from tickwise.jobs import models, pacing
from tickwise.plans import scoring


def _bytes(path):
    return {os.path.join(d, f): open(os.path.join(d, f), "rb").read() for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job, state", [(pacing.bwk_update, "dual"), (pacing.pid_update, "dual"), (models.linucb_update, "param_theta")])
def test_ticks_follow_each_other_in_one_table(spark, scratch, job, state):
    folder, path = data_folder("sf0.01"), f"{scratch}/state"
    tick = "20240306090000"
    rows = _rows(job(spark, folder, tick, state=path))
    second = job(spark, folder, state=path)
    after = second.first().ts
    assert after == ("20240306100000" if job is models.linucb_update else "20240306091500") and second.where(F.col(state).isNotNull()).count() > 0
    kept = {k: v for k, v in _bytes(path).items() if f"ts={after}" in k}
    assert _rows(job(spark, folder, tick, state=path)) == rows
    assert {k: v for k, v in _bytes(path).items() if f"ts={after}" in k} == kept
    alone = job(spark, folder, after)
    assert _rows(alone) != _rows(second) or job is not models.linucb_update


def test_model_backfill_equals_a_full_replay(spark, scratch):
    folder, path, start = data_folder("sf0.001"), f"{scratch}/models", "20240308040000"
    full = {(r.template_id, r.ts): r.param_theta for r in models.linucb_replay(spark, folder, state=path).collect()}
    before = {k: v for k, v in _bytes(path).items() if k.split("ts=")[1] < start}
    again = {(r.template_id, r.ts): r.param_theta for r in models.linucb_backfill(spark, folder, start, state=path).collect()}
    assert again.keys() == full.keys() and {k: v for k, v in _bytes(path).items() if k.split("ts=")[1] < start} == before
    assert all(a == b or max(abs(x - y) for x, y in zip(a, b)) < 1e-9 for k in full for a, b in [(full[k], again[k])])


def test_pacing_backfill_keeps_earlier_snapshots(spark, scratch):
    folder, start = data_folder("sf0.001"), "20240316040000"
    full = _rows(pacing.pacing_backfill(spark, folder, start, state=scratch))
    before = {k: v for k, v in _bytes(scratch).items() if k.split("ts=")[1] < start}
    assert _rows(pacing.pacing_backfill(spark, folder, start, state=scratch)) == full
    assert before and {k: v for k, v in _bytes(scratch).items() if k.split("ts=")[1] < start} == before


def test_ingested_feedback_keeps_its_types(spark):
    assert [(f.name, f.dataType) for f in models.feedback_ingest(spark, data_folder("sf0.001")).schema] == [
        (f.name, f.dataType) for f in schemas.INGESTED_FEEDBACK]


def test_policy_estimate_allows_for_uneven_logging(spark):
    # Made up for the test: the policy picks each template for half of the contexts; a is logged nine times as often.
    rows = [("t", t, t, int(i < clicks)) for t, n, clicks in (("a", 900, 90), ("b", 100, 50)) for i in range(n)]
    got = scoring.ucb_policy_value(spark.createDataFrame(rows, "ts string, template_id string, best_arm string, is_clicked bigint")).first()
    assert got.logged_ctr == pytest.approx(0.14) and got.policy_ctr == pytest.approx(0.3) and got.effective == pytest.approx(360)
