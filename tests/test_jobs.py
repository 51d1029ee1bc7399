import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.jobs import pacing as pacing_jobs
from tickwise.operators import quality, ridge
from tickwise.plans import replay, ticks
from tickwise.sources.snapshots import read_state, write_snapshot, write_snapshots
from tickwise.sources.tables import read_table
from tests.conftest import data_folder
from tests.test_replay import _compare


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[os.path.relpath(p, path)] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


def test_rerunning_a_tick_rewrites_the_same_snapshot(spark, scratch):
    folder = data_folder("sf0.01")

    def t(name):
        return read_table(spark, folder, name)

    path = f"{scratch}/bwk"
    for tick in ["20240305120000", "20240305121500", "20240305120000"]:
        state = read_state(spark, path, schemas.BWK_STATE).unionByName(t("bwk_prior"))
        write_snapshot(ticks.bwk_update(t("allocation_plan"), t("segment_config"), t("consumption"), state, tick),
                       path, tick)
    got = read_state(spark, path, schemas.BWK_STATE)
    assert sorted(r.ts for r in got.select("ts").distinct().collect()) == ["20240305120000", "20240305121500"]
    first = ticks.bwk_update(t("allocation_plan"), t("segment_config"), t("consumption"), t("bwk_prior"),
                             "20240305120000").toPandas()
    _compare(got.where(F.col("ts") == "20240305120000").toPandas(), first, ["job_id", "iscons", "ts"],
             ["need_sent_cnt", "theta", "epsilon", "dual"])


def test_backfill_rewrites_only_later_snapshots_and_equals_full_replay(spark, scratch):
    folder = data_folder("sf0.001")
    plan, config, cons = (read_table(spark, folder, n) for n in ("pacing_plan", "segment_config", "consumption"))
    prior = read_table(spark, folder, "pid_prior")
    span = replay.consumption_span_ticks(cons)
    full = replay.pid_replay(plan, config, cons, prior, span)
    path = f"{scratch}/pid"
    write_snapshots(full, path)
    start = "20240308040000"
    before = {k: v for k, v in _files(path).items() if k.split("/")[0] < f"ts={start}"}
    last = span.agg(F.max("ts")).first()[0]
    pacing_jobs.backfill(plan, config, cons, prior, path, schemas.PID_STATE, replay.pid_replay, start, last)
    after = _files(path)
    assert all(after[k] == v for k, v in before.items())
    _compare(read_state(spark, path, schemas.PID_STATE).toPandas(), full.toPandas(), ["job_id", "iscons", "ts"],
             ["dual", "p_t", "d_t"])


def test_richer_context_model_is_consistent(spark):
    from tickwise.jobs import models as model_jobs
    got = model_jobs.model_high_dim(spark, data_folder("sf0.001")).collect()
    assert len(got) > 1 and any(r.template_id == "ALL" for r in got)
    for r in got:
        a = np.array(r.param_a).reshape(6, 6)
        ainv = np.array(r.param_ani).reshape(6, 6)
        assert np.allclose(a, a.T) and np.allclose(a @ ainv, np.eye(6), atol=1e-8)
        assert np.allclose(ainv @ np.array(r.param_b), np.array(r.param_theta), rtol=1e-9, atol=1e-12)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    folder = data_folder("sf0.01")
    from tickwise.jobs import models as model_jobs
    jobs = [pacing_jobs.tick_clock, pacing_jobs.consumption_gaps, pacing_jobs.pacing_daily_summary,
            model_jobs.late_feedback, model_jobs.arm_click_rates]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            out.append([sorted(tuple(str(v) for v in r) for r in job(spark, folder).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out[0] == out[1]


def test_approximate_quartiles_are_within_one_percent_of_rank(spark):
    folder = data_folder("sf0.01")
    fb = read_table(spark, folder, "feedback")
    got = quality.approx_feature_quantiles(fb).toPandas()
    vals = quality.feedback_ingest(fb).where("valid").select("template_id", "f1", "f2").toPandas()
    checked = 0
    for r in got.itertuples():
        v = np.sort(vals[vals.template_id.isna()][r.feature].to_numpy() if r.template_id is None
                    else vals[vals.template_id == r.template_id][r.feature].to_numpy())
        assert len(v) == r.n
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo, hi = np.searchsorted(v, est, "left"), np.searchsorted(v, est, "right")
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
        checked += 1
    assert checked > 100


def test_ingest_splits_rows_into_valid_and_quarantine(spark):
    from tickwise.jobs import models as model_jobs
    folder = data_folder("odd")
    out = model_jobs.feedback_ingest(spark, folder)
    fb = read_table(spark, folder, "feedback")
    assert out.count() == fb.count()
    assert out.where("valid").count() == ridge.design_rows(fb).count()
    bad = out.where(~F.col("valid"))
    assert bad.where(F.col("f1").isNotNull() | F.col("f2").isNotNull()).count() == 0
    assert set(r.clicked for r in out.select("clicked").distinct().collect()) <= {0, 1}


def test_pacing_update_agrees_with_the_two_controllers(spark):
    folder = data_folder("sf0.01")
    tick = "20240306093000"
    got = pacing_jobs.pacing_update(spark, folder, tick).toPandas()
    t = {n: read_table(spark, folder, n) for n in ("allocation_plan", "pacing_plan", "segment_config", "consumption",
                                                   "bwk_prior", "pid_prior")}
    b = ticks.bwk_update(t["allocation_plan"], t["segment_config"], t["consumption"], t["bwk_prior"], tick).toPandas()
    p = ticks.pid_update(t["pacing_plan"], t["segment_config"], t["consumption"], t["pid_prior"], tick).toPandas()
    want = b.rename(columns={"dual": "bwk_dual"})[["job_id", "iscons", "theta", "epsilon", "bwk_dual"]].merge(
        p.rename(columns={"dual": "pid_dual"})[["job_id", "iscons", "p_t", "d_t", "pid_dual"]],
        on=["job_id", "iscons"], how="outer")
    assert len(got) == len(want) > 0
    _compare(got, want, ["job_id", "iscons"], ["theta", "epsilon", "bwk_dual", "p_t", "d_t", "pid_dual"])


def test_feedback_is_spread_by_impression_before_it_is_sorted(spark):
    rows = [(1, "a:b", "1,2", 0, "2024-03-05 07:00:00", "20240305080000"), (1, "a:b", "1,2", 1, "2024-03-05 07:00:00", "20240305070000"),
            (2, None, None, None, "2024-03-05 07:00:00", "20240305070000")]
    feedback = spark.createDataFrame(rows, "impression_id long, template_id string, feature string, is_clicked long, event_time string, ts string")
    found = quality.feedback_dedup(feedback)
    assert sorted((r.impression_id, r.is_clicked, r.first_ts, r.copies) for r in found.collect()) == [
        (1, 1, "20240305070000", 2), (2, None, "20240305070000", 1)]
    # The plan is printed from the result down to the input: no sort may come below the shuffle.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") and "Sort" not in plan[plan.rindex("Exchange hashpartitioning"):]
