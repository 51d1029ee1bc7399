import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwise.operators import ridge
from tickwise.plans import replay, ticks as tick_jobs
from tickwise.sources.tables import read_table
from tests import bruteforce
from tests.conftest import data_folder


def _pdf(spark, folder, name):
    return read_table(spark, folder, name).toPandas()


def _same(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def _compare(got: pd.DataFrame, want: pd.DataFrame, key, cols, tol=1e-9):
    assert len(got) == len(want)
    assert not got.duplicated(key).any()
    m = want.merge(got, on=key, suffixes=("_w", "_g"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    for c in cols:
        for a, b in zip(m[c + "_w"], m[c + "_g"]):
            a = None if a is pd.NA else a
            b = None if b is pd.NA else b
            if isinstance(a, list):
                assert np.allclose(a, b, rtol=tol, atol=tol), c
            else:
                assert _same(a, b, tol), (c, a, b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("ticks_kind", ["span", "slots"])
def test_pacing_replays_equal_tick_by_tick(spark, scale, ticks_kind):
    folder = data_folder(scale)
    cons = read_table(spark, folder, "consumption")
    tk = replay.consumption_span_ticks(cons) if ticks_kind == "span" else replay.consumption_slot_ticks(cons)
    tick_list = [r.ts for r in tk.collect()]
    config = read_table(spark, folder, "segment_config").first().config
    cons_p = cons.toPandas()
    got = replay.bwk_replay(read_table(spark, folder, "allocation_plan"), read_table(spark, folder, "segment_config"),
                            cons, read_table(spark, folder, "bwk_prior"), tk).toPandas()
    want = bruteforce.bwk(_pdf(spark, folder, "allocation_plan"), config, cons_p, _pdf(spark, folder, "bwk_prior"),
                          tick_list)
    _compare(got, want, ["job_id", "iscons", "ts"], ["need_sent_cnt", "theta", "epsilon", "dual"])
    got = replay.pid_replay(read_table(spark, folder, "pacing_plan"), read_table(spark, folder, "segment_config"),
                            cons, read_table(spark, folder, "pid_prior"), tk).toPandas()
    want = bruteforce.pid(_pdf(spark, folder, "pacing_plan"), config, cons_p, _pdf(spark, folder, "pid_prior"),
                          tick_list)
    _compare(got, want, ["job_id", "iscons", "ts"], ["dual", "p_t", "d_t"])


def test_replay_equals_single_tick_jobs_across_midnight(spark):
    folder = data_folder("sf0.01")

    def t(name):
        return read_table(spark, folder, name)

    tick_list = ["20240305153000", "20240305154500", "20240305160000", "20240305161500", "20240305163000"]
    tk = replay.tick_frame(spark, tick_list)
    state = t("bwk_prior")
    pstate = t("pid_prior")
    for tick in tick_list:
        b = tick_jobs.bwk_update(t("allocation_plan"), t("segment_config"), t("consumption"), state, tick)
        state = state.unionByName(spark.createDataFrame(b.collect(), state.schema))
        p = tick_jobs.pid_update(t("pacing_plan"), t("segment_config"), t("consumption"), pstate, tick)
        pstate = pstate.unionByName(spark.createDataFrame(p.collect(), pstate.schema))
    got = replay.bwk_replay(t("allocation_plan"), t("segment_config"), t("consumption"), t("bwk_prior"), tk).toPandas()
    want = state.where(F.col("ts").isin(tick_list)).toPandas()
    _compare(got, want, ["job_id", "iscons", "ts"], ["need_sent_cnt", "theta", "epsilon", "dual"])
    got = replay.pid_replay(t("pacing_plan"), t("segment_config"), t("consumption"), t("pid_prior"), tk).toPandas()
    want = pstate.where(F.col("ts").isin(tick_list)).toPandas()
    _compare(got, want, ["job_id", "iscons", "ts"], ["dual", "p_t", "d_t"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_linucb_replay_equals_tick_by_tick(spark, scale):
    folder = data_folder(scale)
    fb = read_table(spark, folder, "feedback")
    got = replay.linucb_replay(read_table(spark, folder, "template_catalog"), fb,
                               ridge.parse_models(read_table(spark, folder, "model_text")).drop("ok", "untrained"))
    got = got.toPandas()
    tick_list = sorted(r.ts for r in fb.select("ts").distinct().collect())
    want = bruteforce.linucb(_pdf(spark, folder, "template_catalog"), fb.toPandas(), _pdf(spark, folder, "model_text"),
                             tick_list)
    _compare(got, want, ["template_id", "ts"], ["param_a", "param_b", "param_ani", "param_theta"], tol=1e-8)
