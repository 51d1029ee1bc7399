"""Rejected rows, and the flags that tell new, seeded and updated keys, on hand-made tables."""

from pathlib import Path

from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.jobs import models, pacing
from tickwise.operators import pacing as pacing_operators
from tickwise.operators import ridge
from tests.helpers import close_vec, df

TICK, BEFORE = "20240305010000", "20240305000000"
EYE = "1.0,0.0,0.0,0.0,1.0,0.0,0.0,0.0,1.0"
TRAINED = "2.0,0.0,0.0,0.0,2.0,0.0,0.0,0.0,2.0"


def model_folder(spark, scratch):
    """Three arms on offer: ``a:x`` trained, ``a:y`` not, ``a:z`` unknown before; feedback for two of them and two bad rows."""
    texts = [("a:x", TRAINED, "0.5,0,0,0,0.5,0,0,0,0.5", "4,2,0", "2,1,0", BEFORE), ("a:y", EYE, EYE, "0,0,0", "0,0,0", BEFORE),
             ("ALL", TRAINED, "0.5,0,0,0,0.5,0,0,0,0.5", "2,2,2", "1,1,1", BEFORE), ("a:bad", "1,2", EYE, "0,0,0", "0,0,0", BEFORE)]
    time = F.to_timestamp_ntz(F.lit("2024-03-05 00:30:00"))
    rows = [(1, "a:x", "1,2", 1, None, TICK), (2, "a:y", "n/a", 1, None, TICK), (3, "ALL", "1,1", 1, None, TICK), (4, "a:z", "0,3", 0, None, TICK), (5, None, "1,0", 1, None, TICK)]
    df(spark, "model_text", texts).write.parquet(f"{scratch}/model_text.parquet")
    df(spark, "template_catalog", [(0, "a", "x,y,z", TICK)]).write.parquet(f"{scratch}/template_catalog.parquet")
    df(spark, "feedback", rows).withColumn("event_time", time).write.parquet(f"{scratch}/feedback.parquet")
    return scratch


def test_rejected_models_and_feedback_are_kept_apart(spark, scratch):
    folder = model_folder(spark, scratch)
    imported = models.import_models(spark, folder, f"{scratch}/import").collect()
    kept = spark.read.schema(schemas.MODEL_TEXT).parquet(f"{scratch}/import/quarantine").collect()
    assert [(r.template_id, r.param_a) for r in kept] == [("a:bad", "1,2")] and [r.template_id for r in imported if not r.ok] == ["a:bad"]
    models.linucb_update(spark, folder, TICK, state=f"{scratch}/models").collect()
    rejected = spark.read.schema(schemas.FEEDBACK).parquet(f"{scratch}/models_quarantine")
    assert sorted((r.impression_id, r.template_id, r.feature, r.ts) for r in rejected.collect()) == [(2, "a:y", "n/a", TICK), (3, "ALL", "1,1", TICK)]


def test_seeded_and_updated_arms(spark, scratch):
    folder = model_folder(spark, scratch)
    seeds = {r.template_id: r for r in models.warm_start(spark, folder, TICK).collect()}
    assert {k: r.seeded for k, r in seeds.items()} == {"a:x": True, "a:y": False, "a:z": False, "ALL": True}
    assert close_vec(seeds["a:x"].b0, [4, 2, 0]) and close_vec(seeds["a:y"].b0, [1, 1, 1]) and close_vec(seeds["a:z"].b0, [1, 1, 1])
    merged = {r.template_id: r for r in models.merge_models(spark, folder, TICK).collect()}
    assert {k: r.updated for k, r in merged.items()} == {"a:x": True, "a:y": False, "a:z": True, "ALL": True}
    assert close_vec(merged["a:x"].param_b, [5, 3, 2]) and close_vec(merged["a:z"].param_b, [1, 1, 1]) and close_vec(merged["ALL"].param_b, [4, 4, 4])
    assert close_vec(merged["a:y"].param_a, [1, 0, 0, 0, 1, 0, 0, 0, 1])


def test_pooled_sums_are_stacked_on_those_of_arms(spark):
    rows = [("a:x", 2, [2, 1, 1, 1], [1, 0]), ("a:y", 1, [1, 3, 3, 9], [0, 0]), (None, 1, [1, 0, 0, 0], [1, 0]), ("ALL", 1, [1, 1, 1, 1], [0, 1])]
    sums = spark.createDataFrame([(t, n, [*map(float, g)], [*map(float, b)]) for t, n, g, b in rows],
                                 "template_id string, n long, gram array<double>, b array<double>")
    stacked = {r.template_id: (r.gram, r.b) for r in ridge.stack_pooled(sums, ridge.pooled_sums(sums, 2)).collect()}
    assert stacked == {"a:x": ([2, 1, 1, 1], [1, 0]), "a:y": ([1, 3, 3, 9], [0, 0]), "ALL": ([5, 5, 5, 11], [2, 1])}
    assert {r.template_id: r.n for r in ridge.merge_sums(sums.union(sums), ["template_id"], 2).collect()} == {"a:x": 4, "a:y": 2, None: 2, "ALL": 2}


def test_keys_without_a_previous_row_are_new(spark):
    rows = spark.createDataFrame([(1, 10), (1, 20), (2, 10)], "job_id long, iscons long")
    before = spark.createDataFrame([(1, 10, 0.5, BEFORE), (2, 20, 0.7, BEFORE), (2, 10, None, BEFORE)], "job_id long, iscons long, theta double, ts string")
    found = pacing_operators.attach_state(rows, before, {"theta": "was"}).collect()
    assert {(r.job_id, r.iscons): (r.was, r.is_new) for r in found} == {(1, 10): (0.5, False), (1, 20): (None, True), (2, 10): (None, False)}


def test_backfills_keep_the_snapshots_they_filled_before_their_start(spark, scratch, monkeypatch):
    """A first run fills the table up to ``start``; re-running from there on leaves those files as they are."""
    slot = lambda minute, n: (1, 10, n, "20240305", 12, minute)
    df(spark, "consumption", [slot(0, 1), slot(15, 2), slot(30, 3), slot(45, 4)]).write.parquet(f"{scratch}/consumption.parquet")
    for name in ("allocation_plan", "pacing_plan"):
        df(spark, name, [(1, 50, 100, ds, hh, mm) for ds in ("20240302", "20240301") for hh in range(24) for mm in (0, 15, 30, 45)]).write.parquet(f"{scratch}/{name}.parquet")
    df(spark, "segment_config", [("10:0.1:0.1:1.0:1",)]).write.parquet(f"{scratch}/segment_config.parquet")
    for name in ("bwk_prior", "pid_prior"):
        df(spark, name, []).write.parquet(f"{scratch}/{name}.parquet")
    runs, real = [], pacing.backfill

    def watched(*args):
        real(*args)
        runs.append((args[7], {p: p.read_bytes() for p in Path(args[4]).glob("ts=*/*.parquet")}))

    monkeypatch.setattr(pacing, "backfill", watched)
    found = pacing.pacing_backfill(spark, scratch, "20240305123000")
    assert {(r.controller, r.ts) for r in found.collect()} == {(c, f"2024030512{mm}00") for c in ("bwk", "pid") for mm in ("00", "15", "30", "45")}
    assert [start for start, _ in runs] == ["20240305120000", "20240305123000"] * 2
    for (_, filled), (_, after) in (runs[:2], runs[2:]):
        assert len(filled) == 2 and all(after[path] == data for path, data in filled.items())
