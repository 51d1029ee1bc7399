import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import clock
from tickwise.operators import quality, ridge
from tickwise.plans import replay
from tickwise.jobs import streams
from tickwise.sources.tables import read_table
from tickwise.streaming.replaying import replay_batch_fn
from tests.conftest import data_folder
from tests.test_replay import _compare


def _split_files(df, path, slot, pieces=5):
    """Write a table as several files in slot order, moving a few early rows into the
    last file so that a processed tick later receives more rows."""
    ranked = df.withColumn("_r", F.percent_rank().over(Window.orderBy(slot)))
    late = F.col("_r") < 0.02
    part = F.when(late & (F.hash(*df.columns) % 3 == 0), F.lit(pieces - 1)).otherwise(
        F.least(F.floor(F.col("_r") * pieces), F.lit(pieces - 1)))
    for i in range(pieces):
        df_i = ranked.where(part == i).drop("_r")
        df_i.coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("controller", ["bwk", "pid"])
def test_pacing_stream_restart_equals_replay(spark, scratch, controller):
    folder = data_folder("sf0.001")
    cons = read_table(spark, folder, "consumption")
    _split_files(cons, f"{scratch}/in/consumption.parquet", clock.slot_tick())
    run = f"{scratch}/run"
    streams.pacing_stream(spark, folder, controller, run=run, stop_after_batches=2,
                          stream_folder=f"{scratch}/in", files_per_batch=1)
    got = streams.pacing_stream(spark, folder, controller, run=run, stream_folder=f"{scratch}/in",
                                files_per_batch=1).toPandas()
    plan = "allocation_plan" if controller == "bwk" else "pacing_plan"
    fn = replay.bwk_replay if controller == "bwk" else replay.pid_replay
    want = fn(read_table(spark, folder, plan), read_table(spark, folder, "segment_config"), cons,
              read_table(spark, folder, f"{controller}_prior"), replay.consumption_slot_ticks(cons)).toPandas()
    cols = ["need_sent_cnt", "theta", "epsilon", "dual"] if controller == "bwk" else ["dual", "p_t", "d_t"]
    _compare(got, want, ["job_id", "iscons", "ts"], cols)


def test_model_stream_restart_equals_replay(spark, scratch):
    folder = data_folder("sf0.001")
    fb = read_table(spark, folder, "feedback")
    _split_files(fb, f"{scratch}/in/feedback.parquet", F.col("ts"), pieces=4)
    run = f"{scratch}/run"
    streams.model_stream(spark, folder, run=run, stop_after_batches=1, stream_folder=f"{scratch}/in", files_per_batch=1)
    got = streams.model_stream(spark, folder, run=run, stream_folder=f"{scratch}/in", files_per_batch=1).toPandas()
    want = replay.linucb_replay(read_table(spark, folder, "template_catalog"), fb,
                                ridge.parse_models(read_table(spark, folder, "model_text")).drop("ok", "untrained"))
    _compare(got, want.toPandas(), ["template_id", "ts"], ["param_a", "param_b", "param_ani", "param_theta"], tol=1e-8)
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    assert quarantined == ridge.feature_columns(fb).where(F.col("f").isNull()).count()


def test_click_counts_stream_counts_each_impression_once(spark, scratch):
    folder = data_folder("sf0.001")
    fb = read_table(spark, folder, "feedback")
    _split_files(fb, f"{scratch}/in/feedback.parquet", F.col("ts"), pieces=3)
    run = f"{scratch}/run"
    streams.click_counts_stream(spark, folder, run=run, stop_after_batches=1, stream_folder=f"{scratch}/in",
                                files_per_batch=1)
    got = streams.click_counts_stream(spark, folder, run=run, stream_folder=f"{scratch}/in", files_per_batch=1)
    want = (quality.arm_click_rates(quality.feedback_dedup(fb)).groupBy("template_id")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    g = got.toPandas().sort_values("template_id", na_position="first").reset_index(drop=True)
    w = want.toPandas().sort_values("template_id", na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(g[["template_id", "impressions", "clicks"]], w[["template_id", "impressions", "clicks"]],
                                  check_dtype=False)


def test_click_counts_take_the_first_copy_whatever_the_order(spark, scratch):
    fb = read_table(spark, data_folder("odd"), "feedback")
    _split_files(fb, f"{scratch}/in/feedback.parquet", F.desc("ts"), pieces=3)
    got = streams.click_counts_stream(spark, data_folder("odd"), run=f"{scratch}/run", stream_folder=f"{scratch}/in", files_per_batch=1)
    want = (quality.arm_click_rates(quality.feedback_dedup(fb)).groupBy("template_id")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_a_replay_gets_its_ticks_without_reading_the_landed_rows_again(spark, scratch):
    seen = []

    def watch(rows, ticks, seed):
        seen.append((sorted(r.ts for r in ticks.collect()), ticks.inputFiles()))
        return seed

    rows = [(1, 1, 5, "20240305", 7, 15), (2, 1, 6, "20240305", 7, 15), (1, 1, 9, "20240305", 7, 30)]
    batch = spark.createDataFrame(rows, "job_id long, iscons int, consumed_uv_num long, ds string, hh int, mm int")
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CONSUMPTION.fields])
    process = replay_batch_fn(f"{scratch}/run", schemas.CONSUMPTION, schemas.BWK_STATE, clock.slot_tick,
                              spark.createDataFrame([], schemas.BWK_STATE), watch, by="ds")
    process(batch, 0)
    assert seen == [(["20240305071500", "20240305073000"], [])]
