"""Streaming jobs. Each reads its driving table as a file stream with a fixed schema,
keeps progress in a checkpoint under the run folder, drains what is available and
returns the table it maintains, read back. Running again with the same folders resumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import clock
from tickwise.jobs.common import table
from tickwise.operators import ridge
from tickwise.plans import replay, trends
from tickwise.session import run_folder
from tickwise.sources.snapshots import read_state
from tickwise.sources.tables import stream_table
from tickwise.streaming import monitors
from tickwise.streaming.replaying import applied_ticks, replay_batch_fn, run_until_drained


def pacing_stream(spark: SparkSession, folder: str, controller: str, run: str | None = None,
                  stop_after_batches: int | None = None, stream_folder: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Drive a pacing controller ('bwk' or 'pid') from consumption slots read as a stream.

    ``run`` names the folder holding the landing table, state table and checkpoint, so a
    second call with the same ``run`` resumes the same stream. The stream reads
    ``consumption`` from ``stream_folder`` (default: ``folder``).
    """
    plan_name, prior_name, schema, fn = {
        "bwk": ("allocation_plan", "bwk_prior", schemas.BWK_STATE, replay.bwk_replay),
        "pid": ("pacing_plan", "pid_prior", schemas.PID_STATE, replay.pid_replay),
    }[controller]
    run = run or run_folder(spark, f"{controller}_stream")
    plan, config = table(spark, folder, plan_name), table(spark, folder, "segment_config")
    process = replay_batch_fn(
        run, schemas.CONSUMPTION, schema, clock.slot_tick,
        table(spark, folder, prior_name),
        lambda cons, ticks, seed: fn(plan, config, cons, seed, ticks),
        by="ds")
    source = stream_table(spark, stream_folder or folder, "consumption", files_per_batch)
    run_until_drained(source, process, f"{run}/checkpoint", stop_after_batches)
    return read_state(spark, f"{run}/state", schema)


def bwk_stream(spark: SparkSession, folder: str) -> DataFrame:
    """BwK pacing from streamed consumption; ends equal to the replay of the ticks seen."""
    return pacing_stream(spark, folder, "bwk")


def pid_stream(spark: SparkSession, folder: str) -> DataFrame:
    """PID pacing from streamed consumption; ends equal to the replay of the ticks seen."""
    return pacing_stream(spark, folder, "pid")


def model_stream(spark: SparkSession, folder: str, run: str | None = None,
                 stop_after_batches: int | None = None, stream_folder: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Click-model updates as feedback batches stream in; rows with unusable features are
    quarantined per micro-batch.

    A micro-batch is landed as its sums per arm and tick, so what is kept, and what late rows make the stream read
    again, depends on arms and ticks, not on impressions.
    """
    run = run or run_folder(spark, "linucb_stream")
    catalog = table(spark, folder, "template_catalog")
    prior = ridge.parse_models(table(spark, folder, "model_text")).drop("ok", "untrained")

    def quarantine(batch: DataFrame, epoch_id: int) -> None:
        bad = ridge.feature_columns(batch).where(F.col("f").isNull()).drop("f")
        bad.write.mode("overwrite").parquet(f"{run}/quarantine/epoch={epoch_id}")

    def sums(batch: DataFrame) -> DataFrame:
        # Ticks whose rows are all unusable are kept too, with no arm.
        return replay.batch_sums(batch).unionByName(batch.select("ts").distinct(), allowMissingColumns=True)

    process = replay_batch_fn(
        run, schemas.BATCH_SUMS, schemas.MODEL_STATE, lambda: F.col("ts"), prior,
        lambda rows, ticks, seed: replay.replay_sums(
            catalog, ridge.merge_sums(rows.where("n > 0"), ["template_id", "ts"], 3), seed, ticks),
        by="ts", reduce=sums, quarantine=quarantine)
    source = stream_table(spark, stream_folder or folder, "feedback", files_per_batch)
    run_until_drained(source, process, f"{run}/checkpoint", stop_after_batches)
    return read_state(spark, f"{run}/state", schemas.MODEL_STATE)


def linucb_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Click models from streamed feedback; ends equal to the replay of the batches seen."""
    return model_stream(spark, folder)


def click_counts_stream(spark: SparkSession, folder: str, run: str | None = None,
                        stop_after_batches: int | None = None, stream_folder: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Running distinct impressions and clicks per template from streamed feedback."""
    run = run or run_folder(spark, "click_counts_stream")
    source = stream_table(spark, stream_folder or folder, "feedback", files_per_batch)
    run_until_drained(source, monitors.click_counts_fn(f"{run}/landed", f"{run}/counts"), f"{run}/checkpoint",
                      stop_after_batches)
    return read_state(spark, f"{run}/counts", monitors.COUNTS).groupBy("template_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))


def exhaustion_alert_stream(spark: SparkSession, folder: str, run: str | None = None,
                            stop_after_batches: int | None = None, stream_folder: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The first tick at which each campaign-segment reached its day cap in streamed consumption."""
    run = run or run_folder(spark, "exhaustion_alert_stream")
    process = monitors.exhaustion_alerts_fn(table(spark, folder, "allocation_plan"),
                                            table(spark, folder, "segment_config"), f"{run}/landed",
                                            f"{run}/alerts", schemas.CONSUMPTION)
    source = stream_table(spark, stream_folder or folder, "consumption", files_per_batch)
    run_until_drained(source, process, f"{run}/checkpoint", stop_after_batches)
    return read_state(spark, f"{run}/alerts", monitors.ALERT_SCHEMA).groupBy("job_id", "iscons", "pacing_day").agg(
        F.min("first_exhausted").alias("first_exhausted"))


def stream_lag(spark: SparkSession, folder: str, runs: str) -> DataFrame:
    """How far the controller streams are behind the tables they read: ticks and minutes, one row per stream.

    ``runs`` holds their run folders ``bwk_stream``, ``pid_stream`` and ``linucb_stream``; a missing one has applied nothing.
    """
    ticks = {"consumption": clock.slot_tick(), "feedback": F.col("ts")}
    lags = [
        trends.stream_lag(name, table(spark, folder, source).select(ticks[source].alias("tick")), applied_ticks(spark, f"{runs}/{name}"))
        for name, source in (("bwk_stream", "consumption"), ("pid_stream", "consumption"), ("linucb_stream", "feedback"))
    ]
    return lags[0].unionByName(lags[1]).unionByName(lags[2])


def feed_silence_alerts(spark: SparkSession, folder: str, least: int = 2, run: str | None = None,
                        stop_after_batches: int | None = None, stream_folder: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Campaign-segments that stopped reporting for ``least`` slots or more, from streamed consumption."""
    run = run or run_folder(spark, "feed_silence_alerts")
    source = stream_table(spark, stream_folder or folder, "consumption", files_per_batch)
    run_until_drained(source, monitors.feed_silence_fn(f"{run}/landed", f"{run}/alerts", least), f"{run}/checkpoint",
                      stop_after_batches)
    return monitors.current_silences(spark, f"{run}/alerts")
