"""Streaming monitors: exactly-once click counts, budget-exhaustion alerts and silent feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.functions import clock
from tickwise.operators import quality
from tickwise.plans import replay, trends
from tickwise.sources.snapshots import read_state, write_partitioned
from tickwise.streaming.replaying import land, landed

ALERT_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("iscons", T.LongType()),
    T.StructField("pacing_day", T.StringType()), T.StructField("first_exhausted", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


COPIES = T.StructType([f for f in schemas.FEEDBACK.fields if f.name != "feature"] + [T.StructField("day", T.StringType())])
COUNTS = T.StructType([
    T.StructField("template_id", T.StringType()), T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()), T.StructField("day", T.StringType()),
])
NO_DAY = "none"  # the folder of impressions without an event time


def click_counts_fn(land_path: str, count_path: str):
    """``foreachBatch`` function that keeps impressions and clicks per template and event day.

    A batch's rows are landed by event day, and the days it touches are counted anew from the earliest copy of each
    impression, so late rows, repeated deliveries and retried batches all end in the same counts.
    All copies of an impression must carry the same ``event_time``. Nothing is kept in memory
    between batches, and a batch costs as much as the days it touches.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.drop("feature").withColumn("day", F.coalesce(clock.day_text("event_time"), F.lit(NO_DAY)))
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{land_path}/epoch={epoch_id}")
        landed_now = read_state(spark, f"{land_path}/epoch={epoch_id}", COPIES)
        days = [r.day for r in landed_now.select("day").distinct().collect()]
        if not days:
            return
        copies = read_state(spark, land_path, COPIES).where(F.col("day").isin(days)).withColumn("feature", F.lit(None).cast("string"))
        counts = quality.arm_click_rates(quality.feedback_dedup(copies)).drop("ctr")
        write_partitioned(counts.withColumn("day", F.coalesce("day", F.lit(NO_DAY))), count_path, "day", mode="dynamic")

    return process


def exhaustion_alerts_fn(plan: DataFrame, config: DataFrame, land_path: str, alert_path: str,
                         schema: T.StructType):
    """``foreachBatch`` function appending one alert per campaign, segment and pacing day the
    first time a batch shows it exhausted, and a correction when an earlier exhausted tick turns up.

    Alerts of a batch go to ``epoch=<id>`` with an overwrite and skip what earlier epochs
    already alerted, so a retried batch rewrites the same alerts and none is repeated.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        land(batch, land_path, epoch_id, "ds")
        ticks = batch.select(clock.slot_tick().alias("ts")).distinct()
        first = ticks.agg(F.min("ts")).first()[0]
        rows = replay.pacing_rows(plan, config, landed(spark, land_path, schema, since=first), ticks, last_slot=True)
        hits = (rows.where("exhausted").withColumn("pacing_day", clock.local_day("ts"))
                .groupBy("job_id", "iscons", "pacing_day").agg(F.min("ts").alias("first_exhausted")))
        earlier = read_state(spark, alert_path, ALERT_SCHEMA).where(F.col("epoch") < F.lit(epoch_id))
        known = earlier.groupBy("job_id", "iscons", "pacing_day").agg(F.min("first_exhausted").alias("known"))
        new = hits.join(known, ["job_id", "iscons", "pacing_day"], "left").where(
            F.col("known").isNull() | (F.col("first_exhausted") < F.col("known"))).drop("known")
        new.write.mode("overwrite").parquet(f"{alert_path}/epoch={epoch_id}")

    return process


COUNTED = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("iscons", T.LongType()), T.StructField("tick", T.StringType()),
    T.StructField("day", T.StringType()),
])
SILENCES = T.StructType([
    T.StructField("job_id", T.LongType()), T.StructField("iscons", T.LongType()), T.StructField("silent_from", T.StringType()),
    T.StructField("slots", T.LongType()), T.StructField("resumed", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("newest", T.StringType()), T.StructField("epoch", T.LongType()),
])


def feed_silence_fn(land_path: str, alert_path: str, least: int = 2):
    """``foreachBatch`` function that keeps the silences of every campaign-segment (see ``trends.feed_silences``).

    A batch lands its slots with a count by pacing day. The days it touches are judged anew, and so is the day of the
    newest slot so far, where silences may still last. Each judgement is written under the batch's epoch with one row
    per day that names no campaign: a day's newest epoch holds its valid alerts, also if there are none left. A retried
    batch writes the same rows again.
    """

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("job_id", "iscons", "consumed_uv_num", clock.slot_tick().alias("tick")).withColumn("day", clock.local_day("tick")).persist()
        (batch.where("consumed_uv_num is not null").select("job_id", "iscons", "tick", "day").distinct()
         .write.mode("overwrite").partitionBy("day").parquet(f"{land_path}/epoch={epoch_id}"))
        newest, days = batch.agg(F.max("tick"), F.collect_set("day")).first()
        batch.unpersist()
        if newest is None:
            return
        before = read_state(spark, alert_path, SILENCES).where(F.col("epoch") < F.lit(epoch_id)).agg(F.max(F.struct("newest", "day"))).first()[0]
        if before:
            newest, days = max(newest, before.newest), sorted({*days, before.day})
        counted = read_state(spark, land_path, COUNTED).where(F.col("day").isin(days))
        found = trends.feed_silences(counted, newest, least)
        # The marker of the newest slot's own day is the one that the next batch looks for.
        judged = spark.createDataFrame([(day,) for day in days], "day string")
        at = F.when(F.col("day") == clock.local_day(F.lit(newest)), F.lit(newest))
        found.unionByName(judged.withColumn("newest", at), allowMissingColumns=True).write.mode("overwrite").parquet(f"{alert_path}/epoch={epoch_id}")

    return process


def current_silences(spark: SparkSession, alert_path: str) -> DataFrame:
    """The valid alerts of a stream: those of each pacing day's newest judgement."""
    alerts = read_state(spark, alert_path, SILENCES)
    valid = alerts.groupBy("day").agg(F.max("epoch").alias("epoch"))
    return alerts.where("job_id is not null").join(valid, ["day", "epoch"]).select("job_id", "iscons", "silent_from", "slots", "resumed")
