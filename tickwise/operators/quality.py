"""Input checks and feedback hygiene: what the controllers and models would otherwise
silently read wrong -- repeated rows, NULL counts, totals going backwards, feed outages,
unparseable features, repeated deliveries, late rows, templates off the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.functions.textparse import parse_feature
from tickwise.operators import ridge

# Accuracy of the approximate quantiles: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000
# HyperLogLog sketch size (log2 of the bucket count); 2^14 buckets give about 0.8% error.
HLL_LG_K = 14


def plan_validate(plan: DataFrame, name: str) -> DataFrame:
    """Per campaign and plan day of one plan table: slots, repeated rows, NULL targets and
    caps, whether the 23:45 slot BwK reads exists, the day cap and the final target.

    Rows are first collapsed to distinct rows with their copy counts (a map-side combine),
    so repeats are counted without a distinct aggregate over the raw table.
    """
    copies = plan.groupBy("job_id", "target_num", "num", "ds", "hh", "mm").agg(F.count(F.lit(1)).alias("c"))
    last = (F.col("hh") == 23) & (F.col("mm") == 45)
    return copies.groupBy("job_id", "ds").agg(
        F.count_distinct("hh", "mm").alias("slots"),
        (F.sum("c") - F.count(F.lit(1))).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("target_num").isNull(), F.col("c"))), F.lit(0)).alias("null_target"),
        F.coalesce(F.sum(F.when(F.col("num").isNull(), F.col("c"))), F.lit(0)).alias("null_num"),
        F.max(last).alias("has_last_slot"),
        F.max("num").alias("cap"),
        F.max(F.when(last, F.col("target_num"))).alias("final_target"),
    ).select(F.lit(name).alias("plan"), "*")


def consumption_validate(consumption: DataFrame, plan: DataFrame) -> DataFrame:
    """Per campaign, segment and slot: copies, the largest non-NULL count, the previous
    non-NULL count of the same pacing day, whether the running total went backwards, and
    whether the campaign is planned at all."""
    slots = consumption.groupBy("job_id", "iscons", "ds", "hh", "mm").agg(
        F.count(F.lit(1)).alias("copies"), F.max("consumed_uv_num").alias("consumed"))
    slots = slots.withColumn("_tick", clock.slot_tick()).withColumn("_day", clock.slot_local_day())
    w = Window.partitionBy("job_id", "iscons", "_day").orderBy("_tick").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("prev_consumed", F.last("consumed", ignorenulls=True).over(w))
    planned = plan.select("job_id").distinct().withColumn("planned", F.lit(True))
    return (slots.join(planned, "job_id", "left")
            .select("job_id", "iscons", "ds", "hh", "mm", "copies", "consumed", "prev_consumed",
                    F.coalesce(F.col("consumed") < F.col("prev_consumed"), F.lit(False)).alias("backwards"),
                    F.coalesce("planned", F.lit(False)).alias("planned")))


def consumption_gaps(consumption: DataFrame, span_ticks: DataFrame) -> DataFrame:
    """Row count of every 15-minute slot of the span; ``missing`` marks slots with no rows."""
    counts = consumption.groupBy(clock.slot_tick().alias("tick")).agg(F.count(F.lit(1)).alias("rows"))
    return (span_ticks.select(F.col("ts").alias("tick")).join(counts, "tick", "left")
            .select("tick", F.coalesce("rows", F.lit(0)).alias("rows"))
            .withColumn("missing", F.col("rows") == 0))


def consumption_repair(consumption: DataFrame) -> DataFrame:
    """Delivery counts with feed gaps bridged: an outage then no longer reads as nothing delivered.

    Each campaign-segment gets a row for every slot from its first count of a pacing day to the day's last slot, or
    to the newest slot of the feed. A slot without a count (no row, or only NULLs) repeats the day's latest one and is
    marked ``filled``. Of differing copies of a slot the largest count is kept; totals that go backwards stay.
    """
    newest = consumption.select(F.max(clock.slot_tick())).scalar()
    counts = (consumption.where(F.col("consumed_uv_num").isNotNull()).groupBy("job_id", "iscons", "ds", "hh", "mm")
              .agg(F.max("consumed_uv_num").alias("consumed_uv_num"))
              .withColumn("_tick", clock.slot_tick()).withColumn("_day", clock.slot_local_day()))
    following = F.lead("_tick").over(Window.partitionBy("job_id", "iscons", "_day").orderBy("_tick"))
    until = F.coalesce(clock.earlier_tick("_next"), clock.last_slot_of_day("_day"))
    return (counts.withColumn("_next", following)
            .withColumn("_slot", F.explode(clock.tick_sequence("_tick", until))).where(F.col("_slot") <= newest)
            .select("job_id", "iscons", "consumed_uv_num", clock.tick_ds("_slot").alias("ds"),
                    clock.tick_hh("_slot").alias("hh"), clock.tick_mm("_slot").alias("mm"),
                    (F.col("_slot") != F.col("_tick")).alias("filled")))


def plan_repair(plan: DataFrame) -> DataFrame:
    """A plan with all 96 slots of every campaign-day, so that no planned campaign drops out of pacing.

    A slot without a target (no row, or only NULLs) repeats the day's latest earlier one, 0 before the first, and is
    marked ``filled``; a day without any target keeps NULLs. The cap is the day's largest. Of differing copies of a slot the largest
    target is kept; targets above the cap or below an earlier one stay.
    """
    slot = (F.col("hh") * 4 + F.col("mm") / 15).cast("int")
    slots = plan.groupBy("job_id", "ds", slot.alias("slot")).agg(F.max("target_num").alias("target"), F.max("num").alias("num"))
    # At most 96 entries a day, as every slot counts once by now.
    known = F.map_from_entries(F.collect_list(F.struct("slot", "target")))
    days = slots.groupBy("job_id", "ds").agg(F.max("num").alias("num"), F.max("target").alias("_any"), known.alias("_known"))
    rows = days.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(95)))).withColumn("_target", F.col("_known")[F.col("slot")])
    earlier = Window.partitionBy("job_id", "ds").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.last("_target", ignorenulls=True).over(earlier)
    return rows.select(
        "job_id", F.when(F.col("_any").isNotNull(), F.coalesce(latest, F.lit(0))).cast("bigint").alias("target_num"), "num", "ds",
        F.floor(F.col("slot") / 4).cast("int").alias("hh"), (F.col("slot") % 4 * 15).cast("int").alias("mm"), F.col("_target").isNull().alias("filled"))


def feedback_ingest(feedback: DataFrame) -> DataFrame:
    """Every feedback row with its parsed feature numbers and a ``valid`` flag.

    Template ids are kept as given; ``clicked`` is 1 only for ``is_clicked = 1``.
    """
    f = parse_feature("feature")
    return feedback.select(
        "impression_id", "template_id",
        f[0].alias("f1"), f[1].alias("f2"),
        F.when(F.col("is_clicked") == 1, F.lit(1)).otherwise(F.lit(0)).alias("clicked"),
        "event_time", "ts", f.isNotNull().alias("valid"), "feature",
    )


def feedback_dedup(feedback: DataFrame) -> DataFrame:
    """One row per impression, taken from its earliest batch, with the number of copies.

    ``min`` over a struct led by ``ts`` picks the earliest copy, which takes a sort by id. Rows are shuffled
    before it: impression ids are nearly unique, so combining copies earlier would save no rows, but sort every input
    split as a whole in one task.
    """
    first = F.min(F.struct("ts", "template_id", "feature", "is_clicked", "event_time"))
    return feedback.repartition("impression_id").groupBy("impression_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        "impression_id", "_f.template_id", "_f.feature", "_f.is_clicked", "_f.event_time",
        F.col("_f.ts").alias("first_ts"), "copies")


def late_feedback(feedback: DataFrame) -> DataFrame:
    """Per batch: rows, rows whose event time is before the batch's own hour, and the
    largest delay in hours."""
    batch_time = clock.tick_time("ts")
    delay_h = clock.hours_between(F.col("event_time"), batch_time)
    late = F.col("event_time") < batch_time - F.expr("INTERVAL 1 HOUR")
    return feedback.groupBy("ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late"),
        F.max(delay_h).alias("max_delay_hours"))


def uncatalogued_feedback(feedback: DataFrame, catalog: DataFrame) -> DataFrame:
    """Templates of feedback rows not on offer at their batch tick (or NULL), with row and
    batch counts. Feedback is pre-aggregated per template and batch before the join."""
    per = feedback.groupBy("template_id", "ts").agg(F.count(F.lit(1)).alias("c"))
    offer = ridge.arm_catalog(catalog).withColumn("_hit", F.lit(True))
    off = per.join(offer, ["template_id", "ts"], "left").where(F.col("_hit").isNull())
    return off.groupBy("template_id").agg(F.sum("c").alias("rows"), F.count_distinct("ts").alias("batches"))


def catalog_changes(catalog: DataFrame, numbered_ticks: DataFrame) -> DataFrame:
    """Arms added or removed between consecutive catalogue ticks (ALL excluded)."""
    arms = ridge.arm_catalog(catalog).where(F.col("template_id") != ridge.POOLED)
    cur = arms.join(F.broadcast(numbered_ticks), "ts").select("template_id", "idx", F.lit(True).alias("_cur"))
    prev = cur.select("template_id", (F.col("idx") + 1).alias("idx"), F.lit(True).alias("_prev"))
    both = cur.join(prev, ["template_id", "idx"], "full").where(F.col("_cur").isNull() | F.col("_prev").isNull())
    both = both.join(F.broadcast(numbered_ticks), "idx").where(F.col("idx") > 1)
    return both.select("ts", "template_id",
                       F.when(F.col("_prev").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def arm_click_rates(deduped: DataFrame) -> DataFrame:
    """Impressions, clicks and click rate per template and GMT+8 event day."""
    return (deduped.withColumn("day", clock.day_text("event_time"))
            .groupBy("template_id", "day").agg(
                F.count(F.lit(1)).alias("impressions"),
                F.count(F.when(F.col("is_clicked") == 1, F.lit(1))).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def group_vector_sum(feedback: DataFrame) -> DataFrame:
    """Element-wise sum of the usable feature vectors per template, with their count."""
    f = F.col("f")
    return (ridge.feature_columns(feedback).where(f.isNotNull()).groupBy("template_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(f[0]).alias("sum_f1"), F.sum(f[1]).alias("sum_f2")))


def approx_feature_quantiles(feedback: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of each feature per template: mergeable sketches, exact counts."""
    f = F.col("f")
    long = (ridge.feature_columns(feedback).where(f.isNotNull())
            .select("template_id", F.explode(F.array(
                F.struct(F.lit("f1").alias("feature"), f[0].alias("v")),
                F.struct(F.lit("f2").alias("feature"), f[1].alias("v")))).alias("p"))
            .select("template_id", "p.feature", "p.v"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("template_id", "feature").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "template_id", "feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"))


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Distinct count from a mergeable HyperLogLog sketch: exact for small sets, bounded
    memory per group however many values it sees."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_active_job_count(plan: DataFrame) -> DataFrame:
    return plan.groupBy("ds").agg(approx_distinct("job_id").alias("jobs"))


def approx_distinct_impressions(feedback: DataFrame) -> DataFrame:
    return feedback.groupBy("ts").agg(F.count(F.lit(1)).alias("rows"),
                                      approx_distinct("impression_id", 14).alias("distinct_impressions"))
