"""Pacing operators shared by the BwK and PID controllers.

A pacing row is one campaign (``job_id``) in one traffic segment (``iscons``) at one
tick. Its planned target and day cap come from the campaign plan, scaled by the
segment's divisor; its consumption is the running delivered count of the tick's slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.functions.textparse import segment_records

KEY = ["job_id", "iscons"]
# Plan slot the BwK controller reads: the day's final cumulative target at 23:45.
LAST_SLOT = (23, 45)


def parse_segments(config: DataFrame) -> DataFrame:
    """One typed row ``iscons, kp, kd, dual0, divisor`` per record of the config text."""
    return config.select(F.explode(segment_records("config")).alias("s")).select("s.*")


def segments_value(config: DataFrame) -> Column:
    """The parsed segment list as a scalar subquery; the config table must hold one row."""
    return config.select(segment_records("config").alias("segments")).scalar()


def segment_targets(plan: DataFrame, config: DataFrame) -> DataFrame:
    """Every plan row times every configured segment, with scaled ``target`` and ``cap``.

    The segment list is a one-row scalar subquery exploded into each plan row, so the
    expansion is a generator inside the scan's stage rather than a join.
    """
    s = F.col("_seg")
    return (
        plan.select("*", F.explode(segments_value(config)).alias("_seg"))
        .select(
            "job_id", "ds", "hh", "mm",
            s.iscons.alias("iscons"),
            F.ceil(F.col("target_num") / s.divisor).alias("target"),
            F.ceil(F.col("num") / s.divisor).alias("cap"),
            s.kp.alias("kp"), s.kd.alias("kd"), s.dual0.alias("dual0"),
        )
    )


def read_slot(consumption: DataFrame, tick: str, whole_day: bool = False) -> DataFrame:
    """Consumption rows of the tick's own GMT+8 slot (or of its whole day), repeats included."""
    t = F.lit(tick)
    cond = F.col("ds") == clock.tick_ds(t)
    if not whole_day:
        cond &= (F.col("hh") == clock.tick_hh(t)) & (F.col("mm") == clock.tick_mm(t))
    return consumption.where(cond)


def tick_clock(ticks: DataFrame, local_zone: str = clock.LOCAL_ZONE, lag_days: int = clock.PLAN_LAG_DAYS) -> DataFrame:
    """Add the local pacing clock to a table of ticks (column ``tick``): local time, plan
    day, local hour and minute, and the midnight flag."""
    t = F.col("tick")
    lt = clock.local_time(t, local_zone)
    return ticks.select(
        "tick", lt.alias("local_time"), clock.plan_day(t, local_zone, lag_days).alias("plan_ds"),
        F.hour(lt).alias("local_hh"), F.minute(lt).alias("local_mm"),
        ((F.hour(lt) == 0) & (F.minute(lt) == 0)).alias("midnight"))


def plan_for_tick(plan: DataFrame, tick: str, slot: tuple[int, int] | None = LAST_SLOT) -> DataFrame:
    """Plan rows a tick follows: its plan day, at ``slot`` or, with None, at the tick's local slot."""
    t = F.lit(tick)
    cond = F.col("ds") == clock.plan_day(t)
    if slot is None:
        cond &= (F.col("hh") == clock.local_hour(t)) & (F.col("mm") == clock.local_minute(t))
    else:
        cond &= (F.col("hh") == slot[0]) & (F.col("mm") == slot[1])
    return plan.where(cond)


def pacing_gap(targets: DataFrame, slot_consumption: DataFrame) -> DataFrame:
    """Attach consumption (0 when missing or NULL) and derive ``gap`` and ``exhausted``.

    The consumption side is reduced to its columns before the left join, so a missing
    slot row means nothing delivered; several matching rows give several output rows.
    """
    c = slot_consumption.select("job_id", "iscons", "consumed_uv_num")
    consumed = F.coalesce(F.col("consumed_uv_num"), F.lit(0))
    return (
        targets.join(c, KEY, "left")
        .withColumn("consumed", consumed.cast("bigint"))
        .drop("consumed_uv_num")
        .withColumn("gap", F.col("target") - F.col("consumed"))
        .withColumn("exhausted", F.coalesce(F.col("consumed") >= F.col("cap"), F.lit(False)))
    )


def active_job_count(plan: DataFrame) -> DataFrame:
    """Distinct campaigns per plan day, over all slots, NULL targets included: the N of BwK."""
    return plan.groupBy("ds").agg(F.count_distinct("job_id").alias("jobs"))


def attach_state(rows: DataFrame, prev: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Left-join the previous snapshot's state on campaign and segment.

    ``columns`` maps state columns to the names they get; ``is_new`` is true where the
    key had no previous row. Several matching state rows give several rows.
    """
    state = prev.select(*KEY, *[F.col(c).alias(n) for c, n in columns.items()], F.lit(True).alias("_hit"))
    return rows.join(state, KEY, "left").withColumn("is_new", F.col("_hit").isNull()).drop("_hit")


def bwk_step_size(rows: DataFrame, n_jobs: Column) -> DataFrame:
    """epsilon = sqrt(ln N / gap) while volume remains to send, else 0."""
    eps = F.when(F.col("gap").isNull() | (F.col("gap") <= 0), F.lit(0.0)).otherwise(
        F.coalesce(F.sqrt(F.log(F.col("n_jobs")) / F.col("gap")), F.lit(0.0))
    )
    return rows.withColumn("n_jobs", n_jobs.cast("bigint")).withColumn("epsilon", eps)


def bwk_theta(prev_theta: Column, epsilon: Column, exhausted: Column, midnight: Column) -> Column:
    """theta = 0 once the cap is hit, 1/(1+eps) at local midnight, else prev/(1+eps)."""
    step = F.lit(1.0) + epsilon
    return (F.when(exhausted, F.lit(0.0))
            .when(midnight, F.lit(1.0) / step)
            .otherwise(F.coalesce(prev_theta, F.lit(1.0)) / step))


def bwk_dual_value(theta: Column, exhausted: Column) -> Column:
    """dual = 1/(1 - theta); 1 when exhausted; NULL when theta is exactly 1."""
    return F.when(exhausted, F.lit(1.0)).otherwise(F.try_divide(F.lit(1.0), F.lit(1.0) - theta))


def bwk_dual(rows: DataFrame, midnight: Column) -> DataFrame:
    """Apply the BwK decay to rows carrying ``prev_theta``, ``epsilon`` and ``exhausted``."""
    theta = bwk_theta(F.col("prev_theta"), F.col("epsilon"), F.col("exhausted"), midnight)
    return rows.withColumn("theta", theta).withColumn("dual", bwk_dual_value(F.col("theta"), F.col("exhausted")))


def pid_terms(rows: DataFrame, midnight: Column) -> DataFrame:
    """Tracking error ``p_t = gap`` and its change ``d_t`` against the previous ``prev_p_t``."""
    return (rows.withColumn("p_t", F.col("gap"))
            .withColumn("d_t", F.when(midnight, F.lit(0).cast("bigint")).otherwise(F.col("p_t") - F.col("prev_p_t"))))


def pid_dual_value(prev_dual: Column, p_t: Column, d_t: Column, kp: Column, kd: Column, dual0: Column,
                   exhausted: Column, midnight: Column) -> Column:
    """dual = 0 when exhausted; dual0 + kp p_t at midnight; else prev + kp p_t + kd d_t. No clamp."""
    return (F.when(exhausted, F.lit(0.0))
            .when(midnight, dual0 + kp * p_t)
            .otherwise(prev_dual + kp * p_t + kd * d_t))


def pid_dual(rows: DataFrame, midnight: Column) -> DataFrame:
    value = pid_dual_value(F.col("prev_dual"), F.col("p_t"), F.col("d_t"), F.col("kp"), F.col("kd"),
                           F.col("dual0"), F.col("exhausted"), midnight)
    return rows.withColumn("dual", value)


def dedup_consumption(consumption: DataFrame) -> DataFrame:
    """One count per campaign, segment and slot: exact repeats collapse and, among differing
    copies, the largest non-NULL count wins (NULL only when every copy is NULL)."""
    return consumption.groupBy("job_id", "iscons", "ds", "hh", "mm").agg(
        F.max("consumed_uv_num").alias("consumed_uv_num")
    )


def dedup_plan(plan: DataFrame) -> DataFrame:
    """One plan row per campaign and slot: repeats collapse, the largest target and cap win."""
    return plan.groupBy("job_id", "ds", "hh", "mm").agg(
        F.max("target_num").alias("target_num"), F.max("num").alias("num")
    )
