"""One controller or model tick as a single lazy DataFrame plan.

Each function takes its inputs as DataFrames plus the tick text and returns the rows of
that tick's new snapshot. The previous state is the newest snapshot strictly before the
tick, so a tick can be re-run, retried or backfilled without double-applying itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.operators import pacing, ridge
from tickwise.sources.snapshots import latest_snapshot

BWK_COLUMNS = ["job_id", "need_sent_cnt", "theta", "epsilon", "dual", "iscons", "ts"]
PID_COLUMNS = ["job_id", "dual", "p_t", "d_t", "iscons", "ts"]
MODEL_COLUMNS = ["template_id", "param_a", "param_ani", "param_b", "param_theta", "ts"]


def bwk_gap_rows(plan: DataFrame, config: DataFrame, consumption: DataFrame, tick: str) -> DataFrame:
    """Pacing rows of a BwK tick: the 23:45 plan of the plan day times segments, with consumption."""
    targets = pacing.segment_targets(pacing.plan_for_tick(plan, tick), config)
    return pacing.pacing_gap(targets, pacing.read_slot(consumption, tick))


def bwk_job_count(plan: DataFrame, tick: str):
    """N for a tick: distinct campaigns of its plan day over all slots (a scalar subquery)."""
    return plan.where(F.col("ds") == clock.plan_day(F.lit(tick))).select(F.count_distinct("job_id")).scalar()


def bwk_step_rows(plan, config, consumption, tick):
    return pacing.bwk_step_size(bwk_gap_rows(plan, config, consumption, tick), bwk_job_count(plan, tick))


def bwk_attach(plan, config, consumption, state, tick):
    rows = bwk_step_rows(plan, config, consumption, tick)
    return pacing.attach_state(rows, latest_snapshot(state, tick), {"theta": "_theta"}).withColumn(
        "prev_theta", F.coalesce(F.col("_theta"), F.lit(1.0))
    ).drop("_theta")


def bwk_update(plan: DataFrame, config: DataFrame, consumption: DataFrame, state: DataFrame,
               tick: str) -> DataFrame:
    """One BwK tick: need_sent_cnt, epsilon, decayed theta and dual per campaign and segment."""
    rows = pacing.bwk_dual(bwk_attach(plan, config, consumption, state, tick), clock.is_midnight(F.lit(tick)))
    return rows.select(F.col("job_id"), F.col("gap").alias("need_sent_cnt"), "theta", "epsilon", "dual",
                       "iscons", F.lit(tick).alias("ts"))


def pid_gap_rows(plan: DataFrame, config: DataFrame, consumption: DataFrame, tick: str) -> DataFrame:
    """Pacing rows of a PID tick: the plan slot at the tick's local time, times segments."""
    targets = pacing.segment_targets(pacing.plan_for_tick(plan, tick, slot=None), config)
    return pacing.pacing_gap(targets, pacing.read_slot(consumption, tick))


def pid_term_rows(plan, config, consumption, state, tick):
    rows = pacing.attach_state(pid_gap_rows(plan, config, consumption, tick), latest_snapshot(state, tick),
                               {"dual": "_dual", "p_t": "_p_t"})
    rows = (rows.withColumn("prev_p_t", F.coalesce(F.col("_p_t"), F.lit(0).cast("bigint")))
            .withColumn("prev_dual", F.coalesce(F.col("_dual"), F.col("dual0"))))
    return pacing.pid_terms(rows, clock.is_midnight(F.lit(tick)))


def pid_update(plan: DataFrame, config: DataFrame, consumption: DataFrame, state: DataFrame,
               tick: str) -> DataFrame:
    """One PID tick: tracking error p_t, its change d_t and the additive dual."""
    rows = pacing.pid_dual(pid_term_rows(plan, config, consumption, state, tick), clock.is_midnight(F.lit(tick)))
    return rows.select("job_id", "dual", "p_t", "d_t", "iscons", F.lit(tick).alias("ts"))


def previous_model_tick(models: DataFrame, tick: str) -> str | None:
    """The newest model snapshot strictly before the tick (a scan of the ``ts`` column only).

    It is fetched eagerly so that the feedback scan gets literal bounds it can push down.
    """
    return models.where(F.col("ts") < F.lit(tick)).agg(F.max("ts")).first()[0]


def new_feedback(feedback: DataFrame, after: str | None, upto: str) -> DataFrame:
    """Feedback batches later than ``after`` (all, when None) and not later than ``upto``."""
    cond = F.col("ts") <= F.lit(upto)
    if after is not None:
        cond &= F.col("ts") > F.lit(after)
    return feedback.where(cond)


def linucb_seeds(catalog: DataFrame, models: DataFrame, tick: str, d: int = 3):
    """Arms on offer at the tick and their seeds from the previous snapshot."""
    prev_ts = previous_model_tick(models, tick)
    prev = models.where(F.col("ts") == F.lit(prev_ts)) if prev_ts is not None else models.limit(0)
    arms = ridge.arm_catalog(catalog.where(F.col("ts") == F.lit(tick))).select("template_id")
    return ridge.warm_start(arms, prev.distinct(), d), prev_ts


def linucb_sums(feedback: DataFrame, after: str | None, tick: str, design=ridge.linear_design, d: int = 3):
    """Per-template sums of the tick's new, usable feedback, the reserved key rejected."""
    rows = ridge.without_reserved(ridge.design_rows(new_feedback(feedback, after, tick), design))
    return ridge.ridge_sums(rows, ["template_id"], d)


def linucb_accumulate(catalog, feedback, models, tick, design=ridge.linear_design, d: int = 3) -> DataFrame:
    seeds, prev_ts = linucb_seeds(catalog, models, tick, d)
    return ridge.accumulate_stats(seeds, linucb_sums(feedback, prev_ts, tick, design, d), d)


def linucb_update(catalog: DataFrame, feedback: DataFrame, models: DataFrame, tick: str,
                  design=ridge.linear_design, d: int = 3) -> DataFrame:
    """One LinUCB tick: A, A^-1, b and theta per catalogued arm plus the pooled ALL row.

    ``models`` is the typed model table (one snapshot per ``ts``). New feedback is every
    batch after the previous snapshot up to the tick, so missed batches are caught up and
    nothing is counted twice.
    """
    acc = linucb_accumulate(catalog, feedback, models, tick, design, d)
    return ridge.solve_coefficients(acc, d).select(*MODEL_COLUMNS[:-1], F.lit(tick).alias("ts"))
