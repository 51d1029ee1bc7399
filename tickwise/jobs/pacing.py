"""Pacing jobs: clock, configuration, single ticks of BwK and PID, replays, backfill and
pacing reports. Each takes ``(spark, folder)`` where ``folder`` holds the input tables,
plus optional parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import clock
from tickwise.jobs.common import later_tick, next_tick_after, pacing_tick, table
from tickwise.operators import pacing, quality
from tickwise.plans import replay, reports, ticks, trends
from tickwise.session import materialize, run_folder
from tickwise.sources.snapshots import latest_snapshot as newest_before
from tickwise.sources.snapshots import read_state, write_snapshot, write_snapshots

# The consumption slot a stand-alone slot read shows unless told otherwise.
EXAMPLE_SLOT = "20240311160000"
# Where a backfill restarts unless told otherwise: the morning after a feed outage.
EXAMPLE_BACKFILL_START = "20240308040000"


def _inputs(spark, folder, plan_name="allocation_plan"):
    return (table(spark, folder, plan_name), table(spark, folder, "segment_config"),
            table(spark, folder, "consumption"))


def read_slot(spark: SparkSession, folder: str, tick: str = EXAMPLE_SLOT) -> DataFrame:
    """Consumption rows of one GMT+8 slot, as a tick reads them."""
    return pacing.read_slot(table(spark, folder, "consumption"), tick)


def latest_snapshot(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """The BwK state rows a tick would read: the newest prior snapshot strictly before it."""
    return newest_before(table(spark, folder, "bwk_prior"), pacing_tick(spark, folder, tick))


def tick_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The local pacing clock of every tick that has consumption."""
    ticks = replay.consumption_slot_ticks(table(spark, folder, "consumption")).withColumnRenamed("ts", "tick")
    return pacing.tick_clock(ticks)


def parse_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per segment record of the pacing config."""
    return pacing.parse_segments(table(spark, folder, "segment_config"))


def active_job_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct planned campaigns per plan day (the BwK N)."""
    return pacing.active_job_count(table(spark, folder, "allocation_plan"))


def approx_active_job_count(spark: SparkSession, folder: str) -> DataFrame:
    """The same count from mergeable sketches, for very large plans."""
    return quality.approx_active_job_count(table(spark, folder, "allocation_plan"))


def segment_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan row times every configured segment with scaled target and cap."""
    plan, config, _ = _inputs(spark, folder)
    return pacing.segment_targets(plan, config).select("job_id", "ds", "hh", "mm", "iscons", "target", "cap")


def pacing_gap(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """Consumption, gap and exhaustion of each planned campaign-segment at one BwK tick."""
    tick = pacing_tick(spark, folder, tick)
    return ticks.bwk_gap_rows(*_inputs(spark, folder), tick).select(
        "job_id", "iscons", "target", "cap", "consumed", "gap", "exhausted")


def attach_state(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """A tick's pacing rows with the previous BwK theta (1.0 and ``is_new`` for new keys)."""
    tick = pacing_tick(spark, folder, tick)
    plan, config, cons = _inputs(spark, folder)
    return ticks.bwk_attach(plan, config, cons, table(spark, folder, "bwk_prior"), tick).select(
        "job_id", "iscons", "gap", "exhausted", "prev_theta", "is_new")


def bwk_step_size(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """The BwK step size per campaign-segment at a tick."""
    tick = pacing_tick(spark, folder, tick)
    return ticks.bwk_step_rows(*_inputs(spark, folder), tick).select("job_id", "iscons", "gap", "n_jobs", "epsilon")


def bwk_dual(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """The BwK decay at a tick: theta and dual per campaign-segment."""
    tick = pacing_tick(spark, folder, tick)
    plan, config, cons = _inputs(spark, folder)
    rows = ticks.bwk_attach(plan, config, cons, table(spark, folder, "bwk_prior"), tick)
    return pacing.bwk_dual(rows, clock.is_midnight(F.lit(tick))).select("job_id", "iscons", "epsilon", "theta", "dual")


def pid_terms(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """PID tracking error and its change at a tick."""
    tick = pacing_tick(spark, folder, tick, "pid_prior")
    return ticks.pid_term_rows(*_inputs(spark, folder, "pacing_plan"), table(spark, folder, "pid_prior"), tick).select(
        "job_id", "iscons", "p_t", "prev_p_t", "d_t")


def pid_dual(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """The PID dual at a tick from the previous dual and the gain-weighted terms."""
    tick = pacing_tick(spark, folder, tick, "pid_prior")
    rows = ticks.pid_term_rows(*_inputs(spark, folder, "pacing_plan"), table(spark, folder, "pid_prior"), tick)
    return pacing.pid_dual(rows, clock.is_midnight(F.lit(tick))).select("job_id", "iscons", "prev_dual", "dual")


def _tick_job(spark, folder, tick, path, name, plan_name, prior_name, schema, update) -> DataFrame:
    path = path or run_folder(spark, name)
    stored, prior = read_state(spark, path, schema), table(spark, folder, prior_name)
    tick = tick or next_tick_after(prior, clock.SLOT_MINUTES, stored)
    state = stored.unionByName(prior)
    rows = update(*_inputs(spark, folder, plan_name), state, tick)
    write_snapshot(rows, path, tick)
    return read_state(spark, path, schema).where(F.col("ts") == F.lit(tick))


def bwk_update(spark: SparkSession, folder: str, tick: str | None = None, state: str | None = None) -> DataFrame:
    """One BwK tick, written as snapshot ``ts=<tick>`` of the state table at ``state`` and read back.

    Call it with the same ``state`` tick after tick: each call starts from the newest snapshot before its
    tick, by default the tick after the newest one. Without ``state`` the table is a new one.
    """
    return _tick_job(spark, folder, tick, state, "bwk_update", "allocation_plan", "bwk_prior", schemas.BWK_STATE,
                     ticks.bwk_update)


def pid_update(spark: SparkSession, folder: str, tick: str | None = None, state: str | None = None) -> DataFrame:
    """One PID tick, written as snapshot ``ts=<tick>`` of the state table at ``state`` (see ``bwk_update``)."""
    return _tick_job(spark, folder, tick, state, "pid_update", "pacing_plan", "pid_prior", schemas.PID_STATE,
                     ticks.pid_update)


def pacing_update(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """BwK and PID for one tick side by side, from one slot of consumption and the newest snapshot of each.

    Repeated rows of the inputs count once, and of differing copies the largest value is taken.
    """
    tick = pacing_tick(spark, folder, tick)
    config, midnight = table(spark, folder, "segment_config"), clock.is_midnight(F.lit(tick))
    slot = pacing.dedup_consumption(pacing.read_slot(table(spark, folder, "consumption"), tick))
    plan = lambda name: pacing.dedup_plan(table(spark, folder, name))

    def state(name: str, *columns: str) -> DataFrame:
        rows = newest_before(table(spark, folder, name), tick)
        return rows.groupBy(*pacing.KEY, "ts").agg(*[F.max(c).alias(c) for c in columns])

    bwk = pacing.bwk_dual(ticks.bwk_attach(plan("allocation_plan"), config, slot, state("bwk_prior", "theta"), tick), midnight)
    pid = pacing.pid_dual(ticks.pid_term_rows(plan("pacing_plan"), config, slot, state("pid_prior", "dual", "p_t"), tick), midnight)
    b = bwk.select(*pacing.KEY, F.col("consumed").alias("_b"), "theta", "epsilon", F.col("dual").alias("bwk_dual"), F.col("exhausted").alias("_hit_b"))
    p = pid.select(*pacing.KEY, F.col("consumed").alias("_p"), "p_t", "d_t", F.col("dual").alias("pid_dual"), F.col("exhausted").alias("_hit_p"))
    hit = F.coalesce("_hit_b", F.lit(False)) | F.coalesce("_hit_p", F.lit(False))
    return b.join(p, pacing.KEY, "full").select(
        "job_id", "iscons", F.coalesce("_b", "_p").alias("consumed"), "theta", "epsilon", "bwk_dual", "p_t", "d_t", "pid_dual", hit.alias("exhausted"))


def _history(spark, folder, plan_name, prior_name, run, first=None, last=None) -> DataFrame:
    """A replayed state history, checkpointed so that its window plan runs once."""
    plan, config, cons = _inputs(spark, folder, plan_name)
    ticks_df = replay.consumption_span_ticks(cons, first, last)
    return materialize(run(plan, config, cons, table(spark, folder, prior_name), ticks_df))


def _replay_job(spark, folder, path, name, plan_name, prior_name, schema, run, first=None, last=None) -> DataFrame:
    """Write a replayed history as snapshots and read those of its ticks back."""
    plan, config, cons = _inputs(spark, folder, plan_name)
    path = path or run_folder(spark, name)
    ticks_df = replay.consumption_span_ticks(cons, first, last)
    write_snapshots(run(plan, config, cons, table(spark, folder, prior_name), ticks_df), path)
    span = ticks_df.agg(F.min("ts"), F.max("ts")).first()
    return read_state(spark, path, schema).where(F.col("ts").between(F.lit(span[0]), F.lit(span[1])))


def bwk_replay(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None,
               state: str | None = None) -> DataFrame:
    """BwK state history for every 15-minute tick of the consumption span, one snapshot per tick in ``state``."""
    return _replay_job(spark, folder, state, "bwk_replay", "allocation_plan", "bwk_prior", schemas.BWK_STATE,
                       replay.bwk_replay, first, last)


def pid_replay(spark: SparkSession, folder: str, first: str | None = None, last: str | None = None,
               state: str | None = None) -> DataFrame:
    """PID state history for every 15-minute tick of the consumption span, one snapshot per tick in ``state``."""
    return _replay_job(spark, folder, state, "pid_replay", "pacing_plan", "pid_prior", schemas.PID_STATE,
                       replay.pid_replay, first, last)


def controller_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """BwK and PID duals side by side for every replayed tick."""
    return reports.controller_comparison(_history(spark, folder, "allocation_plan", "bwk_prior", replay.bwk_replay),
                                         _history(spark, folder, "pacing_plan", "pid_prior", replay.pid_replay))


def dual_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Range and average of the replayed BwK dual per campaign, segment and pacing day."""
    return reports.dual_daily_profile(_history(spark, folder, "allocation_plan", "bwk_prior", replay.bwk_replay))


def pid_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Range and average of the replayed PID dual per campaign, segment and pacing day."""
    return reports.dual_daily_profile(_history(spark, folder, "pacing_plan", "pid_prior", replay.pid_replay))


def exhaustion_times(spark: SparkSession, folder: str) -> DataFrame:
    """First tick each campaign-segment reached its day cap, per pacing day."""
    return reports.exhaustion_times(*_inputs(spark, folder))


def pacing_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Final delivery against target and cap per campaign, segment and pacing day."""
    return reports.pacing_daily_summary(*_inputs(spark, folder))


def delivery_forecast(spark: SparkSession, folder: str, hour: int = 6) -> DataFrame:
    """Where each campaign-segment's delivery will end, forecast at local ``hour`` o'clock from earlier days."""
    return trends.delivery_forecast(table(spark, folder, "consumption"), hour)


def backfill(plan: DataFrame, config: DataFrame, consumption: DataFrame, prior: DataFrame, state_path: str,
             schema, run, start: str, last: str | None = None) -> None:
    """Recompute every tick from ``start`` on, seeded from the stored snapshot before it.

    Only partitions at or after ``start`` are rewritten; earlier snapshots are not touched.
    """
    spark = plan.sparkSession
    ticks_df = replay.consumption_span_ticks(consumption, start, last)
    seed = read_state(spark, state_path, schema).where(F.col("ts") < F.lit(start)).unionByName(prior)
    write_snapshots(run(plan, config, consumption, seed, ticks_df), state_path)


def pacing_backfill(spark: SparkSession, folder: str, start: str = EXAMPLE_BACKFILL_START,
                    state: str | None = None) -> DataFrame:
    """Re-run both controllers from ``start`` on after corrected consumption.

    ``state`` holds the state tables ``bwk`` and ``pid``. Snapshots before ``start`` are kept as they are; a
    table without any is first filled up to there. The result is both tables read back, tagged by controller.
    """
    state = state or run_folder(spark, "pacing_backfill")
    out = []
    for name, plan_name, prior_name, schema, run in (
            ("bwk", "allocation_plan", "bwk_prior", schemas.BWK_STATE, replay.bwk_replay),
            ("pid", "pacing_plan", "pid_prior", schemas.PID_STATE, replay.pid_replay)):
        plan, config, cons = _inputs(spark, folder, plan_name)
        prior = table(spark, folder, prior_name)
        path = f"{state}/{name}"
        first, last = replay.consumption_span_ticks(cons).agg(F.min("ts"), F.max("ts")).first()
        if first < start and read_state(spark, path, schema).where(F.col("ts") < F.lit(start)).isEmpty():
            backfill(plan, config, cons, prior, path, schema, run, first, later_tick(start, -clock.SLOT_MINUTES))
        backfill(plan, config, cons, prior, path, schema, run, start, last)
        out.append(read_state(spark, path, schema).select(F.lit(name).alias("controller"), "job_id", "iscons",
                                                          "ts", "dual"))
    return out[0].unionByName(out[1])


def plan_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated slots, NULL targets or caps and missing 23:45 slots in both plan tables."""
    return (quality.plan_validate(table(spark, folder, "allocation_plan"), "allocation_plan")
            .unionByName(quality.plan_validate(table(spark, folder, "pacing_plan"), "pacing_plan")))


def plan_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Both plans with missing slots, targets and caps filled in, written under ``path`` by their table names and read back.

    The controllers can read the new tables in place of the old ones. Tables that exist are never overwritten.
    """
    path = path or run_folder(spark, "plan_repair")
    out = []
    for name in ("allocation_plan", "pacing_plan"):
        quality.plan_repair(table(spark, folder, name)).write.parquet(f"{path}/{name}.parquet")
        repaired = spark.read.schema(schemas.REPAIRED_PLAN).parquet(f"{path}/{name}.parquet")
        out.append(repaired.select(F.lit(name).alias("plan"), "*"))
    return out[0].unionByName(out[1])


def consumption_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows, NULL counts, unplanned campaigns and backwards totals in consumption."""
    return quality.consumption_validate(table(spark, folder, "consumption"), table(spark, folder, "allocation_plan"))


def consumption_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every 15-minute slot of the consumption span with its row count; empty slots flagged."""
    cons = table(spark, folder, "consumption")
    return quality.consumption_gaps(cons, replay.consumption_span_ticks(cons))


def consumption_repair(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Delivery counts with feed gaps bridged, written as ``consumption.parquet`` under ``path`` and read back.

    The controllers read that folder's table in place of the raw counts. A table that exists is never overwritten.
    """
    target = f"{path or run_folder(spark, 'consumption_repair')}/consumption.parquet"
    repaired = quality.consumption_repair(table(spark, folder, "consumption"))
    repaired.write.parquet(target)
    return spark.read.schema(repaired.schema).parquet(target)


# Reference SQL (DuckDB, input tables registered as views under their names) for the jobs
# above whose result plain SQL can state; the tests compare each job with its SQL.

SEGMENTS_SQL = """
SELECT CAST(trim(split_part(rec, ':', 1)) AS BIGINT) AS iscons,
       CAST(trim(split_part(rec, ':', 2)) AS DOUBLE) AS kp,
       CAST(trim(split_part(rec, ':', 3)) AS DOUBLE) AS kd,
       CAST(trim(split_part(rec, ':', 4)) AS DOUBLE) AS dual0,
       CAST(trim(split_part(rec, ':', 5)) AS DOUBLE) AS divisor
FROM (SELECT trim(unnest(string_split(config, ','))) AS rec FROM segment_config)
"""

READ_SLOT_SQL = """
SELECT job_id, iscons, consumed_uv_num, ds, hh, mm FROM consumption
WHERE ds = '20240311' AND hh = 16 AND mm = 0
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM bwk_prior WHERE ts = (SELECT max(ts) FROM bwk_prior)
"""

ACTIVE_JOB_COUNT_SQL = """
SELECT ds, count(DISTINCT job_id) AS jobs FROM allocation_plan GROUP BY ds
"""

SEGMENT_TARGETS_SQL = f"""
WITH s AS ({SEGMENTS_SQL})
SELECT p.job_id, p.ds, p.hh, p.mm, s.iscons,
       CAST(ceil(p.target_num / s.divisor) AS BIGINT) AS target,
       CAST(ceil(p.num / s.divisor) AS BIGINT) AS cap
FROM allocation_plan p, s
"""

TICK_CLOCK_SQL = """
WITH t AS (
  SELECT DISTINCT ds || lpad(CAST(hh AS VARCHAR), 2, '0') || lpad(CAST(mm AS VARCHAR), 2, '0') || '00' AS tick
  FROM consumption),
l AS (
  SELECT tick, timezone('America/Los_Angeles', timezone('Etc/GMT-8', strptime(tick, '%Y%m%d%H%M%S'))) AS lt FROM t)
SELECT tick, lt AS local_time, strftime(lt - INTERVAL 2 DAY, '%Y%m%d') AS plan_ds,
       CAST(hour(lt) AS INTEGER) AS local_hh, CAST(minute(lt) AS INTEGER) AS local_mm,
       hour(lt) = 0 AND minute(lt) = 0 AS midnight
FROM l
"""

BWK_UPDATE_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
k AS (
  SELECT tk, timezone('America/Los_Angeles', timezone('Etc/GMT-8', strptime(tk, '%Y%m%d%H%M%S'))) AS lt
  FROM (SELECT strftime(strptime(max(ts), '%Y%m%d%H%M%S') + INTERVAL 15 MINUTE, '%Y%m%d%H%M%S') AS tk
        FROM bwk_prior)),
c AS (SELECT k.*, strftime(lt - INTERVAL 2 DAY, '%Y%m%d') AS d, hour(lt) = 0 AND minute(lt) = 0 AS mid FROM k),
n AS (SELECT count(DISTINCT job_id) AS n FROM allocation_plan, c WHERE ds = c.d),
g AS (
  SELECT p.job_id, s.iscons, CAST(ceil(p.target_num / s.divisor) AS BIGINT) AS target,
         CAST(ceil(p.num / s.divisor) AS BIGINT) AS cap, coalesce(b.consumed_uv_num, 0) AS consumed
  FROM allocation_plan p CROSS JOIN s CROSS JOIN c
  LEFT JOIN consumption b ON b.job_id = p.job_id AND b.iscons = s.iscons
       AND b.ds = substr(c.tk, 1, 8) AND b.hh = CAST(substr(c.tk, 9, 2) AS INTEGER)
       AND b.mm = CAST(substr(c.tk, 11, 2) AS INTEGER)
  WHERE p.ds = c.d AND p.hh = 23 AND p.mm = 45),
e AS (
  SELECT g.*, target - consumed AS gap, coalesce(consumed >= cap, false) AS exhausted,
         CASE WHEN target - consumed IS NULL OR target - consumed <= 0 THEN 0.0
              ELSE coalesce(sqrt(ln(n.n) / (target - consumed)), 0.0) END AS epsilon
  FROM g, n),
prev AS (SELECT * FROM bwk_prior WHERE ts = (SELECT max(ts) FROM bwk_prior, c WHERE ts < c.tk)),
th AS (
  SELECT e.*, CASE WHEN e.exhausted THEN 0.0 WHEN c.mid THEN 1.0 / (1 + e.epsilon)
                   ELSE coalesce(prev.theta, 1.0) / (1 + e.epsilon) END AS theta, c.tk
  FROM e CROSS JOIN c LEFT JOIN prev ON prev.job_id = e.job_id AND prev.iscons = e.iscons)
SELECT job_id, gap AS need_sent_cnt, theta, epsilon,
       CASE WHEN exhausted THEN 1.0 WHEN theta = 1 THEN NULL ELSE 1.0 / (1 - theta) END AS dual,
       iscons, tk AS ts
FROM th
"""

PLAN_VALIDATE_SQL = """
WITH p AS (
  SELECT 'allocation_plan' AS plan, * FROM allocation_plan
  UNION ALL SELECT 'pacing_plan', * FROM pacing_plan),
d AS (SELECT plan, job_id, target_num, num, ds, hh, mm, count(*) AS c FROM p GROUP BY ALL)
SELECT plan, job_id, ds, count(DISTINCT (hh, mm)) AS slots, sum(c) - count(*) AS repeated,
       coalesce(sum(CASE WHEN target_num IS NULL THEN c END), 0) AS null_target,
       coalesce(sum(CASE WHEN num IS NULL THEN c END), 0) AS null_num,
       bool_or(hh = 23 AND mm = 45) AS has_last_slot, max(num) AS cap,
       max(CASE WHEN hh = 23 AND mm = 45 THEN target_num END) AS final_target
FROM d GROUP BY plan, job_id, ds
"""

CONSUMPTION_VALIDATE_SQL = """
WITH s AS (
  SELECT job_id, iscons, ds, hh, mm, count(*) AS copies, max(consumed_uv_num) AS consumed,
         strptime(ds || lpad(CAST(hh AS VARCHAR), 2, '0') || lpad(CAST(mm AS VARCHAR), 2, '0'), '%Y%m%d%H%M') AS t
  FROM consumption GROUP BY job_id, iscons, ds, hh, mm),
l AS (SELECT s.*, strftime(timezone('America/Los_Angeles', timezone('Etc/GMT-8', t)), '%Y%m%d') AS day FROM s),
w AS (
  SELECT l.*, last_value(consumed IGNORE NULLS) OVER (
      PARTITION BY job_id, iscons, day ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_consumed
  FROM l)
SELECT job_id, iscons, ds, hh, mm, copies, consumed, prev_consumed,
       coalesce(consumed < prev_consumed, false) AS backwards,
       job_id IN (SELECT job_id FROM allocation_plan) AS planned
FROM w
"""

CONSUMPTION_GAPS_SQL = """
WITH t AS (SELECT strptime(ds || lpad(CAST(hh AS VARCHAR), 2, '0') || lpad(CAST(mm AS VARCHAR), 2, '0'), '%Y%m%d%H%M') AS t
           FROM consumption),
r AS (SELECT unnest(generate_series(min(t), max(t), INTERVAL 15 MINUTE)) AS t FROM t),
c AS (SELECT t, count(*) AS rows FROM t GROUP BY t)
SELECT strftime(r.t, '%Y%m%d%H%M%S') AS tick, coalesce(c.rows, 0) AS rows, coalesce(c.rows, 0) = 0 AS missing
FROM r LEFT JOIN c USING (t)
"""

PACING_DAILY_SUMMARY_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
p AS (SELECT job_id, ds, max(target_num) AS target_num, max(num) AS num FROM allocation_plan
      WHERE hh = 23 AND mm = 45 GROUP BY job_id, ds),
t AS (SELECT p.job_id, s.iscons, strftime(strptime(p.ds, '%Y%m%d') + INTERVAL 2 DAY, '%Y%m%d') AS pacing_day,
             CAST(ceil(p.target_num / s.divisor) AS BIGINT) AS target, CAST(ceil(p.num / s.divisor) AS BIGINT) AS cap
      FROM p, s),
c AS (SELECT job_id, iscons, consumed_uv_num,
             strftime(timezone('America/Los_Angeles', timezone('Etc/GMT-8', strptime(
               ds || lpad(CAST(hh AS VARCHAR), 2, '0') || lpad(CAST(mm AS VARCHAR), 2, '0'), '%Y%m%d%H%M'))), '%Y%m%d')
               AS pacing_day
      FROM consumption),
d AS (SELECT job_id, iscons, pacing_day, max(consumed_uv_num) AS delivered FROM c GROUP BY ALL),
span AS (SELECT min(pacing_day) AS lo, max(pacing_day) AS hi FROM c)
SELECT t.job_id, t.iscons, t.pacing_day, t.target, t.cap, coalesce(d.delivered, 0) AS delivered,
       CASE WHEN t.cap IS NULL OR t.cap = 0 THEN NULL ELSE coalesce(d.delivered, 0) / t.cap END AS fill
FROM t CROSS JOIN span LEFT JOIN d USING (job_id, iscons, pacing_day)
WHERE t.pacing_day BETWEEN span.lo AND span.hi
"""
