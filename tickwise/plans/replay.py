"""Replay a controller or model over a whole tick range in one job, without a driver loop.

Tick-by-tick, every tick reads the previous tick's snapshot. Here the recurrence is
unrolled with window functions over each key's history:

* the ticks that produce rows are numbered 1..n on a table the size of the tick range
  (never of the data), and the seed snapshot gets number 0;
* a key is *new* at a tick when it had no row at the previous number;
* a key's history is cut into runs at the points where the recurrence restarts, and the
  state within a run is a running product (BwK theta), a running sum (PID dual), or a
  running sum of per-tick statistics (LinUCB A and b).

Exact repeated input rows count once so that each key has one row per tick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import clock, linalg
from tickwise.operators import pacing, ridge
from tickwise.session import materialize
from tickwise.sources.snapshots import latest_snapshot

KEY = pacing.KEY
_UNBOUNDED = (Window.unboundedPreceding, Window.currentRow)


def tick_frame(spark_or_df, ticks: Sequence[str] | DataFrame) -> DataFrame:
    """A one-column ``ts`` table of ticks from a list or an existing DataFrame."""
    if isinstance(ticks, DataFrame):
        return ticks.select("ts").distinct()
    spark = spark_or_df.sparkSession if isinstance(spark_or_df, DataFrame) else spark_or_df
    return spark.createDataFrame([(t,) for t in sorted(set(ticks))], "ts string")


def consumption_span_ticks(consumption: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Every 15-minute tick from the first to the last consumption slot (or the given bounds).

    Missing bounds come from one min/max aggregate over the slot columns; the tick table
    itself is generated from the two literals, so using it again scans nothing.
    """
    if not (first and last):
        slot = clock.slot_tick()
        lo, hi = consumption.agg(F.min(slot), F.max(slot)).first()
        first, last = first or lo, last or hi
    spark = consumption.sparkSession
    if first is None or last is None:
        return spark.createDataFrame([], "ts string")
    return spark.range(1).select(F.explode(clock.tick_sequence(F.lit(first), F.lit(last))).alias("ts"))


def consumption_slot_ticks(consumption: DataFrame) -> DataFrame:
    """The ticks that have at least one consumption row."""
    return consumption.select(clock.slot_tick().alias("ts")).distinct()


def number_ticks(ticks: DataFrame) -> DataFrame:
    """Number distinct ticks 1..n in ascending order.

    The window has no partition, which is right here: the input is the set of ticks of
    the range (a few thousand rows per month of 15-minute ticks), not the data.
    """
    return ticks.select("ts").distinct().withColumn("idx", F.row_number().over(Window.orderBy("ts")))


def bound_inputs(plan: DataFrame, consumption: DataFrame, ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restrict plan and consumption to the days a tick range can read.

    The range bounds are fetched from the (small) tick table and applied as literals, so
    they reach both scans as pushed filters: a short range -- a stream micro-batch, a
    backfill -- reads only its own days of plan and consumption.
    """
    lo, hi = ticks.agg(F.min("ts"), F.max("ts")).first()
    if lo is None:
        return plan, consumption
    return (plan.where(F.col("ds").between(clock.plan_day(F.lit(lo)), clock.plan_day(F.lit(hi)))),
            consumption.where(F.col("ds").between(clock.tick_ds(F.lit(lo)), clock.tick_ds(F.lit(hi)))))


def _with_clock(ticks: DataFrame) -> DataFrame:
    t = F.col("ts")
    return ticks.select(
        "ts",
        clock.plan_day(t).alias("plan_ds"),
        clock.local_hour(t).alias("local_hh"),
        clock.local_minute(t).alias("local_mm"),
        clock.is_midnight(t).alias("midnight"),
        clock.tick_ds(t).alias("c_ds"),
        clock.tick_hh(t).alias("c_hh"),
        clock.tick_mm(t).alias("c_mm"),
    )


def pacing_rows(plan: DataFrame, config: DataFrame, consumption: DataFrame, ticks: DataFrame,
                last_slot: bool) -> DataFrame:
    """Pacing rows of every tick: plan rows of the tick's plan day (at 23:45 for BwK or at the
    tick's local slot for PID) times segments, with that tick's consumption.

    Ticks carry ``idx``, their number among the ticks that have plan rows (see
    ``number_ticks``); it is derived from the distinct plan days or slots, never from the
    rows themselves. The tick table is broadcast: its size is the number of ticks in the
    range. The consumption join is a shuffle join on campaign, segment and slot.
    """
    tk = _with_clock(ticks)
    plan, consumption = bound_inputs(plan, consumption, ticks)
    p = pacing.dedup_plan(plan)
    if last_slot:
        p = p.where((F.col("hh") == pacing.LAST_SLOT[0]) & (F.col("mm") == pacing.LAST_SLOT[1]))
        on = F.col("ds") == F.col("plan_ds")
        planned = p.select(F.col("ds").alias("plan_ds")).distinct()
        live = tk.join(planned, "plan_ds", "left_semi")
    else:
        on = (F.col("ds") == F.col("plan_ds")) & (F.col("hh") == F.col("local_hh")) & (F.col("mm") == F.col("local_mm"))
        planned = p.select(F.col("ds").alias("plan_ds"), F.col("hh").alias("local_hh"),
                           F.col("mm").alias("local_mm")).distinct()
        live = tk.join(planned, ["plan_ds", "local_hh", "local_mm"], "left_semi")
    tk = tk.join(number_ticks(live.select("ts")), "ts")
    targets = pacing.segment_targets(p, config)
    rows = targets.join(F.broadcast(tk), on).drop("hh", "mm")
    cons = pacing.dedup_consumption(consumption).withColumnsRenamed({"ds": "c_ds", "hh": "c_hh", "mm": "c_mm"})
    rows = rows.join(cons, [*KEY, "c_ds", "c_hh", "c_mm"], "left")
    consumed = F.coalesce(F.col("consumed_uv_num"), F.lit(0)).cast("bigint")
    return (rows.withColumn("consumed", consumed)
            .withColumn("gap", F.col("target") - F.col("consumed"))
            .withColumn("exhausted", F.coalesce(F.col("consumed") >= F.col("cap"), F.lit(False))))


def _first_tick(ticks: DataFrame) -> Column:
    return ticks.select(F.min("ts")).scalar()


def bwk_replay(plan: DataFrame, config: DataFrame, consumption: DataFrame, prior: DataFrame,
               ticks: DataFrame) -> DataFrame:
    """BwK state history for every tick of ``ticks``, equal to applying the tick job in order.

    ``prior`` is the state table read before the first tick (its newest snapshot strictly
    before that tick seeds the recurrence). theta is a running product per key of a factor
    that is 0 when exhausted and 1/(1 + epsilon) otherwise; a run restarts at local
    midnight and when the key was absent from the previous tick's output.
    """
    rows = pacing_rows(plan, config, consumption, ticks, last_slot=True)
    n_jobs = pacing.active_job_count(bound_inputs(plan, consumption, ticks)[0]).withColumnRenamed("ds", "plan_ds")
    rows = rows.join(F.broadcast(n_jobs), "plan_ds", "left").withColumnRenamed("jobs", "n_jobs")
    rows = pacing.bwk_step_size(rows, F.col("n_jobs"))
    rows = rows.select(*KEY, "ts", "idx", "gap", "epsilon", "exhausted", "midnight",
                                 F.lit(False).alias("is_seed"), F.lit(None).cast("double").alias("seed_theta"))
    seed = (latest_snapshot(prior, _first_tick(ticks)).select(*KEY, "theta").distinct()
            .groupBy(*KEY).agg(F.max("theta").alias("seed_theta")))
    seed = seed.select(*KEY, F.lit(None).cast("string").alias("ts"), F.lit(0).alias("idx"),
                       F.lit(None).cast("bigint").alias("gap"), F.lit(0.0).alias("epsilon"),
                       F.lit(False).alias("exhausted"), F.lit(False).alias("midnight"),
                       F.lit(True).alias("is_seed"), "seed_theta")
    allrows = rows.unionByName(seed)
    w = Window.partitionBy(*KEY).orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    is_new = prev_idx.isNull() | (prev_idx != F.col("idx") - 1)
    start = F.col("is_seed") | F.col("midnight") | is_new
    factor = (F.when(F.col("is_seed"), F.coalesce(F.col("seed_theta"), F.lit(1.0)))
              .when(F.col("exhausted"), F.lit(0.0))
              .otherwise(F.lit(1.0) / (F.lit(1.0) + F.col("epsilon"))))
    allrows = allrows.withColumn("_start", start.cast("int")).withColumn("_factor", factor)
    allrows = allrows.withColumn("_run", F.sum("_start").over(w.rowsBetween(*_UNBOUNDED)))
    wr = Window.partitionBy(*KEY, "_run").orderBy("idx").rowsBetween(*_UNBOUNDED)
    out = allrows.withColumn("theta", F.product("_factor").over(wr)).where(~F.col("is_seed"))
    return out.select("job_id", F.col("gap").alias("need_sent_cnt"), "theta", "epsilon",
                      pacing.bwk_dual_value(F.col("theta"), F.col("exhausted")).alias("dual"), "iscons", "ts")


def pid_replay(plan: DataFrame, config: DataFrame, consumption: DataFrame, prior: DataFrame,
               ticks: DataFrame) -> DataFrame:
    """PID state history for every tick of ``ticks``, equal to applying the tick job in order.

    The dual is a running sum per key. A run restarts when the key is exhausted (dual 0),
    at local midnight (dual0 + kp p_t), and when the previous dual is missing -- a new
    key, or a previous row whose NULL target left a NULL dual -- which restarts from dual0.
    Within a run each tick adds kp p_t + kd d_t, with d_t from the previous tick's p_t.
    """
    rows = pacing_rows(plan, config, consumption, ticks, last_slot=False)
    rows = rows.select(*KEY, "ts", "idx", F.col("gap").alias("p_t"), "exhausted", "midnight",
                                 "kp", "kd", "dual0", F.lit(False).alias("is_seed"),
                                 F.lit(None).cast("double").alias("seed_dual"))
    seed = (latest_snapshot(prior, _first_tick(ticks)).select(*KEY, "dual", "p_t").distinct()
            .groupBy(*KEY).agg(F.max("dual").alias("seed_dual"), F.max("p_t").alias("p_t")))
    seed = seed.select(*KEY, F.lit(None).cast("string").alias("ts"), F.lit(0).alias("idx"), "p_t",
                       F.lit(False).alias("exhausted"), F.lit(False).alias("midnight"),
                       F.lit(None).cast("double").alias("kp"), F.lit(None).cast("double").alias("kd"),
                       F.lit(None).cast("double").alias("dual0"), F.lit(True).alias("is_seed"), "seed_dual")
    allrows = rows.unionByName(seed)
    # A row leaves no dual for its successor when it is a seed without one, or a tick row
    # whose NULL target gave a NULL dual.
    leaves_null = F.when(F.col("is_seed"), F.col("seed_dual").isNull()).otherwise(
        ~F.col("exhausted") & F.col("p_t").isNull())
    allrows = allrows.withColumn("_null_out", leaves_null)
    w = Window.partitionBy(*KEY).orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    is_new = prev_idx.isNull() | (prev_idx != F.col("idx") - 1)
    prev_p = F.when(~is_new, F.lag("p_t").over(w))
    prev_missing = is_new | F.coalesce(F.lag("_null_out").over(w), F.lit(True))
    d_t = F.when(F.col("midnight"), F.lit(0).cast("bigint")).otherwise(
        F.col("p_t") - F.coalesce(prev_p, F.lit(0).cast("bigint")))
    allrows = allrows.withColumn("d_t", d_t).withColumn("_prev_missing", prev_missing)
    inc = F.col("kp") * F.col("p_t") + F.col("kd") * F.col("d_t")
    value = (F.when(F.col("is_seed"), F.col("seed_dual"))
             .when(F.col("exhausted"), F.lit(0.0))
             .when(F.col("midnight"), F.col("dual0") + F.col("kp") * F.col("p_t"))
             .when(F.col("_prev_missing"), F.col("dual0") + inc)
             .otherwise(inc))
    start = F.col("is_seed") | F.col("exhausted") | F.col("midnight") | F.col("_prev_missing")
    allrows = allrows.withColumn("_value", value).withColumn("_start", start.cast("int"))
    allrows = allrows.withColumn("_run", F.sum("_start").over(w.rowsBetween(*_UNBOUNDED)))
    wr = Window.partitionBy(*KEY, "_run").orderBy("idx").rowsBetween(*_UNBOUNDED)
    dual = F.when(F.col("_value").isNull(), F.lit(None).cast("double")).otherwise(F.sum("_value").over(wr))
    out = allrows.withColumn("dual", dual).where(~F.col("is_seed"))
    return out.select("job_id", "dual", "p_t", "d_t", "iscons", "ts")


def batch_sums(feedback: DataFrame, design=ridge.linear_design, d: int = 3) -> DataFrame:
    """Per-(arm, tick) sums of the usable impressions, the reserved key rejected: all that the models need of them."""
    return ridge.ridge_sums(ridge.without_reserved(ridge.design_rows(feedback, design)), ["template_id", "ts"], d)


def linucb_replay(catalog: DataFrame, feedback: DataFrame, prior_models: DataFrame,
                  ticks: DataFrame | None = None, design=ridge.linear_design, d: int = 3) -> DataFrame:
    """Model history for every batch tick, equal to applying the LinUCB tick job in order.

    Each feedback row counts once, at the tick equal to its batch ``ts``. Heavy work is one
    aggregation of the impressions to per-(arm, tick) sums; see ``replay_sums`` for the rest.
    """
    if ticks is None:
        ticks = feedback.select("ts").distinct()
    ticks = materialize(ticks.select("ts").distinct())
    lo, hi = ticks.agg(F.min("ts"), F.max("ts")).first()
    return replay_sums(catalog, batch_sums(feedback.where(F.col("ts").between(F.lit(lo), F.lit(hi))), design, d), prior_models, ticks, d)


def replay_sums(catalog: DataFrame, sums: DataFrame, prior_models: DataFrame, ticks: DataFrame, d: int = 3) -> DataFrame:
    """The same history from per-(arm, tick) ``sums`` (see ``batch_sums``). All tables are of the size arms x ticks:

    * ALL is trained on every impression, so its A and b are its seed plus running sums
      of per-tick pooled totals; its theta at the previous tick is the pooled seed g.
    * An arm's history is cut into runs of consecutive ticks on offer. Until its first
      impression in a run it is (I, g); from then on A = I + running gram and
      b = g(tick before that impression) + running reward sum. A run that starts at the
      first tick from a trained prior row starts from that row's A and b instead.
    """
    spark = sums.sparkSession
    # The batch ticks of the range: one per feedback batch, a list the size of the span.
    tick_list = sorted(r.ts for r in ticks.select("ts").distinct().collect())
    if not tick_list:
        return spark.createDataFrame([], schemas.MODEL_STATE)
    lo, hi = tick_list[0], tick_list[-1]
    ix = spark.createDataFrame(list(enumerate(tick_list, start=1)), "idx int, ts string")
    prior = materialize(latest_snapshot(prior_models, lo).distinct())
    sums = materialize(sums.join(F.broadcast(ix.select("ts")), "ts"))

    # Pooled ALL row per tick: seed plus running totals.
    g0 = ridge.pooled_theta(prior, d)
    all_seed = ridge.warm_start(spark.createDataFrame([(ridge.POOLED,)], "template_id string"), prior, d)
    totals = sums.groupBy("ts").agg(
        *[F.sum(F.col("gram")[i]).alias(f"G{i}") for i in range(d * d)],
        *[F.sum(F.col("b")[i]).alias(f"R{i}") for i in range(d)],
        F.sum("n").alias("n"))
    # Running totals over the ticks: one row per tick, so a single ordered partition is right.
    wt = Window.orderBy("idx").rowsBetween(*_UNBOUNDED)
    run_g = F.array(*[F.coalesce(F.sum(F.coalesce(F.col(f"G{i}"), F.lit(0.0))).over(wt), F.lit(0.0))
                      for i in range(d * d)])
    run_r = F.array(*[F.coalesce(F.sum(F.coalesce(F.col(f"R{i}"), F.lit(0.0))).over(wt), F.lit(0.0))
                      for i in range(d)])
    pooled = (ix.join(totals, "ts", "left")
              .select("ts", "idx", F.coalesce(F.col("n"), F.lit(0)).alias("n_new"),
                      run_g.alias("_cum_g"), run_r.alias("_cum_r"), F.lit(ridge.POOLED).alias("template_id"))
              .join(F.broadcast(all_seed), "template_id")
              .select("ts", "idx", "n_new", linalg.add("a0", "_cum_g").alias("param_a"),
                      linalg.add("b0", "_cum_r").alias("param_b")))
    pooled = ridge.solve_coefficients(pooled, d)
    g_prev = pooled.select((F.col("idx") + 1).alias("idx"), F.col("param_theta").alias("g_prev"))
    g_prev = ix.select("idx").join(g_prev, "idx", "left").select(
        "idx", F.when(F.col("idx") == 1, g0).otherwise(F.coalesce(F.col("g_prev"), linalg.zeros(d))).alias("g_prev"))

    # Arms on offer per tick, with their new sums and the previous pooled theta.
    offer = (ridge.arm_catalog(catalog.where(F.col("ts").between(lo, hi)))
             .where(F.col("template_id") != ridge.POOLED).join(F.broadcast(ix), "ts"))
    trained = (ridge.trained_models(prior, d)
               .select("template_id", F.col("param_a").alias("seed_a"),
                       F.coalesce(F.col("param_b"), g0).alias("seed_b"))
               .dropDuplicates(["template_id"]))
    arms = (offer.join(sums, ["template_id", "ts"], "left")
            .join(F.broadcast(g_prev), "idx")
            .join(trained, "template_id", "left"))
    w = Window.partitionBy("template_id").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    start = (prev_idx.isNull() | (prev_idx != F.col("idx") - 1)).cast("int")
    arms = arms.withColumn("_run", F.sum(start).over(w.rowsBetween(*_UNBOUNDED)))
    wr = Window.partitionBy("template_id", "_run").orderBy("idx").rowsBetween(*_UNBOUNDED)
    n0 = F.coalesce(F.col("n"), F.lit(0))
    cum_g = F.array(*[F.sum(F.coalesce(F.col("gram")[i], F.lit(0.0))).over(wr) for i in range(d * d)])
    cum_r = F.array(*[F.sum(F.coalesce(F.col("b")[i], F.lit(0.0))).over(wr) for i in range(d)])
    arms = (arms.withColumn("_cum_n", F.sum(n0).over(wr))
            .withColumn("_run_first", F.min("idx").over(wr))
            .withColumn("_g_first", F.first(F.when(n0 > 0, F.col("g_prev")), ignorenulls=True).over(wr))
            .withColumn("_cum_g", cum_g).withColumn("_cum_r", cum_r))
    from_prior = (F.col("_run_first") == 1) & F.col("seed_a").isNotNull()
    fed = F.col("_cum_n") > 0
    a = (F.when(from_prior, linalg.add("seed_a", "_cum_g"))
         .when(fed, linalg.add(linalg.identity(d), F.col("_cum_g")))
         .otherwise(linalg.identity(d)))
    b = (F.when(from_prior, linalg.add("seed_b", "_cum_r"))
         .when(fed, linalg.add("_g_first", "_cum_r"))
         .otherwise(F.col("g_prev")))
    arm_models = ridge.solve_coefficients(arms.select("template_id", "ts", a.alias("param_a"), b.alias("param_b")), d)
    pooled_models = pooled.select(F.lit(ridge.POOLED).alias("template_id"), "ts", "param_a", "param_b",
                                  "param_ani", "param_theta")
    cols = ["template_id", "param_a", "param_ani", "param_b", "param_theta", "ts"]
    return arm_models.select(*cols).unionByName(pooled_models.select(*cols))
