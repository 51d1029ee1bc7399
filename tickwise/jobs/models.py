"""Click-model jobs: feedback ingestion and hygiene, the LinUCB building blocks, single
ticks, replay, drift, backtest, UCB scoring and offline policy evaluation. Each takes
``(spark, folder)`` where ``folder`` holds the input tables, plus optional parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.jobs.common import model_tick, next_tick_after, table
from tickwise.operators import interchange, quality, ridge
from tickwise.plans import replay, reports, scoring, ticks, trends
from tickwise.session import materialize, run_folder
from tickwise.sources.snapshots import (latest_snapshot, read_state, write_partitioned, write_snapshot,
                                        write_snapshots)

# Dimension and design of the richer-context model: [1, f1, f2, f1^2, f1 f2, f2^2].
HIGH_DIM = 6
# Where a backfill restarts unless told otherwise.
EXAMPLE_BACKFILL_START = "20240308040000"


def _models(spark, folder, d: int = 3) -> DataFrame:
    """The prior model snapshots parsed to arrays."""
    return ridge.parse_models(table(spark, folder, "model_text"), d).drop("ok", "untrained")


def _newest_models(spark, folder) -> DataFrame:
    return latest_snapshot(interchange.import_models(table(spark, folder, "model_text"))).distinct()


def feedback_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every feedback row; write valid rows partitioned by batch and the others, with
    their raw feature text, to a quarantine table. Returns all rows read back."""
    rows = quality.feedback_ingest(table(spark, folder, "feedback"))
    path = run_folder(spark, "feedback_ingest")
    write_partitioned(rows.where("valid").drop("feature"), f"{path}/valid", "ts", skewed=True)
    rows.where(~F.col("valid")).write.parquet(f"{path}/quarantine")
    back = spark.read.schema(schemas.INGESTED_FEEDBACK)
    cols = schemas.INGESTED_FEEDBACK.fieldNames()
    return back.parquet(f"{path}/valid").select(*cols).unionByName(back.parquet(f"{path}/quarantine"))


def feedback_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per impression from its earliest batch, with its number of copies."""
    return quality.feedback_dedup(table(spark, folder, "feedback"))


def late_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, rows that arrived later than the batch's own hour."""
    return quality.late_feedback(table(spark, folder, "feedback"))


def arm_click_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, clicks and click rate per template and day of deduplicated feedback."""
    return quality.arm_click_rates(quality.feedback_dedup(table(spark, folder, "feedback")))


def click_rate_shifts(spark: SparkSession, folder: str, least: int = 100) -> DataFrame:
    """When each template's click rate changed most, with at least ``least`` impressions on either side."""
    return trends.click_rate_shifts(quality.feedback_dedup(table(spark, folder, "feedback")), least)


def uncatalogued_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback templates not on offer at their batch tick, which train only ALL."""
    return quality.uncatalogued_feedback(table(spark, folder, "feedback"), table(spark, folder, "template_catalog"))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Arms added to or removed from the offer between consecutive catalogue ticks."""
    cat = table(spark, folder, "template_catalog")
    return quality.catalog_changes(cat, replay.number_ticks(cat.select("ts")))


def approx_distinct_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct impressions per feedback batch."""
    return quality.approx_distinct_impressions(table(spark, folder, "feedback"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each feature per template arm."""
    return quality.approx_feature_quantiles(table(spark, folder, "feedback"))


def group_vector_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise sum of usable feature vectors per template."""
    return quality.group_vector_sum(table(spark, folder, "feedback"))


def design_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Design vector [1, f1, f2] and 0/1 reward of every usable impression."""
    return ridge.design_rows(table(spark, folder, "feedback")).select("template_id", "ts", "x", "reward")


def arm_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Arms on offer per catalogue tick, plus ALL."""
    return ridge.arm_catalog(table(spark, folder, "template_catalog"))


def _all_sums(spark, folder) -> DataFrame:
    return ridge.ridge_sums(ridge.design_rows(table(spark, folder, "feedback")), ["template_id"], 3)


def arm_gram(spark: SparkSession, folder: str) -> DataFrame:
    """sum(x x') per template over all feedback."""
    return _all_sums(spark, folder).select("template_id", "gram")


def arm_reward_sum(spark: SparkSession, folder: str) -> DataFrame:
    """sum(reward x) per template over all feedback."""
    return _all_sums(spark, folder).select("template_id", "b")


def pooled_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The Gram and reward sums over all feedback, keyed ALL."""
    return ridge.pooled_sums(_all_sums(spark, folder), 3).select("template_id", "gram", "b")


def stack_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Per-template sums and the pooled ALL row in one table."""
    sums = _all_sums(spark, folder)
    return ridge.stack_pooled(sums, ridge.pooled_sums(sums, 3))


def identity_priors(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh ridge priors for every arm the catalogue ever offers."""
    return ridge.identity_priors(ridge.arm_catalog(table(spark, folder, "template_catalog")))


def import_models(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Parse text model snapshots; rows with malformed columns also go, as text, to ``quarantine`` under ``path``."""
    rows = interchange.import_models(table(spark, folder, "model_text"))
    path = path or run_folder(spark, "import_models")
    text = table(spark, folder, "model_text")
    bad = rows.where(~F.col("ok")).select("template_id", "ts").distinct()
    text.join(bad, ["template_id", "ts"], "left_semi").write.parquet(f"{path}/quarantine")
    return rows


def export_models(spark: SparkSession, folder: str) -> DataFrame:
    """The newest usable model snapshot in the four-column text layout."""
    return interchange.export_models(_newest_models(spark, folder).where("ok"))


def trained_models(spark: SparkSession, folder: str) -> DataFrame:
    """Arms of the newest model snapshot whose A is neither missing nor the identity."""
    return ridge.trained_models(_newest_models(spark, folder)).select("template_id", "param_a", "param_b")


def warm_start(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """Seeds (A0, b0) of every arm on offer at a tick."""
    tick = model_tick(spark, folder, tick)
    seeds, _ = ticks.linucb_seeds(table(spark, folder, "template_catalog"), _models(spark, folder), tick)
    return seeds


def _accumulate(spark, folder, tick):
    tick = model_tick(spark, folder, tick)
    return ticks.linucb_accumulate(table(spark, folder, "template_catalog"), table(spark, folder, "feedback"),
                                   _models(spark, folder), tick)


def accumulate_stats(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """Seeds plus the new batch's sums, per arm and for ALL."""
    return _accumulate(spark, folder, tick).select("template_id", "param_a", "param_b")


def merge_models(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """Updated statistics of the catalogued arms, flagged when new feedback arrived."""
    return _accumulate(spark, folder, tick).select("template_id", "param_a", "param_b", "updated")


def invert_models(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """A^-1 of every arm after the tick's update."""
    return ridge.invert_models(_accumulate(spark, folder, tick)).select("template_id", "param_ani")


def solve_coefficients(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """theta = A^-1 b of every arm after the tick's update."""
    return ridge.solve_coefficients(_accumulate(spark, folder, tick)).select("template_id", "param_theta")


def linucb_update(spark: SparkSession, folder: str, tick: str | None = None, state: str | None = None) -> DataFrame:
    """One model tick, written as snapshot ``ts=<tick>`` of the model table at ``state`` and read back.

    Call it with the same ``state`` batch after batch: each call starts from the newest snapshot before its tick,
    by default the batch after the newest one. Without ``state`` the table is a new one.

    Feedback rows with unusable features and rows keyed with the reserved ALL go to a
    quarantine table of the run.
    """
    path = state or run_folder(spark, "linucb_update")
    stored, prior = read_state(spark, path, schemas.MODEL_STATE), _models(spark, folder)
    tick = tick or next_tick_after(prior, 60, stored)
    models = stored.unionByName(prior)
    prev_ts = ticks.previous_model_tick(models, tick)
    fb = ticks.new_feedback(table(spark, folder, "feedback"), prev_ts, tick)
    rejected = ridge.feature_columns(fb).where(
        F.col("f").isNull() | F.coalesce(F.col("template_id") == ridge.POOLED, F.lit(False))).drop("f")
    rejected.write.mode("overwrite").parquet(f"{path}_quarantine/ts={tick}")
    rows = ticks.linucb_update(table(spark, folder, "template_catalog"), table(spark, folder, "feedback"), models, tick)
    write_snapshot(rows, path, tick)
    return read_state(spark, path, schemas.MODEL_STATE).where(F.col("ts") == F.lit(tick))


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed model history, checkpointed so that its plan runs once."""
    return materialize(replay.linucb_replay(table(spark, folder, "template_catalog"),
                                            table(spark, folder, "feedback"), _models(spark, folder)))


def linucb_replay(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Model history for every feedback batch tick, written as one snapshot per tick to ``state`` and read back."""
    path = state or run_folder(spark, "linucb_replay")
    _replay_models(spark, folder, path)
    return read_state(spark, path, schemas.MODEL_STATE)


def _replay_models(spark, folder, path: str, start: str | None = None, last: str | None = None) -> None:
    """Write the snapshots of the batch ticks from ``start`` to ``last``, seeded from the stored one before them."""
    feedback, seed = table(spark, folder, "feedback"), _models(spark, folder)
    if start:
        seed = read_state(spark, path, schemas.MODEL_STATE).where(F.col("ts") < F.lit(start)).unionByName(seed)
        feedback = feedback.where(F.col("ts") >= F.lit(start))
    if last:
        feedback = feedback.where(F.col("ts") <= F.lit(last))
    batches = feedback.select("ts").distinct()
    write_snapshots(replay.linucb_replay(table(spark, folder, "template_catalog"), feedback, seed, batches), path)


def replay_batches(spark: SparkSession, folder: str, path: str, after: str | None = None, last: str | None = None) -> None:
    """Write the model snapshots of every feedback batch later than ``after``, up to ``last``, if there is any."""
    due = table(spark, folder, "feedback").where(F.col("ts") > F.lit(after or "")).agg(F.min("ts")).first()[0]
    if due and (last is None or due <= last):
        _replay_models(spark, folder, path, due if after else None, last)


def linucb_backfill(spark: SparkSession, folder: str, start: str = EXAMPLE_BACKFILL_START,
                    state: str | None = None) -> DataFrame:
    """Re-run the model snapshots from batch ``start`` on after late feedback; returns the whole model table.

    Snapshots before ``start`` are kept as they are; a table without any is first filled up to there.
    """
    path = state or run_folder(spark, "linucb_backfill")
    if read_state(spark, path, schemas.MODEL_STATE).where(F.col("ts") < F.lit(start)).isEmpty():
        before = table(spark, folder, "feedback").where(F.col("ts") < F.lit(start)).agg(F.max("ts")).first()[0]
        if before:
            _replay_models(spark, folder, path, None, before)
    _replay_models(spark, folder, path, start)
    return read_state(spark, path, schemas.MODEL_STATE)


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each arm's coefficients move between consecutive replayed ticks."""
    return reports.model_drift(history(spark, folder), table(spark, folder, "feedback"))


def _scoring_models(spark, folder) -> DataFrame:
    fb = table(spark, folder, "feedback")
    return reports.models_for_next_tick(history(spark, folder), _models(spark, folder), fb.select("ts").distinct())


def click_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per arm and batch, squared error of the previous tick's model on the batch's clicks."""
    return reports.click_model_backtest(table(spark, folder, "feedback"), _scoring_models(spark, folder))


def arm_ucb_scores(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """UCB best arm and the logged template's rank for every deduplicated impression."""
    return scoring.arm_ucb_scores(table(spark, folder, "feedback"), _scoring_models(spark, folder), alpha)


def ucb_arm_selection_policy(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Per batch, the greedy-UCB choice's estimated click rate against the logged one."""
    return scoring.ucb_policy_value(scoring.scored_impressions(
        table(spark, folder, "feedback"), _scoring_models(spark, folder), alpha))


def policy_intervals(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Per day, the range in which the greedy-UCB choice's click rate lies, and how surely it beats the logged one.

    The batches of a day are taken together, since a single one matches the policy too rarely.
    """
    scored = scoring.scored_impressions(table(spark, folder, "feedback"), _scoring_models(spark, folder), alpha)
    days = scoring.policy_intervals(scored.withColumn("ts", F.substring("ts", 1, 8)))
    return days.withColumnRenamed("ts", "day")


def embed_models(models: DataFrame, d_from: int = 3, d_to: int = HIGH_DIM) -> DataFrame:
    """Lift d_from-dimensional models into d_to dimensions: A and A^-1 block-diagonal with
    the identity, b and theta padded with zeros (no information on the extra terms)."""

    def mat(c):
        a = F.col(c)
        return F.when(a.isNotNull(), F.array(*[
            a[i * d_from + j] if i < d_from and j < d_from else F.lit(1.0 if i == j else 0.0)
            for i in range(d_to) for j in range(d_to)]))

    def vec(c):
        v = F.col(c)
        return F.when(v.isNotNull(), F.array(*[v[i] if i < d_from else F.lit(0.0) for i in range(d_to)]))

    return models.select("template_id", mat("param_a").alias("param_a"), mat("param_ani").alias("param_ani"),
                         vec("param_b").alias("param_b"), vec("param_theta").alias("param_theta"), "ts")


def model_high_dim(spark: SparkSession, folder: str, tick: str | None = None) -> DataFrame:
    """One model tick with the six-term quadratic context design, warm-started from the
    three-term prior models lifted into six dimensions."""
    tick = model_tick(spark, folder, tick)
    models = embed_models(_models(spark, folder))
    return ticks.linucb_update(table(spark, folder, "template_catalog"), table(spark, folder, "feedback"), models,
                               tick, design=ridge.quadratic_design, d=HIGH_DIM)


# Reference SQL (DuckDB, input tables registered as views under their names) for the jobs
# above whose result plain SQL can state; the tests compare each job with its SQL.

PARSED_FEEDBACK_SQL = r"""
SELECT *, CASE WHEN len(parts) = 2
                AND regexp_full_match(parts[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND regexp_full_match(parts[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
           THEN [CAST(parts[1] AS DOUBLE), CAST(parts[2] AS DOUBLE)] END AS f
FROM (SELECT *, list_transform(string_split(regexp_replace(regexp_replace(feature, '^\s+|\s+$', '', 'g'),
                                                           '^\[(.*)\]$', '\1', 's'), ','),
                               lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')) AS parts
      FROM feedback)
"""

ARM_CATALOG_SQL = """
SELECT DISTINCT ts, m || ':' || s AS template_id
FROM (SELECT ts, unnest(string_split(main_template_infor, ',')) AS m, sub_template_infor
      FROM template_catalog WHERE id = 0) x, unnest(string_split(x.sub_template_infor, ',')) AS u(s)
UNION SELECT DISTINCT ts, 'ALL' FROM template_catalog
"""

FEEDBACK_DEDUP_SQL = """
SELECT impression_id, f.template_id, f.feature, f.is_clicked, f.event_time, f.ts AS first_ts, copies
FROM (SELECT impression_id, arg_min({'template_id': template_id, 'feature': feature, 'is_clicked': is_clicked,
                                    'event_time': event_time, 'ts': ts}, ts) AS f, count(*) AS copies
      FROM feedback GROUP BY impression_id)
"""

LATE_FEEDBACK_SQL = """
SELECT ts, count(*) AS rows,
       count(*) FILTER (WHERE event_time < strptime(ts, '%Y%m%d%H%M%S') - INTERVAL 1 HOUR) AS late,
       max(epoch_us(strptime(ts, '%Y%m%d%H%M%S')) - epoch_us(event_time)) / 3.6e9 AS max_delay_hours
FROM feedback GROUP BY ts
"""

ARM_CLICK_RATES_SQL = f"""
SELECT template_id, strftime(event_time, '%Y%m%d') AS day, count(*) AS impressions,
       count(*) FILTER (WHERE is_clicked = 1) AS clicks,
       count(*) FILTER (WHERE is_clicked = 1) / count(*) AS ctr
FROM ({FEEDBACK_DEDUP_SQL}) GROUP BY ALL
"""

UNCATALOGUED_FEEDBACK_SQL = f"""
SELECT template_id, count(*) AS rows, count(DISTINCT ts) AS batches
FROM feedback f
WHERE NOT EXISTS (SELECT 1 FROM ({ARM_CATALOG_SQL}) a WHERE a.ts = f.ts AND a.template_id = f.template_id)
GROUP BY template_id
"""

CATALOG_CHANGES_SQL = f"""
WITH t AS (SELECT ts, row_number() OVER (ORDER BY ts) AS idx FROM (SELECT DISTINCT ts FROM template_catalog)),
a AS (SELECT t.idx, a.template_id FROM ({ARM_CATALOG_SQL}) a JOIN t USING (ts) WHERE a.template_id <> 'ALL'),
c AS (SELECT coalesce(cur.idx, prev.idx + 1) AS idx, coalesce(cur.template_id, prev.template_id) AS template_id,
             CASE WHEN prev.template_id IS NULL THEN 'added' ELSE 'removed' END AS change
      FROM a cur FULL JOIN a prev ON cur.template_id = prev.template_id AND cur.idx = prev.idx + 1
      WHERE cur.template_id IS NULL OR prev.template_id IS NULL)
SELECT t.ts, c.template_id, c.change FROM c JOIN t USING (idx) WHERE c.idx > 1
"""

GROUP_VECTOR_SUM_SQL = f"""
SELECT template_id, count(*) AS n, sum(f[1]) AS sum_f1, sum(f[2]) AS sum_f2
FROM ({PARSED_FEEDBACK_SQL}) WHERE f IS NOT NULL GROUP BY template_id
"""

ARM_SUMS_SQL = f"""
SELECT template_id,
       [count(*), sum(f[1]), sum(f[2]), sum(f[1]), sum(f[1] * f[1]), sum(f[1] * f[2]),
        sum(f[2]), sum(f[1] * f[2]), sum(f[2] * f[2])]::DOUBLE[] AS gram,
       [sum(r), sum(r * f[1]), sum(r * f[2])]::DOUBLE[] AS b
FROM (SELECT *, CASE WHEN is_clicked = 1 THEN 1.0 ELSE 0.0 END AS r FROM ({PARSED_FEEDBACK_SQL}) WHERE f IS NOT NULL)
GROUP BY template_id
"""

ARM_GRAM_SQL = f"SELECT template_id, gram FROM ({ARM_SUMS_SQL})"

ARM_REWARD_SUM_SQL = f"SELECT template_id, b FROM ({ARM_SUMS_SQL})"

POOLED_STATS_SQL = f"""
WITH s AS ({ARM_SUMS_SQL})
SELECT 'ALL' AS template_id,
       [sum(gram[1]), sum(gram[2]), sum(gram[3]), sum(gram[4]), sum(gram[5]), sum(gram[6]), sum(gram[7]),
        sum(gram[8]), sum(gram[9])] AS gram,
       [sum(b[1]), sum(b[2]), sum(b[3])] AS b
FROM s
"""

IDENTITY_PRIORS_SQL = f"""
SELECT DISTINCT template_id, [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0] AS param_a,
       [1.0, 0.0, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 1.0] AS param_ani, [0.0, 0.0, 0.0] AS param_b,
       [0.0, 0.0, 0.0] AS param_theta
FROM ({ARM_CATALOG_SQL})
"""

APPROX_DISTINCT_IMPRESSIONS_SQL = """
SELECT ts, count(*) AS rows, count(DISTINCT impression_id) AS distinct_impressions FROM feedback GROUP BY ts
"""
