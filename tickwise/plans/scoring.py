"""Upper-confidence scoring with the learned click models, and offline evaluation of the
policy that picks the best-scoring template.

For an impression with context x = [1, f1, f2] and an arm with model (theta, A^-1),
the LinUCB score is x' theta + alpha sqrt(x' A^-1 x). Every impression of a batch is
scored against every arm of the model it is served with, which is dense arithmetic on
an impressions x arms block: it runs vectorised in NumPy, one block per group of a
``cogroup`` of the batch's impressions with the batch's models. A batch is split into
salted buckets of bounded size (the bucket count comes from the batch's own row count),
and its models -- one row per arm on offer -- are replicated to each bucket, so a batch
holding a large share of all impressions is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators import quality, ridge

# Impressions per scoring group; a batch with more rows is split into salted buckets.
GROUP_ROWS = 50_000
# Rows scored per NumPy block inside a group, bounding the impressions x arms matrix.
BLOCK_ROWS = 4_096

SCORE_SCHEMA = ("impression_id bigint, ts string, best_arm string, best_score double, logged_rank double, "
                "template_id string, is_clicked bigint")


def _buckets(feedback: DataFrame) -> DataFrame:
    """Bucket count per batch, from its raw row count: repeats only make the buckets smaller."""
    return feedback.groupBy("ts").agg(F.count(F.lit(1)).alias("_n")).select(
        "ts", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(GROUP_ROWS))).cast("int").alias("_buckets"))


def _score_group(alpha: float):
    def run(key, imps: pd.DataFrame, arms: pd.DataFrame) -> pd.DataFrame:
        out = imps[["impression_id", "ts"]].assign(best_arm=None, best_score=np.nan, logged_rank=np.nan,
                                                   template_id=imps["template_id"], is_clicked=imps["is_clicked"])
        if imps.empty or arms.empty:
            return out
        arms = arms.sort_values("template_id", kind="stable")
        ids = arms["template_id"].to_numpy()
        th = np.stack(arms["param_theta"].to_numpy()).astype("float64")
        ai = np.stack(arms["param_ani"].to_numpy()).astype("float64")
        pos = {t: i for i, t in enumerate(ids)}
        f1 = imps["f1"].to_numpy("float64")
        f2 = imps["f2"].to_numpy("float64")
        logged = np.array([pos.get(t, -1) for t in imps["template_id"]], dtype=np.int64)
        k = np.arange(len(ids))
        best_i = np.empty(len(imps), dtype=np.int64)
        best_s = np.empty(len(imps))
        rank = np.full(len(imps), -1, dtype=np.int64)
        for lo in range(0, len(imps), BLOCK_ROWS):
            a, b = f1[lo:lo + BLOCK_ROWS, None], f2[lo:lo + BLOCK_ROWS, None]
            mean = th[:, 0] + th[:, 1] * a + th[:, 2] * b
            width = (ai[:, 0] + (ai[:, 1] + ai[:, 3]) * a + (ai[:, 2] + ai[:, 6]) * b + ai[:, 4] * a * a
                     + (ai[:, 5] + ai[:, 7]) * a * b + ai[:, 8] * b * b)
            s = mean + alpha * np.sqrt(np.maximum(width, 0.0))
            i = np.argmax(s, axis=1)
            rows = np.arange(len(i))
            best_i[lo:lo + len(i)], best_s[lo:lo + len(i)] = i, s[rows, i]
            lj = logged[lo:lo + len(i)]
            sl = s[rows, np.maximum(lj, 0)][:, None]
            ahead = (s > sl).sum(axis=1) + ((s == sl) & (k[None, :] < lj[:, None])).sum(axis=1)
            rank[lo:lo + len(i)] = np.where(lj >= 0, ahead + 1, -1)
        return out.assign(best_arm=ids[best_i], best_score=best_s, logged_rank=np.where(rank > 0, rank, np.nan))

    return run


def arm_ucb_scores(feedback: DataFrame, scoring_models: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Best arm, its score and the logged template's rank (1 = best, ties to the smaller
    id) for every deduplicated, usable impression, scored with the model of the previous
    batch tick (``scoring_models`` carries that tick in ``score_ts``). Where that model has no
    arm to score, the three are NULL."""
    return scored_impressions(feedback, scoring_models, alpha).drop("template_id", "is_clicked")


def scored_impressions(feedback: DataFrame, scoring_models: DataFrame, alpha: float = 1.0) -> DataFrame:
    """``arm_ucb_scores`` with each impression's logged template and click."""
    dedup = quality.feedback_dedup(feedback).withColumnRenamed("first_ts", "ts")
    f = F.col("f")
    imps = (ridge.feature_columns(dedup).where(f.isNotNull())
            .select("impression_id", "ts", "template_id", "is_clicked", f[0].alias("f1"), f[1].alias("f2")))
    buckets = F.broadcast(_buckets(feedback))
    imps = imps.join(buckets, "ts").withColumn(
        "_salt", F.pmod(F.xxhash64("impression_id"), F.col("_buckets")).cast("int")).drop("_buckets")
    arms = (scoring_models.where((F.col("template_id") != ridge.POOLED) & F.col("param_theta").isNotNull()
                                 & F.col("param_ani").isNotNull())
            .select(F.col("score_ts").alias("ts"), "template_id", "param_theta", "param_ani")
            .join(buckets, "ts")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets"))
    scored = (imps.groupBy("ts", "_salt").cogroup(arms.groupBy("ts", "_salt"))
              .applyInPandas(_score_group(alpha), SCORE_SCHEMA))
    return scored.withColumn("logged_rank", F.col("logged_rank").cast("bigint"))


def policy_counts(scored: DataFrame) -> DataFrame:
    """Per batch and logged template: impressions ``n``, clicks ``c``, and how many of either the policy would also have chosen (``m``, ``mc``)."""
    clicked = F.col("is_clicked") == 1
    match = F.coalesce(F.col("best_arm") == F.col("template_id"), F.lit(False))
    return scored.groupBy("ts", "template_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(clicked).alias("c"),
        F.count_if(match).alias("m"), F.count_if(match & clicked).alias("mc"))


def ucb_policy_value(scored: DataFrame) -> DataFrame:
    """Offline evaluation of the greedy-UCB policy per batch, from ``scored_impressions``.

    Only impressions whose logged template equals the policy's choice reveal the policy's reward. Templates
    were not logged equally often, so each match weighs the inverse of its template's share of the batch, and the
    weights are normalised (self-normalised inverse propensity scoring). ``effective`` is the number of
    equally weighted matches that would be as informative.
    """
    arms = policy_counts(scored)
    weight = 1 / F.col("n")
    out = arms.groupBy("ts").agg(
        F.sum("n").alias("impressions"), F.sum("c").alias("clicks"), F.sum("m").alias("matched"),
        F.sum("mc").alias("matched_clicks"), F.sum(weight * F.col("m")).alias("w"), F.sum(weight * F.col("mc")).alias("wc"),
        F.sum(weight * weight * F.col("m")).alias("ww"))
    return out.select("ts", "impressions", "clicks", "matched", "matched_clicks",
                      (F.col("clicks") / F.col("impressions")).alias("logged_ctr"),
                      F.try_divide("wc", "w").alias("policy_ctr"), F.try_divide(F.col("w") * F.col("w"), F.col("ww")).alias("effective"))


INTERVALS = "ts string, matched long, policy_ctr double, low double, high double, logged_ctr double, better double"


def _resampled(draws: int, level: float, seed: int):
    def run(key, arms: pd.DataFrame) -> pd.DataFrame:
        n, c, m, mc = (arms.sort_values("template_id", na_position="first")[x].to_numpy("int64") for x in ("n", "c", "m", "mc"))
        kinds = np.stack([mc, m - mc, c - mc, n - m - c + mc])
        sample = np.random.default_rng([seed, int(key[0])]).poisson(kinds, (draws, *kinds.shape))

        def rates(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Click rate of the policy and of the logged choices."""
            shown = counts.sum(axis=1)
            weight = 1 / np.maximum(shown, 1)
            with np.errstate(invalid="ignore", divide="ignore"):
                policy = (counts[:, 0] * weight).sum(axis=1) / ((counts[:, 0] + counts[:, 1]) * weight).sum(axis=1)
                return policy, (counts[:, 0] + counts[:, 2]).sum(axis=1) / shown.sum(axis=1)

        (policy,), (logged,) = rates(kinds[None])
        drawn, drawn_logged = rates(sample)
        known = ~np.isnan(drawn)
        low = high = better = None
        if known.any():
            low, high = np.quantile(drawn[known], [(1 - level) / 2, (1 + level) / 2])
            better = (drawn[known] > drawn_logged[known]).mean()
        return pd.DataFrame({"ts": key[0], "matched": m.sum(), "policy_ctr": [policy], "low": [low], "high": [high], "logged_ctr": [logged], "better": [better]})

    return run


def policy_intervals(scored: DataFrame, draws: int = 1000, level: float = 0.95, seed: int = 7) -> DataFrame:
    """How sure the estimated click rate of the greedy-UCB policy is, per batch, from ``scored_impressions``.

    The interval ``low`` to ``high`` holds the share ``level`` of ``draws`` bootstrap estimates; ``better`` is the share in
    which the policy beats the logged choices. In a bootstrap with Poisson weights, the weights of ``n`` equal
    impressions add up to one Poisson number of mean ``n``. So it is drawn from the counts per batch and template, at a
    cost that doesn't depend on the number of impressions. Templates that the policy never matched
    count together. Without a match, the policy's columns are NULL; with few ``matched`` impressions the
    interval is too narrow, as a bootstrap can't show what never happened. Equal input gives equal intervals.
    """
    named = F.when(F.col("m") > 0, F.col("template_id"))
    counts = policy_counts(scored).groupBy("ts", named.alias("template_id")).agg(*[F.sum(x).alias(x) for x in ("n", "c", "m", "mc")])
    return counts.groupBy("ts").applyInPandas(_resampled(draws, level, seed), INTERVALS).select(
        "ts", "matched", *[F.nanvl(x, F.lit(None)).alias(x) for x in ("policy_ctr", "low", "high", "logged_ctr", "better")])
