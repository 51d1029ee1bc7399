"""Each job whose result plain SQL can state is compared with its DuckDB reference SQL."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from tickwise.jobs import models, pacing
from tests.conftest import data_folder

TABLES = ["allocation_plan", "pacing_plan", "segment_config", "consumption", "bwk_prior", "pid_prior",
          "template_catalog", "feedback", "model_text"]

CASES = {
    "read_slot": (pacing.read_slot, pacing.READ_SLOT_SQL),
    "latest_snapshot": (pacing.latest_snapshot, pacing.LATEST_SNAPSHOT_SQL),
    "parse_segments": (pacing.parse_segments, pacing.SEGMENTS_SQL),
    "active_job_count": (pacing.active_job_count, pacing.ACTIVE_JOB_COUNT_SQL),
    "segment_targets": (pacing.segment_targets, pacing.SEGMENT_TARGETS_SQL),
    "tick_clock": (pacing.tick_clock, pacing.TICK_CLOCK_SQL),
    "bwk_update": (pacing.bwk_update, pacing.BWK_UPDATE_SQL),
    "plan_validate": (pacing.plan_validate, pacing.PLAN_VALIDATE_SQL),
    "consumption_validate": (pacing.consumption_validate, pacing.CONSUMPTION_VALIDATE_SQL),
    "consumption_gaps": (pacing.consumption_gaps, pacing.CONSUMPTION_GAPS_SQL),
    "pacing_daily_summary": (pacing.pacing_daily_summary, pacing.PACING_DAILY_SUMMARY_SQL),
    "arm_catalog": (models.arm_catalog, models.ARM_CATALOG_SQL),
    "feedback_dedup": (models.feedback_dedup, models.FEEDBACK_DEDUP_SQL),
    "late_feedback": (models.late_feedback, models.LATE_FEEDBACK_SQL),
    "arm_click_rates": (models.arm_click_rates, models.ARM_CLICK_RATES_SQL),
    "uncatalogued_feedback": (models.uncatalogued_feedback, models.UNCATALOGUED_FEEDBACK_SQL),
    "catalog_changes": (models.catalog_changes, models.CATALOG_CHANGES_SQL),
    "group_vector_sum": (models.group_vector_sum, models.GROUP_VECTOR_SUM_SQL),
    "arm_gram": (models.arm_gram, models.ARM_GRAM_SQL),
    "arm_reward_sum": (models.arm_reward_sum, models.ARM_REWARD_SUM_SQL),
    "pooled_stats": (models.pooled_stats, models.POOLED_STATS_SQL),
    "identity_priors": (models.identity_priors, models.IDENTITY_PRIORS_SQL),
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.ndarray):
        return [float(x) for x in v]
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _sortable(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.9e}") for x in row)


def rows_of(pdf: pd.DataFrame, cols):
    return sorted(([_norm(v) for v in r] for r in pdf[cols].itertuples(index=False)), key=_sortable)


def same(a, b, tol=1e-9):
    if isinstance(a, list) or isinstance(b, list):
        return a is not None and b is not None and len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    job, sql = CASES[name]
    got = job(spark, folder).toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert list(want.columns) == list(got.columns)
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    assert len(g) == len(w)
    for x, y in zip(g, w):
        assert all(same(a, b) for a, b in zip(x, y)), (x, y)


def test_approximate_distinct_within_bounds(spark):
    folder = data_folder("sf0.01")
    got = models.approx_distinct_impressions(spark, folder).toPandas().set_index("ts")
    want = duck(folder).execute(models.APPROX_DISTINCT_IMPRESSIONS_SQL).fetchdf().set_index("ts")
    assert set(got.index) == set(want.index)
    j = got.join(want, rsuffix="_w")
    assert (j.rows == j.rows_w).all()
    assert ((j.distinct_impressions - j.distinct_impressions_w).abs() <= 0.05 * j.distinct_impressions_w).all()
    jobs = pacing.approx_active_job_count(spark, folder).toPandas().set_index("ds")
    exact = pacing.active_job_count(spark, folder).toPandas().set_index("ds")
    assert (jobs.jobs.sort_index() == exact.jobs.sort_index()).all()  # small counts come out exact
