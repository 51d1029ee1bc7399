"""Plain-Python, tick-by-tick versions of the controllers and the click model, used as
independent references for the window-based replays."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd

NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
GMT8 = ZoneInfo("Asia/Shanghai")
LA = ZoneInfo("America/Los_Angeles")


def parse_numbers(text, size):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return None
    s = text.strip()
    if s.startswith("[") and s.endswith("]"):
        s = s[1:-1]
    parts = [p.strip() for p in s.split(",")]
    if len(parts) != size or not all(NUM.match(p) for p in parts):
        return None
    return [float(p) for p in parts]


def clock(tick):
    t = datetime.strptime(tick, "%Y%m%d%H%M%S").replace(tzinfo=GMT8).astimezone(LA)
    plan_day = (t.date() - timedelta(days=2)).strftime("%Y%m%d")
    return t, plan_day, t.hour == 0 and t.minute == 0


def segments(config):
    out = []
    for rec in config.split(","):
        f = rec.strip().split(":")
        out.append((int(f[0]), float(f[1]), float(f[2]), float(f[3]), float(f[4])))
    return out


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v


def _resolved(plan: pd.DataFrame, cons: pd.DataFrame):
    p = plan.groupby(["job_id", "ds", "hh", "mm"], dropna=False).agg(
        target_num=("target_num", "max"), num=("num", "max")).reset_index()
    c = cons.groupby(["job_id", "iscons", "ds", "hh", "mm"], dropna=False)["consumed_uv_num"].max()
    return p, {k: _none(v) for k, v in c.items()}


def _seed(prior: pd.DataFrame, first: str) -> pd.DataFrame:
    before = prior[prior.ts < first]
    if before.empty:
        return before
    return before[before.ts == before.ts.max()].drop_duplicates()


def _ceil(v, div):
    v = _none(v)
    return None if v is None else math.ceil(v / div)


def bwk(plan, config, cons, prior, ticks):
    p, c = _resolved(plan, cons)
    segs = segments(config)
    seed = _seed(prior, min(ticks))
    prev = {(r.job_id, r.iscons): _none(r.theta) for r in seed.itertuples()}
    out = []
    for tick in sorted(ticks):
        _, day, mid = clock(tick)
        plan_day = p[p.ds == day]
        n = plan_day.job_id.nunique()
        rows = []
        for r in plan_day[(plan_day.hh == 23) & (plan_day.mm == 45)].itertuples():
            for iscons, kp, kd, dual0, div in segs:
                target, cap = _ceil(r.target_num, div), _ceil(r.num, div)
                consumed = c.get((r.job_id, iscons, tick[:8], int(tick[8:10]), int(tick[10:12]))) or 0
                gap = None if target is None else target - consumed
                exhausted = cap is not None and consumed >= cap
                eps = 0.0 if gap is None or gap <= 0 else math.sqrt(math.log(n) / gap)
                pt = prev.get((r.job_id, iscons))
                theta = 0.0 if exhausted else (1 / (1 + eps) if mid else (1.0 if pt is None else pt) / (1 + eps))
                dual = 1.0 if exhausted else (None if theta == 1 else 1 / (1 - theta))
                rows.append((r.job_id, gap, theta, eps, dual, iscons, tick))
        if rows:
            prev = {(x[0], x[5]): x[2] for x in rows}
            out += rows
    return pd.DataFrame(out, columns=["job_id", "need_sent_cnt", "theta", "epsilon", "dual", "iscons", "ts"])


def pid(plan, config, cons, prior, ticks):
    p, c = _resolved(plan, cons)
    segs = segments(config)
    seed = _seed(prior, min(ticks))
    prev = {(r.job_id, r.iscons): (_none(r.dual), _none(r.p_t)) for r in seed.itertuples()}
    out = []
    for tick in sorted(ticks):
        lt, day, mid = clock(tick)
        sel = p[(p.ds == day) & (p.hh == lt.hour) & (p.mm == lt.minute)]
        rows = []
        for r in sel.itertuples():
            for iscons, kp, kd, dual0, div in segs:
                target, cap = _ceil(r.target_num, div), _ceil(r.num, div)
                consumed = c.get((r.job_id, iscons, tick[:8], int(tick[8:10]), int(tick[10:12]))) or 0
                exhausted = cap is not None and consumed >= cap
                p_t = None if target is None else target - consumed
                pd_, pp = prev.get((r.job_id, iscons), (None, None))
                if mid:
                    d_t = 0
                else:
                    d_t = None if p_t is None else p_t - (pp if pp is not None else 0)
                if exhausted:
                    dual = 0.0
                elif p_t is None:
                    dual = None
                elif mid:
                    dual = dual0 + kp * p_t
                else:
                    dual = (pd_ if pd_ is not None else dual0) + kp * p_t + kd * d_t
                rows.append((r.job_id, dual, p_t, d_t, iscons, tick))
        if rows:
            prev = {(x[0], x[4]): (x[1], x[2]) for x in rows}
            out += rows
    return pd.DataFrame(out, columns=["job_id", "dual", "p_t", "d_t", "iscons", "ts"])


def linucb(catalog: pd.DataFrame, feedback: pd.DataFrame, model_text: pd.DataFrame, ticks, d=3):
    eye = np.eye(d)
    first = min(ticks)
    seed = _seed(model_text, first)
    prev = {}
    for r in seed.itertuples():
        prev[r.template_id] = (parse_numbers(r.param_a, 9), parse_numbers(r.param_b, 3),
                               parse_numbers(r.param_theta, 3))
    fb = feedback.copy()
    fb["f"] = [parse_numbers(v, 2) for v in fb.feature]
    fb = fb[fb.f.notna() & (fb.template_id != "ALL")]
    out = []
    for tick in sorted(ticks):
        live = catalog[(catalog.ts == tick) & (catalog.id == 0)]
        arms = set()
        for r in live.itertuples():
            if r.main_template_infor is None or r.sub_template_infor is None:
                continue
            for m in r.main_template_infor.split(","):
                for s in r.sub_template_infor.split(","):
                    arms.add(f"{m}:{s}")
        arms.add("ALL")
        pa = prev.get("ALL")
        g = np.array(pa[2]) if pa and pa[2] is not None else np.zeros(d)
        rows = fb[fb.ts == tick]
        x = np.array([[1.0, f[0], f[1]] for f in rows.f]) if len(rows) else np.zeros((0, d))
        rwd = np.array([1.0 if v == 1 else 0.0 for v in rows.is_clicked]) if len(rows) else np.zeros(0)
        tids = rows.template_id.tolist()
        new = {}
        for arm in arms:
            pv = prev.get(arm)
            if pv and pv[0] is not None and not np.array_equal(np.array(pv[0]).reshape(d, d), eye):
                a0 = np.array(pv[0]).reshape(d, d)
                b0 = np.array(pv[1]) if pv[1] is not None else g
            else:
                a0, b0 = eye.copy(), g.copy()
            mask = np.ones(len(tids), bool) if arm == "ALL" else np.array([t == arm for t in tids], bool)
            xs, rs = x[mask], rwd[mask]
            a = a0 + xs.T @ xs
            b = b0 + xs.T @ rs
            ainv = np.linalg.inv(a)
            new[arm] = (a.reshape(-1).tolist(), b.tolist(), (ainv @ b).tolist())
            out.append((arm, a.reshape(-1).tolist(), ainv.reshape(-1).tolist(), b.tolist(), (ainv @ b).tolist(), tick))
        prev = new
    return pd.DataFrame(out, columns=["template_id", "param_a", "param_ani", "param_b", "param_theta", "ts"])
