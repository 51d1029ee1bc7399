"""Silent feeds, shifts of click rates, forecasts and lagging streams against plain loops."""

import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tickwise.functions import clock
from tickwise.jobs import models, pacing, streams
from tickwise.plans import trends
from tickwise.sources.tables import read_table
from tests.conftest import data_folder
from tests.helpers import df

SLOT = timedelta(minutes=15)
TICK = "%Y%m%d%H%M00"


def local_day(time):
    return time.replace(tzinfo=ZoneInfo("Etc/GMT-8")).astimezone(ZoneInfo("America/Los_Angeles"))


def counts_by_day(rows):
    """{(job, segment, pacing day): {slot time: largest count}} and the first and last slot of all rows."""
    found, times = defaultdict(dict), []
    for r in rows:
        time = datetime.strptime(r.ds, "%Y%m%d") + timedelta(hours=r.hh, minutes=r.mm)
        times.append(time)
        if r.consumed_uv_num is not None:
            day = found[r.job_id, r.iscons, f"{local_day(time):%Y%m%d}"]
            day[time] = max(day.get(time, 0), r.consumed_uv_num)
    return found, min(times), max(times)


def silences_by_loop(rows, least):
    found, _, newest = counts_by_day(rows)
    out = []
    for (job, segment, day), slots in found.items():
        for time in slots:
            at, n = time + SLOT, 0
            while at not in slots and at <= newest and f"{local_day(at):%Y%m%d}" == day:
                at, n = at + SLOT, n + 1
            if n >= least:
                out.append((job, segment, (time + SLOT).strftime(TICK), n, at.strftime(TICK) if at in slots else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("order", ["in order", "late"])
def test_silences_of_a_restarted_stream_equal_a_plain_loop(spark, scratch, order):
    folder = data_folder("odd")
    cons = read_table(spark, folder, "consumption")
    day = F.substring("ds", 7, 2).cast("int")
    part = F.when(day < 8, 0).when(day < 11, 1).otherwise(2) if order == "in order" else F.pmod(F.hash("job_id", "hh", "mm"), F.lit(3))
    for k in range(3):
        cons.where(part == k).coalesce(1).write.mode("append").parquet(f"{scratch}/in/consumption.parquet")
    run = {"run": f"{scratch}/run", "stream_folder": f"{scratch}/in", "files_per_batch": 1}
    streams.feed_silence_alerts(spark, folder, stop_after_batches=1, **run)
    streams.feed_silence_alerts(spark, folder, **run)
    found = sorted(map(tuple, streams.feed_silence_alerts(spark, folder, **run).collect()), key=str)
    assert found == silences_by_loop(cons.collect(), 2) and found


def test_a_silence_is_raised_while_it_lasts_and_withdrawn_when_late_slots_fill_it(spark, scratch):
    slot = lambda hh, mm, job=1, n=5: (job, 10, n, "20240305", hh, mm)
    path = f"{scratch}/in/consumption.parquet"
    run = {"run": f"{scratch}/run", "stream_folder": f"{scratch}/in"}
    steps = [
        ([slot(18, 0), slot(18, 45, job=2)], [(1, "20240305181500", 3, None)]),
        ([slot(19, 0, job=2, n=None)], [(1, "20240305181500", 4, None)]),
        ([slot(19, 15)], [(1, "20240305181500", 4, "20240305191500"), (2, "20240305190000", 2, None)]),
        ([slot(18, 15), slot(18, 30), slot(18, 45), slot(19, 15, job=2)], []),
    ]
    for rows, expected in steps:
        df(spark, "consumption", rows).coalesce(1).write.mode("append").parquet(path)
        found = streams.feed_silence_alerts(spark, scratch, **run)
        assert sorted((r.job_id, r.silent_from, r.slots, r.resumed) for r in found.collect()) == expected


def shifts_by_loop(rows, least):
    first = {}
    for r in rows:
        if r.impression_id not in first or r.ts < first[r.impression_id].ts:
            first[r.impression_id] = r
    by_template = defaultdict(list)
    for r in first.values():
        by_template[r.template_id].append((r.event_time, r.is_clicked == 1))

    def likelihood(part):
        n, c = len(part), sum(click for _, click in part)
        return sum(k * math.log(k / n) for k in (c, n - c) if k)

    out = {}
    for template, part in by_template.items():
        best = []
        for hour in sorted({t.replace(minute=0, second=0, microsecond=0) for t, _ in part}):
            a, b = [x for x in part if x[0] < hour], [x for x in part if x[0] >= hour]
            if len(a) >= least and len(b) >= least:
                best.append((likelihood(a) + likelihood(b) - likelihood(part), hour, sum(c for _, c in a) / len(a), sum(c for _, c in b) / len(b)))
        if best and (top := max(best)[0]) > 1e-6:
            out[template] = next((hour, gain, x, y) for gain, hour, x, y in best if gain >= top - 1e-6)
    return out


def test_click_rate_shifts_equal_a_plain_loop(spark):
    folder = data_folder("sf0.001")
    expected = shifts_by_loop(read_table(spark, folder, "feedback").collect(), 40)
    found = {r.template_id: tuple(r)[1:] for r in models.click_rate_shifts(spark, folder, 40).collect()}
    assert found.keys() == expected.keys() and len(found) > 5
    for template, (hour, *numbers) in expected.items():
        assert found[template][0] == hour and found[template][1:] == pytest.approx(numbers, abs=1e-9)


def test_forecasts_use_whole_earlier_days_and_are_close(spark):
    folder = data_folder("sf0.01")
    rows = read_table(spark, folder, "consumption")
    found, first, last = counts_by_day(rows.collect())
    begins = lambda day: datetime.strptime(day, "%Y%m%d").replace(tzinfo=ZoneInfo("America/Los_Angeles")).astimezone(ZoneInfo("Etc/GMT-8")).replace(tzinfo=None)
    after = lambda day: begins(f"{datetime.strptime(day, '%Y%m%d') + timedelta(days=1):%Y%m%d}")
    whole = sorted({d for _, _, d in found if begins(d) >= first and after(d) - SLOT <= last})
    expected = {}
    for (job, segment, day), slots in found.items():
        seen = [n for t, n in slots.items() if (local_day(t).hour, local_day(t).minute) <= (6, 0)]
        if day in whole[3:] and seen:
            expected[job, segment, day] = (max(seen), max(slots.values()))
    got = pacing.delivery_forecast(spark, folder).collect()
    assert {(r.job_id, r.iscons, r.pacing_day): (r.seen, r.delivered) for r in got} == expected and len(got) == len(expected)
    assert statistics.median(abs(r.forecast - r.delivered) / r.delivered for r in got if r.delivered) < 0.15
    # What comes after the hour of a day changes none of its forecasts.
    day = whole[-1]
    early = rows.where((clock.slot_local_day() != day) | (F.hour(clock.local_time(clock.slot_tick())) < 6) | (F.col("consumed_uv_num") < 0))
    cut = trends.delivery_forecast(early.unionByName(df(spark, "consumption", [(-1, 10, 1, f"{last:%Y%m%d}", last.hour, last.minute)])), 5)
    before = {(r.job_id, r.iscons): r.forecast for r in trends.delivery_forecast(rows, 5).where(F.col("pacing_day") == day).collect()}
    assert {(r.job_id, r.iscons): r.forecast for r in cut.where((F.col("pacing_day") == day) & (F.col("job_id") >= 0)).collect()} == pytest.approx(before)


def test_stream_lag_counts_landed_ticks_behind_the_record(spark):
    ticks = lambda *t: spark.createDataFrame([(x,) for x in t], "tick string")
    landed = ticks("20240309234500", "20240310000000", "20240310000000", "20240310011500", None)
    lag = lambda applied: tuple(trends.stream_lag("s", landed, applied).first())
    assert lag(ticks("20240309120000", "20240309234500")) == ("s", "20240310011500", "20240309234500", 2, 90)
    assert lag(ticks("20240310011500")) == ("s", "20240310011500", "20240310011500", 0, 0)
    assert lag(ticks()) == ("s", "20240310011500", None, 3, None)
