"""What changes over time: silent feeds, shifts of click rates and where a day's delivery will end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions import clock

KEY = ["job_id", "iscons"]
# Gains closer than this count as equal, so that rounding does not choose among them.
GAIN_TOLERANCE = 1e-6


def feed_silences(counted: DataFrame, newest: str | Column, least: int = 2) -> DataFrame:
    """Unbroken runs of at least ``least`` slots in which a campaign-segment reported no count.

    ``counted`` holds the slots with a count: ``job_id``, ``iscons``, ``tick`` and the pacing ``day``. A silence begins
    just after a count. It ends at the next count (``resumed``), with the pacing day or at the ``newest`` slot of the feed.
    """
    following = F.lead("tick").over(Window.partitionBy(*KEY, "day").orderBy("tick"))
    counts = counted.select(*KEY, "tick", "day").distinct().withColumn("resumed", following)
    # Slots up to and including the last silent one, counted from the last count.
    newest = F.lit(newest) if isinstance(newest, str) else newest
    last = F.coalesce(clock.earlier_tick("resumed"), F.least(clock.last_slot_of_day("day"), newest))
    slots = F.round(clock.hours_between(clock.tick_time("tick"), clock.tick_time("last")) * 60 / clock.SLOT_MINUTES).cast("bigint")
    return (counts.withColumn("last", last).withColumn("slots", slots).where(F.col("slots") >= least)
            .select(*KEY, clock.earlier_tick("tick", -clock.SLOT_MINUTES).alias("silent_from"), "slots", "resumed", "day"))


def _log_likelihood(clicks: Column, n: Column) -> Column:
    """Of ``clicks`` among ``n`` impressions at their own rate; 0 where that rate is 0 or 1."""
    part = lambda k: F.when(k > 0, k * F.log(k / n)).otherwise(0.0)
    return part(clicks) + part(n - clicks)


def click_rate_shifts(deduped: DataFrame, least: int = 100) -> DataFrame:
    """The hour at which each template's click rate changed most, by the gain in log-likelihood of two rates over one.

    Impressions are first counted per template and event hour; every hour is then judged from running totals, so a
    template with most of the impressions costs no more than any other. Each side needs ``least`` impressions; of equal
    gains the earliest hour is taken, and templates without a gain are left out. NULL is a template of its own.
    """
    hours = (deduped.withColumn("hour", F.date_trunc("hour", "event_time").cast("timestamp_ntz"))
             .groupBy("template_id", "hour").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_clicked") == 1).alias("c")))
    whole = Window.partitionBy("template_id")
    before = whole.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    n, c, all_n, all_c = F.col("n_before"), F.col("c_before"), F.col("all_n"), F.col("all_c")
    gain = _log_likelihood(c, n) + _log_likelihood(all_c - c, all_n - n) - _log_likelihood(all_c, all_n)
    splits = (hours.withColumn("n_before", F.sum("n").over(before)).withColumn("c_before", F.sum("c").over(before))
              .withColumn("all_n", F.sum("n").over(whole)).withColumn("all_c", F.sum("c").over(whole))
              .where(F.col("hour").isNotNull() & (n >= least) & (all_n - n >= least))
              .withColumn("gain", gain).withColumn("best", F.max("gain").over(whole))
              .where((F.col("gain") > GAIN_TOLERANCE) & (F.col("gain") >= F.col("best") - GAIN_TOLERANCE)))
    first = F.min(F.struct("hour", "gain", (c / n).alias("ctr_before"), ((all_c - c) / (all_n - n)).alias("ctr_after")))
    return splits.groupBy("template_id").agg(first.alias("s")).select(
        "template_id", F.col("s.hour").alias("shifted_at"), "s.gain", "s.ctr_before", "s.ctr_after")


def delivery_forecast(consumption: DataFrame, hour: int = 6, least_days: int = 3) -> DataFrame:
    """Where each campaign-segment's delivery will end, seen from local ``hour`` o'clock of every whole pacing day.

    The share of a day's delivery that is made by that hour is learned from all campaigns on the whole days
    before, ``least_days`` of them at least; the count seen so far is divided by it. A forecast thus uses nothing
    later than its own hour. A day is whole if the feed covers all its slots. Keys without a count by then have no forecast.
    """
    tick = clock.slot_tick()
    ends = consumption.agg(F.min(tick).alias("first"), F.max(tick).alias("last"))
    minutes = lambda n: F.make_dt_interval(mins=F.lit(n))
    # The first slot's day counts if that slot is its first, the last slot's day if that slot is its last.
    first, last = ends.select(clock.day_text(clock.local_time("first") + minutes(24 * 60 - clock.SLOT_MINUTES)),
                              clock.day_text(clock.local_time("last") - minutes(24 * 60 - clock.SLOT_MINUTES))).first()
    slots = (consumption.where(F.col("consumed_uv_num").isNotNull()).select(*KEY, "consumed_uv_num", tick.alias("tick"))
             .withColumn("local", clock.local_time("tick")).withColumn("pacing_day", clock.day_text("local")))
    early = F.hour("local") * 60 + F.minute("local") <= hour * 60
    days = slots.groupBy(*KEY, "pacing_day").agg(
        F.max(F.when(early, F.col("consumed_uv_num"))).alias("seen"), F.max("consumed_uv_num").alias("delivered"))
    days = days.where(F.col("pacing_day").between(F.lit(first), F.lit(last)))
    # One row per pacing day: a single ordered partition is right.
    before = Window.orderBy("pacing_day").rowsBetween(Window.unboundedPreceding, -1)
    shares = (days.groupBy("pacing_day").agg(F.sum("seen").alias("s"), F.sum("delivered").alias("d"))
              .select("pacing_day", (F.sum("s").over(before) / F.sum("d").over(before)).alias("share"), F.count("*").over(before).alias("earlier")))
    known = days.where(F.col("seen").isNotNull()).join(F.broadcast(shares.where(F.col("earlier") >= least_days)), "pacing_day")
    forecast = F.when(F.col("share") > 0, F.col("seen") / F.col("share")).otherwise(F.col("seen").cast("double"))
    return known.select(*KEY, "pacing_day", "seen", forecast.alias("forecast"), "delivered")


def stream_lag(stream: str, landed: DataFrame, applied: DataFrame) -> DataFrame:
    """How far a stream is behind its input, as one row.

    ``landed`` holds the ticks of all rows that have arrived (``tick``, repeats allowed), ``applied`` those that the
    stream itself recorded as applied.
    """
    newest = applied.select(F.max("tick")).scalar()
    behind = F.count_if(newest.isNull() | (F.col("tick") > newest))
    lag = landed.where(F.col("tick").isNotNull()).select("tick").distinct().agg(F.max("tick").alias("newest_landed"), behind.alias("ticks_behind"))
    minutes = clock.hours_between(clock.tick_time("newest_applied"), clock.tick_time("newest_landed")) * 60
    return lag.withColumn("newest_applied", newest).select(
        F.lit(stream).alias("stream"), "newest_landed", "newest_applied", "ticks_behind", F.round(minutes).cast("bigint").alias("minutes_behind"))
