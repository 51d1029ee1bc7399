"""The pacing clock.

A tick is 14-digit text ``yyyyMMddHHmmss`` on the GMT+8 wall clock. Campaign plans are
kept on the Los Angeles local clock, two days behind: the plan of local day L is the one
written for day L - 2. Consumption is keyed by the tick's own, unconverted GMT+8 slot.
All functions take and return Columns so that, given a literal tick, Catalyst folds them
into constants that reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clock settings of the pacing jobs: tick zone, campaign zone, tick text format, plan lag.
TICK_ZONE = "+08:00"
LOCAL_ZONE = "America/Los_Angeles"
TICK_FORMAT = "yyyyMMddHHmmss"
PLAN_LAG_DAYS = 2
SLOT_MINUTES = 15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tick_time(tick) -> Column:
    """The tick text as a GMT+8 wall-clock ``timestamp_ntz``."""
    return F.to_timestamp_ntz(_col(tick), F.lit(TICK_FORMAT))


def local_time(tick, local_zone: str = LOCAL_ZONE, tick_zone: str = TICK_ZONE) -> Column:
    """The tick's instant on the local campaign clock, daylight saving included."""
    return F.convert_timezone(F.lit(tick_zone), F.lit(local_zone), tick_time(tick))


def day_text(value) -> Column:
    """A date or wall-clock timestamp as ``yyyyMMdd``, built from its fields.

    ``date_format`` would format through the session time zone, which moves wall-clock
    times that fall in that zone's daylight-saving gap.
    """
    v = _col(value)
    digits = F.year(v) * 10000 + F.month(v) * 100 + F.dayofmonth(v)
    return F.lpad(digits.cast("string"), 8, "0")


def local_day(tick, local_zone: str = LOCAL_ZONE) -> Column:
    """The local calendar date of the tick as ``yyyyMMdd``."""
    return day_text(local_time(tick, local_zone))


def plan_day(tick, local_zone: str = LOCAL_ZONE, lag_days: int = PLAN_LAG_DAYS) -> Column:
    """The day whose plan the tick follows: the local date minus the plan lag, ``yyyyMMdd``."""
    return day_text(F.date_sub(F.to_date(local_time(tick, local_zone)), lag_days))


def local_hour(tick, local_zone: str = LOCAL_ZONE) -> Column:
    return F.hour(local_time(tick, local_zone))


def local_minute(tick, local_zone: str = LOCAL_ZONE) -> Column:
    return F.minute(local_time(tick, local_zone))


def is_midnight(tick, local_zone: str = LOCAL_ZONE) -> Column:
    """True on the tick at exactly local 00:00 (seconds ignored), when controllers reset."""
    return (local_hour(tick, local_zone) == 0) & (local_minute(tick, local_zone) == 0)


def tick_ds(tick) -> Column:
    """Day of the tick's own GMT+8 slot, the consumption ``ds``."""
    return F.substring(_col(tick), 1, 8)


def tick_hh(tick) -> Column:
    return F.substring(_col(tick), 9, 2).cast("int")


def tick_mm(tick) -> Column:
    return F.substring(_col(tick), 11, 2).cast("int")


def slot_tick(ds="ds", hh="hh", mm="mm") -> Column:
    """The 14-digit tick of a ``ds``/``hh``/``mm`` slot."""
    return F.concat(_col(ds), F.lpad(_col(hh).cast("string"), 2, "0"),
                    F.lpad(_col(mm).cast("string"), 2, "0"), F.lit("00"))


def slot_local_day(ds="ds", hh="hh", mm="mm", local_zone: str = LOCAL_ZONE) -> Column:
    """Local campaign date of a GMT+8 slot: the pacing day its running count belongs to."""
    return local_day(slot_tick(ds, hh, mm), local_zone)


def tick_text(ts: Column) -> Column:
    """A wall-clock ``timestamp_ntz`` back to 14-digit tick text, built from its fields."""
    day = F.year(ts).cast("bigint") * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    digits = day * 1000000 + F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)
    return F.lpad(digits.cast("string"), 14, "0")


def earlier_tick(tick, minutes: int = SLOT_MINUTES) -> Column:
    """The tick ``minutes`` before ``tick``."""
    return tick_text(tick_time(tick) - F.make_dt_interval(mins=F.lit(minutes)))


def last_slot_of_day(day, local_zone: str = LOCAL_ZONE) -> Column:
    """The tick of the last slot of a local campaign date ``yyyyMMdd``."""
    midnight = tick_time(F.concat(_col(day), F.lit("000000"))) + F.make_dt_interval(days=F.lit(1))
    return earlier_tick(tick_text(F.convert_timezone(F.lit(local_zone), F.lit(TICK_ZONE), midnight)))


def tick_sequence(first, last, minutes: int = SLOT_MINUTES) -> Column:
    """Array of every tick text from ``first`` to ``last``, ``minutes`` apart.

    Steps are counted as integers and added to the first tick as wall-clock intervals:
    a sequence of timestamps would step through the session time zone and lose or repeat
    slots around its daylight-saving changes.
    """
    start, end = tick_time(first), tick_time(last)
    steps = F.floor(hours_between(start, end) * 60 / minutes).cast("int")
    return F.transform(
        F.sequence(F.lit(0), steps),
        lambda k: tick_text(start + F.make_dt_interval(F.lit(0), F.lit(0), k * minutes, F.lit(0))),
    )


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (both wall-clock ``timestamp_ntz``) as a double.

    The difference of two wall-clock timestamps is a day-time interval, read field by
    field, so no session time zone (and none of its daylight-saving shifts) takes part.
    """
    iv = end - start
    return (F.extract(F.lit("DAY"), iv).cast("double") * 24 + F.extract(F.lit("HOUR"), iv)
            + F.extract(F.lit("MINUTE"), iv) / 60.0 + F.extract(F.lit("SECOND"), iv).cast("double") / 3600.0)
