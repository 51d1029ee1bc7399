"""Shared pieces of the jobs: table loading and default ticks."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.clock import SLOT_MINUTES
from tickwise.sources.tables import read_table

TICK_PY_FORMAT = "%Y%m%d%H%M%S"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def later_tick(tick: str, minutes: int) -> str:
    """The tick ``minutes`` after ``tick``, or before it if negative."""
    return (datetime.strptime(tick, TICK_PY_FORMAT) + timedelta(minutes=minutes)).strftime(TICK_PY_FORMAT)


def next_tick_after(snapshots: DataFrame, minutes: int, state: DataFrame | None = None) -> str | None:
    """The tick ``minutes`` after the newest snapshot: the tick a scheduler runs next.

    Snapshots of a ``state`` table count by their folder names, so a tick that had no rows counts too.
    """
    stored = re.findall(r"/ts=(\d{14})/", "\n".join(state.inputFiles())) if state is not None else []
    newest = max(filter(None, [snapshots.agg(F.max("ts")).first()[0], *stored]), default=None)
    return newest and later_tick(newest, minutes)


def pacing_tick(spark: SparkSession, folder: str, tick: str | None, prior: str = "bwk_prior") -> str:
    """The given tick, or the 15-minute tick after the newest snapshot of the controller's prior."""
    return tick or next_tick_after(table(spark, folder, prior), SLOT_MINUTES)


def model_tick(spark: SparkSession, folder: str, tick: str | None) -> str:
    """The given tick, or the hourly batch after the newest model snapshot."""
    return tick or next_tick_after(table(spark, folder, "model_text"), 60)
