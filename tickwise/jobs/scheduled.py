"""The scheduled run: bring every lasting state table up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.functions import clock
from tickwise.jobs import models, pacing
from tickwise.jobs.common import table
from tickwise.plans import replay
from tickwise.session import run_folder
from tickwise.sources.snapshots import read_state

# Up to where missing state tables are filled before the first run unless told otherwise.
EXAMPLE_FILLED_TO = "20240315000000"
# Two numbers count as the same if they differ by no more than this share of the larger one (of 1 at least).
TOLERANCE = 1e-7

CONTROLLERS = {
    "bwk": ("allocation_plan", "bwk_prior", schemas.BWK_STATE, replay.bwk_replay),
    "pid": ("pacing_plan", "pid_prior", schemas.PID_STATE, replay.pid_replay),
    "linucb": (None, "model_text", schemas.MODEL_STATE, None),
}


def _apply(spark: SparkSession, folder: str, name: str, path: str, after: str | None, last: str | None) -> None:
    """Write the snapshots of all ticks later than ``after``, up to ``last``; earlier ones are not touched."""
    plan_name, prior_name, schema, run = CONTROLLERS[name]
    if name == "linucb":
        models.replay_batches(spark, folder, path, after, last)
        return
    consumption = table(spark, folder, "consumption")
    ticks = replay.consumption_span_ticks(consumption, None, last).where(F.col("ts") > F.lit(after or ""))
    first, newest = ticks.agg(F.min("ts"), F.max("ts")).first()
    if first:
        pacing.backfill(table(spark, folder, plan_name), table(spark, folder, "segment_config"), consumption,
                        table(spark, folder, prior_name), path, schema, run, first, newest)


def tick_catch_up(spark: SparkSession, folder: str, filled_to: str = EXAMPLE_FILLED_TO,
                  state: str | None = None) -> DataFrame:
    """Apply every due tick of BwK, PID and the click models; one row per snapshot written.

    ``state`` holds the tables ``bwk``, ``pid`` and ``linucb``; one that is missing is first filled up to ``filled_to``.
    Due are the ticks later than a table's newest snapshot. ``previous_ts`` is the snapshot that a tick started
    from, ``rows`` the number of its state rows. A second run finds nothing due and returns no rows.
    """
    state = state or run_folder(spark, "tick_catch_up")
    written = []
    for name, (_, prior_name, schema, _) in CONTROLLERS.items():
        path = f"{state}/{name}"
        newest = lambda: read_state(spark, path, schema).agg(F.max("ts")).first()[0]
        if newest() is None:
            _apply(spark, folder, name, path, None, filled_to)
        before = newest()
        _apply(spark, folder, name, path, before, None)
        seed = before or table(spark, folder, prior_name).agg(F.max("ts")).first()[0]
        new = read_state(spark, path, schema).where(F.col("ts") > F.lit(before or "")).groupBy("ts").agg(F.count("*").alias("rows"))
        previous = F.coalesce(F.lag("ts").over(Window.orderBy("ts")), F.lit(seed).cast("string"))
        written.append(new.select(F.lit(name).alias("controller"), "ts", previous.alias("previous_ts"), "rows"))
    return written[0].unionByName(written[1]).unionByName(written[2])


def _same(a: str, b: str, kind: T.DataType) -> Column:
    """Whether two values count as equal: numbers within rounding, lists of them place by place, NULL only NULL."""
    if isinstance(kind, T.ArrayType):
        near = F.forall(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs(x), F.abs(y)), F.lit(False))), lambda same: same)
    else:
        x, y = F.col(a), F.col(b)
        near = F.abs(x - y) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs(x), F.abs(y))
    return (F.col(a).isNull() & F.col(b).isNull()) | F.coalesce(near, F.lit(False))


def stale_rows(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Per snapshot ``ts``, how many rows ``stored`` lacks, has too many or has with other values than ``fresh``."""
    values = [f for f in fresh.schema.fields if f.name not in (*keys, "ts")]
    side = lambda rows, mark: rows.select(*keys, "ts", *[F.col(f.name).alias(f"{mark}_{f.name}") for f in values], F.lit(True).alias(mark))
    both = side(stored, "_old").join(side(fresh, "_new"), [*keys, "ts"], "full")
    same = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    for f in values:
        same &= _same(f"_old_{f.name}", f"_new_{f.name}", f.dataType)
    return both.where(~same).groupBy("ts").agg(F.count("*").alias("rows"))


def stale_snapshots(spark: SparkSession, folder: str, state: str) -> DataFrame:
    """The stored snapshots that late input has made wrong, one row per controller and tick; the tables are only read.

    ``state`` holds the tables ``bwk``, ``pid`` and ``linucb``. Each is compared with the history that its inputs give now;
    running the listed ticks again in ascending order makes both equal.
    """
    found = []
    for name, (plan_name, prior_name, schema, run) in CONTROLLERS.items():
        if name == "linucb":
            fresh = models.history(spark, folder)
        else:
            consumption = table(spark, folder, "consumption")
            fresh = run(table(spark, folder, plan_name), table(spark, folder, "segment_config"), consumption,
                        table(spark, folder, prior_name), replay.consumption_span_ticks(consumption))
        keys = ["template_id"] if name == "linucb" else ["job_id", "iscons"]
        found.append(stale_rows(read_state(spark, f"{state}/{name}", schema), fresh, keys).select(F.lit(name).alias("controller"), "ts", "rows"))
    return found[0].unionByName(found[1]).unionByName(found[2])
