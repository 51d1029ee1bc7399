"""Follow a stream of input batches by re-running the window replay from the earliest
tick each micro-batch touches.

State lives in the snapshot table, not in a streaming state store:

1. each micro-batch is landed under ``epoch=<id>`` with an overwrite, so a retried batch
   lands the same rows once;
2. the ticks to (re)compute are every landed tick from the batch's earliest tick on;
3. the replay of those ticks is seeded from the newest stored snapshot strictly before
   them and overwrites exactly their partitions;
4. the newest tick applied is recorded under the same epoch, to watch how far the stream is behind.

Because a tick only ever reads snapshots before itself, reprocessing is idempotent: a
restart at any point, a retried batch, or rows of an already processed tick arriving
late all converge to the batch replay of the landed data. Progress is kept in the
stream checkpoint; the source must name a fixed schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise.session import materialize
from tickwise.sources.snapshots import read_state, write_snapshots

APPLIED = T.StructType([T.StructField("tick", T.StringType())])
Replay = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]


def landed(spark: SparkSession, land_path: str, schema: T.StructType, since: str | None = None) -> DataFrame:
    """Rows landed so far, optionally only those of days from tick ``since`` on (a folder
    prune); the landing partition columns are dropped."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType()), T.StructField("_day", T.StringType())])
    rows = read_state(spark, land_path, full)
    if since is not None:
        rows = rows.where(F.col("_day") >= F.lit(since[:8]))
    return rows.drop("epoch", "_day")


def land(batch: DataFrame, path: str, epoch_id: int, by: str) -> None:
    """Land one micro-batch under ``epoch=<id>/_day=<yyyyMMdd>``, the day taken from the
    tick or day column ``by``, so that later reads of a tick range prune whole folders."""
    (batch.withColumn("_day", F.substring(F.col(by), 1, 8)).write.mode("overwrite").partitionBy("_day")
     .parquet(f"{path.rstrip('/')}/epoch={epoch_id}"))


def replay_batch_fn(run: str, schema: T.StructType, state_schema: T.StructType,
                    tick_of: Callable[[], Column], prior: DataFrame, replay: Replay, by: str,
                    reduce: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                    quarantine: Callable[[DataFrame, int], None] | None = None):
    """The ``foreachBatch`` function that lands a batch and replays the ticks it affects.

    ``run`` is the folder of the stream's tables ``landed``, ``state`` and ``applied``. A batch is landed as what ``reduce``
    makes of it, with columns ``schema``; ``by`` is the column whose first eight characters give a row's day (``ds`` or ``ts``).
    A replay from tick ``first`` on reads only landed days from ``first``'s day on. The newest tick applied is recorded once
    its snapshots are written, also for ticks that gave none.
    """
    land_path, state_path = f"{run}/landed", f"{run}/state"

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if quarantine is not None:
            batch = batch.persist()
            quarantine(batch, epoch_id)
        land(reduce(batch), land_path, epoch_id, by)
        batch.unpersist()
        first = landed(spark, f"{land_path}/epoch={epoch_id}", schema).agg(F.min(tick_of())).first()[0]
        if first is None:
            return
        rows = landed(spark, land_path, schema, since=first)
        # Kept as a table of its own: a replay asks for its ticks many times over, with clock conversions that would
        # otherwise run on every landed row.
        ticks = materialize(rows.select(tick_of().alias("ts")).where(F.col("ts") >= F.lit(first)).distinct())
        seed = read_state(spark, state_path, state_schema).unionByName(prior.select(*state_schema.fieldNames()))
        write_snapshots(replay(rows, ticks, seed), state_path)
        ticks.agg(F.max("ts").alias("tick")).write.mode("overwrite").parquet(f"{run}/applied/epoch={epoch_id}")

    return process


def applied_ticks(spark: SparkSession, run: str) -> DataFrame:
    """The newest tick (``tick``) that each batch of a stream has applied, by its own record; empty before the first."""
    return read_state(spark, f"{run}/applied", APPLIED)


def run_until_drained(stream: DataFrame, process, checkpoint: str, stop_after_batches: int | None = None,
                      output_mode: str = "append") -> StreamingQuery:
    """Run a ``foreachBatch`` stream over everything available now, then stop.

    ``stop_after_batches`` stops early after that many batches, as a crash would; running
    again with the same checkpoint resumes where the stream left off.
    """
    done = {"n": 0}

    def counted(batch, epoch_id):
        process(batch, epoch_id)
        done["n"] += 1

    q = (stream.writeStream.outputMode(output_mode).foreachBatch(counted)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if stop_after_batches is None:
        q.awaitTermination()
    else:
        while q.isActive and done["n"] < stop_after_batches:
            q.awaitTermination(0.2)
        q.stop()
    return q
