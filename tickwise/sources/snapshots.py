"""Snapshot series: a state table holding one full snapshot per ``ts`` partition.

A controller tick reads the newest snapshot strictly before its own tick and writes
exactly one partition ``ts=<tick>``. Reading strictly before the tick (rather than the
newest partition overall) makes re-running a tick, a retried stream batch or a backfill
idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


def latest_snapshot(state: DataFrame, before: str | None = None) -> DataFrame:
    """All rows of the newest ``ts`` snapshot, table-wide, that is strictly before ``before``.

    Keys missing from that snapshot are missing from the result. With ``before`` None the
    newest snapshot overall is returned. The newest ``ts`` is a scalar subquery, so the
    scan of the state table is pruned to one partition at run time.
    """
    earlier = state if before is None else state.where(F.col("ts") < F.lit(before))
    newest = earlier.select(F.max("ts")).scalar()
    return earlier.where(F.col("ts") == newest)


def read_state(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A state table read with its schema (``ts`` kept as text); empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def write_snapshot(rows: DataFrame, path: str, tick: str) -> None:
    """Replace exactly the partition ``ts=<tick>`` of the state table at ``path``.

    The partition is overwritten even when ``rows`` is empty, which a dynamic partition
    overwrite would not do. One writer per table is assumed.
    """
    data = rows.drop("ts") if "ts" in rows.columns else rows
    data.write.mode("overwrite").parquet(f"{path.rstrip('/')}/ts={tick}")


def write_snapshots(rows: DataFrame, path: str) -> None:
    """Write a history of snapshots, one ``ts`` partition per tick.

    Only the partitions present in ``rows`` are replaced; other snapshots in the table are
    left byte for byte as they were. Rows are hash-partitioned by tick over twice the
    cluster's parallelism: each snapshot is written by one task, and a history of many
    small snapshots is still written by all cores rather than by the one task an
    adaptive coalesce would leave for a small shuffle.
    """
    write_partitioned(rows, path, "ts", mode="dynamic")


def write_partitioned(rows: DataFrame, path: str, by: str, mode: str = "static", skewed: bool = False) -> None:
    """Write ``rows`` partitioned by column ``by``. ``mode="dynamic"`` replaces only the
    partitions present in ``rows``.

    By default each partition value's rows go to one task, spread over twice the
    cluster's parallelism: right for snapshots, whose size is bounded by their keys.
    With ``skewed=True`` (event tables, where one value may hold a large share of all
    rows) the layout is left to adaptive execution's rebalance, which splits an oversized
    value over several tasks and files.
    """
    if skewed:
        shaped = rows.hint("rebalance", by)
    else:
        shaped = rows.repartition(max(2 * rows.sparkSession.sparkContext.defaultParallelism, 1), by)
    writer = shaped.write.mode("overwrite").partitionBy(by)
    if mode == "dynamic":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
