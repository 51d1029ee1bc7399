"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, whatever is lost meanwhile.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of text (one row at least).

    Nothing is dropped: the limit only bounds how much text a task works on at a time.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
        begin = 0
        while begin < batch.num_rows:
            floor = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, floor + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def held_out(doc_id: str = "doc_id"):
    """The fixed fifth of the documents that takes no part in learning: crc32 of the id's text, modulo 5."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0, F.lit(False))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
