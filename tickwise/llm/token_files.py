"""Write token ids as compressed, checksummed blocks in document order, and read them back."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import text_slices
from .range_coder import decode_ids, encode_ids
from .tokens import encoder

MAGIC = b"TKB1"
#: Magic, crc32 of all that follows it, vocabulary size, documents, ids, bytes of the packed document index.
HEADER = struct.Struct("<4sIIIQI")
BLOCKS = "part long, block long, n_ids long, data binary"


def pack_block(doc_ids: list[int | None], tokens: list[bytes], vocabulary: int) -> bytes:
    """One self-contained block: header, document index (ids and lengths), range-coded token ids."""
    index = np.array([[d is None, d or 0, len(t) // 4] for d, t in zip(doc_ids, tokens)], np.int64).reshape(-1, 3)
    index[1:, 1] -= index[:-1, 1].copy()
    index = zlib.compress(np.ascontiguousarray(index.T).astype("<i8").tobytes())
    ids = np.frombuffer(b"".join(tokens), "<u4").astype(np.int64)
    body = index + encode_ids(ids, vocabulary)
    tail = HEADER.pack(MAGIC, 0, vocabulary, len(tokens), len(ids), len(index))[8:] + body
    return MAGIC + struct.pack("<I", zlib.crc32(tail)) + tail


def unpack_block(data: bytes) -> tuple[list[int | None], list[bytes]]:
    """Document ids and token ids of a block. A damaged block raises ``ValueError``."""
    if len(data) < HEADER.size or data[:4] != MAGIC or zlib.crc32(data[8:]) != struct.unpack_from("<I", data, 4)[0]:
        raise ValueError("damaged token block")
    _, _, vocabulary, n_docs, n_ids, n_index = HEADER.unpack_from(data)
    index = np.frombuffer(zlib.decompress(data[HEADER.size:HEADER.size + n_index]), "<i8").reshape(3, n_docs)
    ids = decode_ids(data[HEADER.size + n_index:], n_ids, vocabulary).astype("<u4").tobytes()
    ends = 4 * np.cumsum(index[2])
    doc_ids = [None if null else d for null, d in zip(index[0].tolist(), np.cumsum(index[1]).tolist())]
    return doc_ids, [ids[e - 4 * n:e] for e, n in zip(ends.tolist(), index[2].tolist())]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, vocabulary: int = 49_408, block_ids: int = 1 << 20,
    control_as_text: bool = False,
) -> None:
    """Encode every document and write the ids to ``path`` in ascending ``doc_id`` order.

    A document is the ids of its whole text (null: empty) and ``end_id``. Blocks hold whole documents
    and about ``block_ids`` ids, so one long document makes one large block. Null doc_ids come first;
    rows that share a doc_id are ordered by text. Files are written by Spark's Parquet writer, one row
    per block, so retried tasks never leave half a file. ``control_as_text`` tells how control strings inside a text
    are read (see ``WordEncoder``).
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, control_as_text).encode, end_id.to_bytes(4, "little")
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, tokens, held = [], [], 0

        def row() -> pa.RecordBatch:
            data = pack_block(doc_ids, tokens, vocabulary)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([block]), pa.array([held]), pa.array([data], pa.binary())],
                names=["part", "block", "n_ids", "data"],
            )

        for piece in text_slices(batches, limit=4_000_000):
            for doc, ids in zip(piece.column("doc_id").to_pylist(), encode(piece.column("text").to_pylist())):
                doc_ids.append(doc)
                tokens.append(ids + end)
                held += len(tokens[-1]) // 4
                if held >= block_ids:
                    yield row()
                    doc_ids, tokens, held, block = [], [], 0, block + 1
        if tokens:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Start positions come from the block sizes:
    a running sum inside each file part, and one over the parts.
    """
    files = spark.read.schema(BLOCKS).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids_in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "block", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("block_start"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column("start").to_pylist(), batch.column("data")):
                doc_ids, tokens = unpack_block(data.as_py())
                sizes = np.array([len(t) // 4 for t in tokens], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return files.join(starts, ["part", "block"]).select("start", "data").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
