"""Nearest vectors by inner product: cells of similar vectors, randomly rotated one-bit codes and exact reranking."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CODES = "vec_id long, embedding array<double>, code binary, align double, norm double, cell int"
#: The signs that each possible byte of a code stands for, highest bit first.
SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32) * 2 - 1


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (as doubles) of all vectors that can take part, one row per id.

    Vectors that are null, empty, zero or have a null or non-finite component are left out. Repeated rows count once;
    of different vectors with one id, the first in array order counts.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", values.alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def rotation(size: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


@dataclass
class Cells:
    """Centres of similar vectors, and how their members are dealt into blocks.

    The members of cell ``c`` lie in the blocks ``first[c]`` to ``first[c] + parts[c] - 1``; small cells share a block.
    The queries of block ``b`` are dealt into ``down[b]`` groups. A query looks into its ``probes`` most promising cells.
    """

    centres: np.ndarray
    probes: int = 1
    first: np.ndarray | None = None
    parts: np.ndarray | None = None
    down: np.ndarray | None = None

    def of(self, values: np.ndarray) -> np.ndarray:
        """The cell with the nearest centre."""
        half = (self.centres**2).sum(axis=1) / 2
        slices = [values[i:i + 1024].astype(np.float32) @ self.centres.T - half for i in range(0, len(values), 1024)]
        return np.concatenate([part.argmax(axis=1) for part in slices])

    def ranked(self, values: np.ndarray) -> np.ndarray:
        """All cells by the inner product with their centre, largest first."""
        return np.argsort(-(values.astype(np.float32) @ self.centres.T), axis=1, kind="stable")


def fit_cells(sample: np.ndarray, n_vectors: int, n_queries: int, k: int, reach: float, vector_rows: int, query_rows: int) -> Cells:
    """Cells by k-means over a sample, about four times the square root of ``n_vectors``, with 16 sample rows each at least.

    ``probes`` is the smallest number of cells that hold the share ``reach`` of the ``k`` nearest sample rows of 500
    sample rows. The nearest of all vectors are nearer than those of a sample, so they are found at least as often.
    """
    draw = np.random.default_rng(5)
    count = int(max(1, min(4 * np.sqrt(n_vectors), len(sample) / 16)))
    cells = Cells(sample[draw.choice(len(sample), count, replace=False)].astype(np.float32))
    for _ in range(6):
        own = cells.of(sample)
        order, size = np.argsort(own, kind="stable"), np.bincount(own, minlength=count)
        held = np.flatnonzero(size)
        starts = (np.cumsum(size) - size)[held]
        cells.centres[held] = np.add.reduceat(sample[order], starts, axis=0) / size[held, None]
    own = cells.of(sample)

    asking = draw.choice(len(sample), min(500, len(sample)), replace=False)
    likeness = sample[asking] @ sample.T
    likeness[np.arange(len(asking)), asking] = -np.inf
    near = np.argsort(-likeness, axis=1)[:, :min(k, len(sample) - 1)]
    ranked = cells.ranked(sample[asking])
    place = np.argsort(ranked, axis=1)
    found = np.sort(np.take_along_axis(place, own[near], axis=1).ravel())
    cells.probes = int(found[int(np.ceil(reach * len(found))) - 1]) + 1 if len(found) else count

    expected = np.bincount(own, minlength=count) * n_vectors / len(sample)
    cells.parts = np.maximum(1, np.ceil(expected / vector_rows)).astype(int)
    cells.first, block, room = np.zeros(count, int), -1, 0.0
    for c in range(count):
        if cells.parts[c] > 1 or expected[c] > room:
            cells.first[c], room = block + 1, vector_rows - expected[c] if cells.parts[c] == 1 else 0.0
            block += cells.parts[c]
        else:
            cells.first[c], room = block, room - expected[c]
    asked = np.zeros(block + 1)
    for probed in ranked[:, :cells.probes]:
        asked[np.unique(np.concatenate([np.arange(cells.first[c], cells.first[c] + cells.parts[c]) for c in probed]))] += 1
    cells.down = np.maximum(1, np.ceil(asked / len(asking) * n_queries / query_rows)).astype(int)
    return cells


def encode_vectors(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add to each vector its cell, the signs of its rotated components, packed into bits, and two correction scalars.

    ``norm`` is the vector's length and ``align`` the cosine between its direction and that of its code.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch["embedding"])
                norm = np.linalg.norm(values, axis=1)
                turned = (values / norm[:, None]) @ rotation(values.shape[1]).T
                align = np.abs(turned).sum(axis=1) / np.sqrt(values.shape[1])
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                yield batch.assign(code=codes, align=align, norm=norm, cell=cells.of(values))

    return vectors.mapInPandas(encode, CODES)


def probe_cells(queries: DataFrame, cells: Cells) -> DataFrame:
    """One row per query and block that holds any of its cells, with those ``cells``."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.iloc[begin:begin + 256]
                chosen = cells.ranked(np.stack(part["embedding"]))[:, :cells.probes]
                at, cell = np.repeat(np.arange(len(part)), chosen.shape[1]), chosen.ravel()
                copies = cells.parts[cell]
                block = np.repeat(cells.first[cell] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                visits = pd.DataFrame({"at": np.repeat(at, copies), "block": block, "cells": np.repeat(cell, copies)})
                visits = visits.groupby(["at", "block"])["cells"].agg(list).reset_index()
                yield part.iloc[visits.pop("at")].reset_index(drop=True).join(visits)

    return queries.mapInPandas(probe, "vec_id long, embedding array<double>, block int, cells array<int>")


def _nearest_in_block(queries: pa.Table, rows: pa.Table, k: int, width: float) -> pa.Table:
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and rows.num_rows:
        matrix = lambda table: np.asarray(table.column("embedding").combine_chunks().flatten()).reshape(table.num_rows, -1)
        rows = rows.sort_by("cell")
        base, wanted = matrix(rows), matrix(queries)
        ids, names, cell = (np.asarray(c) for c in (rows.column("vec_id"), queries.column("vec_id"), rows.column("cell")))
        size = base.shape[1]
        codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        codes = (codes + np.arange(codes.shape[1]) * 256).T.copy()
        align, norm = np.asarray(rows.column("align")), np.asarray(rows.column("norm"))
        scale = norm / align / np.sqrt(size)
        doubt = norm * width * np.sqrt(np.maximum(0, 1 - align**2)) / align / np.sqrt(max(1, size - 1))
        turned = np.zeros((len(names), len(codes) * 8), np.float32)
        turned[:, :size] = wanted @ rotation(size).T
        room = np.empty_like(base)

        def exact(at: np.ndarray, i: int) -> np.ndarray:
            """Summed row by row, so that equal vectors get equal scores wherever they lie."""
            chosen = base.take(at, axis=0, out=room[:len(at)], mode="clip")
            return np.einsum("ij,j->i", chosen, wanted[i])

        visited = queries.column("cells").combine_chunks()
        probed, stops = np.asarray(visited.flatten()), np.cumsum(np.asarray(visited.value_lengths()))
        for i, members in enumerate(np.split(probed, stops[:-1])):
            begins = np.searchsorted(cell, members)
            lengths = np.searchsorted(cell, members, side="right") - begins
            at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            at = at[ids[at] != names[i]]
            if i % 64 == 0:
                # What each byte of a code adds to its product with the query, looked up for every code.
                tables = (turned[i:i + 64].reshape(-1, 8) @ SIGNS.T).reshape(-1, len(codes) * 256)
            adds = tables[i % 64]
            guess = sum(adds.take(part.take(at)) for part in codes) * scale.take(at)
            if len(at) > 4 * k:
                # The best guesses, scored exactly, set the bar that all others must be able to reach.
                likely = np.argpartition(-guess, 4 * k)[:4 * k]
                bar = np.partition(exact(at[likely], i), -k)[-k]
                at = at[guess + doubt.take(at) * np.linalg.norm(wanted[i]) >= bar - 1e-9 * abs(bar)]
            score = exact(at, i)
            if len(at) > k:
                top = score >= np.partition(score, -k)[-k]
                at, score = at[top], score[top]
            best = np.lexsort((ids[at], -score))[:k]
            out.append((np.full(len(best), names[i]), ids[at[best]], score[best]))
    query, found, score = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table({"query_id": query, "vec_id": found, "score": score})


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 20, width: float = 3.0, reach: float = 0.995,
    sample_rows: int = 20_000, query_rows: int = 4096, vector_rows: int = 8192,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearest first; ties go to the smaller id.

    Both inputs hold ``vec_id`` and ``embedding`` (see ``usable``); a vector with the query's own id is no candidate, and
    vectors whose length isn't the most common one take no part. Every vector belongs to the cell of its nearest centre.
    Centres are fitted on about ``sample_rows`` vectors, which also show how many cells a query must look into to
    find the share ``reach`` of its neighbours. There, inner products are estimated from the one-bit codes, and
    vectors that can reach the k-th best within ``width`` standard errors are scored exactly, in double precision.

    One task compares a block of about ``vector_rows`` vectors with about ``query_rows`` queries; large cells are
    split. Of equal vectors only the k + 1 with the smallest ids are compared, since no other can be a result.
    """
    rows, length = usable(vectors), F.size("embedding")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    size, n = common or (0, 0)
    rows, wanted = rows.where(length == size), usable(queries).where(length == size)
    if not n:
        return rows.selectExpr("vec_id query_id", "1 rank", "vec_id", "0D score")
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(n)) < sample_rows) if n > sample_rows else rows
    sample = np.asarray(drawn.select(F.col("embedding").cast("array<float>")).toArrow().column(0).combine_chunks().flatten()).reshape(-1, size)
    cells = fit_cells(sample, n, queries.count(), k, reach, vector_rows, query_rows)

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    rows = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    rows, wanted = encode_vectors(rows, cells), probe_cells(wanted, cells)
    spark = rows.sparkSession
    places = [(c, int(first), int(parts)) for c, (first, parts) in enumerate(zip(cells.first, cells.parts))]
    groups = lambda: F.broadcast(spark.createDataFrame([(b, int(down)) for b, down in enumerate(cells.down)], "block int, down int"))
    rows = rows.join(F.broadcast(spark.createDataFrame(places, "cell int, first int, parts int")), "cell")
    rows = rows.withColumn("block", F.col("first") + F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).join(groups(), "block")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("down") - 1)).alias("y"))
    wanted = wanted.join(groups(), "block").withColumn("y", F.pmod(F.xxhash64("vec_id"), "down").cast("int"))
    found = wanted.groupBy("block", "y").cogroup(rows.groupBy("block", "y")).applyInArrow(
        lambda left, right: _nearest_in_block(left, right, k, width), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
