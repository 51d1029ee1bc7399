"""Score document quality with a kernel ridge model over text statistics and isotonic calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = np.zeros(256, np.int64)  # 0 letters and non-ASCII bytes, 1 white space, 2 digits, 3 sentence marks, 4 other, 5 capitals
KINDS[:128] = 4
for _kind, _chars in ((0, b"abcdefghijklmnopqrstuvwxyz"), (1, b" \t\r\n\v\f"), (2, b"0123456789"), (3, b".,;:'\"?-"), (5, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")):
    KINDS[list(_chars)] = _kind
KINDS[128:] = 0
STATISTICS = 14


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text: character classes, word and line lengths, repetition."""
    data = (text or "").encode()
    share = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=6) / max(1, len(data))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    n, m = len(words), len(lines)
    distinct, distinct_lines = len(set(words)), len(set(lines))
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    marks = sum(data.count(c) for c in (b"!", b"#", b"$", b"%", b"&", b"*", b"|", b"@", b"{", b"<")) / max(1, n)
    return [
        *share, np.log1p(n), len(data) / (n + 1), distinct / (n + 1), pairs, distinct_lines / (m + 1), np.log1p(n / (m + 1)),
        min(marks, 3.0), sum(w[-1:] in b".!?" for w in words) / (n + 1),
    ]


@dataclass
class KernelRidge:
    """Random Fourier features of standardised statistics, a linear score, and its isotonic calibration."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    knots: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines whose inner products approximate a Gaussian kernel, and a constant."""
        waves = np.cos(((stats - self.centre) / self.scale) @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(stats))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return np.interp(raw, self.knots, self.levels) if self.knots is not None else np.clip(raw, 0, 1)


def isotonic(values: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing levels for ascending ``values``, by pooling neighbours that are out of order."""
    blocks: list[list[float]] = []
    for value, label, count in zip(values, labels, counts):
        blocks.append([value * count, label, count])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    sums = np.array(blocks)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def text_statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with a column ``stats`` in place of its text; null texts count as empty."""
    return docs.drop("stats").withColumn("stats", F.pandas_udf(text_statistics, "array<double>")("text")).drop("text")


def fit_quality(labelled: DataFrame, waves: int = 256, width: float = 3.0, ridge: float = 1.0, bins: int = 1000) -> KernelRidge:
    """Fit the model to ``stats`` and ``label`` (0 or 1) of all rows; rows with another label are ignored.

    Each task sums the normal equations of its rows, so what reaches the driver is one small matrix per
    partition, whatever the number of rows. A second pass counts scores and labels in ``bins`` equal score
    ranges, from which the isotonic calibration is pooled. Without any labelled row every score is 0.5.
    """
    measured = labelled.where(F.col("label").isin(0, 1)).select("stats", F.col("label").cast("double").alias("label")).persist()
    moments = measured.select("label", *[F.col("stats")[i].alias(f"s{i}") for i in range(STATISTICS)]).agg(
        F.count("*"), *[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    random = np.random.default_rng(7)
    if not moments[0]:
        measured.unpersist()
        model = KernelRidge(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((STATISTICS, waves)), np.zeros(waves))
        model.weights = np.r_[np.zeros(waves), 0.5]
        return model
    centre, spread = np.array(moments[1:1 + STATISTICS], float), np.array(moments[1 + STATISTICS:], float)
    model = KernelRidge(
        centre, np.where(spread > 1e-9, spread, 1.0), random.normal(0, 1 / width, (STATISTICS, waves)), random.uniform(0, 2 * np.pi, waves)
    )

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram, right = np.zeros((waves + 1, waves + 1)), np.zeros(waves + 1)
        for batch in batches:
            if len(batch):
                x = model.features(np.stack(batch["stats"]))
                gram += x.T @ x
                right += x.T @ batch["label"].to_numpy()
        yield pd.DataFrame({"row": range(waves + 1), "sums": np.column_stack([gram, right]).tolist()})

    sums = measured.mapInPandas(equations, "row int, sums array<double>")
    sums = sums.groupBy("row").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(waves + 2)]).alias("sums")).orderBy("row").collect()
    system = np.array([r["sums"] for r in sums])
    penalty = ridge * np.diag(np.r_[np.ones(waves), 0.0])
    model.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = model.features(np.stack(batch["stats"])) @ model.weights
                yield pd.DataFrame({"bin": np.clip(np.floor(raw * bins), -bins, 2 * bins).astype(int), "raw": raw, "label": batch["label"]})

    counted = measured.mapInPandas(count, "bin int, raw double, label double").groupBy("bin")
    counted = counted.agg(F.avg("raw"), F.sum("label"), F.count("*")).orderBy("bin").collect()
    measured.unpersist()
    _, raw, label, number = np.array(counted, float).T
    knots, levels = isotonic(raw, label, number)
    model.knots, model.levels = knots, levels
    return model


def score_quality(measured: DataFrame, model: KernelRidge) -> DataFrame:
    """``measured`` with ``score`` (0 to 1, higher is better) in place of ``stats``."""

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(stats)) if len(stats) else [], dtype=float)

    return measured.withColumn("score", score("stats")).drop("stats")
