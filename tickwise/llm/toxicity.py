"""Learn toxicity from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

WORD = re.compile(rb"[a-z0-9'\x80-\xff]+")
SLOTS = 1 << 22


def slots_of_word(word: bytes) -> set[int]:
    """Hashes of a word and of its beginnings, which stand for its inflected forms."""
    return {zlib.crc32(word)} | {zlib.crc32(word[:k], 1) for k in range(3, min(10, len(word)))}


def words_of(text: str | None) -> set[bytes]:
    return set(WORD.findall((text or "").lower().encode()))


def length_slots(words: set[bytes]) -> set[int]:
    """One slot for each doubling of the number of distinct words: long texts have more words of any kind by chance."""
    return {zlib.crc32(b"distinct words", k) % SLOTS for k in range(len(words).bit_length())}


def slots_of(texts: pd.Series) -> pd.Series:
    return pd.Series([
        list({s % SLOTS for word in words for s in slots_of_word(word)} | length_slots(words)) for words in map(words_of, texts)
    ], dtype=object)


@dataclass
class ToxicWords:
    """A linear classifier over the presence of words and word beginnings in a text."""

    weights: dict[int, float]
    bias: float

    def score(self, texts: pd.Series) -> pd.Series:
        known: dict[bytes, frozenset[int]] = {}
        sums = []
        for text in texts:
            if len(known) > 300_000:
                known.clear()
            words = words_of(text)
            for word in words.difference(known):
                known[word] = frozenset(s % SLOTS for s in slots_of_word(word)) & self.weights.keys()
            present = length_slots(words).intersection(self.weights).union(*map(known.__getitem__, words))
            sums.append(sum(self.weights[s] for s in sorted(present)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float) + self.bias, -40, 40))), dtype=float)


def _fit(rows: np.ndarray, slots: np.ndarray, confirmed: np.ndarray, prior: float, rounds: int, penalty: float) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk with logistic loss by Adam steps.

    ``rows`` and ``slots`` list which word occurs in which document. The loss of unlabelled text taken as
    harmless also counts its hidden toxic share; that share is estimated on the confirmed examples and taken
    off. Where the rest would turn negative, which only overfitting does, the step goes the other way.
    """
    n, m = len(confirmed), int(slots.max(initial=-1)) + 1
    w = np.zeros(m + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros(m + 1), np.zeros(m + 1)
    yes, rest = confirmed / confirmed.sum(), ~confirmed / max(1, (~confirmed).sum())
    for t in range(1, rounds + 1):
        g = np.bincount(rows, w[slots], minlength=n) + w[-1]
        p, harmless = 1 / (1 + np.exp(-g)), np.logaddexp(0, g)
        hidden = rest @ harmless - prior * (yes @ harmless)
        pull = rest * p - prior * yes * p
        slope = prior * yes * (p - 1) + pull if hidden >= 0 else -pull
        step = np.r_[np.bincount(slots, slope[rows], minlength=m), slope.sum()] + penalty * np.r_[w[:-1], 0]
        first, second = 0.9 * first + 0.1 * step, 0.99 * second + 0.01 * step**2
        w -= 0.05 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, confirmed_documents: int = 12_000, other_documents: int = 12_000,
    least: float = 6.0, members: int = 3, rounds: int = 200, penalty: float = 1e-5,
) -> ToxicWords:
    """Fit classifiers to the texts that ``labels`` confirms as toxic (``toxic`` = 1) and to all others, unlabelled.

    ``prior`` is the toxic share of all text; by default, the share among the labelled rows. At most about
    ``confirmed_documents`` of the confirmed examples and ``other_documents`` of the others, chosen by a hash of their id,
    take part, so rare examples are not thinned out; scores still cover everything.
    Only words and beginnings get a weight whose share of the confirmed examples exceeds that of the others by
    ``least`` standard errors. As those mislead where examples are few, the root of the likelihood-ratio statistic, which
    holds there too, must also exceed ``least``. The result averages ``members`` classifiers, each of which leaves out
    another part of the sample. Without confirmed examples every score is the prior.
    """
    if prior is None:
        prior = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
    prior = float(np.clip(prior, 0.001, 0.999))
    confirmed = labels.where("toxic = 1").select("doc_id").distinct().withColumn("confirmed", F.lit(True))
    known = docs.select("doc_id").join(confirmed, "doc_id", "left").agg(F.count("confirmed"), F.count_if(F.col("confirmed").isNull())).first()
    shares = [math.ceil(1e6 * min(1.0, most / max(1, rows))) for most, rows in zip((confirmed_documents, other_documents), known)]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    # Only ids are joined here; texts of documents that take no part are not moved.
    examples = confirmed.where(place < shares[0])
    chosen = docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left").where(F.col("confirmed") | (place < shares[1]))
    slots = chosen.select("doc_id", "confirmed", F.pandas_udf(slots_of, "array<int>")("text").alias("slots"))
    spare = confirmed.where(place >= shares[0]).select("doc_id")
    sample = stored(slots.join(spare, "doc_id", "left_anti").select("slots", F.coalesce("confirmed", F.lit(False)).alias("confirmed")), "toxicity")
    n, m = sample.agg(F.count_if("confirmed"), F.count_if(~F.col("confirmed"))).first()
    if not n:
        return ToxicWords({}, float(np.log(prior / (1 - prior))))
    inside, outside = F.count_if("confirmed"), F.count_if(~F.col("confirmed"))
    pooled = (inside + outside + 1) / (n + m + 2)
    excess = (inside / n - outside / max(1, m)) / F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / max(1, m)))
    parts = [(inside, n, inside + outside), (n - inside, n, n + m - inside - outside), (outside, m, inside + outside), (m - outside, m, n + m - inside - outside)]
    ratio = sum(F.when(seen > 0, seen * F.log(seen * (n + m) / (size * both))).otherwise(0.0) for seen, size, both in parts)
    screened = sample.select("confirmed", F.explode("slots").alias("slot")).groupBy("slot").agg(excess.alias("excess"), (2 * ratio).alias("ratio")).where((F.col("excess") > least) & (F.col("ratio") > least**2))
    lengths = {zlib.crc32(b"distinct words", k) % SLOTS for k in range(32)}
    names = np.array(sorted(lengths.union(row["slot"] for row in screened.select("slot").collect())))
    wanted = F.split(F.lit(",".join(map(str, names))), ",").cast("array<int>")
    sample = sample.select("confirmed", F.array_intersect("slots", wanted).alias("slots")).toPandas()
    known = sample["confirmed"].to_numpy(bool)
    at = np.repeat(np.arange(len(sample)), sample["slots"].str.len())
    slots = np.searchsorted(names, np.concatenate(sample["slots"].to_numpy()))
    part = np.random.default_rng(3).integers(0, members, len(sample))
    found = []
    for k in range(members):
        use = (part != k) | (members == 1)
        if known[use].any():
            inside = use[at]
            weights, bias = _fit((np.cumsum(use) - 1)[at[inside]], slots[inside], known[use], prior, rounds, penalty)
            found.append(np.r_[np.pad(weights, (0, len(names) - len(weights))), bias])
    mean = np.mean(found, axis=0)
    return ToxicWords(dict(zip(names.tolist(), mean[:-1].tolist())), float(mean[-1]))


def toxicity(text: str | Column, model: ToxicWords) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    return F.pandas_udf(model.score, "double")(text)
