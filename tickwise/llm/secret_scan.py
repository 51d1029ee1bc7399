"""Find credentials in texts with patterns and character Markov models, all in DataFrame functions."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Long unbroken strings that the Markov models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Characters that join words to names, paths and settings.
SEPARATORS = "+/_=-"
SPANS = "array<struct<start:int,rank:int,end:int>>"


def matches(text: Column, pattern: str, kind: str, keep: Callable[[Column], Column] = lambda _: F.lit(True)) -> Column:
    """Spans of all matches that ``keep`` accepts, leftmost first; positions count characters.

    The text between matches comes from ``split`` with the same pattern, so adding up lengths gives positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(found, lambda m: F.struct(F.length(m).alias("size"), keep(m).alias("keep"))).alias("match"),
    )
    none = F.array().cast(SPANS)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["match"]["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end")))
        spans = F.when(part["match"]["keep"], F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def string_samples(docs: DataFrame, random_strings: int = 3000) -> DataFrame:
    """Labelled samples for the Markov models: ``sample``, ``is_random`` and how many ``times`` it occurs.

    Random strings are digests written as hexadecimal, base 64 and upper-case letters and digits. Ordinary ones are the
    unbroken strings of all documents, with their digits and separators. What the patterns find is left out, and so are
    strings long enough to be judged: a credential must not make itself look ordinary. An underscore on either side
    marks where they begin and end.
    """
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    random = docs.sparkSession.range(random_strings).select(
        F.explode(F.array(F.substring(digest, 1, 40), base64, F.substring(F.upper(F.regexp_replace(base64, "[+/]", "")), 1, 20))).alias("sample"),
        F.lit(True).alias("is_random"), F.lit(1).cast("long").alias("times"),
    )
    rest = F.regexp_replace("text", F.lit(f"{ASSIGN}|{ACCESS}|{HEX}|{CANDIDATE}"), F.lit(" "))
    strings = docs.select(F.explode(F.regexp_extract_all(rest, F.lit("[A-Za-z0-9+/_=-]+"), F.lit(0))).alias("string"))
    ordinary = strings.groupBy("string").agg(F.lit(False).alias("is_random"), F.count("*").alias("times"))
    return random.unionByName(ordinary.select(F.concat(F.lit("_"), "string", F.lit("_")).alias("sample"), "is_random", "times"))


def fit_log_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each character given the one before it.

    Entry ``i * len(ALPHABET) + j`` is for ``ALPHABET[j]`` after ``ALPHABET[i]``. A tenth of each probability is how often the
    second character occurs at all, so a new pair of common characters, as where two words meet in a name, counts little.
    Ordinary strings count a tenth as often in upper case too, as constants are written, and their underscores stand for
    every separator, as in paths. Characters that neither class has tell nothing.
    """
    pairs = samples.where(F.length("sample") > 1).select(
        "is_random", "times", F.explode(F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substr("sample", i, F.lit(2)))).alias("pair")
    )
    counts: dict[bool, defaultdict[str, float]] = {True: defaultdict(float), False: defaultdict(float)}
    for row in pairs.groupBy("is_random", "pair").agg(F.sum("times").alias("n")).where(F.col("pair").rlike(r"\A[A-Za-z0-9+/_=-]{2}\z")).collect():
        if row["is_random"]:
            counts[True][row["pair"]] += row["n"]
            continue
        joined = {row["pair"].replace("_", separator) for separator in SEPARATORS}
        for pair in joined:
            counts[False][pair] += row["n"] / len(joined)
            counts[False][pair.upper()] += row["n"] / len(joined) / 10
    logs = {}
    for c, seen in counts.items():
        total = max(1, sum(seen.values()))
        alone = {b: 0.999 * sum(seen[a + b] for a in ALPHABET) / total + 0.001 / len(ALPHABET) for b in ALPHABET}
        after = {a: sum(seen[a + b] for b in ALPHABET) for a in ALPHABET}
        logs[c] = [math.log(0.9 * (seen[a + b] + 5 * alone[b]) / (after[a] + 5) + 0.1 * alone[b]) for a in ALPHABET for b in ALPHABET]
    return [x - y for x, y in zip(logs[True], logs[False])]


def randomness(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's characters: above 0, it looks random."""
    places = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    steps = F.zip_with(
        F.slice(places, F.lit(1), F.length(string) - 1), F.slice(places, F.lit(2), F.length(string) - 1),
        lambda a, b: F.element_at(weights, (a - 1) * len(ALPHABET) + b),
    )
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x) / F.size(steps)


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least: float = 0.5) -> DataFrame:
    """Secret spans of every row of ``docs``: ``base`` from the patterns, ``spans`` with the models' additions.

    Patterns find values assigned to secret-sounding names (6 characters or more), access key ids and
    hexadecimal strings of 24 digits or more. Of the other unbroken strings of 20 characters or more, those whose mean
    log-likelihood ratio exceeds ``least`` are added as ``random``, unless they touch a pattern's span. The models
    learn from ``samples`` (see ``string_samples``, the default). All columns of ``docs`` stay, but for any named
    like the two new ones; null and empty texts have no spans.
    """
    ratios = fit_log_ratios(samples if samples is not None else string_samples(docs))
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(
        matches(text, ASSIGN, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        matches(text, ACCESS, "access"), matches(text, HEX, "hex"),
    ))
    judged = matches(text, CANDIDATE, "random", lambda m: randomness(m, ratios) > least)
    free = F.filter("judged", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return (
        docs.drop("base", "judged", "spans").withColumns({"base": base, "judged": judged})
        .withColumn("spans", F.array_sort(F.concat("base", free))).drop("judged")
    )


def written(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.lit(list(KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"], s["end"])), ",")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a hash of the patterns' spans and the text of all spans."""

    def count(rank: int) -> Column:
        return F.size(F.filter("base", lambda span: span["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select("doc_id", *map(count, range(3)), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def redact(found: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every span of ``find_secrets`` in ``text`` with ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.concat(state["out"], F.substr("text", state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, kept).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substr("text", s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).drop("base", "spans")
