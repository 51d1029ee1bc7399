"""Find passages of benchmark items in documents with one Aho-Corasick automaton."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import text_slices

#: UTF-8 bytes of lower-cased text with every ASCII character that is no letter or digit made a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def windows_of(items: Iterable[tuple], size: int) -> dict[str, tuple[int, set[str]]]:
    """Text of every run of ``size`` words (or of a whole shorter item): its words and the items that have it."""
    windows: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            run = words[i:i + size]
            key = b" %b " % b" ".join(run)
            windows.setdefault(key.decode("latin-1"), (len(run), set()))[1].add(str(item))
    return windows


def automaton_of(windows: dict[str, tuple[int, set[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for text, value in windows.items():
        automaton.add_word(text, value)
    automaton.make_automaton()
    return automaton


_kept: dict[str, ahocorasick.Automaton] = {}


def _automata(run: str, shared: list[Broadcast]) -> Iterator[ahocorasick.Automaton]:
    """The automata one after another; a single one is kept for the next tasks of the same run."""
    if len(shared) != 1:
        yield from (automaton_of(b.value) for b in shared)
        return
    if run not in _kept:
        _kept.clear()
        _kept[run] = automaton_of(shared[0].value)
    yield _kept[run]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, most_bytes: int = 32_000_000) -> DataFrame:
    """Words of documents that lie in a run of ``size`` consecutive words of a benchmark item.

    Letters A-Z are lower-cased, and words are runs of digits, letters a-z and non-ASCII characters.
    An item with fewer than ``size`` words counts as one run. Returns one row per row of ``docs``: ``n_words``,
    ``n_hit``, ``items`` (ids of the items found, sorted as text) and ``spans`` (where the hit words lie in the
    original text, in characters, end exclusive). Null and empty texts have no words; items without words
    or without an id match nothing.

    The items are read in portions of at most ``most_bytes`` of text. A benchmark normally fits one, and each
    text is then scanned once; a larger one is scanned portion by portion, with one automaton in memory.
    """
    spark, run, shared, items, held = docs.sparkSession, uuid.uuid4().hex, [], [], 0
    for item, text in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        items.append((item, text))
        held += len(text)
        if held >= most_bytes:
            if windows := windows_of(items, size):
                shared.append(spark.sparkContext.broadcast(windows))
            items, held = [], 0
    if windows := windows_of(items, size):
        shared.append(spark.sparkContext.broadcast(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            words = [normal_words(t) for t in texts]
            lines = [(b" %b " % b" ".join(w)).decode("latin-1") for w in words]
            hits: dict[int, list[tuple[int, int, set[str]]]] = {}
            for automaton in _automata(run, shared):
                for row, line in enumerate(lines):
                    for end, (n, found) in automaton.iter(line):
                        hits.setdefault(row, []).append((end, n, found))
            n_hit, names, spans = [0] * len(texts), [[]] * len(texts), [[]] * len(texts)
            for row, found in hits.items():
                gaps = np.flatnonzero(np.frombuffer(lines[row].encode("latin-1"), np.uint8) == 32)
                edge = np.zeros(len(words[row]) + 1, np.int64)
                last = np.searchsorted(gaps, [end for end, _, _ in found])
                np.add.at(edge, last - [n for _, n, _ in found], 1)
                np.add.at(edge, last, -1)
                hit = np.cumsum(edge)[:-1] > 0
                n_hit[row] = int(hit.sum())
                names[row] = sorted(set().union(*(items for _, _, items in found)))
                places = [m.span() for m in WORD.finditer(texts[row])]
                turns = np.flatnonzero(np.diff(np.r_[False, hit, False])).reshape(-1, 2)
                spans[row] = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in turns]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    pa.array([len(w) for w in words], pa.int64()),
                    pa.array(n_hit, pa.int64()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                ],
                names=["doc_id", "n_words", "n_hit", "items", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def contamination_digest(found: DataFrame) -> DataFrame:
    """The findings in a fixed, comparable form: counts, and a hash of the item ids."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
