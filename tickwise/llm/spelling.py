"""Group spelling variants: words one edit apart, found by probing edits against Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .shingles import mix

U = np.uint64
#: Letters of words, each one byte in Latin-1: a-z and everything from U+00C0 to U+00FF.
LETTERS = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint8)
RUN = "[A-Za-zÀ-ÿ]"
CHUNK_BYTES = 32_768  # of a filter, built by one task


def words_of(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """``doc_id`` and ``word`` of every maximal run of letters in the whole texts, only A-Z lower-cased.

    Shorter runs than ``least_length`` are left out, and so are null texts. Repeated rows count each.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{least_length},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _values(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A random 64-bit value for every letter at every place; a word's hash is the sum of its letters' values."""
    return mix((places.astype(U) << U(8)) + letters.astype(U) + U(1))


def _spread(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block number and the four bits that a hash sets in its 64-bit block."""
    h = mix(sums)
    bits = U(1) << (h & U(63))
    for k in (6, 12, 18):
        bits |= U(1) << ((h >> U(k)) & U(63))
    return ((h >> U(32)) * U(blocks) >> U(32)).astype(np.int64), bits


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Words of a batch as letter matrices, one length at a time, in chunks of bounded size."""
    words = np.array(batch.column("word").to_pylist(), object)
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        some = words[lengths == length]
        step = max(1, 40_000 // length)
        for begin in range(0, len(some), step):
            part = some[begin:begin + step].tolist()
            yield length, part, _letters(part, length)


def word_filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """One blocked Bloom filter per word length, with the given numbers of 64-bit blocks.

    Each task builds pieces of the filters, so only finished bytes reach the driver.
    """
    rows_per_chunk = CHUNK_BYTES // 8

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch):
                block, bits = _spread(_values(np.arange(length), letters).sum(axis=1, dtype=U), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length, np.int32)), pa.array((block // rows_per_chunk).astype(np.int32)), pa.array(block % rows_per_chunk), pa.array(bits.view(np.int64))],
                    names=["length", "chunk", "block", "bits"],
                )

    def build(key: tuple, table: pa.Table) -> pa.Table:
        piece = np.zeros(rows_per_chunk, np.int64)
        np.bitwise_or.at(piece, np.asarray(table.column("block")), np.asarray(table.column("bits")))
        return pa.table({"length": pa.array([key[0].as_py()], pa.int32()), "chunk": pa.array([key[1].as_py()], pa.int32()), "piece": [piece.tobytes()]})

    placed = words.select("word").mapInArrow(place, "length int, chunk int, block long, bits long")
    pieces = placed.groupBy("length", "chunk").applyInArrow(build, "length int, chunk int, piece binary")
    filters = {length: np.zeros(-(-n // rows_per_chunk) * rows_per_chunk, U) for length, n in blocks.items()}
    for length, chunk, piece in pieces.toLocalIterator():
        filters[length][chunk * rows_per_chunk:(chunk + 1) * rows_per_chunk] = np.frombuffer(piece, U)
    return filters


def near_words(words: DataFrame, capacity: int = 16_000_000) -> DataFrame:
    """All pairs (``a``, ``b``) of ``words`` (``word``, ``n``) that differ by one edit, each once, with both counts.

    A pair of different lengths is found by deleting a letter of the longer word, one of equal length by
    putting a later letter into the word that sorts first. Every such edit is looked up in the broadcast filters; those found
    are joined with the words themselves, which removes false positives. Filters hold ``capacity`` words (two bytes each)
    at a time; larger vocabularies are probed slice by slice.
    """
    words = words.withColumn("slice", F.lit(0))
    total = words.count()
    slices = max(1, -(-total // capacity))
    if slices > 1:
        words = words.withColumn("slice", F.pmod(F.xxhash64("word"), F.lit(slices)).cast("int"))
    pairs = None
    for number in range(slices):
        there = words.where(F.col("slice") == number)
        blocks = {length: n // 4 + 1 for length, n in there.groupBy(F.length("word")).count().collect()}
        filters = words.sparkSession.sparkContext.broadcast((blocks, word_filters(there, blocks)))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            blocks, bits = filters.value

            def known(sums: np.ndarray, length: int) -> np.ndarray:
                block, wanted = _spread(sums, blocks[length])
                return bits[length][block] & wanted == wanted

            for batch in batches:
                count = dict(zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()))
                for length, part, letters in _by_length(batch):
                    here, before = _values(np.arange(length), letters), _values(np.arange(-1, length - 1), letters)
                    whole = here.sum(axis=1, dtype=U)
                    one, edits = [], []
                    if length - 1 in blocks:
                        # Letters before the deleted one keep their place, those behind it move up by one.
                        kept = np.cumsum(here, axis=1, dtype=U) - here
                        moved = np.cumsum(before[:, ::-1], axis=1, dtype=U)[:, ::-1] - before
                        again = np.c_[np.zeros(len(part), bool), letters[:, 1:] == letters[:, :-1]]  # gives the same word
                        for row, at in zip(*np.nonzero(known(kept + moved, length - 1) & ~again)):
                            one.append(part[row])
                            edits.append(part[row][:at] + part[row][at + 1:])
                    if length in blocks:
                        for at in range(length):
                            sums = (whole - here[:, at])[:, None] + _values(np.array([at]), LETTERS)
                            for row, new in zip(*np.nonzero(known(sums, length) & (LETTERS > letters[:, at, None]))):
                                one.append(part[row])
                                edits.append(part[row][:at] + chr(LETTERS[new]) + part[row][at + 1:])
                    yield pa.RecordBatch.from_pydict({"a": one, "n_a": [count[w] for w in one], "b": edits}, schema=schema)

        schema = pa.schema([("a", pa.string()), ("n_a", pa.int64()), ("b", pa.string())])
        probed = words.select("word", "n").mapInArrow(probe, "a string, n_a long, b string")
        found = probed.join(there.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b").select("a", "n_a", "b", "n_b")
        pairs = found if pairs is None else pairs.union(found)
    return pairs


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3, factor: int = 2, capacity: int = 16_000_000) -> DataFrame:
    """One row per word: its likely correct ``form`` and the ``root`` that following forms leads to.

    ``occurrences`` holds one row per occurrence in column ``word`` (see ``words_of``); nulls, words shorter than
    ``least_length`` and those with fewer than ``least_count`` occurrences are left out. Two words are near if they
    differ by one inserted, deleted or replaced letter. A word's form is its most frequent near word (ties:
    the smallest), if that is at least ``factor`` times as frequent. ``n`` counts the word's occurrences, ``n_near`` its near words
    and ``form_n`` the form's occurrences. ``capacity`` is that of ``near_words``.
    """
    words = occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= least_count), "words")
    side = lambda word, near, n: F.struct(F.col(word).alias("word"), F.struct((-F.col(n)).alias("less"), F.col(near).alias("form")).alias("near"))
    both = near_words(words, capacity).select(F.explode(F.array(side("a", "b", "n_b"), side("b", "a", "n_a"))).alias("x")).select("x.*")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = words.join(near, "word", "left").withColumn("fits", -F.col("near.less") >= factor * F.col("n"))
    known = stored(known.select(
        "word", F.when(F.col("fits"), F.col("near.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("fits"), -F.col("near.less")).alias("form_n"),
    ), "forms")

    # Counts at least double along a chain, so it has few links, and every round halves what is left of it.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.select("word", "root")
        if after.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
