"""Exact near-duplicate classes: documents whose shingle sets have a Jaccard similarity of 0.8 or more.

All shingles have one global order, that of their hashes. The order is cut into fragments (vertical
partitions); what two documents have in common is counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, text_slices
from .shingles import mix, shingle_sets

FRAGMENTS = 8  # of a document's set, by the top bits of the hashes
HEAD = 5 / 16  # the part of the order in which documents without a possible partner are told apart
FILTER_BITS = 1 << 23
SKETCH = [f"k{i}" for i in range(8)]


def _key(shingles: np.ndarray) -> int:
    """One 64-bit name for a whole set: equal sets have equal names."""
    parts = np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64), len(shingles)], np.uint64)
    return int(mix(mix(parts) + np.arange(3, dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))


def document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (a name that documents with equal sets share) of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.int64())],
                names=["doc_id", "n_shingles", "set_id"],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


def possible_sets(docs: DataFrame, pool: int = 1_500_000) -> DataFrame:
    """``set_id`` of the sets that share enough shingles with other sets to have a partner at all.

    A partner lacks at most a fifth of a set's shingles, so within the head of the order it shares all but that
    many. Shingles of the head are gathered by hash range, and each range counts how many of a set's shingles
    occur in any other set; the counts are summed per set. A pool of documents first settles
    what its own documents share, so a shingle reaches its range once per pool, however many documents have it.
    """
    ranges = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    top = np.uint64(int(HEAD * 2**64))

    def rows(heads: list[np.ndarray], lacks: dict[int, int]) -> pa.RecordBatch:
        names = np.fromiter(lacks, np.int64, len(lacks))
        owner = np.repeat(np.arange(len(heads), dtype=np.int32), [len(h) for h in heads])
        hashes = np.concatenate(heads)
        heads.clear()
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        del order
        begin = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        size = np.diff(np.r_[begin, len(hashes)])
        rest = np.fromiter(lacks.values(), np.int64, len(lacks)) - np.bincount(owner[np.repeat(size > 1, size)], minlength=len(names))
        cuts = np.searchsorted(hashes[begin], (np.arange(1, ranges) * (int(top) // ranges)).astype(np.uint64))
        even = np.arange(ranges + 1) * len(names) // ranges
        lists = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))
        edges = np.r_[0, cuts, len(begin)]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(range(ranges), pa.int32()), lists(edges, hashes[begin].view(np.int64)), lists(edges, names[owner[begin]]),
                lists(edges, size > 1), lists(even, names), lists(even, rest),
            ],
            names=["fragment", "hashes", "owners", "shared", "sets", "lacks"],
        )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, lacks, held = [], {}, 0
        for part in text_slices(batches):
            for shingles in shingle_sets(part.column("text").to_pylist()):
                if len(shingles) and (name := _key(shingles)) not in lacks:
                    head = shingles[:np.searchsorted(shingles, top)]
                    if len(head) <= len(shingles) // 5:  # too few in the head to tell: one that never needs a partner there
                        head, lacks[name] = shingles[:1], -1
                    else:
                        lacks[name] = len(head) - len(shingles) // 5
                    heads.append(np.minimum(head, top))
                    held += len(head)
            if held >= pool:
                yield rows(heads, lacks)
                heads, lacks, held = [], {}, 0
        if held:
            yield rows(heads, lacks)

    sent = docs.select("text").mapInArrow(
        send, "fragment int, hashes array<long>, owners array<long>, shared array<boolean>, sets array<long>, lacks array<long>"
    )

    def count(table: pa.Table) -> pa.Table:
        flat = {c: np.asarray(table.column(c).combine_chunks().flatten()) for c in ("hashes", "owners", "shared", "sets", "lacks")}
        order = np.lexsort((flat["owners"], flat["hashes"]))
        h, s, shared = flat["hashes"][order], flat["owners"][order], flat["shared"][order]
        begin = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
        size = np.diff(np.r_[begin, len(h)])
        if len(h):
            differs = np.r_[False, s[1:] != s[:-1]]
            differs[begin] = False
            found = np.repeat((np.add.reduceat(differs | shared, begin) > 0), size) & ~shared
        else:
            found = np.zeros(0, bool)
        names, times = np.unique(s[found], return_counts=True)
        return pa.table({"set_id": np.r_[flat["sets"], names], "lacks": np.r_[flat["lacks"], -times]})

    counted = sent.groupBy("fragment").applyInArrow(count, "set_id long, lacks long")
    return counted.groupBy("set_id").agg(F.sum("lacks").alias("lacks")).where("lacks <= 0").select("set_id")


def _set_fragments(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The shingles of the ``chosen`` (``set_id``, ``doc_id``) sets, one row per fragment of the order.

    Only the chosen documents matter. A bit filter over their ids, of fixed size, spares most others the work; a
    join settles the rest.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = chosen.groupBy(F.floor(bit / 64).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(xxhash64(doc_id), {FILTER_BITS}), 64) as int))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():
        bits[word] = value
    bits = docs.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))
    longs = pa.list_(pa.int64())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = bits.value[np.asarray(batch.column("bit"))]
            for part in text_slices([batch.filter(pa.array(mask))]):
                rows = []
                for doc, shingles in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text").to_pylist())):
                    if len(shingles):
                        name, odd = _key(shingles), np.bincount((shingles & np.uint64(511)).astype(np.int64), minlength=512) % 2
                        sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()
                        edges = np.searchsorted(shingles, np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))
                        for k, piece in enumerate(np.split(shingles.view(np.int64), edges)):
                            if len(piece):
                                rows.append((doc, name, len(shingles), k, piece, *sketch))
                if rows:
                    columns = list(zip(*rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, longs if i == 4 else pa.int64()) for i, c in enumerate(columns)],
                        names=["doc_id", "set_id", "n", "fragment", "shingles", *SKETCH],
                    )

    schema = "doc_id long, set_id long, n long, fragment long, shingles array<long>, " + ", ".join(f"{k} long" for k in SKETCH)
    cuts = docs.where("doc_id is not null").select("doc_id", "text", bit.cast("int").alias("bit")).mapInArrow(cut, schema)
    return cuts.join(chosen, ["set_id", "doc_id"], "left_semi").dropDuplicates(["set_id", "fragment"]).drop("doc_id")


def _may_link(a: str, b: str) -> Column:
    """A bound that every pair at 0.8 or more meets: sizes, and parity sketches, which never differ in more places than the sets."""
    apart = sum((F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in SKETCH), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m)) & (9 * apart <= n + m)


def _links(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) with 100 * intersection >= 80 * union: overlaps are counted per fragment and summed."""
    one = fragments.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("shingles").alias("of_a"))
    two = fragments.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("shingles").alias("of_b"))
    partial = pairs.join(one, "a").join(two, ["b", "fragment"])
    common = partial.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    total = common.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where("100 * common >= 80 * (n_a + n_b - common)").select("a", "b")


def _family_pairs(known: DataFrame) -> DataFrame:
    """For every family (``root``) but the first, one pair (``a``, ``b``) that may link it to another.

    In every list each family is represented by the set with the fewest shingles of its own, likely the text that the
    others vary, and compared with the one that has the fewest of all. The pair that comes up most often is taken.
    """
    one, order = F.struct("set_id", "n", *SKETCH, "root", "own"), F.struct("own", "set_id")
    members = known.groupBy("shingle", "root").agg(F.min_by(one, order).alias("x")).select("shingle", "x.*")
    heads = members.groupBy("shingle").agg(F.min_by(one, order).alias("y")).select("shingle", "y.*")
    pairs = members.alias("x").join(heads.alias("y"), "shingle").where((F.col("x.root") != F.col("y.root")) & _may_link("x", "y"))
    pairs = pairs.groupBy(F.col("x.root").alias("root"), F.col("y.set_id").alias("a"), F.col("x.set_id").alias("b")).agg(F.count("*").alias("lists"))
    return pairs.groupBy("root").agg(F.max_by(F.struct("a", "b"), F.struct("lists", "a", "b")).alias("pair")).select("pair.*")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) of every node in ``edges`` (``a``, ``b``).

    Every round takes the smallest root among a node's neighbours, then the root's own root.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("old"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        after = stored(nearer.join(above, "next").select("node", F.least("next", "above").alias("root"), "old"), "roots")
        roots = after.select("node", "root")
        if after.where("root <> old").isEmpty():
            return roots


def similar_documents(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Two documents link at a Jaccard similarity of 0.8 or more of their sets of 5-word shingles (see
    ``shingle_sets``). Documents with equal sets count as one set from the start. Documents without words, and
    rows without a doc_id, are linked with nothing; rows that share a doc_id are compared each on its own.

    Sets without enough shared shingles are set aside first. The others are looked up by their rarest
    shared shingles, of which linked sets have at least one in common. Two rounds join families of near copies by
    comparing few pairs of each list; the last compares all sets of a list that are not yet known to belong together.
    """
    sets = stored(document_sets(docs), "sets")
    first = sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    first = stored(first, "first")
    chosen = stored(first.join(possible_sets(docs), "set_id", "left_semi"), "chosen")
    fragments = stored(_set_fragments(docs, chosen), "fragments")

    rows = fragments.select("set_id", "n", *SKETCH, F.explode("shingles").alias("shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    rarest = Window.partitionBy("set_id").orderBy("documents", "shingle")
    shared = rows.select("set_id", "n", "shingle").join(counts, "shingle").select(
        "set_id", "n", "shingle", F.row_number().over(rarest).alias("place"), F.count("*").over(Window.partitionBy("set_id")).alias("common")
    )
    listed = shared.where("place <= floor(n / 5) + 1 - (n - common)").select("set_id", "shingle", (F.col("n") - F.col("common")).alias("own"))
    sketches = fragments.select("set_id", "n", *SKETCH).dropDuplicates(["set_id"])
    listed = stored(listed.join(sketches, "set_id"), "listed")

    family, near = fragments.select("set_id", F.col("set_id").alias("root")).distinct(), None
    for _ in range(2):
        found = stored(_links(_family_pairs(listed.join(family, "set_id")), fragments), "links")
        near = found if near is None else near.union(found)
        family = fragments.select("set_id").distinct().join(connected(near).withColumnRenamed("node", "set_id"), "set_id", "left")
        family = stored(family.withColumn("root", F.coalesce("root", "set_id")), "families")

    known = listed.join(family, "set_id")
    open_lists = known.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    known = stored(known.join(open_lists, "shingle", "left_semi"), "open")
    pairs = known.alias("x").join(known.alias("y"), "shingle").where(
        (F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y")
    )
    more = _links(pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct(), fragments)
    classes = connected(family.select(F.col("set_id").alias("a"), F.col("root").alias("b")).union(more))

    rooted = first.join(classes.withColumnRenamed("node", "set_id"), "set_id")
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("lowest"))
    lowest = rooted.join(lowest, "root").select("set_id", "lowest")
    named = first.join(lowest, "set_id", "left").select("set_id", F.coalesce("lowest", "doc_id").alias("component_id"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
