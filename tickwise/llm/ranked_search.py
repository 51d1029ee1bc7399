"""Exact ranked search: best-first document intervals, bounded by range maxima of every posting list."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .common import stored, text_slices
from .shingles import word_hashes

#: Letters, digits and everything beyond ASCII make up terms; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))
FILTER_BITS = 1 << 23
POSTINGS = "doc_id long, n_terms long, terms array<long>, counts array<long>"


def term_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of terms of each text, then text number, hash and count of every distinct term, text by text."""
    lines = [(t or "").encode().translate(TERM_BYTES) for t in texts]
    starts, hashes = word_hashes(b" ".join(lines))
    edges = np.searchsorted(starts, np.cumsum([0] + [len(line) + 1 for line in lines]))
    for a, b in pairwise(edges.tolist()):
        hashes[a:b].sort()
    sizes = np.diff(edges)
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)])
    return sizes, owner[first], hashes[first].view(np.int64), np.diff(np.r_[first, len(hashes)])


def term_lists(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    """Every row's ``key``, its number of terms, and its distinct terms (64-bit hashes) with their counts.

    ``wanted`` marks the term hashes to keep, by their remainder modulo its length.
    """
    marks = rows.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, owner, terms, counts = term_counts(part.column("text").to_pylist())
            if marks.value is not None:
                keep = marks.value[terms % FILTER_BITS]
                owner, terms, counts = owner[keep], terms[keep], counts[keep]
            edges = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(sizes.astype(np.int64)), *(pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int64))) for x in (terms, counts))],
                names=[key, "n_terms", "terms", "counts"],
            )

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(count, POSTINGS.replace("doc_id long", f"{key} {kind}"))


def _marks(items: DataFrame) -> np.ndarray:
    """A bit filter of fixed size over the items' terms, so that most postings nobody asks for are never written."""
    bit = F.pmod("term", F.lit(FILTER_BITS))
    words = items.select(F.explode("terms").alias("term")).groupBy(F.floor(bit / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(pmod(term, {FILTER_BITS}), 64) as int))")).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in words.collect():
        bits[word] = value
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


class ImpactLists:
    """Posting lists of a pool of documents with one sparse table for the largest impact of any range.

    ``table[j][i]`` is the place of the largest impact among the ``2**j`` postings from ``i`` on. Documents are
    numbered by ascending id.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int):
        self.docs = docs
        self.terms, number = np.unique(term, return_inverse=True)
        keys = number.astype(np.int64) * docs + doc
        order = np.argsort(keys)
        self.keys, self.impact = keys[order], impact[order]
        self.begin = np.searchsorted(self.keys, np.arange(len(self.terms) + 1) * docs)
        longest = int(np.diff(self.begin).max(initial=1))
        level = np.arange(len(keys), dtype=np.int32)
        self.table = np.empty((longest.bit_length(), len(keys)), np.int32)
        self.table[0] = level
        for j in range(1, len(self.table)):
            half = 1 << (j - 1)
            a, b = level[:-half], level[half:]
            level = level.copy()
            level[:-half] = np.where(self.impact[a] >= self.impact[b], a, b)
            self.table[j] = level

    def _bounds(self, lo: np.ndarray, hi: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval, the sum of every term's largest share of a score and the document with the largest share of all."""
        size = hi - lo
        some = size > 0
        j = np.frexp(np.maximum(size, 1))[1] - 1
        lo = np.where(some, lo, 0)
        a, b = self.table[j, lo], self.table[j, np.where(some, hi - (1 << j), 0)]
        x, y = self.impact[a], self.impact[b]
        share = np.where(some, weights * np.maximum(x, y), 0)
        best = share.argmax(axis=1)[:, None]
        at = np.take_along_axis(np.where(x >= y, a, b), best, axis=1)[:, 0]
        return share.sum(axis=1), self.keys[at] % self.docs

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, width: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores above 0 (ties: smaller number) and their scores.

        The open intervals with the highest bounds are split at their most promising documents, which are scored on
        the way. An interval is closed once its bound can't reach the k-th best score any more.
        """
        at = np.searchsorted(self.terms, terms)
        known = (at < len(self.terms)) & (self.terms[np.minimum(at, len(self.terms) - 1)] == terms)
        number, weights = at[known], weights[known]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(number):
            return found, scores
        lo, hi, low = self.begin[number][None], self.begin[number + 1][None], np.zeros(1, np.int64)
        bound, middle = self._bounds(lo, hi, weights)
        while len(bound):
            if len(bound) > width:
                order = np.argpartition(-bound, width)
                now, later = order[:width], order[width:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            split = middle[now]
            wanted = number * self.docs + split[:, None]
            place = np.searchsorted(self.keys, wanted)
            hit = self.keys[np.minimum(place, len(self.keys) - 1)] == wanted
            score = np.where(hit, weights * self.impact[np.minimum(place, len(self.keys) - 1)], 0).sum(axis=1)
            found, scores = np.r_[found, split], np.r_[scores, score]
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            new_lo, new_hi, new_low = np.r_[lo[now], place + hit], np.r_[place, hi[now]], np.r_[low[now], split + 1]
            new_bound, new_middle = self._bounds(new_lo, new_hi, weights)
            lo, hi, low = np.r_[lo[later], new_lo], np.r_[hi[later], new_hi], np.r_[low[later], new_low]
            bound, middle = np.r_[bound[later], new_bound], np.r_[middle[later], new_middle]
            open_ = bound > 0
            if len(scores) == k:
                open_ &= (bound > scores[-1]) | (bound == scores[-1]) & (low < found[-1])
            lo, hi, low, bound, middle = lo[open_], hi[open_], low[open_], bound[open_], middle[open_]
        return found[scores > 0], scores[scores > 0]


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, pool_postings: int = 1_000_000, block_terms: int = 1_000_000
) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for every item (``item_id``, ``text``), best first.

    A term's weight falls with the number of documents that hold it; its share of a score grows with its
    occurrences and falls with the document's length. All scores are integers, so ranks are exact: ties go to the
    smaller doc_id, and documents without a common term are not returned.

    Null and empty texts have no terms. Rows without an id take no part. Documents that repeat an id are
    ranked each on their own; of items that do, the smallest text counts. Other columns are ignored.

    Postings of terms that some item holds are written once, then searched in pools of bounded size, each with
    its own lists; every pool gives its ``k`` best. Items go to the tasks in blocks of about ``block_terms`` terms.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    items = stored(term_lists(items, "item_id"), "search_items")
    postings = stored(term_lists(docs.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long")), "doc_id", _marks(items)), "postings")
    total = postings.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms"), F.sum(F.size("terms"))).first()
    n_docs, n_terms, n_postings = (x or 0 for x in total)

    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("documents") + 1))).cast("long")
    asked = items.select("item_id", F.explode("terms").alias("term")).join(held, "term").select("item_id", "term", weight.alias("weight"))
    blocks = max(1, -(-(items.agg(F.sum(F.size("terms"))).first()[0] or 0) // block_terms))
    asked = asked.groupBy("item_id").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "asked")

    pools = postings.where(F.size("terms") > 0).coalesce(max(1, n_postings // pool_postings))
    kind = items.schema["item_id"].dataType.simpleString()
    found = None
    for number in range(blocks):
        queries = spark.sparkContext.broadcast([
            (item, np.array(terms, np.int64), np.array(weights, np.int64))
            for item, terms, weights in asked.where(F.col("block") == number).select("item_id", "terms", "weights").toLocalIterator()
        ])

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            def best(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                pool = pa.Table.from_batches(parts).sort_by("doc_id")
                ids, n = (np.asarray(pool.column(c)) for c in ("doc_id", "n_terms"))
                terms, counts = pool.column("terms").combine_chunks(), pool.column("counts").combine_chunks()
                doc, tf = np.repeat(np.arange(len(ids)), np.asarray(terms.value_lengths())), np.asarray(counts.flatten())
                length = 50 + 50 * n * n_docs // n_terms
                lists = ImpactLists(doc, np.asarray(terms.flatten()), 1_000_000_000 * tf // (1000 * tf + 20 * length[doc]), len(ids))
                for item, wanted, weights in queries.value:
                    top, scores = lists.search(wanted, weights, k)
                    yield pa.RecordBatch.from_pydict({"item_id": [item] * len(top), "doc_id": ids[top], "score": scores}, schema=schema)

            parts, size = [], 0
            for batch in batches:
                for begin in range(0, batch.num_rows, 1000):
                    parts.append(batch.slice(begin, 1000))
                    size += len(parts[-1].column("terms").flatten())
                    if size >= pool_postings:
                        yield from best(parts)
                        parts, size = [], 0
            if size:
                yield from best(parts)

        schema = pa.schema([("item_id", to_arrow_type(items.schema["item_id"].dataType)), ("doc_id", pa.int64()), ("score", pa.int64())])
        block = pools.mapInArrow(search, f"item_id {kind}, doc_id long, score long")
        found = block if found is None else found.union(block)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
