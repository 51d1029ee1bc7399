"""An adaptive range coder for token ids that predicts each id from the ids before it.

Ids are coded in lanes: a block is cut into equal runs, and one step codes the next id of every run
with NumPy. All lanes share one model that learns after each step, so encoder and decoder see the
same predictions. The probability of an id mixes three predictions:

* order 2: the id that last followed the two ids before it,
* order 1: the id that last followed the id before it,
* order 0: how often each id has occurred in the block so far.

The shares of the mixture depend on how reliable both context predictions have been and are learned
while coding. Each block starts afresh and needs nothing but its own bytes.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
ONE = 1 << 30  # the whole of the mixture
TOP, LOW = U(1 << 48), U(1 << 40)  # settled leading 16 bits; the least width of an interval
MOST = 1 << 24  # the largest order-0 total
SLOTS = 1 << 18  # hashed order-2 contexts
WORD = U(16)


class Mixture:
    """The shared model of one block."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.edges = np.arange(vocabulary + 1, dtype=np.uint64)
        self.near: np.ndarray | None = None  # the id at every 128th value of order 0, once it is asked for
        self.fresh: list[np.ndarray] = []
        self.step, self.next_sum = 0, 1
        # What followed each context: 4 * id + how far to trust it, from 0 to 3.
        self.after1, self.after2 = np.full(vocabulary, -4, np.int32), np.full(SLOTS, -4, np.int32)
        self.outcomes = np.tile(np.array([1.0, 1.0, 6.0]), (16, 1))
        self.one, self.two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)

    def predict(self, n: int) -> None:
        """Predictions for the next id of the first ``n`` lanes, and the mixture's shares for them."""
        self.c1 = self.one[:n]
        self.c2 = (self.two[:n] * 40_503 + self.c1 * 2_654_435_761 >> 5) & (SLOTS - 1)
        self.f1, self.f2 = self.after1.take(self.c1), self.after2.take(self.c2)
        self.p1, self.p2 = self.f1 >> 2, self.f2 >> 2
        self.state = (self.f2 & 3) * 4 + (self.f1 & 3)
        share = self.outcomes / self.outcomes.sum(axis=1, keepdims=True)
        first = (share[:, 0] * (ONE * 31 // 32)).astype(np.uint64) + U(1)
        both = first + (share[:, 1] * (ONE * 31 // 32)).astype(np.uint64) + U(1)
        self.first, self.both = first.take(self.state), both.take(self.state)
        self.total = self.edges[-1]

    def interval(self, ids: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where order 0 places ``ids`` in what the context predictions, up to ``both``, leave of the mixture."""
        rest = U(ONE) - both
        return both + rest * self.edges.take(ids) // self.total, both + rest * self.edges.take(ids + 1) // self.total

    def holders(self, values: np.ndarray) -> np.ndarray:
        """The ids whose part of order 0 holds ``values``."""
        if self.near is None:
            self.near = np.cumsum(np.bincount((self.edges[1:] + U(127) >> U(7)).astype(np.int64)))
        at = (values >> U(7)).astype(np.int64)
        ids = self.near.take(at)
        unsure = np.flatnonzero(ids != self.near.take(at + 1))
        ids[unsure] = np.searchsorted(self.edges, values[unsure], side="right") - 1
        return ids

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        n = len(ids)
        self.outcomes += np.bincount(self.state * 3 + outcome, minlength=48).reshape(16, 3)
        anew = (ids * 4 + 1).astype(np.int32)
        for after, at, old in ((self.after1, self.c1, self.f1), (self.after2, self.c2, self.f2)):
            trust = old & 3
            missed = np.where(trust > 1, old - 1, anew)
            after[at] = np.where(old - trust == anew - 1, old + (trust < 3), missed)
        self.two[:n], self.one[:n] = self.c1.copy(), ids
        self.fresh.append(ids)
        self.step += 1
        if self.step == self.next_sum:
            self.counts += 8 * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            while self.counts.sum() > MOST:
                self.counts = (self.counts + 1) // 2
            self.edges[1:] = np.cumsum(self.counts)
            self.near = None
            self.fresh, self.next_sum = [], self.step + min(self.step, 32)


def _lanes(n: int) -> int:
    return int(min(4096, max(1, n // 64)))


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """The coded form of ``ids``, all below ``vocabulary``; ``decode_ids`` restores them."""
    n = len(ids)
    if not n:
        return b""
    lanes = _lanes(n)
    steps = -(-n // lanes)
    lanes = -(-n // steps)
    runs = np.zeros(lanes * steps, np.int64)
    runs[:n] = ids
    runs = np.ascontiguousarray(runs.reshape(lanes, steps).T)
    last = n - (lanes - 1) * steps  # ids in the last lane
    model = Mixture(vocabulary, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    owners, words = [], []
    for step in range(steps):
        live = lanes if step < last else lanes - 1
        now = runs[step, :live]
        model.predict(live)
        outcome = np.where(now == model.p2, 0, np.where(now == model.p1, 1, 2))
        begin, end = np.where(outcome == 0, U(0), model.first), np.where(outcome == 0, model.first, model.both)
        rare = np.flatnonzero(outcome == 2)
        begin[rare], end[rare] = model.interval(now[rare], model.both[rare])
        unit = width[:live] // U(ONE)
        low[:live] += begin * unit
        width[:live] = (end - begin) * unit
        at = _settled(low[:live], width[:live])
        while len(at):
            owners.append(at)
            a, w = low[at], width[at]
            words.append((a >> TOP_SHIFT).astype(np.uint16))
            a, w = a << WORD, w << WORD
            again = _settled(a, w)
            low[at], width[at] = a, w
            at = at[again]
        model.learn(now, outcome)
    for _ in range(4):
        owners.append(np.arange(lanes))
        words.append((low >> TOP_SHIFT).astype(np.uint16))
        low <<= WORD
    owner, word = np.concatenate(owners), np.concatenate(words)
    order = np.argsort(owner, kind="stable")
    return np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + word[order].astype("<u2").tobytes()


TOP_SHIFT = U(48)


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Where intervals can pass on 16 bits; too narrow ones are cut, in ``width`` itself, so that no carry can come."""
    same = (low ^ (low + width)) < TOP
    narrow = np.flatnonzero(~same & (width < LOW))
    width[narrow] = (~low[narrow] + U(1)) & (LOW - U(1))
    same[narrow] = True
    return np.flatnonzero(same)


def decode_ids(data: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that ``encode_ids`` coded."""
    if not n:
        return np.zeros(0, np.int64)
    lanes = _lanes(n)
    steps = -(-n // lanes)
    lanes = -(-n // steps)
    last = n - (lanes - 1) * steps
    sizes = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    word = np.concatenate([np.frombuffer(data, "<u2", offset=4 * lanes).astype(np.uint64), np.zeros(1, np.uint64)])
    place = np.cumsum(sizes) - sizes
    model = Mixture(vocabulary, lanes)
    low, width, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = (code << WORD) | word[place]
        place += 1
    runs = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        live = lanes if step < last else lanes - 1
        model.predict(live)
        unit = width[:live] // U(ONE)
        value = np.minimum((code[:live] - low[:live]) // unit, U(ONE - 1))
        outcome = np.where(value < model.first, 0, np.where(value < model.both, 1, 2))
        now = np.where(outcome == 0, model.p2, model.p1).astype(np.int64)
        begin, end = np.where(outcome == 0, U(0), model.first), np.where(outcome == 0, model.first, model.both)
        rare = np.flatnonzero(outcome == 2)
        both = model.both[rare]
        inner = ((value[rare] - both + U(1)) * model.total - U(1)) // (U(ONE) - both)
        now[rare] = model.holders(inner)
        begin[rare], end[rare] = model.interval(now[rare], both)
        low[:live] += begin * unit
        width[:live] = (end - begin) * unit
        at = _settled(low[:live], width[:live])
        while len(at):
            a, w = low[at] << WORD, width[at] << WORD
            again = _settled(a, w)
            low[at], width[at] = a, w
            next_word = place[at]
            code[at] = (code[at] << WORD) | word.take(next_word, mode="clip")
            place[at] = next_word + 1
            at = at[again]
        runs[step, :live] = now
        model.learn(now, outcome)
    return runs.T.reshape(-1)[:n]
