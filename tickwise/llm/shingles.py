"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15  # an odd multiplier has an inverse modulo 2**64
SPAN = 1 << 20
U = np.uint64


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_up, _down = _powers(BASE, SPAN), _powers(pow(BASE, -1, 2**64), SPAN)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every run of non-space bytes. Works through ``data`` in spans cut at spaces."""
    codes = np.frombuffer(data, np.uint8)
    starts, hashes, begin = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while begin < len(codes):
        end = min(len(codes), begin + SPAN)
        while end < len(codes) and not SPACE[codes[end]]:
            end += 1
        part = codes[begin:end]
        up, down = (_up, _down) if len(part) <= SPAN else (_powers(BASE, len(part)), _powers(pow(BASE, -1, 2**64), len(part)))
        edges = np.flatnonzero(np.diff(np.r_[True, SPACE[part], True].astype(np.int8)))
        first, after = edges[::2], edges[1::2]
        sums = np.r_[U(0), np.cumsum((part.astype(np.uint64) + U(1)) * up[:len(part)], dtype=np.uint64)]
        starts.append(first + begin)
        hashes.append(mix((sums[after] - sums[first]) * down[first]))
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    Letters A-Z are lower-cased; words are what ASCII white space separates. A text with fewer words gives its
    whole word sequence as one; null texts and those without words give none.
    """
    lines = [(t or "").encode().translate(LOWER) for t in texts]
    starts, words = word_hashes(b"\n".join(lines))
    edges = np.searchsorted(starts, np.cumsum([0] + [len(line) + 1 for line in lines]))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs = mix(runs * U(BASE) + words[k:len(words) - size + 1 + k]) if len(runs) else runs
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for word in words[a:b]:
                whole = mix(whole * U(BASE) + word)
            sets.append(whole)
    return sets
