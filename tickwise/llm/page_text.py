"""Main text of web pages: a bidirectional LSTM labels every block in the context of the whole page."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, page_blocks
from .shingles import LOWER, word_hashes

PATH_SIZE, WORD_SIZE, UNITS = 256, 64, 24
INPUTS = PATH_SIZE + WORD_SIZE + 8
#: Names of elements around an article's text, and of the sections that are none of it.
ARTICLE = ["article", "main", ".article", ".post", ".entry", ".story", ".content"]
SECTIONS = {
    "menu": ["nav", "menu", ".nav", ".navbar", ".navigation", ".menu", ".breadcrumb", ".breadcrumbs"],
    "header": ["header", ".header", ".masthead", ".banner", ".topbar"],
    "footer": ["footer", ".footer", ".copyright", ".colophon", ".legal"],
    "sidebar": ["aside", ".sidebar", ".widget", ".related", ".recommended", ".popular", ".trending", ".share", ".social"],
    "notice": [".cookie", ".cookies", ".consent", ".notice", ".alert", ".popup", ".modal", ".paywall", "dialog"],
    "advert": [".ad", ".ads", ".advert", ".advertisement", ".sponsored", ".sponsor", ".promo"],
    "form": ["form", ".form", ".newsletter", ".subscribe", ".signup", ".login", ".search", "select", "button"],
    "comments": [".comments", ".comment", ".commentlist", ".replies", ".reply", ".respond", ".disqus"],
}
#: Made-up phrases of such sections, for the made-up training pages.
PHRASES = {
    "menu": ["Home", "About us", "Contact", "News", "Archive", "Products", "Log in"],
    "header": ["The Daily Example", "Search this site", "Menu", "Welcome"],
    "footer": ["© 2020 Example Ltd. All rights reserved.", "Privacy policy", "Terms of use", "Powered by Example"],
    "sidebar": ["Related articles", "Most read", "You may also like", "Share this article", "Follow us"],
    "notice": ["We use cookies to improve this site.", "Accept all cookies", "This page was moved.", "You have read all free articles this month."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%", "Free delivery on all orders"],
    "form": ["Subscribe to our newsletter", "Your e-mail address", "Send", "Search", "Leave a reply"],
    "comments": ["3 comments", "Anna says:", "Reply", "Posted two days ago", "Thank you for this article!"],
}
_NOT_ARTICLE = {name for names in SECTIONS.values() for name in names}


def label_by_names(block: Block) -> int:
    """1 for a block of the article, 0 for one outside, -1 where the elements' names don't tell.

    A header inside the article holds its headline and belongs to it.
    """
    inside = any(name in ARTICLE for name in block.path)
    outside = _NOT_ARTICLE - set(SECTIONS["header"]) if inside else _NOT_ARTICLE
    return 0 if any(name in outside for name in block.path) else 1 if inside else -1


@lru_cache(100_000)
def _path_places(path: tuple[str, ...]) -> np.ndarray:
    """Where a path sets its vector to 1: two places for every name, and two for the innermost element."""
    last = next((name for name in reversed(path) if name[0] != "."), "")
    return np.unique([crc32(f"{k}{name}".encode()) % PATH_SIZE for k in "ab" for name in {*path, f"last {last}"}])


def block_vectors(pages: list[list[Block]]) -> np.ndarray:
    """One row per block: hashed names of its path, hashed words, and simple measures."""
    blocks = [b for page in pages for b in page]
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return x
    places = [_path_places(b.path) for b in blocks]
    x[np.repeat(np.arange(len(blocks)), [len(p) for p in places]), np.concatenate(places)] = 1
    lines = [b.text.encode("utf-8", "replace").translate(LOWER) for b in blocks]
    starts, words = word_hashes(b"\n".join(lines))
    edges = np.cumsum([0] + [len(line) + 1 for line in lines])
    owner = np.searchsorted(edges, starts, side="right") - 1
    count = np.bincount(owner * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64), minlength=len(blocks) * WORD_SIZE)
    n_words = np.maximum(1, np.bincount(owner, minlength=len(blocks)))
    # Presence, not counts: a word that fills a long block by repetition must not look like a short label.
    x[:, PATH_SIZE:PATH_SIZE + WORD_SIZE] = (count.reshape(len(blocks), WORD_SIZE) > 0) / np.sqrt(n_words)[:, None]
    size = np.array([len(b.text) for b in blocks])
    place = np.concatenate([np.arange(len(p)) / max(1, len(p) - 1) for p in pages])
    x[:, PATH_SIZE + WORD_SIZE:] = np.c_[
        np.log1p(size) / 5, np.log1p(n_words) / 3, [b.linked / len(b.text) for b in blocks], place, 1 - place,
        [b.text[-1] in ".!?…" for b in blocks], ["©" in b.text for b in blocks], np.ones(len(blocks)),
    ]
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _run(inputs: np.ndarray, back: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction. ``inputs``: steps x pages x 4 gates of ``UNITS``; padded steps change nothing."""
    h = c = np.zeros((inputs.shape[1], UNITS), np.float32)
    states, trace = np.empty((*inputs.shape[:2], UNITS), np.float32), []
    for t in range(len(inputs)):
        gates = inputs[t] + h @ back
        i, f, o = np.split(_sigmoid(gates[:, :3 * UNITS]), 3, axis=1)
        g = np.tanh(gates[:, 3 * UNITS:])
        new = f * c + i * g
        out = np.tanh(new)
        trace.append((h, c, i, f, o, g, out))
        h, c = np.where(keep[t], o * out, h), np.where(keep[t], new, c)
        states[t] = h
    return states, trace


def _run_back(grad: np.ndarray, trace: list, back: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, given those of the hidden states."""
    d_inputs, d_back = np.empty((*grad.shape[:2], 4 * UNITS), np.float32), np.zeros_like(back)
    dh = dc = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(grad) - 1, -1, -1):
        h, c, i, f, o, g, out = trace[t]
        total = grad[t] + dh
        step = np.where(keep[t], total, 0)
        cell = np.where(keep[t], dc, 0) + step * o * (1 - out**2)
        d = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), step * out * o * (1 - o), cell * i * (1 - g**2)], axis=1)
        d_inputs[t] = d
        d_back += h.T @ d
        dh, dc = d @ back.T + np.where(keep[t], 0, total), np.where(keep[t], cell * f, dc)
    return d_inputs, d_back


def _padded(rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of consecutive pages as steps x pages x columns; also the places of real steps and a mask."""
    page = np.repeat(np.arange(len(lengths)), lengths)
    step = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((lengths.max(initial=0), len(lengths), rows.shape[1]), np.float32)
    out[step, page] = rows
    return out, (step, page), np.arange(len(out))[:, None, None] < lengths[None, :, None]


def _forward(weights: dict[str, np.ndarray], x: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, tuple]:
    """A logit per block. The second direction reads each page from its end."""
    turn = np.concatenate([np.arange(b - 1, a - 1, -1) for a, b in zip(np.cumsum(lengths) - lengths, np.cumsum(lengths))])
    there, place, keep = _padded(x @ weights["in1"], lengths)
    back = _padded(x[turn] @ weights["in2"], lengths)[0]
    states1, trace1 = _run(there, weights["back1"], keep)
    states2, trace2 = _run(back, weights["back2"], keep)
    hidden = np.c_[states1[place], states2[place][turn]]  # turning twice gives the old order
    return hidden @ weights["out"] + weights["bias"], (hidden, turn, place, keep, trace1, trace2)


def fit_labeller(pages: list[list[Block]], labels: list[np.ndarray], rounds: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 5) -> dict[str, np.ndarray]:
    """Weights learned from labelled pages by gradient steps (Adam); blocks labelled -1 only give context."""
    rng = np.random.default_rng(seed)
    scale = {"in1": (INPUTS, 4 * UNITS), "in2": (INPUTS, 4 * UNITS), "back1": (UNITS, 4 * UNITS), "back2": (UNITS, 4 * UNITS), "out": (2 * UNITS, 1)}
    weights = {k: (rng.normal(size=shape) / np.sqrt(shape[0] if k != "in1" and k != "in2" else 30)).astype(np.float32) for k, shape in scale.items()}
    weights["bias"] = np.zeros(1, np.float32)
    usable = [i for i, page in enumerate(pages) if page]
    vectors = {i: block_vectors([pages[i]]) for i in usable}
    mean, square, step = {k: 0 for k in weights}, {k: 0 for k in weights}, 0
    for done in range(rounds):
        rng.shuffle(usable)
        by_size = [sorted(usable[a:a + 8 * batch], key=lambda i: len(pages[i])) for a in range(0, len(usable), 8 * batch)]
        for some in (part[a:a + batch] for part in by_size for a in range(0, len(part), batch)):
            x, y = np.concatenate([vectors[i] for i in some]), np.concatenate([labels[i] for i in some])
            x[rng.random(len(x)) < 0.3, PATH_SIZE:PATH_SIZE + WORD_SIZE] = 0  # no single word may decide
            logit, (hidden, turn, place, keep, trace1, trace2) = _forward(weights, x, np.array([len(pages[i]) for i in some]))
            known = y >= 0
            error = (np.where(known, _sigmoid(logit[:, 0]) - y, 0) / max(1, known.sum())).astype(np.float32)[:, None]
            grads = {"out": hidden.T @ error, "bias": error.sum(axis=0)}
            d_hidden = error @ weights["out"].T
            for k, part, trace, order in (("1", d_hidden[:, :UNITS], trace1, slice(None)), ("2", d_hidden[turn, UNITS:], trace2, turn)):
                grad = np.zeros((*keep.shape[:2], UNITS), np.float32)
                grad[place] = part
                d_inputs, grads["back" + k] = _run_back(grad, trace, weights["back" + k], keep)
                grads["in" + k] = x[order].T @ d_inputs[place]
            step += 1
            for k, g in grads.items():
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g**2
                weights[k] = weights[k] - (rate * (1 - done / rounds) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return weights


def label_blocks(weights: dict[str, np.ndarray], pages: list[list[Block]], most: int = 20_000) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article. Pages of similar length run together."""
    found = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
    begin = 0
    while begin < len(order):
        end = begin + 1
        while end < len(order) and len(pages[order[end]]) * (end + 1 - begin) <= most:
            end += 1
        some = order[begin:end]
        lengths = np.array([len(pages[i]) for i in some])
        logit, _ = _forward(weights, block_vectors([pages[i] for i in some]), lengths)
        for i, part in zip(some, np.split(logit[:, 0] > 0, np.cumsum(lengths)[:-1])):
            found[i] = part
        begin = end
    return found


def made_up_page(texts: list[str], others: list[str], rng: random.Random) -> tuple[list[Block], np.ndarray]:
    """The ``texts`` of an article inside a made-up page with labels: random element names, some missing, and other sections.

    ``others`` are texts of further articles, as readers' comments, teasers and adverts look much like articles.
    """
    names = lambda known, share: (rng.choice(known),) if rng.random() < share else ()
    frame = ("html", "body", *(("div",) * rng.randrange(3)))

    def section(kind: str, around: tuple[str, ...]) -> list[tuple[Block, int]]:
        name = names(SECTIONS[kind], 0.85 if around == frame else 1)  # inside the article, nothing else tells them apart
        path = (*around, *(("div", *name) if not name or name[0][0] == "." else name))
        inner = ("ul", "li") if kind == "menu" or rng.random() < 0.3 else rng.choice([(), ("p",), ("div",)])
        out = []
        for _ in range(rng.randint(1, 8 if kind in ("menu", "comments") else 3)):
            prose = kind in ("comments", "sidebar", "advert", "footer", "notice") and rng.random() < 0.6 or kind == "menu" and rng.random() < 0.5
            text = rng.choice(others if prose and others else PHRASES[kind])
            text = " ".join(text.split()[:rng.randint(1, 3) if kind == "menu" else rng.randint(3, 60)]) or "Menu"
            linked = len(text) if kind == "menu" or kind in ("sidebar", "footer") and rng.random() < 0.5 else 0
            out.append((Block((*path, *inner), text, linked), 0))
        return out

    # Articles hold short lines too, and the same ones again and again.
    texts = [" ".join(t.split()[:rng.randint(1, 3)]) if rng.random() < 0.15 else t for t in texts for _ in range(rng.choice([1] * 19 + [8]))]
    name = names(ARTICLE, 0.8)
    around = (*frame, *(("div", *name) if not name or name[0][0] == "." else name))
    body = [(Block((*around, "h1" if i == 0 and rng.random() < 0.8 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote"])), text, 0), 1) for i, text in enumerate(texts)]
    for kind in ("advert", "sidebar", "form"):
        if rng.random() < 0.2:
            at = rng.randint(0, len(body))
            body[at:at] = section(kind, around)
    page = []
    for kind in ("notice", "header", "menu", "advert"):
        page += section(kind, frame) if rng.random() < 0.5 else []
    page += body
    for kind in ("comments", "sidebar", "advert", "form", "footer", "notice"):
        page += section(kind, around if kind == "comments" and rng.random() < 0.3 else frame) if rng.random() < 0.45 else []
    return [block for block, _ in page], np.array([label for _, label in page])


def fit_main_text(pages: DataFrame, sample: int = 600, longest: int = 100_000, copies: int = 3) -> dict[str, np.ndarray]:
    """Learn to tell articles from the rest on a bounded sample of ``sample`` pages of up to ``longest`` characters.

    Where a page's elements have telling names (``article``, ``nav``, ``sidebar``), these label its blocks. The article texts are
    also put into made-up pages, whose elements often have no such names, so that the labeller must use words and context.
    """
    # The hashes are sorted first, so that only the chosen pages themselves reach the driver.
    short = pages.where(F.length("html") <= longest).select("html", F.xxhash64("html").alias("draw"))
    last = short.select("draw").distinct().orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    some = short.where(F.col("draw") <= last).groupBy("draw").agg(F.min("html").alias("html")).orderBy("draw")
    read = [page_blocks(row.html) for row in some.collect()]
    labels = [np.array([label_by_names(b) for b in page], int) for page in read]
    articles = [[b.text for b, y in zip(page, label) if y == 1] for page, label in zip(read, labels)]
    articles = [a for a in articles if a] or [[p] for phrases in PHRASES.values() for p in phrases]
    rng = random.Random(5)
    others = [text for article in articles for text in article]
    made = [made_up_page(article[:60], others, rng) for article in articles * copies]
    return fit_labeller(read + [page for page, _ in made], labels + [label for _, label in made])


def main_text(html: str, weights: dict[str, np.ndarray]) -> Column:
    """The article of the page in column ``html``: its blocks in page order, with an empty line between them.

    The whole page is read. Markup, scripts and styles go first; of the rest, the labeller keeps what belongs to the article.
    White space inside a block becomes one space. Null and empty pages, and those without an article, give an empty text.
    """

    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            out: list[str] = []
            for begin in range(0, len(part), 500):
                pages = [page_blocks(x) for x in part.iloc[begin:begin + 500]]
                out += ["\n\n".join(b.text for b, good in zip(page, keep) if good) for page, keep in zip(pages, label_blocks(weights, pages))]
            yield pd.Series(out, dtype=object)

    return F.pandas_udf(extract, "string")(html)
