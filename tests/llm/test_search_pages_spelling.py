"""Ranked search, page texts and spelling variants against brute force and made-up pages."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import page_text, ranked_search, spelling
from tickwise.llm.html_blocks import page_blocks

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_loop(docs, items, k):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    docs = [(i, terms(t)) for i, t in docs]
    docs = [(i, t) for i, t in docs if t]
    n, total = len(docs), sum(sum(t.values()) for _, t in docs)
    held = Counter(x for _, t in docs for x in t)
    rows = []
    for item, text in items:
        scores = []
        for i, t in docs:
            length = 50 + 50 * sum(t.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 20 * length)) for x in terms(text) if x in t)
            scores += [(-score, i)] if i is not None and score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


# Made up for the test: null, empty and long texts, equal texts, other scripts and control characters.
TEXTS = [None, "", "  ", "Apple pie", "apple PIE", "pie\x00apple Äpfel äpfel", "日本 apple", "x" * 50_000 + " pie", "pear " * 20_000]


@pytest.mark.parametrize("pool", [30, 1_000_000])
def test_ranks_equal_a_plain_loop(spark, pool):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 40))) for _ in range(300)]
    docs = list(enumerate(texts)) + [(400 + i, texts[20]) for i in range(30)]
    items = [(i, t) for i, t in enumerate(texts[:60])] + [(99, "unheard")]
    frame = lambda rows, key: spark.createDataFrame([(*r, 0, "x") for r in rows], f"{key} long, text string, score int, terms string")
    found = ranked_search.rank_documents(frame(docs, "doc_id"), frame(items * 2, "item_id"), k=10, pool_postings=pool, block_terms=200)
    assert sorted(map(tuple, found.collect())) == ranked_by_loop(docs, items, 10)


def test_search_takes_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "apple pie"), (1, "apple pie"), (None, "apple"), (2, "pear")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "apple")], "item_id string, text string")
    assert [r.doc_id for r in ranked_search.rank_documents(docs, items).collect()] == [1, 1]
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def variants_by_loop(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    others = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in others.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items())


@pytest.mark.parametrize("capacity", [50, 16_000_000])
def test_variants_equal_a_plain_loop(spark, capacity):
    # Invented words: chains of edits, equal counts, doubled letters, accents and one very long word.
    rng = np.random.default_rng(2)
    words = ["letter"] * 40 + ["leter"] * 20 + ["leter"] * 9 + ["letera"] * 4 + ["leters"] * 4 + ["straße"] * 9 + ["strasse"] * 8 + ["strase"] * 3 + ["a" * 3000] * 6 + ["a" * 2999] * 3
    words += ["".join(rng.choice(list("abé"), rng.integers(4, 8))) for _ in range(3000)]
    rows = spark.createDataFrame([(w,) for w in [*words, None, ""]], "word string")
    assert sorted(map(tuple, spelling.spelling_variants(rows, capacity=capacity).collect()), key=lambda r: r[0]) == variants_by_loop(words)
    known = rows.groupBy("word").agg(F.count("*").alias("n")).where("n >= 3 and length(word) >= 5")
    pairs = [tuple(sorted((r.a, r.b))) for r in spelling.near_words(known, capacity).collect()]
    assert len(pairs) == len(set(pairs)) == sum(r[4] for r in variants_by_loop(words)) // 2


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éclair, éclairs! don't ABCDEF1ghijk"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words_of(docs).collect()] == [(1, "Éclair"), (1, "éclairs"), (1, "abcdef"), (1, "ghijk")]
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0


def test_blocks_of_broken_pages():
    text = lambda html: [b.text for b in page_blocks(html)]
    assert text(None) == text("") == text("<!-- open") == text("<script>if (a < b)") == []
    assert text("<p>a<br>b&nbsp;\n c&amp;d &eacute;<p>e</div>f") == ["a b c&d é", "e", "f"]
    assert text("1 < 2 <b>and</b> 3 > 2") == ["1 < 2 and 3 > 2"]
    assert [b.path for b in page_blocks('<ul class="side-bar"><li>a<li>b</ul>c')] == [("ul", ".side", ".bar", "li")] * 2 + [()]


def prose(rng):
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(5, 60))) + "."


def test_articles_are_found_in_named_and_unnamed_layouts(spark):
    # Made-up pages: half have telling element names, half don't.
    rng, rows = random.Random(1), []
    for i in range(120):
        parts = [prose(rng) for _ in range(rng.randint(1, 9))]
        menu = "".join(f"<li><a href='/{k}'>{prose(rng).split()[0]}</a></li>" for k in range(6))
        body = "".join(f"<p>{p}</p>" for p in parts)
        if i % 2:
            html = f"<body><nav><ul>{menu}</ul></nav><article>{body}</article><div class='comments'><p>{prose(rng)}</p></div><footer>&copy; {prose(rng)}</footer>"
        else:
            html = f"<body><div><ul>{menu}</ul></div><div class='content'>{body}</div><form>Subscribe to our newsletter</form>"
        rows.append((i, html, "\n\n".join(parts)))
    rows += [(200, None, ""), (201, "", ""), (202, "<article>" + "<p>word.</p>" * 20_000 + "</article>", "\n\n".join(["word."] * 20_000))]
    pages = spark.createDataFrame(rows + rows[:1], "page_id long, html string, text string")
    found = pages.select("page_id", "text", page_text.main_text("html", page_text.fit_main_text(pages)).alias("found")).collect()
    assert len(found) == len(rows) + 1 and all(r.found == r.text for r in found if r.page_id >= 200 or r.page_id % 2)
    assert np.mean([r.found == r.text for r in found]) > 0.95


def test_page_texts_take_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    assert pages.select(page_text.main_text("html", page_text.fit_main_text(pages))).count() == 0
