"""Text operators against brute force, exact round trips and made-up odd rows."""

import hashlib
import json
import re
import uuid
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import decontamination, licences, neighbours, packing, quality, secret_scan, stages, token_files, tool_calls, toxicity
from tickwise.llm.jaccard_join import connected, similar_documents
from tickwise.llm.jobs import vocabulary
from tickwise.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, spans string, base int, score double, set_id int, fragment int, n int"


def documents(spark, texts):
    """Rows with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "x", 1, 2.0, 3, 4, 5) for i, t in texts], DOCS)


def words(n, seed):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n))


# Made up for the test: nulls, empty and blank texts, a long text, repeated rows and a missing id.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "one two"), (6, words(30_000, 1)), (None, "one two"), (7, "é  ü\tZ  <|endoftext|>"), (7, "é  ü\tZ  <|endoftext|>")]


@cache
def reference_ids(name, text, end, control_as_text=False):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.encode_special_tokens = control_as_text
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_packing_places_every_id_once(spark):
    pieces = packing.pack_documents(documents(spark, ODD), vocabulary("byte_bpe_50k.json"), pool_tokens=3000).collect()
    texts = dict(ODD)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        ids = np.array(reference_ids("byte_bpe_50k.json", texts[p.doc_id], 0), "<u4")
        assert len(ids) == p.doc_tokens and ids[p.start:p.start + p.length].tobytes() == bytes(p.ids)
    assert sum(p.length for p in pieces) == sum(len(reference_ids("byte_bpe_50k.json", t, 0)) for _, t in ODD)
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packing_fills_long_windows_from_shorter_tiers():
    pieces = packing.plan_pieces([900, 100, 60, 3000, 5], (1024, 512, 256, 128))
    sizes = Counter()
    for _, _, n, sequence, _, _ in pieces:
        sizes[sequence] += n
    assert (0, 0, 900, 0, 0, 1024) in pieces and (1, 0, 100, 0, 900, 1024) in pieces
    assert sorted(sizes.values())[1:] == [1024, 1024, 1024] or sum(n % 128 != 0 for n in sizes.values()) <= 1


def test_token_files_round_trip_and_damage(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    rows = [(i, t) for i, t in ODD if i is not None]
    token_files.write_token_files(documents(spark, rows), path, vocabulary("word_bpe_49k.json"), block_ids=100)
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    start = 0
    for (doc, text), row in zip(rows, found, strict=True):
        ids = np.array(reference_ids("word_bpe_49k.json", text, 2), "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc, start, len(ids) // 4, ids)
        start += row.n_tokens
    block = bytearray(spark.read.parquet(path).first().data)
    block[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.unpack_block(bytes(block))


def test_contamination_equals_brute_force(spark):
    items = [(1, words(12, 5)), (2, "Short item!"), (3, None), (4, " ?! "), (5, words(12, 5).upper())]
    long = words(12, 5).split()
    texts = ODD + [(20, "a " + " - ".join(long[1:11]) + " b"), (21, "a short, ITEM b short"), (22, " ".join(long[:9])), (23, " ".join(long))]
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[20].n_words, found[20].n_hit, found[20]["items"]) == (12, 10, ["1", "5"])
    assert (found[21].n_hit, found[21]["items"]) == (2, ["2"])
    assert "a short, ITEM b short"[slice(*found[21].spans[0])] == "short, ITEM"
    assert found[22].n_hit == 0 and found[23].n_hit == 12 and found[1].n_words == 0
    portions = decontamination.find_benchmark_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), most_bytes=1)
    assert {r.doc_id: r.n_hit for r in portions.collect()} == {k: r.n_hit for k, r in found.items()}


def test_secrets_are_found_and_redacted(spark):
    # Every credential here is made up for the test.
    key, digest, odd = "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "Zk93hQvT0xLr82MnWbY5uPqE7s"
    texts = ODD + [(10, f'é API_key: "abc.def" {key}'), (11, f"token={digest} and {odd}"), (12, "secret = abc"), (13, "token=token:abcdef")]
    texts.append((14, "many ordinary words make the difference between an identifier and something drawn at random " * 20))
    found = secret_scan.find_secrets(documents(spark, texts))
    rows = {r.doc_id: r for r in secret_scan.secret_digest(found).collect()}
    assert rows[10].spans == "assign:2:19,access:21:43" and rows[12].spans == rows[13].spans == rows[1].spans == ""
    assert rows[11].spans == "assign:0:38,hex:6:38,random:43:69"
    clean = {r.doc_id: r.text for r in secret_scan.redact(found).collect()}
    assert clean[11] == "[SECRET] and [SECRET]" and clean[1] is None and clean[12] == "secret = abc"


def test_pattern_spans_and_counts_equal_brute_force(spark):
    # Credentials made up for the test, in every order, with some too short to count.
    rng = np.random.default_rng(8)
    parts = ["password: hunter22", "api-key=x", "ApiKey = 'abcdef'", "AKIA" + "Z9" * 9, "AKIA12", "0f" * 13, "abc123", "token=secret=abcdefg", "é", "\n", "secret: " + "a1" * 15]
    texts = ODD + [(100 + i, " ".join(rng.choice(parts, rng.integers(1, 9)))) for i in range(200)]
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    expected = Counter()
    for doc, text in texts:
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        line = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))
        expected[(doc, *(sum(k == kind for _, k, _ in spans) for kind in range(3)), hashlib.sha256(line.encode()).hexdigest())] += 1
    found = secret_scan.secret_digest(secret_scan.find_secrets(documents(spark, texts))).drop("spans")
    assert Counter(map(tuple, found.collect())) == expected


def test_ordinary_long_strings_are_no_secrets(spark):
    clean = [
        "-" * 24, "=" * 30, "2024-01-05/2024-02-06", "usr/local/share/python3/site-packages", "getUserAccountByIdentifier", "MAX_CONNECTION_TIMEOUT_SECONDS",
    ]
    # The last string is a credential made up for the test; the other texts show how words, dates and numbers are written.
    prose = "The user can connect to a local account and share site packages in seconds, or identify the maximum timeout by 2024-01-05 and 2023-11-30. "
    texts = [(i, prose * 20) for i in range(20)] + [(100 + i, f"see {c} here") for i, c in enumerate(clean)] + [(200, "see Zk93hQvT0xLr82MnWbY5uPqE7s here")]
    found = {r.doc_id: r.spans for r in secret_scan.secret_digest(secret_scan.find_secrets(documents(spark, texts))).collect()}
    assert {i: s for i, s in found.items() if s} == {200: "random:4:30"}


def test_near_duplicates_equal_brute_force(spark):
    base = words(60, 7).split()
    texts = list(ODD)
    for i in range(100, 130):  # near copies with one to nine changed words
        copy = list(base)
        for k in range(i % 9 + 1):
            copy[(i * 7 + k * 11) % 60] = f"x{i}{k}"
        texts.append((i, " ".join(copy)))
    texts += [(200, " ".join(base).upper()), (50, " ".join(base))]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(documents(spark, texts)).collect()}
    sets = {}
    for doc, text in texts:
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets if d is not None}
    for _ in range(40):
        for a in root:
            for b in root:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {g for g in got if g[0] is not None} == {(d, len(sets[d]), r) for d, r in root.items()}
    assert similar_documents(documents(spark, [])).count() == 0


def test_connected_follows_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    assert {(r.node, r.root) for r in connected(edges).collect()} == {(i, 0) for i in range(41)} | {(80, 80), (90, 80)}


def test_nearest_vectors_reach_the_exact_ones(spark):
    data = np.random.default_rng(2).normal(size=(900, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(1000, None), (1001, [0.0] * 32), (1002, [float("nan")] * 32), (1003, [1.0]), (1004, [None] * 32)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("norm", F.lit("x"))
    found = neighbours.nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors, k=5, query_rows=20, vector_rows=300).collect()
    hits = 0
    for q in range(0, 900, 20):
        scores = data @ data[q]
        scores[q] = -np.inf
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-9 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.99 * 45 * 5 and all(r.query_id < 900 and r.vec_id < 900 for r in found)


def test_nearest_vectors_with_repeats_ties_and_no_rows(spark):
    # Forty copies of one vector in repeated rows, and others that are farther away the larger their id.
    rows = [(i, [1.0, 1.0, 0.0]) for i in range(40)] * 2 + [(i, [1.0, 0.0, float(-i)]) for i in range(40, 60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(vectors.where("vec_id in (0, 30, 50)"), vectors, k=3, reach=1.0, vector_rows=10, query_rows=2)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect())
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (30, 1, 0, 2.0), (30, 2, 1, 2.0), (30, 3, 2, 2.0),
                   (50, 1, 59, 2951.0), (50, 2, 58, 2901.0), (50, 3, 57, 2851.0)]
    nothing = neighbours.nearest_vectors(vectors, vectors.where("false"))
    assert nothing.count() == 0 and nothing.columns == found.columns
    assert neighbours.nearest_vectors(vectors.where("false"), vectors).count() == 0
    assert neighbours.nearest_vectors(vectors.where("vec_id = 1"), vectors.where("vec_id = 1")).count() == 0


def labelled(spark, flag, bad):
    """Made-up texts, of which every fourth is spoilt and labelled so."""
    rows = [(i, bad(i) if i % 4 == 0 else words(40, i), int(i % 4 == 0)) for i in range(400)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {flag} int")


def test_toxicity_on_held_out_texts(spark):
    rows = labelled(spark, "toxic", lambda i: words(30, i) + " nasty rude " + words(5, i + 1))
    labels = rows.where("doc_id % 5 <> 0").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(rows.drop("toxic"), labels, least=4.0)
    scored = rows.select("doc_id", "toxic", toxicity.toxicity("text", model).alias("p")).where("doc_id % 5 = 0").collect()
    assert sum((r.p >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    odd = documents(spark, ODD).select(toxicity.toxicity("text", model).alias("p")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.p <= 1 for r in odd)
    nobody = toxicity.fit_toxicity(rows.drop("toxic"), labels.where("false"))
    assert rows.select(toxicity.toxicity("text", nobody).alias("p")).where("p > 0.5").count() == 0


def test_few_toxic_examples_among_many_documents_count(spark):
    # Made-up texts; one in 5,000 is toxic.
    word = lambda k: F.concat(F.lit("w"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(5000)).cast("string"))
    toxic = F.col("id") % 5000 == 0
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *map(word, range(8)), F.when(toxic, "nasty rude")).alias("text"))
    labels = docs.where("doc_id % 100 = 0").select("doc_id", (F.col("doc_id") % 5000 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    rejected = docs.where("doc_id % 50 = 0").where(toxicity.toxicity("text", model) >= 0.5)
    assert {r.doc_id for r in rejected.collect()} == set(range(0, 60_000, 5000))


def test_quality_on_held_out_texts(spark):
    rows = labelled(spark, "bad", lambda i: (words(3, i).upper() + "!! ") * 12).withColumn("label", 1 - F.col("bad"))
    measured = quality.measure_quality(rows)
    model = quality.fit_quality(measured.where("doc_id % 5 <> 0"))
    scored = quality.score_quality(measured, model).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.3) == bool(r.label) for r in scored) >= 0.97 * len(scored)
    odd = quality.score_quality(quality.measure_quality(documents(spark, ODD).select("doc_id", "text")), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_isotonic_pools_what_is_out_of_order():
    knots, levels = quality.isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 2, 1, 4]), np.array([2.0, 2, 2, 4]))
    assert knots.tolist() == [1, 2.5, 4] and levels.tolist() == [0, 0.75, 1]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, apache = licences.NOTICES["MIT"], licences.NOTICES["Apache-2.0"]
    files = [
        ("LICENSE", mit), ("a/LICENSE.txt", apache), ("a/b/c/x.py", "no notice"), ("z/y.py", None), ("a/own.py", "code\n# Released under the MIT License.\ncode"),
        (None, "text"), ("a/b/c/x.py", "no notice"),
    ]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"), licences.notice_templates(spark)).collect()
    got = Counter((r.path, r.licence, r.found, r.declared_in) for r in found)
    assert got == Counter([
        ("LICENSE", "MIT", "file", "LICENSE"), ("a/LICENSE.txt", "Apache-2.0", "file", "a/LICENSE.txt"), ("z/y.py", "MIT", "inherited", "LICENSE"),
        ("a/b/c/x.py", "Apache-2.0", "inherited", "a/LICENSE.txt"), ("a/b/c/x.py", "Apache-2.0", "inherited", "a/LICENSE.txt"),
        ("a/own.py", "MIT", "header", "a/own.py"), (None, None, "none", None),
    ])


def test_whole_licence_files_are_recognised(spark):
    templates = licences.notice_templates(spark)
    names = ["AGPL-3.0", "Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MIT", "MPL-2.0"]
    texts = {r.licence: r.text for r in templates.where("form = 'whole'").collect()}
    # Another project's copy, made up for the test: own heading, other line breaks.
    files = [(f"{n}/LICENSE", "Gadget 7, copyright 2020 The Gadget Makers\n" + " ".join(texts[n].split())) for n in names]
    files += [(f"{n}/src/x.py", "code") for n in names] + [("prose/LICENSE", "The terms of use of this house are on the door. " * 50)]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string"), templates).collect()
    assert {r.path: r.licence for r in found} == {f"{n}/{f}": n for n in names for f in ("LICENSE", "src/x.py")} | {"prose/LICENSE": None}


def test_tool_calls_are_ordered_checked_and_linked(spark):
    # Conversations made up for the test.
    calls = [
        (1, "a", 1, "add", '{"y": 2, "x": 1}', []), (1, "b", 0, "add", '{"x": "1"}', ["a"]), (1, "c", 2, "add", "{", ["b", "gone"]),
        (1, "d", 3, "other", None, ["e"]), (1, "e", 3, "add", '{"x": 1, "q": 0}', ["d"]), (1, None, 3, "add", "{}", []), (1, "a", 1, "add", '{"y": 2, "x": 1}', []),
    ]
    results = [(1, "a", "3"), (1, "a", "3"), (2, "a", "lost"), (1, "c", None)]
    schemas = [("add", '{"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x"], "additionalProperties": false}')]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"), spark.createDataFrame(schemas, "tool string, schema string"),
    )
    got = {(r.conv_id, r.call_id): (r.level, r.status, r.errors) for r in linked.collect()}
    assert got == {
        (1, "a"): (0, "linked", []), (1, "b"): (1, "no result", ["x is no integer"]), (1, "c"): (2, "linked", ["arguments are no JSON"]),
        (1, "d"): (None, "no result", ["unknown tool other"]), (1, "e"): (None, "no result", ["unknown q"]), (2, "a"): (None, "no call", []),
    }
    assert linked.where("call_id = 'a' and conv_id = 1").first().json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'


def test_arguments_are_checked_by_the_rules_of_json_schemas():
    schema = {
        "properties": {
            "n": {"type": ["integer", "null"]}, "unit": {"enum": ["km", 1]}, "to": {"type": "object", "properties": {"x": {"type": "number"}}, "required": ["x", "y"]},
            "ids": {"type": "array", "items": {"type": "string"}},
        }, "required": ["n"],
    }
    errors = lambda **arguments: tool_calls.argument_errors(arguments, schema)
    assert errors(n=None, free=1) == errors(n=1.0, unit="km", ids=[]) == []
    assert errors(n=True) == ["n is no integer or null"] and errors(n=1.5) == ["n is no integer or null"]
    assert errors(n=1, unit=True) == ["unit is none of the allowed values"]
    assert errors(to={"x": "1"}, ids=["a", 2]) == ["ids[1] is no string", "missing n", "missing to.y", "to.x is no number"]
    assert tool_calls.argument_errors({"a": 1}, {"type": 3, "properties": [], "required": {}, "enum": 1}) == []


def test_no_argument_or_schema_text_crashes(spark):
    # Deliberately broken calls and schemas, made up for the test.
    cases = [
        ("ok", '{"a": "\\ud800", "\\udfff": 1}', '{"type": "object", "additionalProperties": {"type": "string"}}'), ("deep", '{"a":' + "[" * 100_000 + "]" * 100_000 + "}", "{}"),
        ("nan", '{"a": NaN}', "{}"), ("large", '{"a": 1e999}', "{}"), ("list", "[1]", "true"), ("schema", "{}", "{"), ("odd schema", "{}", "[]"), ("empty", "", "{}"),
    ]
    calls = spark.createDataFrame([(1, t, 0, t, a, None) for t, a, _ in cases], "conv_id long, call_id string, turn int, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    linked = tool_calls.link_tool_calls(calls, results, spark.createDataFrame([(t, s) for t, _, s in cases], "tool string, schema string"))
    errors = {r.tool: r.errors for r in linked.collect() if json.loads(r.json)["name"] == r.tool}
    assert errors == {
        "ok": ["\ufffd is no string"], "deep": ["arguments are nested too deeply"], "nan": ["arguments are no JSON"], "large": ["arguments are no JSON"],
        "list": ["arguments is no object"], "schema": ["schema of schema is broken"], "odd schema": ["schema of odd schema is broken"], "empty": [],
    }
    assert tool_calls.link_tool_calls(calls.limit(0), results, spark.createDataFrame([], "tool string, schema string")).count() == 0


def test_levels_of_tool_calls_equal_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    needs = {f"c{i}": [f"c{i - 1}"] for i in range(1, 3000)} | {"c0": []}  # a long chain
    for i in range(200):  # calls with none to three needs, some of them in circles
        needs[f"d{i}"] = [f"d{k}" for k in rng.integers(0, i + 2 if i % 50 == 0 else max(1, i), rng.integers(0, 4))] if i else []
    needs |= {"e0": ["e1"], "e1": ["e0"], "e2": ["e1"], "e3": ["e2", "c5"], "f": ["c2999", "d3"], "g": ["f"]}
    level: dict = {}
    while new := {c: max([level[n] + 1 for n in set(ns) if n in needs], default=0) for c, ns in needs.items() if c not in level and all(n in level for n in ns if n in needs)}:
        level |= new
    calls = spark.createDataFrame([(1, c, n) for c, n in needs.items()], "conv_id long, call_id string, needs array<string>")
    assert {r.call_id: r.level for r in tool_calls._levels(calls).collect()} == level


def test_pipeline_stages_keep_clean_documents(spark, scratch):
    bench = words(20, 777)
    # Made up for the test: one exact copy, one benchmark passage and one credential among clean texts.
    texts = [(i, words(50, i)) for i in range(20)] + [(30, words(50, 4)), (31, f"x {bench} y"), (32, words(20, 99) + " password: hunter22")]
    docs = documents(spark, texts)
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = stages.drop_contaminated(spark, stages.drop_near_duplicates(spark, docs, scratch), scratch)
    assert {r.doc_id for r in kept.collect()} == set(range(20)) | {32} and kept.columns == docs.columns
    assert stages.redact_secrets(spark, kept.withColumn("n_chars", F.lit(0)), scratch).where("text like '%hunter22%'").count() == 0


def test_rows_that_share_an_id_are_judged_each_on_its_own(spark, scratch):
    # Made up for the test: repeated rows, a copy without an id, and clean texts that share an id with a copy and with a benchmark passage.
    bench = words(20, 777)
    texts = [(1, words(50, 1)), (1, words(50, 1)), (None, words(50, 1)), (2, words(50, 1)), (2, words(50, 2)), (3, bench), (3, words(50, 3)), (4, None), (4, None)]
    path = f"{scratch}/{uuid.uuid4().hex}"
    docs = documents(spark, texts).withColumn("row", F.lit("kept"))
    docs.write.parquet(path)
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for rows in (docs, spark.read.parquet(path)):
        kept = stages.drop_contaminated(spark, stages.drop_near_duplicates(spark, rows, scratch), scratch)
        assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([texts[0], texts[4], texts[6], texts[7], texts[8]])
        assert kept.columns == docs.columns


def test_packing_shares_steps_between_pools(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("some words to pack " * 50).alias("text")).coalesce(1)
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), step_tokens=4096, pool_tokens=3000)
    steps = pieces.groupBy("window", "step_id").agg(F.sum("length").alias("n")).collect()
    sizes = {w: sorted(r.n for r in steps if r.window == w) for w in {r.window for r in steps}}
    # All but the last step of a window are full, but for the padding that every pool leaves once.
    assert all(n > 0.8 * 4096 for s in sizes.values() for n in s[1:])


def test_control_strings_can_stay_ordinary_text(spark):
    docs = documents(spark, [(7, "a <|endoftext|> b")])
    for plain in (False, True):
        ids = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), control_as_text=plain).first().ids
        assert np.frombuffer(ids, "<u4").tolist() == reference_ids("byte_bpe_50k.json", "a <|endoftext|> b", 0, plain)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert packing.pack_documents(none, vocabulary("byte_bpe_50k.json")).count() == 0
    assert secret_scan.find_secrets(none).count() == 0
    assert quality.score_quality(quality.measure_quality(none), quality.fit_quality(quality.measure_quality(none).withColumn("label", F.lit(1)))).count() == 0
    assert neighbours.nearest_vectors(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2).count() == 0


def test_word_end_ids_equal_the_tokenizer_and_repeat_letter_runs():
    # Texts made up for the test: signs, case, accents as separate marks, apostrophes and unusual white space, in any order.
    parts = [*"aHzT.,'\u2019! \n\t\v\x85\u30000-|<>\u0331\u0301\u0338", *"\u00e9\u00c9\u00d7\u00f7\u0419\u0130\u03a3\uac00\u00b2", "'s", "'VE", "don't", "the ", "<|endoftext|>"]
    draw = np.random.default_rng(3)
    texts = [None, "", " ", *("".join(draw.choice(parts, n)) for n in draw.integers(1, 15, 3000))]
    for plain in (False, True):
        encode = WordEncoder(vocabulary("word_bpe_49k.json"), plain, max_words=500)
        whole = encode.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert encode.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
    encode.encode(["Word, (other) words."])
    known = set(encode.known)
    encode.encode(["(word) other, words, Word."])
    assert set(encode.known) - known == {"word"}


def test_byte_level_ids_equal_the_tokenizer_and_repeat_letter_runs():
    # Texts made up for the test: signs, digits, apostrophes, marks, other scripts and all kinds of white space, in any order.
    parts = [*"aHz7T.,'\u2019!   \n\n\t\r\v\x1c\x7f\0\x85\xa0\u1681\u1680\u2003\u2028\u205f\u2060\u3000\u3042-|<>\u0301", *"\u00e9\u00d7\u0419\uac00\u00b2\U0001f600"]
    parts += ["'s", "'VE", "don't", "the ", " the", "  ", " \n", "<|endoftext|>"]
    draw = np.random.default_rng(4)
    texts = [None, "", " ", *("".join(draw.choice(parts, n)) for n in draw.integers(1, 15, 5000))]
    for plain in (False, True):
        encode = WordEncoder(vocabulary("byte_bpe_50k.json"), plain, max_words=500)
        whole = encode.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        for encode.splits_signs in (True, False):
            encode.known, encode.repeated = {}, set()
            assert encode.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
    encode = WordEncoder(vocabulary("byte_bpe_50k.json"))
    encode.encode(["A word, other words."])
    known = set(encode.known)
    encode.encode(["A words, other, word.", "\u3042" * 101])
    assert set(encode.known) == known


def test_word_memory_is_bounded_and_keeps_repeated_words():
    encode = WordEncoder(vocabulary("byte_bpe_50k.json"), max_words=50)
    for i in range(12):
        text = "a common word " + " ".join(f"rare{i}x{j}" for j in range(20))
        assert encode.encode([text]) == [np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(encode.known) <= 50 and "common" in encode.known
