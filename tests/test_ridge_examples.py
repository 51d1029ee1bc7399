import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import linalg
from tickwise.functions.textparse import parse_feature, parse_numbers
from tickwise.operators import interchange, ridge
from tickwise.plans import ticks
from tests.helpers import close_vec, df, state

T = "20240304010000"
PREV = "20240304000000"


def diag(a, b, c):
    return [float(a), 0.0, 0.0, 0.0, float(b), 0.0, 0.0, 0.0, float(c)]


def model(tid, a, b, theta, ts=PREV):
    return (tid, a, None, [float(v) for v in b], [float(v) for v in theta], ts)


def test_linucb_worked_example(spark):
    catalog = df(spark, "template_catalog", [(0, "m1", "s1,s2,s3", T), (1, "m8", "s8", T)])
    models = state(spark, schemas.MODEL_STATE, [
        model("ALL", diag(4, 1, 1), [1.0, 0, 0], [0.25, 0, 0]),
        model("m1:s1", diag(2, 1, 1), [1.0, 0, 0], [0.5, 0, 0]),
        model("m1:s2", diag(1, 1, 1), [0.9, 0, 0], [0.9, 0, 0]),
        model("m0:s0", diag(3, 1, 1), [0.0, 0, 0], [0.0, 0, 0]),
    ])
    # Made-up impressions of the worked example, plus one in an older batch that must not count.
    fb = df(spark, "feedback", [
        (1, "m1:s1", "1,0", 1, None, T), (2, "m1:s1", "0,1", 0, None, T), (3, "m1:s2", "1,1", 1, None, T),
        (4, "m7:s7", "2,0", 1, None, T), (5, "m1:s1", "5,5", 1, None, PREV)])
    got = {r.template_id: r for r in ticks.linucb_update(catalog, fb, models, T).collect()}
    assert set(got) == {"m1:s1", "m1:s2", "m1:s3", "ALL"}
    expect = {
        "m1:s1": ([4, 1, 1, 1, 2, 0, 1, 0, 2], [2, 1, 0], np.array([[4, -2, -2], [-2, 7, 1], [-2, 1, 7]]) / 12,
                  [0.5, 0.25, -0.25]),
        "m1:s2": ([2, 1, 1, 1, 2, 1, 1, 1, 2], [1.25, 1, 1], np.array([[3, -1, -1], [-1, 3, -1], [-1, -1, 3]]) / 4,
                  [0.4375, 0.1875, 0.1875]),
        "m1:s3": (diag(1, 1, 1), [0.25, 0, 0], np.eye(3), [0.25, 0, 0]),
        "ALL": ([8, 4, 2, 4, 7, 1, 2, 1, 3], [4, 4, 1], np.array([[2, -1, -1], [-1, 2, 0], [-1, 0, 4]]) / 10,
                [0.3, 0.4, 0]),
    }
    for tid, (a, b, ainv, theta) in expect.items():
        r = got[tid]
        assert close_vec(r.param_a, a) and close_vec(r.param_b, b)
        assert close_vec(r.param_ani, ainv.reshape(-1).tolist()) and close_vec(r.param_theta, theta)
        assert r.ts == T


def test_linucb_starts_from_nothing_and_rejects_reserved_key(spark):
    catalog = df(spark, "template_catalog", [(0, "m1", "s1", T)])
    models = state(spark, schemas.MODEL_STATE, [])
    fb = df(spark, "feedback", [(1, "m1:s1", "1,0", 1, None, T), (2, "ALL", "1,1", 1, None, T),
                                (3, None, "0,1", 0, None, T), (4, "m1:s1", "n/a", 1, None, T)])
    got = {r.template_id: r for r in ticks.linucb_update(catalog, fb, models, T).collect()}
    assert close_vec(got["m1:s1"].param_a, [2, 1, 0, 1, 2, 0, 0, 0, 1])
    assert close_vec(got["m1:s1"].param_b, [1, 1, 0])
    # ALL: the m1:s1 row and the NULL-template row; the reserved-key row is rejected.
    assert close_vec(got["ALL"].param_a, [3, 1, 1, 1, 2, 0, 1, 0, 2])
    assert close_vec(got["ALL"].param_b, [1, 1, 0])


def test_inverse_matches_numpy_on_ill_conditioned_matrices(spark):
    rng = np.random.default_rng(7)
    rows = []
    for scale in [1.0, 1e3, 1e6, 1e9]:
        x = np.column_stack([np.ones(500), rng.random(500) * 0.3, rng.random(500) * 0.3])
        a = np.eye(3) + scale * (x.T @ x) / 500
        rows.append((float(scale), a.reshape(-1).tolist()))
    d = spark.createDataFrame(rows, "k double, a array<double>").withColumn("inv", linalg.inverse3("a"))
    for r in d.collect():
        a = np.array(r.a).reshape(3, 3)
        inv = np.array(r.inv).reshape(3, 3)
        assert np.allclose(inv, np.linalg.inv(a), rtol=1e-9, atol=0)
        assert np.allclose(a @ inv, np.eye(3), atol=1e-9)


def test_batched_inverse_for_larger_dimension(spark):
    rng = np.random.default_rng(3)
    m = rng.random((6, 6))
    a = np.eye(6) + m @ m.T
    d = spark.createDataFrame([(1, a.reshape(-1).tolist()), (2, None)], "k int, a array<double>")
    got = {r.k: r.inv for r in linalg.with_inverse(d, "a", "inv", 6).collect()}
    assert np.allclose(np.array(got[1]).reshape(6, 6), np.linalg.inv(a), rtol=1e-9)
    assert got[2] is None


def test_feature_parsing(spark):
    # Made-up feature texts, including the malformed shapes seen in real feeds.
    cases = {"0.5,0.25": [0.5, 0.25], "[1.0, 2.0]": [1.0, 2.0], " 3 , -4.5 ": [3.0, -4.5], "1e-05,2": [1e-05, 2.0],
             "1.5E+2,.5": [150.0, 0.5], "": None, "n/a": None, "1;2": None, "1,2,3": None, "[[1,2]]": None,
             "1,": None, "inf,1": None, "NaN,1": None, "1d,2": None}
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: r.f for r in rows.select("t", parse_feature("t").alias("f")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_vector_sum_skips_unusable_and_reads_exponents(spark):
    fb = df(spark, "feedback", [(1, "a", "[1.0, 2.0]", 0, None, T), (2, "a", "3,-4.5", 0, None, T),
                                (3, "b", None, 0, None, T), (4, "b", "", 0, None, T), (5, "b", "1,2", 0, None, T),
                                (6, "c", "1e-05,2", 0, None, T), (7, None, "1,1", 0, None, T)])
    from tickwise.operators.quality import group_vector_sum
    got = {r.template_id: r for r in group_vector_sum(fb).collect()}
    assert (got["a"].n, got["a"].sum_f1, got["a"].sum_f2) == (2, 4.0, -2.5)
    assert (got["b"].n, got["b"].sum_f1, got["b"].sum_f2) == (1, 1.0, 2.0)
    assert got["c"].sum_f1 == pytest.approx(1e-05, rel=1e-12)
    assert got[None].n == 1


def test_import_export_round_trip(spark):
    # Made-up model text rows with brackets, spaces, exponents and malformed columns.
    text = df(spark, "model_text", [
        ("a", "[1.0, 0.0, 0, 0, 1, 0, 0, 0, 1]", "1,0,0,0,1,0,0,0,1", "0.1,2e-7,3", "[ 0.1 , 2E-7, 3 ]", PREV),
        ("b", "1,0,0,0,1,0,0,0", "1,0,0,0,1,0,0,0,1", "1,2,3", "1,2,3", PREV),
        ("c", "2,0.3333333333333333,0,0.3333333333333333,2,0,0,0,2", "1,0,0,0,1,0,0,0,1", "", "1,2,3", PREV)])
    imp = {r.template_id: r for r in interchange.import_models(text).collect()}
    assert imp["a"].ok and imp["a"].untrained and imp["a"].param_b == [0.1, 2e-7, 3.0]
    assert not imp["b"].ok and imp["b"].param_a is None and not imp["b"].untrained
    assert not imp["c"].ok and imp["c"].param_b is None
    ok = interchange.import_models(text).where("ok")
    out = interchange.export_models(ok).withColumn("ts", F.lit(PREV))
    back = {r.template_id: r for r in interchange.import_models(out).collect()}
    for r in ok.collect():
        for c in ["param_a", "param_ani", "param_b", "param_theta"]:
            assert back[r.template_id][c] == r[c]
    assert "[" not in out.first().param_theta and " " not in out.first().param_theta


def test_numbers_of_wrong_count_are_rejected(spark):
    r = spark.range(1).select(parse_numbers(F.lit("1,2,3"), 9).alias("a"), parse_numbers(F.lit("1,2,3"), 3).alias("b")).first()
    assert r.a is None and r.b == [1.0, 2.0, 3.0]


def test_arm_catalog_always_has_pooled_arm(spark):
    cat = df(spark, "template_catalog", [(0, "m1,m1,m2", "s1", "t1"), (1, "m9", "s9", "t1"), (1, "m9", "s9", "t2")])
    got = sorted(tuple(r) for r in ridge.arm_catalog(cat).collect())
    assert got == [("t1", "ALL"), ("t1", "m1:s1"), ("t1", "m2:s1"), ("t2", "ALL")]


def test_generic_vector_sum_skips_nulls_and_rejects_ragged(spark):
    d = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [3.0, -4.5]), ("a", None), ("b", None)],
                              "k string, v array<double>")
    got = {r.k: r.v for r in linalg.vector_sum(d, ["k"], "v", 2).collect()}
    assert got == {"a": [4.0, -2.5], "b": None}
    ragged = spark.createDataFrame([("a", [1.0, 2.0]), ("a", [1.0, 2.0, 3.0])], "k string, v array<double>")
    with pytest.raises(Exception, match="array of length 2"):
        linalg.vector_sum(ragged, ["k"], "v", 2).collect()


def test_newer_snapshot_is_ignored_and_missed_batches_are_caught_up(spark):
    catalog = df(spark, "template_catalog", [(0, "m1", "s1", "20240304030000")])
    models = state(spark, schemas.MODEL_STATE, [
        model("ALL", diag(1, 1, 1), [0.0, 0, 0], [0.0, 0, 0], "20240304010000"),
        model("ALL", diag(9, 9, 9), [9.0, 9, 9], [1.0, 1, 1], "20240304040000"),  # after the tick
    ])
    # Made-up impressions in two batches after the previous snapshot, and one before it.
    fb = df(spark, "feedback", [(1, "m1:s1", "1,0", 1, None, "20240304020000"),
                                (2, "m1:s1", "0,1", 0, None, "20240304030000"),
                                (3, "m1:s1", "1,1", 1, None, "20240304010000")])
    got = {r.template_id: r for r in ticks.linucb_update(catalog, fb, models, "20240304030000").collect()}
    assert close_vec(got["m1:s1"].param_a, [3, 1, 1, 1, 2, 0, 1, 0, 2])
    assert close_vec(got["ALL"].param_a, [3, 1, 1, 1, 2, 0, 1, 0, 2])
    assert close_vec(got["ALL"].param_b, [1, 1, 0])
