"""LinUCB ridge-regression operators.

Each message template arm ``main:sub`` has a linear click model fitted by ridge
regression with penalty 1: A = I + sum(x x'), b = sum(r x), theta = A^-1 b, where
x = [1, f1, f2] is the impression's design vector and r its 0/1 click. A pooled arm
keyed ``ALL`` is trained on every impression; arms without learned statistics are
seeded from the identity and the pooled coefficients, so they start from the shared
model rather than from zero.

Sums are plain aggregates (partial on the map side, O(d^2) state per arm), so an arm
holding a large share of the impressions costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import linalg
from tickwise.functions.textparse import parse_feature, parse_numbers

# Key of the pooled model row; feedback carrying it is rejected.
POOLED = "ALL"

Design = Callable[[Column], list[Column]]


def linear_design(f: Column) -> list[Column]:
    """x = [1, f1, f2]: an intercept and the two context numbers."""
    return [F.lit(1.0), f[0], f[1]]


def quadratic_design(f: Column) -> list[Column]:
    """x = [1, f1, f2, f1^2, f1 f2, f2^2], a richer context from the same two numbers."""
    return linalg.polynomial_design([f[0], f[1]], degree=2)


def arm_catalog(catalog: DataFrame) -> DataFrame:
    """Arms on offer per tick: distinct ``main:sub`` of the id-0 rows, plus ``ALL`` for every tick.

    List elements are taken as written; repeated elements collapse.
    """
    live = catalog.where(F.col("id") == 0)
    pairs = (
        live.select("ts", F.explode(F.split("main_template_infor", ",")).alias("main"), "sub_template_infor")
        .select("ts", "main", F.explode(F.split("sub_template_infor", ",")).alias("sub"))
        .select("ts", F.concat("main", F.lit(":"), "sub").alias("template_id"))
    )
    pooled = catalog.select("ts").distinct().withColumn("template_id", F.lit(POOLED))
    return pairs.unionByName(pooled).distinct()


def feature_columns(feedback: DataFrame) -> DataFrame:
    """Add ``f`` (the parsed two-number feature, NULL when unusable) to feedback rows."""
    return feedback.withColumn("f", parse_feature("feature"))


def design_rows(feedback: DataFrame, design: Design = linear_design) -> DataFrame:
    """One row per impression with a usable feature: ``x`` and reward ``1.0`` if clicked else ``0.0``.

    Repeated rows are kept; rows with unparseable features are dropped.
    """
    f = F.col("f")
    return (
        feature_columns(feedback)
        .where(f.isNotNull())
        .select(
            "template_id", "ts",
            F.array(*design(f)).alias("x"),
            F.when(F.col("is_clicked") == 1, F.lit(1.0)).otherwise(F.lit(0.0)).alias("reward"),
        )
    )


def without_reserved(rows: DataFrame) -> DataFrame:
    """Reject rows keyed with the reserved pooled key (NULL keys stay)."""
    return rows.where(~F.coalesce(F.col("template_id") == POOLED, F.lit(False)))


def ridge_sums(design: DataFrame, keys: list[str], d: int) -> DataFrame:
    """Per group: ``n``, ``gram`` = sum(x x') row-major and ``b`` = sum(reward x)."""
    x = F.col("x")
    aggs = [F.count(F.lit(1)).alias("n"), *linalg.outer_sum_aggs(x, d),
            *[F.sum(F.col("reward") * x[i]).alias(f"r_{i}") for i in range(d)]]
    return (design.groupBy(*keys).agg(*aggs)
            .select(*keys, "n", linalg.symmetric_from_upper(d).alias("gram"),
                    F.array(*[F.col(f"r_{i}") for i in range(d)]).alias("b")))


def pooled_sums(sums: DataFrame, d: int, key: str = POOLED) -> DataFrame:
    """One ``ALL`` row: the element-wise total of per-group ``n``, ``gram`` and ``b``.

    Summing the per-arm sums (a table of one row per arm) avoids a second pass over the
    impressions.
    """
    return sums.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.array(*[F.coalesce(F.sum(F.col("gram")[i]), F.lit(0.0)) for i in range(d * d)]).alias("gram"),
        F.array(*[F.coalesce(F.sum(F.col("b")[i]), F.lit(0.0)) for i in range(d)]).alias("b"),
    ).select(F.lit(key).alias("template_id"), "n", "gram", "b")


def merge_sums(sums: DataFrame, keys: list[str], d: int) -> DataFrame:
    """Add up ``n``, ``gram`` and ``b`` of rows that share ``keys``, as when sums were made portion by portion."""
    total = lambda c, size: F.array(*[F.coalesce(F.sum(F.col(c)[i]), F.lit(0.0)) for i in range(size)]).alias(c)
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), total("gram", d * d), total("b", d))


def stack_pooled(arm_sums: DataFrame, pooled: DataFrame) -> DataFrame:
    """Per-arm rows (NULL and reserved keys left out) with the pooled row appended."""
    arms = without_reserved(arm_sums.where(F.col("template_id").isNotNull()))
    return arms.select("template_id", "gram", "b").unionByName(pooled.select("template_id", "gram", "b"))


def identity_priors(arms: DataFrame, d: int = 3) -> DataFrame:
    """Fresh priors, one per arm: A = A^-1 = I and b = theta = 0."""
    return arms.select("template_id").distinct().select(
        "template_id",
        linalg.identity(d).alias("param_a"), linalg.identity(d).alias("param_ani"),
        linalg.zeros(d).alias("param_b"), linalg.zeros(d).alias("param_theta"),
    )


def trained_models(models: DataFrame, d: int = 3) -> DataFrame:
    """Rows whose A is present and not the identity, i.e. arms that learned something."""
    a = F.col("param_a")
    return models.where(a.isNotNull() & ~linalg.is_identity(a, d))


def pooled_theta(snapshot: DataFrame, d: int = 3) -> Column:
    """The pooled coefficients of a snapshot as a scalar; zeros when absent or unusable."""
    theta = (snapshot.where(F.col("template_id") == POOLED)
             .where(F.col("param_theta").isNotNull() & (F.size("param_theta") == d))
             .select(F.first("param_theta", ignorenulls=True)).scalar())
    return F.coalesce(theta, linalg.zeros(d))


def warm_start(arms: DataFrame, snapshot: DataFrame, d: int = 3) -> DataFrame:
    """Seed each arm: trained arms keep A and b; the others start at (I, pooled theta).

    ``seeded`` is true where the arm's seed came from a trained previous row.
    """
    g = pooled_theta(snapshot, d)
    trained = trained_models(snapshot, d).select(
        "template_id", F.col("param_a").alias("_a"), F.col("param_b").alias("_b"), F.lit(True).alias("_hit")
    ).dropDuplicates(["template_id"])
    return (
        arms.select("template_id").distinct().join(trained, "template_id", "left")
        .select(
            "template_id",
            F.coalesce("_a", linalg.identity(d)).alias("a0"),
            F.coalesce("_b", g).alias("b0"),
            F.coalesce("_hit", F.lit(False)).alias("seeded"),
        )
    )


def accumulate_stats(seeds: DataFrame, arm_sums: DataFrame, d: int = 3) -> DataFrame:
    """A = a0 + gram and b = b0 + sum(r x) per arm; ALL adds the pooled sums.

    ``arm_sums`` are per-template sums of the new feedback with the reserved key already
    rejected. Templates that are not seeded arms (uncatalogued or NULL) reach only ALL;
    arms without feedback keep their seed. ``updated`` marks arms with new rows.
    """
    sums = (without_reserved(arm_sums).where(F.col("template_id").isNotNull())
            .unionByName(pooled_sums(without_reserved(arm_sums), d)))
    j = seeds.join(sums, "template_id", "left")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return j.select(
        "template_id",
        F.when(has, linalg.add("a0", "gram")).otherwise(F.col("a0")).alias("param_a"),
        F.when(has, linalg.add("b0", "b")).otherwise(F.col("b0")).alias("param_b"),
        has.alias("updated"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def invert_models(models: DataFrame, d: int = 3) -> DataFrame:
    """Add ``param_ani`` = inverse of ``param_a``."""
    return linalg.with_inverse(models, "param_a", "param_ani", d)


def solve_coefficients(models: DataFrame, d: int = 3) -> DataFrame:
    """Add ``param_ani`` and ``param_theta`` = A^-1 b."""
    return linalg.solve(models, "param_a", "param_b", "param_ani", "param_theta", d)


def parse_models(model_text: DataFrame, d: int = 3) -> DataFrame:
    """Text model rows to numeric arrays; each malformed column becomes NULL.

    ``ok`` is true when all four columns parsed; ``untrained`` when A is the identity.
    """
    parsed = model_text.select(
        "template_id",
        parse_numbers("param_a", d * d).alias("param_a"),
        parse_numbers("param_ani", d * d).alias("param_ani"),
        parse_numbers("param_b", d).alias("param_b"),
        parse_numbers("param_theta", d).alias("param_theta"),
        "ts",
    )
    cols = ["param_a", "param_ani", "param_b", "param_theta"]
    ok = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        ok &= F.col(c).isNotNull()
    return parsed.withColumn("ok", ok).withColumn(
        "untrained", F.coalesce(linalg.is_identity("param_a", d), F.lit(False))
    )
