"""Small dense linear algebra on ``array<double>`` columns.

Matrices are d x d, stored row-major in an array of d*d doubles. For the usual d = 3
everything is an unrolled column expression, so it runs inside whole-stage codegen with
no Python worker. Larger d inverts in vectorised NumPy batches through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def identity(d: int = 3) -> Column:
    """The d x d identity as a literal row-major array."""
    return F.array(*[F.lit(1.0 if i == j else 0.0) for i in range(d) for j in range(d)])


def zeros(d: int = 3) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(d)])


def is_identity(m, d: int = 3) -> Column:
    """True when the matrix equals the identity numerically (NULL for a NULL matrix)."""
    return _col(m) == identity(d)


def add(a, b) -> Column:
    """Element-wise sum of two equal-length arrays; NULL if either is NULL."""
    return F.when(_col(a).isNotNull() & _col(b).isNotNull(), F.zip_with(_col(a), _col(b), lambda x, y: x + y))


def outer_sum_aggs(x, d: int, prefix: str = "g") -> list[Column]:
    """Aggregates of the upper triangle of sum(x x'), named ``<prefix>_i_j`` for i <= j."""
    v = _col(x)
    return [F.sum(v[i] * v[j]).alias(f"{prefix}_{i}_{j}") for i in range(d) for j in range(i, d)]


def symmetric_from_upper(d: int, prefix: str = "g") -> Column:
    """Assemble the full row-major matrix from upper-triangle columns ``<prefix>_i_j``."""
    return F.array(*[F.col(f"{prefix}_{min(i, j)}_{max(i, j)}") for i in range(d) for j in range(d)])


def upper_names(d: int, prefix: str = "g") -> list[str]:
    return [f"{prefix}_{i}_{j}" for i in range(d) for j in range(i, d)]


def matvec(m, v, d: int = 3) -> Column:
    """m . v for a row-major d x d matrix and a d-vector."""
    mm, vv = _col(m), _col(v)
    out = F.array(*[sum((mm[i * d + j] * vv[j] for j in range(1, d)), mm[i * d] * vv[0]) for i in range(d)])
    return F.when(mm.isNotNull() & vv.isNotNull(), out)


def dot(a, b, d: int = 3) -> Column:
    aa, bb = _col(a), _col(b)
    return sum((aa[i] * bb[i] for i in range(1, d)), aa[0] * bb[0])


def quad_form(m, x, d: int = 3) -> Column:
    """x' m x."""
    mm, xx = _col(m), _col(x)
    return sum(xx[i] * mm[i * d + j] * xx[j] for i in range(d) for j in range(d))


def inverse3(m) -> Column:
    """Inverse of a 3 x 3 matrix by the adjugate, after symmetric diagonal scaling.

    Ridge matrices I + sum(x x') have a diagonal that grows with the number of
    impressions; scaling rows and columns by 1/sqrt(diagonal) keeps the cofactor
    arithmetic well conditioned however many impressions an arm has seen. NULL for a
    NULL, wrongly sized or singular matrix.
    """
    a = _col(m)
    s = [F.when(a[k * 4] > 0, F.lit(1.0) / F.sqrt(a[k * 4])).otherwise(F.lit(1.0)) for k in range(3)]
    b = [[a[i * 3 + j] * s[i] * s[j] for j in range(3)] for i in range(3)]
    cof = [[None] * 3 for _ in range(3)]
    for i in range(3):
        for j in range(3):
            r = [k for k in range(3) if k != i]
            c = [k for k in range(3) if k != j]
            minor = b[r[0]][c[0]] * b[r[1]][c[1]] - b[r[0]][c[1]] * b[r[1]][c[0]]
            cof[i][j] = minor if (i + j) % 2 == 0 else -minor
    det = b[0][0] * cof[0][0] + b[0][1] * cof[0][1] + b[0][2] * cof[0][2]
    inv = [F.try_divide(cof[j][i] * s[i] * s[j], det) for i in range(3) for j in range(3)]
    ok = a.isNotNull() & (F.size(a) == 9) & (det != 0)
    return F.when(ok, F.array(*inv))


def with_inverse(df: DataFrame, src: str, dst: str, d: int = 3) -> DataFrame:
    """Add column ``dst`` holding the inverse of the d x d matrix column ``src``."""
    if d == 3:
        return df.withColumn(dst, inverse3(src))
    if d == 1:
        return df.withColumn(dst, F.when(F.col(src)[0] != 0, F.array(F.try_divide(F.lit(1.0), F.col(src)[0]))))
    schema = T.StructType(list(df.schema.fields) + [T.StructField(dst, T.ArrayType(T.DoubleType()), True)])
    return df.mapInPandas(_batch_inverse(src, dst, d), schema)


def _batch_inverse(src: str, dst: str, d: int):
    def run(batches):
        import numpy as np

        for pdf in batches:
            out = [None] * len(pdf)
            vals = pdf[src].tolist()
            good = [i for i, v in enumerate(vals) if v is not None and len(v) == d * d]
            if good:
                stack = np.array([vals[i] for i in good], dtype="float64").reshape(-1, d, d)
                scale = np.where(np.einsum("nii->ni", stack) > 0, np.einsum("nii->ni", stack), 1.0) ** -0.5
                scaled = stack * scale[:, :, None] * scale[:, None, :]
                for k, i in enumerate(good):
                    try:
                        inv = np.linalg.inv(scaled[k]) * scale[k][:, None] * scale[k][None, :]
                        out[i] = inv.reshape(-1).tolist()
                    except np.linalg.LinAlgError:
                        out[i] = None
            pdf[dst] = out
            yield pdf

    return run


def solve(df: DataFrame, a: str, b: str, ainv: str, theta: str, d: int = 3) -> DataFrame:
    """Add A^-1 as ``ainv`` and the ridge coefficients A^-1 b as ``theta``."""
    return with_inverse(df, a, ainv, d).withColumn(theta, matvec(ainv, b, d))


def polynomial_design(f: Sequence[Column], degree: int = 2) -> list[Column]:
    """Intercept, the raw features, then all products up to ``degree`` (for richer contexts)."""
    terms: list[Column] = [F.lit(1.0), *f]
    if degree >= 2:
        for i in range(len(f)):
            for j in range(i, len(f)):
                terms.append(f[i] * f[j])
    return terms


def vector_sum(df: DataFrame, keys: Sequence[str], col: str, size: int) -> DataFrame:
    """Element-wise sum of an ``array<double>`` column per group, skipping NULL arrays.

    Arrays of another length than ``size`` raise an error rather than being summed
    partially. Each element is a plain ``sum`` aggregate, so the work combines on the map
    side; a group with no usable array sums to NULL.
    """
    v = F.col(col)
    checked = F.when(v.isNull() | (F.size(v) == size), v).otherwise(
        F.raise_error(F.concat(F.lit(f"array of length {size} expected in {col}, got "), F.size(v).cast("string"))))
    rows = df.select(*keys, checked.alias("_v"))
    return rows.groupBy(*keys).agg(
        F.when(F.count("_v") > 0, F.array(*[F.sum(F.col("_v")[i]) for i in range(size)])).alias(col))
