"""Parsing of the comma-separated numeric text found in feedback and model tables.

A vector is written ``a,b,c``, optionally inside one pair of square brackets, with any
white space around the numbers. Each number is a decimal or exponent-form literal
(``1.5e-05`` reads as 0.000015, not as 1.5). Anything else -- a wrong count, a stray
separator, ``n/a`` -- makes the whole value unusable (NULL), never a partial vector.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent-form number, e.g. 3, -4.5, .25, 1.0E-5.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# A whole number, the segment id of a pacing config record.
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def number_parts(text) -> Column:
    """The trimmed comma-separated parts of a value, after dropping one enclosing bracket pair."""
    body = F.regexp_replace(strip_space(text), r"(?s)^\[(.*)\]$", "$1")
    return F.transform(F.split(body, ","), strip_space)


def parse_numbers(text, size: int) -> Column:
    """``array<double>`` of exactly ``size`` numbers, or NULL when the text is not such a list."""
    parts = number_parts(text)
    ok = (
        _col(text).isNotNull()
        & (F.size(parts) == size)
        & F.forall(parts, lambda p: p.rlike(NUMBER_PATTERN))
    )
    return F.when(ok, F.transform(parts, lambda p: p.cast("double")))


_NUM = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"
# A whole two-number feature: optional white space, then either "[a, b]" or "a, b", with
# white space allowed around each number. Groups 1-2 hold the bracketed form, 3-4 the bare one.
PAIR_PATTERN = (r"^\s*(?:\[\s*" + _NUM + r"\s*,\s*" + _NUM + r"\s*\]|" + _NUM + r"\s*,\s*" + _NUM + r")\s*$")


def parse_feature(text) -> Column:
    """The two context numbers of a feedback feature, as ``array<double>`` or NULL.

    Same rule as ``parse_numbers(text, 2)``, written as one anchored pattern so that the
    hot path over every impression is a match test and one rewrite to ``a;b``, both in
    generated code, instead of per-element lambdas.
    """
    t = _col(text)
    pair = F.split(F.regexp_replace(t, PAIR_PATTERN, "$1$3;$2$4"), ";")
    return F.when(t.rlike(PAIR_PATTERN), F.array(pair[0].cast("double"), pair[1].cast("double")))


def segment_records(config) -> Column:
    """Parse pacing config text ``iscons:kp:kd:dual0:divisor,...`` into an array of structs.

    A record without five numeric fields (the first a whole number) raises an error: a
    broken config must stop the job, not silently drop a traffic segment.
    """

    def parse(rec: Column) -> Column:
        f = F.transform(F.split(strip_space(rec), ":"), strip_space)
        ok = (
            (F.size(f) == 5)
            & f[0].rlike(INTEGER_PATTERN)
            & F.forall(F.slice(f, 2, 4), lambda p: p.rlike(NUMBER_PATTERN))
        )
        checked = F.when(ok, f).otherwise(
            F.raise_error(F.concat(F.lit("malformed pacing config record: "), F.coalesce(rec, F.lit("NULL"))))
        )
        return F.struct(
            checked[0].cast("bigint").alias("iscons"),
            checked[1].cast("double").alias("kp"),
            checked[2].cast("double").alias("kd"),
            checked[3].cast("double").alias("dual0"),
            checked[4].cast("double").alias("divisor"),
        )

    return F.transform(F.split(_col(config), ","), parse)


def format_numbers(values) -> Column:
    """Numbers joined by single commas, each written so that parsing it back gives the same double."""
    return F.array_join(F.transform(_col(values), lambda v: v.cast("string")), ",")
