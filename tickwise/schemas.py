"""Explicit schemas of the input tables and the state tables.

Reading with a fixed schema keeps types stable (a partition column such as ``ts``
would otherwise be inferred as a number) and lets the scan prune columns.
"""

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_VEC = T.ArrayType(T.DoubleType())


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLAN = _struct(("job_id", _L), ("target_num", _L), ("num", _L), ("ds", _S), ("hh", _I), ("mm", _I))
REPAIRED_PLAN = T.StructType([*PLAN.fields, T.StructField("filled", T.BooleanType())])
SEGMENT_CONFIG = _struct(("config", _S))
CONSUMPTION = _struct(
    ("job_id", _L), ("iscons", _L), ("consumed_uv_num", _L), ("ds", _S), ("hh", _I), ("mm", _I)
)
TEMPLATE_CATALOG = _struct(
    ("id", _L), ("main_template_infor", _S), ("sub_template_infor", _S), ("ts", _S)
)
FEEDBACK = _struct(
    ("impression_id", _L),
    ("template_id", _S),
    ("feature", _S),
    ("is_clicked", _L),
    ("event_time", T.TimestampNTZType()),
    ("ts", _S),
)
MODEL_TEXT = _struct(
    ("template_id", _S), ("param_a", _S), ("param_ani", _S), ("param_b", _S), ("param_theta", _S),
    ("ts", _S),
)

BWK_STATE = _struct(
    ("job_id", _L), ("need_sent_cnt", _L), ("theta", _D), ("epsilon", _D), ("dual", _D),
    ("iscons", _L), ("ts", _S),
)
PID_STATE = _struct(("job_id", _L), ("dual", _D), ("p_t", _L), ("d_t", _L), ("iscons", _L), ("ts", _S))
MODEL_STATE = _struct(
    ("template_id", _S), ("param_a", _VEC), ("param_ani", _VEC), ("param_b", _VEC),
    ("param_theta", _VEC), ("ts", _S),
)

#: Sums of one arm's impressions in one batch tick.
BATCH_SUMS = _struct(("template_id", _S), ("ts", _S), ("n", _L), ("gram", _VEC), ("b", _VEC))

INGESTED_FEEDBACK = _struct(
    ("impression_id", _L), ("template_id", _S), ("f1", _D), ("f2", _D), ("clicked", _I), ("event_time", T.TimestampNTZType()),
    ("ts", _S), ("valid", T.BooleanType()),
)

TABLES = {
    "allocation_plan": PLAN,
    "pacing_plan": PLAN,
    "segment_config": SEGMENT_CONFIG,
    "consumption": CONSUMPTION,
    "bwk_prior": BWK_STATE,
    "pid_prior": PID_STATE,
    "template_catalog": TEMPLATE_CATALOG,
    "feedback": FEEDBACK,
    "model_text": MODEL_TEXT,
}
