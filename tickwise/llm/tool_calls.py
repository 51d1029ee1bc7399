"""Link tool calls to their results, order them, check their arguments and write them as canonical JSON."""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

KEYS = ["conv_id", "call_id"]
#: JSON schema type names and the Python types that fit them.
TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spare white space; halves of a surrogate pair stay escaped, as UTF-8 has none."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda m: f"\\u{ord(m[0]):04x}", text)


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def fits(value: object, kind: str) -> bool:
    """Whether a value has a JSON schema type. Whole numbers such as 1.0 are integers, truth values are no numbers."""
    if kind == "integer" and isinstance(value, float):
        return math.isfinite(value) and value.is_integer()
    return isinstance(value, TYPES[kind]) and not (isinstance(value, bool) and kind in ("integer", "number"))


def argument_errors(value: object, schema: object, place: str = "") -> list[str]:
    """What is wrong with a value by a JSON schema: ``type``, ``enum``, ``const``, ``properties``, ``required``, ``additionalProperties`` and ``items``.

    Keywords that hold something of a wrong form, and those not listed, allow everything.
    """
    name = place or "arguments"
    if schema is False:
        return [f"unknown {name}"]
    if not isinstance(schema, dict):
        return []

    def rule(key: str, form: type, default: object) -> object:
        return schema[key] if isinstance(schema.get(key), form) else default

    kinds = schema.get("type")
    kinds = [k for k in (kinds if isinstance(kinds, list) else [kinds]) if isinstance(k, str) and k in TYPES]
    if kinds and not any(fits(value, k) for k in kinds):
        return [f"{name} is no {' or '.join(kinds)}"]
    errors = []
    choices = [schema["const"]] if "const" in schema else rule("enum", list, None)
    if choices is not None and canonical(value) not in map(canonical, choices):
        errors.append(f"{name} is none of the allowed values")
    if isinstance(value, dict):
        known, others = rule("properties", dict, {}), schema.get("additionalProperties", True)
        below = f"{place}." if place else ""
        errors += [f"missing {below}{key}" for key in rule("required", list, []) if isinstance(key, str) and key not in value]
        for key, part in value.items():
            errors += argument_errors(part, known.get(key, others), below + key)
    if isinstance(value, list):
        for i, part in enumerate(value):
            errors += argument_errors(part, schema.get("items", True), f"{place}[{i}]")
    return sorted(errors)


def _check(tool: pd.Series, arguments: pd.Series, schema: pd.Series) -> pd.DataFrame:
    rules, rows = {}, []
    for text in schema.dropna().unique():
        try:
            rules[text] = json.loads(text)
        except (ValueError, RecursionError):
            rules[text] = None
    for name, text, schema_text in zip(tool, arguments, schema):
        try:
            value = json.loads(text or "{}", parse_constant=_no_number)
            written = canonical(value)
        except ValueError:
            rows.append((None, ["arguments are no JSON"]))
            continue
        except RecursionError:
            rows.append((None, ["arguments are nested too deeply"]))
            continue
        if not isinstance(schema_text, str):
            errors = [f"unknown tool {name}"]
        elif not isinstance(rules[schema_text], (dict, bool)):
            errors = [f"schema of {name} is broken"]
        else:
            errors = argument_errors(value, {"type": "object"}) or argument_errors(value, rules[schema_text])
        rows.append((written, [re.sub("[\ud800-\udfff]", "�", e) for e in errors]))
    return pd.DataFrame(rows, columns=["arguments", "errors"])


def _reach(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Where each call's chain of single needs ends: ``to``, after ``steps``, a call with ``end`` needs (none or several).

    Every round doubles the part of the chain that a call looks past. Calls in or behind a circle of single needs keep
    a null ``end``: once a round finds no further ends, only those are left.
    """
    first = needs.groupBy(KEYS).agg(F.count("*").alias("n"), F.min("need").alias("need"))
    one = F.col("n") == 1
    reach = stored(calls.select(KEYS).join(first, KEYS, "left").select(
        *KEYS, F.when(one, F.col("need")).otherwise(F.col("call_id")).alias("to"), F.when(one, 1).otherwise(0).cast("long").alias("steps"),
        F.when(one, None).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("end"),
    ), "reach")
    left = None
    while (now := reach.where("end is null").count()) and now != left:
        left = now
        further = reach.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("next"), F.col("steps").alias("more"), F.col("end").alias("last"))
        moved = reach.where("end is null").join(further, ["conv_id", "to"]).select(*KEYS, F.col("next").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), F.col("last").alias("end"))
        reach = stored(reach.where("end is not null").union(moved), "reach")
    return reach


def _levels(calls: DataFrame) -> DataFrame:
    """The length of the longest chain of calls that each call waits for; calls in or behind a circle have none.

    Only calls with several needs are settled round by round, each as soon as all its needs are. A round joins what the
    round before has settled, and adds its own to one table.
    """
    needs = calls.select(*KEYS, F.explode(F.array_distinct("needs")).alias("need"))
    needs = stored(needs.join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"), "needs")
    reach = _reach(calls, needs)
    done = reach.where("end = 0").select(*KEYS, F.col("steps").alias("level"))
    several = reach.where("end > 1 and steps = 0").select(KEYS)
    if several.isEmpty():
        return done
    target = reach.select("conv_id", F.col("call_id").alias("need"), "to", (F.col("steps") + 1).alias("steps"), "end")
    waits = stored(needs.join(several, KEYS, "left_semi").join(target, ["conv_id", "need"]).drop("need"), "waits")
    settled = F.coalesce(F.col("end") == 0, F.lit(False))
    open_ = stored(waits.groupBy(KEYS).agg(F.count_if(~settled).alias("missing"), F.coalesce(F.max(F.when(settled, F.col("steps"))), F.lit(0)).alias("level")), "open")
    rounds = []
    while not (new := open_.where("missing = 0")).isEmpty():
        rounds += new.inputFiles()
        found = waits.where("end > 1").join(new.select("conv_id", F.col("call_id").alias("to"), "level"), ["conv_id", "to"])
        found = found.groupBy(KEYS).agg(F.count("*").alias("n"), F.max(F.col("steps") + F.col("level")).alias("best"))
        open_ = stored(open_.where("missing > 0").join(found, KEYS, "left").select(
            *KEYS, (F.col("missing") - F.coalesce("n", F.lit(0))).alias("missing"), F.greatest("level", "best").alias("level")
        ), "open")
    if not rounds:
        return done
    ends = calls.sparkSession.read.schema(open_.schema).parquet(*rounds).where("missing = 0").select("conv_id", F.col("call_id").alias("to"), F.col("level").alias("before"))
    behind = reach.where("end > 1").join(ends, ["conv_id", "to"]).select(*KEYS, (F.col("steps") + F.col("before")).alias("level"))
    return done.union(behind)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or result, joined by conversation and identifier.

    ``calls``: ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON text), ``needs`` (ids of the calls whose results
    it uses); ``results``: ``conv_id``, ``call_id``, ``content``; ``schemas``: ``tool``, ``schema`` (a JSON schema of the
    arguments). Returns ``level`` (sorting a conversation by level, turn and call_id puts each call behind those it
    needs; null in a circle), ``status`` (``linked``, ``no result`` or ``no call``), ``errors`` and ``json``, the canonical form.

    Needs that name no call of the conversation are ignored. Where an identifier repeats, the earliest call and the
    first content by text count. Rows without an identifier are left out. Null arguments count as none. Arguments that are no
    JSON, or nested too deeply to read, are written as null; errors name the place in the arguments.
    """
    calls = calls.dropna(subset=KEYS).groupBy(KEYS).agg(F.min(F.struct("turn", "tool", "arguments", "needs")).alias("c")).select(*KEYS, "c.*")
    calls = stored(calls, "calls")
    results = results.dropna(subset=KEYS).groupBy(KEYS).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    schemas = schemas.groupBy("tool").agg(F.min("schema").alias("schema"))
    checked = calls.join(schemas, "tool", "left").withColumn(
        "checked", F.pandas_udf(_check, "arguments string, errors array<string>")("tool", "arguments", "schema")
    ).select(*KEYS, "turn", "tool", "checked.*", F.lit(True).alias("called"))
    linked = checked.join(_levels(calls), KEYS, "left").join(results, KEYS, "full")
    status = F.when(F.col("called").isNull(), "no call").when(F.col("answered").isNull(), "no result").otherwise("linked")

    def write(ids: pd.Series, tools: pd.Series, arguments: pd.Series, contents: pd.Series) -> pd.Series:
        return pd.Series([
            f'{{"arguments":{a or "null"},"id":{canonical(i)},"name":{canonical(t)},"result":{canonical(c)}}}'
            for i, t, a, c in zip(ids, tools, arguments, contents)
        ], dtype=object)

    text = F.pandas_udf(write, "string")("call_id", "tool", "arguments", "content")
    return linked.select(*KEYS, "level", "turn", "tool", status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), text.alias("json"))
