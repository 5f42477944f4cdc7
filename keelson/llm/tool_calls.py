"""Linking the tool calls in chats with their results.

A chat log holds calls (a tool's name and JSON arguments under an identifier)
and, later or elsewhere, results under the same identifier.  Each call is
joined with its result, checked against the tool's schema, placed in an order in
which every call follows the calls whose results it uses, and written as
canonical JSON, so equal calls are equal texts.

Arguments refer to an earlier call's result as ``{"$result": "<call id>"}``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace

REFERENCE = "$result"

_KINDS = {
    "string": lambda v: isinstance(v, str), "boolean": lambda v: isinstance(v, bool), "null": lambda v: v is None,
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
    "number": lambda v: isinstance(v, int | float) and not isinstance(v, bool),
    "array": lambda v: isinstance(v, list), "object": lambda v: isinstance(v, dict),
}


def canonical_json(value: Any) -> str:
    """Keys sorted, no spaces, characters as they are; lone surrogates and NaN are not JSON and raise."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _reference(value: Any) -> str | None:
    return value[REFERENCE] if isinstance(value, dict) and len(value) == 1 and isinstance(value.get(REFERENCE), str) else None


def references(value: Any) -> Iterator[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    todo = [value]
    while todo:
        v = todo.pop()
        found = _reference(v)
        if found is not None:
            yield found
        elif isinstance(v, dict | list):
            todo += v.values() if isinstance(v, dict) else v


def problems(value: Any, schema: Mapping, where: str = "arguments") -> Iterator[str]:
    """Where ``value`` breaks a JSON schema of ``type``, ``enum``, ``properties``,
    ``required``, ``additionalProperties`` and ``items``.  References stand for any value."""
    if _reference(value) is not None:
        return
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_KINDS[k](value) for k in kinds):
        yield f"{where}: not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{where}: not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{where}.{k}: missing" for k in schema.get("required", []) if k not in value)
        for k in sorted(value):
            if k in known:
                yield from problems(value[k], known[k], f"{where}.{k}")
            elif not schema.get("additionalProperties", True):
                yield f"{where}.{k}: not expected"
    elif isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            yield from problems(v, schema["items"], f"{where}[{i}]")


def _checker(schemas: Mapping[str, Mapping]):
    kind = pa.struct([("arguments_json", pa.string()), ("uses", pa.list_(pa.string())), ("problems", pa.list_(pa.string()))])

    def check(names: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = []
        for name, text in zip(names.to_pylist(), arguments.to_pylist(), strict=True):
            try:
                value = json.loads(text or "")
                row = {"arguments_json": canonical_json(value), "uses": sorted(set(references(value)))}
                schema = schemas.get(name)
                row["problems"] = ["unknown tool"] if schema is None else list(problems(value, schema))
            except (ValueError, RecursionError):
                row = {"arguments_json": None, "uses": [], "problems": ["arguments are not JSON"]}
            rows.append(row)
        return pa.array(rows, kind)

    return check


def _line(*columns: pa.Array) -> pa.Array:
    def line(call_id, name, arguments, result, linked) -> str:
        call = {"id": call_id, "name": name, "arguments": None if arguments is None else json.loads(arguments)}
        return canonical_json(call | ({"result": result} if linked else {}))

    return pa.array([line(*r) for r in zip(*[c.to_pylist() for c in columns], strict=True)], pa.string())


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call: ``conv_id, call_id, name, level, status, problems, json``.

    ``calls`` has ``conv_id, call_id, turn, name, arguments`` (JSON text) and
    ``results`` has ``conv_id, call_id, turn, content``.  ``level`` is 0 for a
    call that uses no other's result, and else one more than the highest level
    it uses: ordering a chat by ``level, turn, call_id`` puts every call after
    those it needs.  ``status`` is the first that holds of:

    * ``invalid``: the arguments are not JSON or break the schema (see ``problems``);
    * ``unresolved``: it uses a call that does not exist, or that waits for it in
      turn; its ``level`` is NULL;
    * ``pending``: there is no result in this or a later turn;
    * ``linked``.

    Identifiers belong to one chat.  Of repeated calls or results of one
    identifier the first by turn counts, then the smallest text.  Calls without
    a chat or an identifier, and results without a call, are left out.  Other
    columns are not read, and empty tables give an empty result."""
    work = Workspace(calls.sparkSession, "tool-calls")
    key = ["conv_id", "call_id"]

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        best = F.min(F.struct(*[F.struct(F.col(c).isNull(), F.col(c)).alias(c) for c in ("turn", *columns)])).alias("best")
        return (rows.where("conv_id is not null and call_id is not null").groupBy(*key).agg(best)
                .select(*key, *[F.col(f"best.{c}.{c}").alias(c) for c in ("turn", *columns)]))

    checked = F.arrow_udf(_checker(schemas), "struct<arguments_json:string,uses:array<string>,problems:array<string>>")
    asked = work.keep(first(calls, "name", "arguments").withColumn("checked", checked("name", "arguments"))
                      .select(*key, "turn", "name", "checked.*"), "calls")
    answered = work.keep(first(results, "content").select(*key, F.col("turn").alias("answered"), "content"), "results")

    uses = work.keep(asked.select(*key, F.explode("uses").alias("used")), "uses")
    levels = _levels(asked.select(*key), uses, work)
    linked = F.col("answered").isNotNull() & (F.col("answered") >= F.coalesce("turn", F.col("answered")))
    status = (F.when(F.size("problems") > 0, "invalid").when(F.col("level").isNull(), "unresolved")
              .when(~F.coalesce(linked, F.lit(False)), "pending").otherwise("linked"))
    return (asked.join(answered, key, "left").join(levels, key, "left")
            .select(*key, "name", "level", status.alias("status"), "problems",
                    F.arrow_udf(_line, "string")("call_id", "name", "arguments_json", "content", F.coalesce(linked, F.lit(False))).alias("json")))


def _levels(calls: DataFrame, uses: DataFrame, work: Workspace) -> DataFrame:
    """``conv_id, call_id, level``, one level of all chats in each round.

    Calls in a circle, and calls that use a missing one, never get a level."""
    key = ["conv_id", "call_id"]
    known = work.keep(calls.join(uses, key, "left_anti").withColumn("level", F.lit(0)), "levels")
    fresh, waiting, level = known, uses, 0
    while not fresh.isEmpty():
        level += 1
        done = fresh.select("conv_id", F.col("call_id").alias("used"))
        left = work.keep(waiting.join(done, ["conv_id", "used"], "left_anti"), "waiting")
        fresh = work.keep(waiting.select(*key).distinct().join(left.select(*key).distinct(), key, "left_anti")
                          .withColumn("level", F.lit(level)), "levels")
        known, waiting = known.unionByName(fresh), left
    return known
