"""Reading declared fields out of JSON payload text.

Spark's JSON readers (``from_json``, ``get_json_object``, variant) normalise
numbers on the way in: ``1.0000000000000001`` becomes ``1.0``, ``1e3``
becomes ``1000.0`` and ``14.00`` becomes ``14.0``.  Typing rules are defined
on the text *as written*, so the field reader below parses each payload once
with Python's strict JSON scanner, keeping number tokens verbatim, and returns
only the requested top-level fields.  It runs as an Arrow-batched pandas UDF;
everything downstream (casts, error lists, ranking) is native Spark.

For each field the reader returns two strings:

* the value text: a JSON string's characters, else the value's compact JSON
  text (object keys in payload order, numbers as written); with
  ``as_json=True`` a string is returned as JSON text too (``"foo"``);
* the kind: ``s`` string, ``n`` number, ``b`` boolean, ``o`` object,
  ``a`` array; NULL when the field is absent or JSON ``null``.

``ok`` is true when the payload is one strict JSON object.  Otherwise all
fields are NULL.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf


class _Number(str):
    """A JSON number token, kept exactly as written."""

    __slots__ = ()  # one is made for every number, so it has no room for attributes


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


# The reader runs in executors' Python workers.  Shipping this module with
# the function (pickled by value) means executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _decoder() -> json.JSONDecoder:
    """A strict decoder keeping number tokens as written (made per batch: the
    C scanner inside cannot travel with the pickled function)."""
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


# Characters a JSON string cannot hold as they are.
_NEEDS_ESCAPE = re.compile(r'["\\\x00-\x1f]')


def _quote(s: str) -> str:
    if _NEEDS_ESCAPE.search(s) is None:
        return '"' + s + '"'
    return json.dumps(s, ensure_ascii=False)


_WORDS = {True: "true", False: "false", None: "null"}


class _Text(str):
    """JSON text that is ready to be written."""


def _flat_object(v: dict) -> str | None:
    """Compact JSON text of an object that holds no others and no arrays; None for one that does."""
    parts = []
    for k, x in v.items():
        t = type(x)
        if t is dict or t is list:
            return None
        parts.append(f"{_quote(k)}:{_quote(x) if t is str else x if t is _Number else _WORDS[x]}")
    return "{" + ",".join(parts) + "}"


def _dump(v) -> str:
    """Compact JSON text: keys in payload order, numbers as written, any depth."""
    flat = _flat_object(v) if type(v) is dict else None
    if flat is not None:
        return flat
    out, todo = [], [v]
    while todo:
        v = todo.pop()
        t = type(v)
        if t is _Number or t is _Text:
            out.append(str.__str__(v))
        elif t is str:
            out.append(_quote(v))
        elif t is dict:
            parts = [_Text("{")]
            for k, x in v.items():
                parts += [_Text(_quote(k) + ":"), x, _Text(",")]
            todo += reversed([*(parts[:-1] if v else parts), _Text("}")])
        elif t is list:
            parts = [_Text("[")]
            for x in v:
                parts += [x, _Text(",")]
            todo += reversed([*(parts[:-1] if v else parts), _Text("]")])
        else:
            out.append(_WORDS[v])
    return "".join(out)


def _strings(values: list) -> pa.Array:
    """Arrow strings; half of a surrogate pair, as a cut-off emoji leaves, becomes U+FFFD."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        whole = (v and v.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace") for v in values)
        return pa.array(list(whole), pa.string())


_KINDS = {type(None): None, _Number: "n", str: "s", bool: "b", dict: "o", list: "a"}
# Values that are their own text: always, and where strings are not wanted as JSON.
_READY = frozenset([type(None), _Number])
_PLAIN = _READY | {str}


def _kind(v) -> str | None:
    return _KINDS[type(v)]


def read_batch(texts: list, fields: Sequence[tuple[str, bool]]):
    """Read fields from a batch of payloads: (ok list, [values, kinds] per field)."""
    decode = _decoder().decode
    names, absent = [name for name, _ in fields], (None,) * len(fields)
    ok, rows = [], []
    for text in texts:
        try:
            obj = None if text is None else decode(text)
        except (ValueError, RecursionError):
            obj = None
        found = type(obj) is dict
        ok.append(found)
        rows.append(tuple(map(obj.get, names)) if found else absent)
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    kinds = [[_KINDS[type(v)] for v in column] for column in columns]
    values = []
    for column, (_, as_json) in zip(columns, fields):
        ready = _READY if as_json else _PLAIN
        values.append([v if type(v) in ready else _dump(v) for v in column])
    return ok, values, kinds


def read_fields_py(text: str | None, fields: Sequence[tuple[str, bool]]):
    """The reader on one payload: (ok, [(value, kind), ...])."""
    ok, values, kinds = read_batch([text], fields)
    return ok[0], [(v[0], k[0]) for v, k in zip(values, kinds)]


def reader_schema(n: int) -> T.StructType:
    fs = [T.StructField("ok", T.BooleanType(), False)]
    for i in range(n):
        fs += [T.StructField(f"v{i}", T.StringType()), T.StructField(f"k{i}", T.StringType())]
    return T.StructType(fs)


def field_reader(fields: Sequence[tuple[str, bool]]):
    """An Arrow UDF mapping payload text to ``struct<ok, v0, k0, v1, k1, ...>``.

    Batches arrive and leave as Arrow arrays, with no pandas conversion.
    """
    fields = tuple((str(n), bool(j)) for n, j in fields)
    n = len(fields)
    names = ["ok"] + [f"{p}{i}" for i in range(n) for p in ("v", "k")]

    @arrow_udf(reader_schema(n))
    def read_payload_fields(data: pa.Array) -> pa.Array:
        ok, values, kinds = read_batch(data.to_pylist(), fields)
        arrays = [pa.array(ok, pa.bool_())]
        for v, k in zip(values, kinds):
            arrays += [_strings(v), pa.array(k, pa.string())]
        return pa.StructArray.from_arrays(arrays, names=names)

    return read_payload_fields


def read_fields(data: Column, fields: Sequence[tuple[str, bool]]) -> Column:
    """Column of ``struct<ok, v0, k0, ...>`` for the given (field, as_json) pairs."""
    return field_reader(fields)(data)


def keep_fields(data: Column, names: Sequence[str]) -> Column:
    """Each payload reduced to the named top-level fields, with their values as written.

    Absent fields stay absent and JSON null stays null.  Text that is no JSON object
    becomes an empty one."""
    wanted = frozenset(names)

    def keep(texts: pa.Array) -> pa.Array:
        decode, out = _decoder().decode, []
        for text in texts.to_pylist():
            try:
                obj = decode(text)
            except (TypeError, ValueError, RecursionError):
                obj = None
            out.append(_dump({k: v for k, v in obj.items() if k in wanted} if type(obj) is dict else {}))
        return _strings(out)

    return arrow_udf(keep, T.StringType())(data)


_NUMERAL = re.compile(r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]{1,18}))?")


def _value(number: str) -> _Number:
    """A numeral by its value alone: ``1.50`` and ``15e-1`` become one text."""
    found = _NUMERAL.fullmatch(number)
    if not found:
        return _Number(number)
    sign, whole, part, power = found.groups("")
    digits = (whole + part).lstrip("0")
    kept = digits.rstrip("0")
    return _Number(f"{sign}{kept}e{int(power or 0) - len(part) + len(digits) - len(kept)}" if kept else "0")


def canonical_json(data: Column) -> Column:
    """JSON text by which equal values are equal texts: keys in order, numbers by value.

    Text that is not JSON, or is nested too deeply to read, stays as it is."""
    def canonical(texts: pa.Array) -> pa.Array:
        ordered = lambda pairs: dict(sorted(dict(pairs).items()))
        decode = json.JSONDecoder(parse_float=_value, parse_int=_value, parse_constant=_reject_constant, object_pairs_hook=ordered).decode
        out = []
        for text in texts.to_pylist():
            try:
                out.append(_dump(decode(text)))
            except (TypeError, ValueError, RecursionError):
                out.append(text)
        return _strings(out)

    return arrow_udf(canonical, T.StringType())(data)


# Kinds of JSON values, as reports name them.
KIND_NAMES = {"s": "string", "n": "number", "b": "boolean", "o": "object", "a": "array", None: "null"}


def all_fields(data: Column) -> Column:
    """Every top-level field of each payload with its kind, declared or not: ``array<struct<field, kind>>`` in order of names.

    Text that is no JSON object has no fields."""
    def fields(texts: pa.Array) -> pa.Array:
        decode, out = _decoder().decode, []
        for text in texts.to_pylist():
            try:
                obj = decode(text)
            except (TypeError, ValueError, RecursionError):
                obj = None
            out.append([{"field": k.encode("utf-8", "replace").decode(), "kind": KIND_NAMES[_kind(v)]} for k, v in sorted(obj.items())] if type(obj) is dict else [])
        return pa.array(out, pa.list_(pa.struct([("field", pa.string()), ("kind", pa.string())])))

    return arrow_udf(fields, "array<struct<field:string,kind:string>>")(data)
