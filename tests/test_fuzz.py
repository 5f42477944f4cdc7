"""Generated values: casts and the payload reader against the row-by-row model."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from keelson.functions import casts
from keelson.functions.payload import read_fields_py

PIECES = ["0", "1", "7", "9", "-", "+", ".", "e", "E", "00", "12", "38", "2025", "-06-", "T", " ", ":",
          "Z", "+05:30", "-05:00", "59", "60", "31", "02-29", "true", "NaN", "yes", "Off", "\t", "\n", ".1234567", "1e400",
          "9223372036854775807", "9223372036854775808", "123456789012345678901234567890123456789"]


def texts(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(1, 6))))
    out += ["2025-06-30", "2025-06-30T10:11:12", "2025-06-30 10:11:12.123456", "2024-02-29T23:59:59+01:00",
            "2023-02-29", "12.7", "-0.5", "1.5e3", "0.0000000000001", "1.0000000000000001"]
    return out


def to_micros(t):
    return None if t is None else int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds()) * 1_000_000 + t.microsecond


CASES = [
    ("integer", casts.to_integer, brute.t_integer),
    ("wide_integer", casts.to_wide_integer, brute.t_wide),
    ("number", casts.to_number, brute.t_number),
    ("decimal", lambda c: casts.to_decimal(c, 38, 18), brute.t_decimal),
    ("boolean", casts.to_boolean, brute.t_boolean),
    ("timestamp", lambda c: F.unix_micros(casts.to_timestamp(c)), lambda s: to_micros(brute.t_timestamp(s))),
]


@pytest.mark.parametrize("name,cast,model", CASES, ids=[c[0] for c in CASES])
def test_casts_agree_with_model(spark, name, cast, model):
    values = texts(sum(map(ord, name)), 3000) + texts(7, 3000)
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(cast(F.col("t"))).collect()]
    bad = [(v, g, model(v)) for v, g in zip(values, got) if g != model(v)]
    assert not bad, bad[:10]


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**40, 10**40)
    | st.floats(allow_nan=False, allow_infinity=False) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=4), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from(["id", "age", "x", "é"]), json_values, max_size=4),
       st.sampled_from([None, 0, 2]))
def test_reader_agrees_with_model(obj, indent):
    text = json.dumps(obj, indent=indent, ensure_ascii=False)
    fields = [("id", False), ("age", True), ("x", False), ("é", False), ("missing", False)]
    ok, vals = read_fields_py(text, fields)
    assert ok
    parsed = brute.loads(text)
    for (name, as_json), (value, kind) in zip(fields, vals):
        expect = brute.json_of(parsed, name) if as_json else brute.text_of(parsed, name)
        assert value == expect
        assert kind == brute.kind_of(parsed, name)
        if kind in ("o", "a"):
            assert json.loads(value) == obj[name]
