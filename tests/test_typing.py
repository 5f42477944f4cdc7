"""Field reading and casts on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import USERS, raw_df, record
from keelson.functions import casts, payload
from keelson.functions.lenient import lenient_json
from keelson.functions.payload import read_fields_py
from keelson.operators.typing import type_records


def test_reader_keeps_numbers_as_written_and_keys_in_order():
    ok, vals = read_fields_py(
        '{"a":1.0000000000000001,"b":{"y":1,"x":2.50},"c":7.0,"d":1e3,"e":"x\\ty","f":true,'
        '"g":null,"h":[1, 2 ,{"k":"v"}],"i":12345678901234567890123456789012345678901234}',
        [(n, False) for n in "abcdefghiz"])
    assert ok
    assert vals == [
        ("1.0000000000000001", "n"), ('{"y":1,"x":2.50}', "o"), ("7.0", "n"), ("1e3", "n"),
        ("x\ty", "s"), ("true", "b"), (None, None), ('[1,2,{"k":"v"}]', "a"),
        ("12345678901234567890123456789012345678901234", "n"), (None, None)]


@pytest.mark.parametrize("text", ["{a: 1}", "{'a': 1}", '{"a": 1} trailing', '{"a":', "[1]", "NaN",
                                  '{"a": NaN}', "", None])
def test_reader_is_strict(text):
    ok, vals = read_fields_py(text, [("a", False)])
    assert not ok and vals == [(None, None)]


def test_reader_json_mode_quotes_strings():
    assert read_fields_py('{"a":"foo","b":"q\\"t"}', [("a", True), ("b", True)])[1] == [
        ('"foo"', "s"), ('"q\\"t"', "s")]


def _apply(spark, fn, values, ddl="t string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_integer(spark):
    got = _apply(spark, casts.to_integer, ["41", "-1", "0.1", "38.5", "true", '{"a":1}', "9223372036854775807",
                                           "9223372036854775808", "forty", " 7", "1e3", None])
    assert got == [41, -1, None, None, None, None, 9223372036854775807, None, None, None, None, None]


def test_wide_integer(spark):
    got = _apply(spark, casts.to_wide_integer, ["12.7", "-0.5", "-12.7", "0.1", "9" * 38, "9" * 39,
                                                "1" * 43, "abc", "1e3", "-"])
    assert got == [Decimal(12), Decimal(0), Decimal(-12), Decimal(0), Decimal("9" * 38), None, None,
                   None, None, None]


def test_number_and_decimal(spark):
    vals = ["1.5e3", "0.0000000000001", "1.0000000000000001", "12.50", "NaN", "Infinity", "1,5", "-",
            "n/a", "1e400", "+3"]
    assert _apply(spark, casts.to_number, vals) == [1500.0, 1e-13, 1.0, 12.5, None, None, None, None,
                                                    None, None, 3.0]
    dec = _apply(spark, lambda c: casts.to_decimal(c, 38, 18), ["1.0000000000000001", "1.0000000000000000005",
                                                                 "-1.0000000000000000005", "1e3", "NaN",
                                                                 "123456789012345678901"])
    assert dec == [Decimal("1.000000000000000100"), Decimal("1.000000000000000001"),
                   Decimal("-1.000000000000000001"), Decimal("1000.000000000000000000"), None, None]


def test_boolean(spark):
    got = _apply(spark, casts.to_boolean, ["true", "TRUE", " yes ", "Y", "on", "1", "false", "F", "no",
                                           "off", "0", "abc", "1.0", "\ttrue\n"])
    assert got == [True] * 6 + [False] * 5 + [None, None, True]


def test_timestamp(spark):
    utc = dt.timezone.utc
    got = _apply(spark, lambda c: F.unix_micros(casts.to_timestamp(c)), [
        "2021-03-04T00:00:00+02:00", "2021-03-04", "2021-03-04 05:06:07.5", "12:30:00", "2021",
        "2021-02-30", "-2020-01-02T00:00:00Z", "1751128672", "2025-06-30T10:11:12.Z"])
    expect = [dt.datetime(2021, 3, 3, 22, tzinfo=utc), dt.datetime(2021, 3, 4, tzinfo=utc),
              dt.datetime(2021, 3, 4, 5, 6, 7, 500000, tzinfo=utc)]
    assert got[:3] == [int(e.timestamp() * 1_000_000) for e in expect]
    assert got[3:] == [None] * 6


def test_lenient_normalize(spark):
    vals = ["{id: 1, name: 'O\\'Neil'}", "{'a': [1, 'x']}", '{"a": 1} trailing words', '{"a": 1',
            '  {"a": 2}  ', "not json", None, '{"a":1}] trailing words', '{"a":1}, 2']
    got = _apply(spark, lenient_json, vals)
    assert got[0] == '{"id":1,"name":"O\'Neil"}' and got[1] == '{"a":[1,"x"]}'
    assert got[2] is None and got[3] is None and got[4] == '{"a":2}' and got[5:] == [None] * 4


@pytest.mark.parametrize("payload,column,value,failed", [
    ("{id: 8, age: 'seven'}", "age", None, True),
    ("{id: 8, age: '0042'}", "age", 42, False),
    ("{id: 8, age: [3]}", "age", None, True),
    ("{id: 8, ltv: '3,5'}", "ltv", None, True),
    ("{id: 8, updated_at: '2031-13-01'}", "updated_at", None, True),
    ("{id: 8, address: 77}", "address", "77", False),
])
def test_a_bad_value_is_null_and_named_in_the_errors(spark, payload, column, value, failed):
    raw = raw_df(spark, [record("r", "{}", 0)]).withColumn("_data", lenient_json(F.lit(payload)))
    [typed] = type_records(raw, USERS).collect()
    assert typed["id"] == 8 and typed[column] == value
    assert list(typed["_meta"]["errors"]) == ([f"Problem with `{column}`"] if failed else [])


def test_strict_json_rejects_plain_values(spark):
    rows = [record("r1", {"id": 1, "address": "plain"}, 0), record("r2", {"id": 2, "address": [1]}, 0)]
    typed = {r["id"]: r for r in type_records(raw_df(spark, rows), USERS, reparse=True).collect()}
    assert typed[1]["address"] is None and list(typed[1]["_meta"]["errors"]) == ["Problem with `address`"]
    assert typed[2]["address"] == "[1]"


@pytest.mark.parametrize("cast,text", [
    (casts.to_integer, "41"), (casts.to_wide_integer, "41"), (casts.to_number, "4.1"), (lambda c: casts.to_decimal(c, 38, 18), "4.1"),
    (casts.to_timestamp, "2031-05-01"), (casts.to_landed_timestamp, "2031-05-01 10:11:12")])
def test_a_final_line_break_is_not_ignored(spark, cast, text):
    assert [v is None for v in _apply(spark, cast, [text, text + "\n"])] == [False, True]


def test_string_column_keeps_everything(spark):
    long_name = "Á" * 20000
    rows = [record("a", {"id": 1, "first_name": " \tMiXed "}, 1), record("b", {"id": 2, "first_name": 1517}, 2),
            record("c", {"id": 3, "first_name": {"z": 1, "a": 2}}, 3), record("d", {"id": 4, "first_name": ""}, 4),
            record("e", {"id": 5, "first_name": long_name}, 5)]
    typed = {r["id"]: r["first_name"] for r in type_records(raw_df(spark, rows), USERS).collect()}
    assert typed == {1: " \tMiXed ", 2: "1517", 3: '{"z":1,"a":2}', 4: "", 5: long_name}


def test_read_values_are_text_without_attributes():
    _, values, _ = payload.read_batch(['{"id": 1.50, "address": {"zip": 7, "city": "x", "more": null}}'], [("id", False), ("address", True)])
    assert values == [["1.50"], ['{"zip":7,"city":"x","more":null}']] and not any(hasattr(v[0], "__dict__") for v in values)
