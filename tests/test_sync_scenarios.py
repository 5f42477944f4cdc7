"""Syncs over small hand-built change logs: inserts, updates, bad values, deletes."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import BASE, MEMBERSHIPS, USERS, by_key, raw_df, record
from keelson.operators.validate import MissingPrimaryKey
from keelson.plans.store import VersionedStore
from keelson.plans.sync import StreamTables, type_and_dedupe


def cursor(day: int, second: int) -> str:
    return (BASE + dt.timedelta(days=day - 1, seconds=second)).strftime("%Y-%m-%dT%H:%M:%SZ")


def user(i, day, second, age="absent", zip_="00000", delete=False):
    p = {"id": i, "first_name": f"name{i}", "address": {"city": "x", "zip": zip_},
         "updated_at": cursor(day, second)}
    if age != "absent":
        p["age"] = age
    if delete:
        p["_cdc_deleted_at"] = True
    return p


def new_tables(spark, scratch, spec=USERS):
    return StreamTables(VersionedStore(spark, f"{scratch}/t"), spec)


def sync(tables, spark, name, rows):
    return tables.sync({name: raw_df(spark, rows)})


def member(user_id, group, month, points="absent", gone=False):
    p = {"user_id": user_id, "group_code": group, "updated_at": f"2031-{month:02d}-15T12:00:00+01:00"}
    if points != "absent":
        p["points"] = points
    return p | ({"_cdc_deleted_at": f"2031-{month:02d}-16"} if gone else {})


def test_a_choir_season_of_memberships(spark, scratch):
    """People join, gain points, leave and come back over four syncs."""
    t = new_tables(spark, scratch, MEMBERSHIPS)

    def state():
        return {(r["user_id"], r["group_code"]): (r["points"] and int(r["points"]), len(r["_meta"]["errors"])) for r in t.final().collect()}

    sync(t, spark, "spring", [record("alto-7", member(7, "alto", 3, 12), 1), record("bass-7", member(7, "bass", 3), 2),
                              record("bass-61", member("61", "bass", 4, "12.9"), 3)])
    assert state() == {(7, "alto"): (12, 0), (7, "bass"): (None, 0), (61, "bass"): (12, 0)}
    sync(t, spark, "summer", [record("left", member(7, "alto", 7, gone=True), 10), record("many", member(61, "bass", 6, "lots"), 11)])
    assert state() == {(7, "bass"): (None, 0), (61, "bass"): (None, 1)}
    # A letter posted in May arrives after the farewell of July.
    sync(t, spark, "autumn", [record("late", member(7, "alto", 5, 80), 20), record("solo", member(3, "solo", 9, 1), 21)])
    assert state() == {(7, "bass"): (None, 0), (61, "bass"): (None, 1), (3, "solo"): (1, 0)}
    sync(t, spark, "winter", [record("again", member(7, "alto", 11, 2), 30), record("again-2", member(7, "alto", 12, 5), 31)])
    assert state()[7, "alto"] == (5, 0) and len(state()) == 4
    assert {r["_raw_id"] for r in t.raw().collect()} == {"again-2", "bass-7", "many", "solo"}
    assert t.raw().where("_loaded_at is null").isEmpty()


def test_late_update_after_delete_stays_deleted(spark, scratch):
    t = new_tables(spark, scratch)
    sync(t, spark, "a", [record("a", user(1, 1, 1, 30), 1)])
    sync(t, spark, "b", [record("b", user(1, 1, 3, delete=True), 2)])
    sync(t, spark, "c", [record("c", user(1, 1, 2, 31), 3)])
    assert t.final().count() == 0
    assert [r["_raw_id"] for r in t.raw().collect()] == ["b"]


@pytest.mark.parametrize("case,order,one_sync,final_ids,raw_ids", [
    ("a", ["del2", "upd1"], False, [], ["del2"]),
    ("b", ["del2", "upd1"], True, [], ["del2"]),
    ("c", ["del1", "ins2"], False, ["ins2"], ["ins2"]),
    ("d", ["del1", "ins2"], True, ["ins2"], ["ins2"]),
])
def test_delete_ordering(spark, scratch, case, order, one_sync, final_ids, raw_ids):
    recs = {
        "del2": user(1, 2, 0, delete=True), "upd1": user(1, 1, 0, 20),
        "del1": user(1, 1, 0, delete=True), "ins2": user(1, 2, 0, 21),
    }
    rows = [record(name, recs[name], i) for i, name in enumerate(order)]
    t = new_tables(spark, scratch)
    if one_sync:
        sync(t, spark, "all", rows)
    else:
        for i, r in enumerate(rows):
            sync(t, spark, f"s{i}", [r])
    assert [r["_raw_id"] for r in t.final().collect()] == final_ids
    assert [r["_raw_id"] for r in t.raw().collect()] == raw_ids


def test_missing_key_fails_before_writing(spark, scratch):
    t = new_tables(spark, scratch)
    rows = [
        record("ok", user(1, 1, 0, 30), 1),
        record("absent", {"first_name": "x"}, 2),
        record("null", {"id": None}, 3),
        record("word", {"id": "abc"}, 4),
        # A payload cut short on purpose.
        record("broken", '{"id": 5, "first_name": ', 5),
    ]
    with pytest.raises(MissingPrimaryKey) as err:
        sync(t, spark, "bad", rows)
    assert err.value.count == 4 and err.value.stream == "users"
    assert t.store.latest_version() is None


def test_key_text_and_number_are_one_key(spark):
    rows = [record("a", {"id": 1, "updated_at": cursor(1, 0)}, 1),
            record("b", {"id": "1", "updated_at": cursor(1, 1)}, 2)]
    final = type_and_dedupe(raw_df(spark, rows), USERS).final.collect()
    assert [(r["id"], r["_raw_id"]) for r in final] == [(1, "b")]


@pytest.mark.parametrize("first,second,winner", [
    ("not-a-date", cursor(1, 0), "second"),
    (cursor(1, 0), "not-a-date", "first"),
])
def test_bad_cursor_loses_to_good(spark, first, second, winner):
    rows = [record("first", {"id": 1, "updated_at": first}, 1),
            record("second", {"id": 1, "updated_at": second}, 2)]
    final = type_and_dedupe(raw_df(spark, rows), USERS).final.collect()
    assert [r["_raw_id"] for r in final] == [winner]


def test_ties_fall_to_extraction_time_then_raw_id(spark):
    rows = [record("b", {"id": 1, "updated_at": cursor(1, 0)}, 1),
            record("a", {"id": 1, "updated_at": cursor(1, 0)}, 2),
            record("y", {"id": 2, "updated_at": cursor(1, 0)}, 5),
            record("z", {"id": 2, "updated_at": cursor(1, 0)}, 5)]
    final = by_key(type_and_dedupe(raw_df(spark, rows), USERS).final.collect(), "id")
    assert final[1]["_raw_id"] == "a" and final[2]["_raw_id"] == "z"


def test_delete_then_empty_sync_then_older_update(spark, scratch):
    t = new_tables(spark, scratch)
    sync(t, spark, "d", [record("d", user(1, 2, 0, delete=True), 1)])
    assert t.sync({}) is None
    sync(t, spark, "u", [record("u", user(1, 1, 0, 20), 2)])
    assert t.final().count() == 0


def test_null_values_and_markers(spark):
    rows = [
        record("nulls", {"id": 1, "age": None, "_cdc_deleted_at": None, "updated_at": cursor(1, 0)}, 1),
        record("false", {"id": 2, "_cdc_deleted_at": False, "updated_at": cursor(1, 0)}, 2),
        record("time", {"id": 3, "_cdc_deleted_at": "2020-01-01T00:00:00Z"}, 3),
    ]
    res = type_and_dedupe(raw_df(spark, rows), USERS)
    final = res.final.collect()
    assert [(r["id"], list(r["_meta"]["errors"])) for r in final] == [(1, [])]
    assert sorted(r["_raw_id"] for r in res.raw.collect()) == ["false", "nulls", "time"]


def test_two_errors_in_column_order(spark):
    rows = [record("r", {"id": 1, "updated_at": "soon", "age": "old"}, 1)]
    final = type_and_dedupe(raw_df(spark, rows), USERS).final.collect()
    assert list(final[0]["_meta"]["errors"]) == ["Problem with `age`", "Problem with `updated_at`"]


def test_repeated_delivery_counts_once(spark):
    r = record("same", user(1, 1, 0, 30), 1)
    res = type_and_dedupe(raw_df(spark, [r, r]), USERS)
    assert res.final.count() == 1 and res.raw.count() == 1


def test_differing_copies_keep_the_greatest_row(spark):
    # Two different records landed under one raw id (made up for the test).
    rows = [record("dup", user(1, 1, 0, 30), 1), record("dup", user(2, 1, 0, 31), 1),
            record("other", user(2, 1, 5, 32), 2)]
    res = type_and_dedupe(raw_df(spark, rows), USERS)
    ids = [r["_raw_id"] for r in res.raw.collect()]
    assert len(ids) == len(set(ids))


def test_composite_key_compares_group_code_exactly(spark):
    rows = [
        record("a", {"user_id": 7, "group_code": "qa", "updated_at": cursor(1, 0)}, 1),
        record("b", {"user_id": "7", "group_code": "QA", "updated_at": cursor(1, 0)}, 2),
        record("c", {"user_id": 7, "group_code": "qa ", "updated_at": cursor(1, 0)}, 3),
        record("d", {"user_id": 7, "group_code": "qa", "updated_at": cursor(1, 1)}, 4),
    ]
    final = by_key(type_and_dedupe(raw_df(spark, rows), MEMBERSHIPS).final.collect(), "user_id", "group_code")
    assert {k: r["_raw_id"] for k, r in final.items()} == {(7, "qa"): "d", (7, "QA"): "b", (7, "qa "): "c"}


def test_rerun_changes_nothing_and_batching_does_not_matter(spark, scratch):
    recs = [record(f"r{i}", user(1 + i % 3, 1 + i % 4, i, 20 + i, delete=(i % 5 == 4)), 10 - i)
            for i in range(10)]
    one = type_and_dedupe(raw_df(spark, recs), USERS)
    expected = sorted((r["id"], r["_raw_id"]) for r in one.final.collect())
    for order in (recs[::-1], recs[3:] + recs[:3]):
        t = StreamTables(VersionedStore(spark, f"{scratch}/{order[0][0]}"), USERS)
        for i in range(0, len(order), 3):
            t.sync({f"b{i}": raw_df(spark, order[i:i + 3])})
        assert sorted((r["id"], r["_raw_id"]) for r in t.final().collect()) == expected
        again = type_and_dedupe(t.raw(), USERS)
        assert sorted((r["id"], r["_raw_id"]) for r in again.final.collect()) == expected
        assert t.sync({}) is None


def test_delete_step_as_a_join_matches_the_flag(spark):
    from keelson.operators.dedupe import (apply_cdc_deletes, apply_cdc_deletes_by_keys, dedupe_latest,
                                          tombstone_keys)
    from keelson.operators.typing import type_records

    recs = [record("a", user(1, 1, 0, 30), 1), record("b", user(1, 2, 0, delete=True), 2),
            record("c", user(2, 1, 0, delete=True), 3), record("d", user(2, 2, 0, 40), 4),
            record("e", user(3, 1, 0, 50), 5)]
    winners = dedupe_latest(type_records(raw_df(spark, recs), USERS), USERS)
    by_flag = sorted(r["_raw_id"] for r in apply_cdc_deletes(winners).collect())
    by_join = sorted(r["_raw_id"] for r in apply_cdc_deletes_by_keys(
        winners.drop("_is_delete"), tombstone_keys(winners, USERS), USERS).collect())
    assert by_flag == by_join == ["d", "e"]


def test_number_precision(spark):
    texts = ["40960000017", "7.250", "-310.75", "0.0000000000001", "1.0000000000000001"]
    rows = [record(f"r{i}", f'{{"id": {i}, "ltv": {t}, "updated_at": "{cursor(1, i)}"}}', i)
            for i, t in enumerate(texts)]
    final = by_key(type_and_dedupe(raw_df(spark, rows), USERS).final.collect(), "id")
    assert [final[i]["ltv"] for i in range(5)] == [40960000017.0, 7.25, -310.75, 1e-13, 1.0]
    exact = by_key(type_and_dedupe(raw_df(spark, rows), USERS.with_decimal("ltv", 38, 18)).final.collect(), "id")
    assert str(exact[4]["ltv"]) == "1.000000000000000100"


def test_one_million_generated_rows_and_a_reload(spark, scratch):
    from pyspark.sql import functions as F

    from keelson.operators.raw import reassign_pending_ids

    n = 1_000_000
    ids = spark.range(n)
    age = F.when(F.col("id") % 100000 == 0, F.lit('"forty"')).otherwise((F.col("id") % 90).cast("string"))
    raw = ids.select(
        F.format_string("r%012d", "id").alias("_raw_id"),
        F.format_string('{"id": %d, "first_name": "n%d", "age": %s, "updated_at": "2020-01-01T00:00:00Z"}',
                        "id", "id", age).alias("_data"),
        F.timestamp_seconds(F.lit(1_600_000_000)).alias("_extracted_at"),
        F.lit(None).cast("timestamp").alias("_loaded_at"),
    )
    raw.write.parquet(f"{scratch}/file")
    landed = spark.read.parquet(f"{scratch}/file")
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    t.sync({"first": landed})
    counts = t.final().agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("_meta.errors") > 0).alias("e")).first()
    assert (counts["n"], counts["e"]) == (n, 10)
    reassign_pending_ids(landed).write.parquet(f"{scratch}/again")
    t.sync({"second": spark.read.parquet(f"{scratch}/again")})
    counts = t.final().agg(F.count(F.lit(1)).alias("n"), F.count_if(F.size("_meta.errors") > 0).alias("e")).first()
    assert (counts["n"], counts["e"]) == (n, 10)
    assert t.raw().count() == n


def test_a_seventh_fraction_digit_is_no_error(spark):
    rows = [record("early", {"id": 1, "updated_at": "2031-05-01T08:00:00.123456Z"}, 2),
            record("late", {"id": 1, "updated_at": "2031-05-01T08:00:00.1234579Z"}, 1)]
    [winner] = type_and_dedupe(raw_df(spark, rows), USERS).final.collect()
    assert winner["_raw_id"] == "late" and winner["updated_at"].microsecond == 123457 and list(winner["_meta"]["errors"]) == []


def test_payloads_that_are_hard_to_write_do_not_stop_a_sync(spark, scratch):
    # Made-up odd payloads: half an emoji, values nested very deeply, and more digits than any number type holds.
    deep = "[" * 900 + "]" * 900
    digits = '{"n":123456789012345678901234567890123456789012345,"x":1.10}'
    rows = [record("cut", r'{"id": 1, "first_name": "cut \ud83d"}', 1), record("deep", f'{{"id": 2, "address": {deep}}}', 2),
            record("digits", f'{{"id": 3, "address": {digits}}}', 3), record("both", r'{"id": 4, "address": {"\ud83d": "\ud83d\ude00"}}', 4)]
    t = new_tables(spark, scratch)
    sync(t, spark, "odd", rows)
    final = by_key(t.final().collect(), "id")
    assert final[1]["first_name"] == "cut \ufffd" and final[2]["address"] == deep and final[3]["address"] == digits
    assert final[4]["address"] == '{"\ufffd":"\U0001f600"}'
