"""Live tables over many syncs: day partitions, id lookups, expiry, erasure, new columns, history."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import re

import pytest

from helpers import UTC, USERS, raw_df, record
from keelson.plans.store import DAY, VersionedStore
from keelson.plans.sync import StreamTables, type_and_dedupe
from keelson.session import LOOKUP_VALUES, configure
from keelson.spec import ColumnSpec

DAY_SECONDS = 86_400


def user(i: int, day: int, **fields):
    """A made-up version of user ``i``, extracted on ``day``."""
    payload = {"id": i, "first_name": f"name {i}", "plan": "pro" if i % 2 else None, "updated_at": f"2020-01-{day + 1:02d}T00:00:00Z"} | fields
    return record(f"{i}-{day}", payload, day * DAY_SECONDS + i)


def expected(spark, rows):
    """What one sync of all rows gives: the raw ids that raw and final hold."""
    result = type_and_dedupe(raw_df(spark, rows), USERS)
    found = ({r["_raw_id"] for r in result.raw.collect()}, {(r["id"], r["_raw_id"]) for r in result.final.collect()})
    result.release()
    return found


def published(tables):
    return {r["_raw_id"] for r in tables.raw().collect()}, {(r["id"], r["_raw_id"]) for r in tables.final().collect()}


@pytest.fixture
def new_tables(spark, scratch):
    configure(spark)
    return lambda name="t", **kw: StreamTables(VersionedStore(spark, f"{scratch}/{name}"), USERS, **kw)


def test_rows_move_to_the_partition_of_their_day(spark, new_tables):
    t = new_tables(buckets=2, by_day=True)
    first = [user(i, i % 4) for i in range(40)]
    t.sync({"first": raw_df(spark, first)})
    before = {name: t.store.parts(name)["folders"] for name in ("raw", "final")}
    assert {c.split("/")[0] for c in before["raw"]} == {"2020-01-01", "2020-01-02", "2020-01-03", "2020-01-04"}
    # One user changes, one is deleted, one comes late, one is new.
    batch = [user(1, 9), user(2, 9, _cdc_deleted_at=True), user(3, 0, age=1), user(77, 9)]
    t.sync({"second": raw_df(spark, batch)})
    assert published(t) == expected(spark, first + batch)
    for name in ("raw", "final"):
        for r in t.store.read(name).select("_extracted_at", "_metadata.file_path").collect():
            assert f"{DAY}={r['_extracted_at'].astimezone(UTC):%Y-%m-%d}/" in r["file_path"]
        after = t.store.parts(name)["folders"]
        assert len([c for c in before[name] if after.get(c) == before[name][c]]) >= 3
    rows = {name: sum(t.store.parts(name)["rows"].values()) for name in ("raw", "final")}
    assert rows == {"raw": t.raw().count(), "final": t.final().count()} == {"raw": 41, "final": 40}
    # A reader that opens the tables anew goes on with the same layout.
    again = StreamTables(VersionedStore(spark, t.store.root), USERS)
    again.sync({"third": raw_df(spark, [user(5, 10)])})
    assert published(again) == expected(spark, first + batch + [user(5, 10)])


def scanned_rows(df) -> int:
    """Rows that the scans of a simple query hand on."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_small_batch_reads_no_ids_but_its_own(spark, new_tables):
    t = new_tables(buckets=8)
    t.sync({"base": raw_df(spark, [user(i, 0) for i in range(4000)])})
    other = raw_df(spark, [(f"{i}-1", *user(i, 1)[1:]) for i in range(50)]).select("_raw_id")
    assert scanned_rows(t.with_raw_ids(t.state(), other)) == 0
    known = raw_df(spark, [user(7, 0)]).select("_raw_id")
    found = t.with_raw_ids(t.state(), known)
    assert 0 < scanned_rows(found) < 1000 and [r["_raw_id"] for r in found.collect()] == ["7-0"]
    many = raw_df(spark, [user(i, 0) for i in range(LOOKUP_VALUES + 5)]).select("_raw_id")
    assert t.with_raw_ids(t.state(), many).count() == LOOKUP_VALUES + 5


def test_hashes_tell_whether_ids_come_again(spark, new_tables):
    t, n = new_tables(buckets=2), LOOKUP_VALUES + 5
    t.sync({"base": raw_df(spark, [user(i, 0) for i in range(n)])})
    stored, ids = t.store.read_stored(t.store.parts("raw")), raw_df(spark, [user(i, 0) for i in range(n)]).select("_raw_id")
    found, cells = t._delivered_again(stored, ids, n)
    assert found.count() == n and cells == {"0", "1"}
    found, cells = t._delivered_again(stored, ids.selectExpr("'new-' || _raw_id AS _raw_id"), n)
    assert found.count() == 0 and cells == set()


def stored_text(root: str) -> str:
    """All text in the data files below a folder, read without any commit."""
    import pyarrow.parquet as pq

    files = [f"{d}/{f}" for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    return "\n".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files)


def test_old_versions_expire_and_kept_ones_stay(spark, new_tables):
    t = new_tables(buckets=4)
    for day in range(5):
        t.sync({f"day={day}": raw_df(spark, [user(i, day) for i in range(day, 40, 5)])})
    before = {v: (t.raw(v).collect(), t.final(v).collect()) for v in (3, 4, 5)}
    assert t.store.expire(keep=3)
    assert {v: (t.raw(v).collect(), t.final(v).collect()) for v in before} == before
    assert t.raw(2) is None and [c["version"] for c in t.store.readable()] == [3, 4, 5]
    assert t.store.expire(keep=3) == [] and t.store.unused() == []
    # Another object did not write these folders: it removes none, but lists what is no longer used.
    other = StreamTables(VersionedStore(spark, t.store.root), USERS)
    assert other.store.expire(keep=1) == [] and len(other.store.unused()) > 0
    assert other.final().count() == 40
    assert other.sync({"day=0": raw_df(spark, [user(0, 0)])}) is None
    other.sync({"day=9": raw_df(spark, [user(0, 9)])})
    assert (0, "0-9") in published(other)[1]


def test_deleted_users_leave_no_personal_data(spark, new_tables, scratch):
    t, plain = new_tables("scrubbed"), new_tables("plain")
    big = '{"id": 1, "first_name": "Erased Name", "ltv": 1.50, "updated_at": "2020-01-05T00:00:00Z", "_cdc_deleted_at": 12345678901234567890.10, "x": [1]}'
    rows = [user(1, 0, first_name="Erased Name"), user(2, 0), record("gone", big, 5 * DAY_SECONDS),
            user(3, 2, updated_at=None, _cdc_deleted_at=True, first_name="Erased Name", age="Erased Name")]
    for target in (t, plain):
        target.sync({"a": raw_df(spark, rows[:2])})
        target.sync({"b": raw_df(spark, rows[2:])})
    assert t.scrub_deletes() == 3 and t.scrub_deletes() is None
    raw = {r["_raw_id"]: r for r in t.raw().collect()}
    assert raw["gone"]["_data"] == '{"id":1,"updated_at":"2020-01-05T00:00:00Z","_cdc_deleted_at":12345678901234567890.10}'
    assert json.loads(raw["3-2"]["_data"]) == {"id": 3, "updated_at": None, "_cdc_deleted_at": True}
    assert raw["2-0"] == next(r for r in plain.raw().collect() if r["_raw_id"] == "2-0")
    assert "Erased Name" in stored_text(f"{scratch}/plain") and "Erased Name" not in stored_text(f"{scratch}/scrubbed")
    later = [user(1, 3), user(3, 1), user(2, 7, _cdc_deleted_at=True), user(1, 8)]
    for target in (t, plain):
        target.sync({"c": raw_df(spark, later)})
    assert t.final().collect() == plain.final().collect()


def test_a_new_column_is_filled_from_kept_records(spark, new_tables):
    t = new_tables()
    rows = [user(i, 0) for i in range(20)] + [user(4, 1, _cdc_deleted_at=True)]
    t.sync({"a": raw_df(spark, rows)})
    before, raw = {r["id"]: r for r in t.final().collect()}, sorted(t.raw().collect())
    wider = dataclasses.replace(USERS, columns=(*USERS.columns, ColumnSpec("plan", "string")))
    old_reader = StreamTables(VersionedStore(spark, t.store.root), USERS)
    old_reader.store.latest()
    t.redeclare(wider)
    assert "plan" not in old_reader.final().columns
    after = {r["id"]: r for r in t.final().collect()}
    assert after.keys() == before.keys() and sorted(t.raw().collect()) == raw
    for i, r in after.items():
        assert r["plan"] == ("pro" if i % 2 else None)
        assert all(r[c] == before[i][c] for c in before[i].asDict())
    t.sync({"b": raw_df(spark, [user(5, 2, plan="free")])})
    assert {r["plan"] for r in t.final().where("id = 5").collect()} == {"free"}
    with pytest.raises(ValueError, match=re.escape("cannot change")):
        t.redeclare(dataclasses.replace(wider, primary_key=("age",)))


def test_history_tells_what_each_sync_did(spark, new_tables):
    t = new_tables()
    at = dt.datetime(2021, 1, 1, tzinfo=UTC)
    first = [user(i, 0) for i in range(9)]
    t.sync({"a": raw_df(spark, [*first, first[0]])}, loaded_at=at)
    t.sync({"a": raw_df(spark, first)})
    t.sync({"b": raw_df(spark, [user(1, 1, _cdc_deleted_at=True), user(2, 0)])}, loaded_at=at + dt.timedelta(days=1))
    got = [(r.sync_number, r.inputs, r.consumed_rows, r.raw_rows, r.final_rows, r.loaded_at.astimezone(UTC), r.first_extracted_at.astimezone(UTC), r.last_extracted_at.astimezone(UTC))
           for r in StreamTables(VersionedStore(spark, t.store.root), USERS).store.history().collect()]
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)
    second = lambda n: start + dt.timedelta(seconds=n)
    assert got == [(1, ["a"], 9, 9, 9, at, start, second(8)), (2, ["b"], 2, 9, 8, at + dt.timedelta(days=1), second(2), second(DAY_SECONDS + 1))]
