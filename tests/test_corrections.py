"""Complete extracts, withdrawn periods and the fate of landed lines."""

from __future__ import annotations

import collections
import datetime as dt

from conftest import data_dir
from helpers import BASE, USERS, by_key, raw_df, record
from keelson import jobs, upkeep
from keelson.plans import sync
from keelson.plans.store import VersionedStore
from keelson.plans.sync import StreamTables, type_and_dedupe
from keelson.spec import read_catalog


def user(key, name, version, **more):
    """A made-up payload."""
    return {"id": key, "first_name": name, "updated_at": f"2020-01-01T00:00:{version:02d}Z", **more}


def names(target):
    return {k: r["first_name"] for k, r in by_key(target.final().collect(), "id").items()}


def test_an_extract_removes_what_it_lacks(spark, scratch):
    target = StreamTables(VersionedStore(spark, scratch), USERS, raw_df(spark, [
        record("a", user(1, "stays", 1), 1), record("b", user(2, "vanished", 5), 2), record("c", user(3, "too new", 1), 99),
        record("d", user(4, "deleted", 1, _cdc_deleted_at="x"), 3)]), 4)
    extract = raw_df(spark, [record("e", user(1, "changed", 2), 50), record("f", user(5, "added", 1), 51)])
    assert target.refresh(extract, "full-1") and names(target) == {1: "changed", 3: "too new", 5: "added"}
    removal = by_key(target.state().collect(), "_raw_id")["removed-b"]
    assert removal["_is_delete"] and removal["id"] == 2 and "vanished" not in removal["_data"]
    # The same extract again, by name or not, an empty one, and a record that was beaten before change nothing.
    before = target.final().collect()
    assert target.refresh(extract, "full-1") is None
    target.refresh(extract, "full-2")
    target.refresh(extract.limit(0), "full-3")
    target.sync({"late": raw_df(spark, [record("g", user(2, "older", 4), 60)])})
    assert sorted(target.final().collect()) == sorted(before)
    target.sync({"back": raw_df(spark, [record("h", user(2, "back", 6), 61)])})
    assert names(target) == {1: "changed", 2: "back", 3: "too new", 5: "added"}


def test_a_withdrawn_period_leaves_no_trace(spark, scratch):
    raw = jobs.table(spark, f"{data_dir()}/sf0.001", "user_raw")
    spec = read_catalog(spark, f"{data_dir()}/sf0.001")["users"]
    end = upkeep.FAULTY_DAY + dt.timedelta(days=1)
    at = raw["_extracted_at"]
    batches = {"before": raw.where(at < upkeep.FAULTY_DAY), "faulty": raw.where((at >= upkeep.FAULTY_DAY) & (at < end)), "after": raw.where(at >= end)}
    target = StreamTables(VersionedStore(spark, scratch), spec, buckets=4)
    for name, batch in batches.items():
        assert batch.count() and target.sync({name: batch})
    rows = lambda df: sorted(map(repr, df.collect()))
    expected = type_and_dedupe(batches["before"].unionByName(batches["after"]), spec)
    wanted, kept = rows(expected.final), {r["_raw_id"] for r in expected.raw.collect()}
    assert rows(target.final()) != wanted
    assert target.withdraw(upkeep.FAULTY_DAY, end, raw)
    assert rows(target.final()) == wanted and {r["_raw_id"] for r in target.raw().collect()} == kept
    assert target.withdraw(upkeep.FAULTY_DAY, end, raw) is None
    target.sync({"faulty again": batches["faulty"]})
    assert rows(target.final()) == wanted


def test_withdrawing_a_delete_brings_its_key_back(spark, scratch):
    rows = [record("a", user(1, "first", 1), 1), record("b", user(1, "gone", 5, _cdc_deleted_at="x"), 10), record("c", user(1, "beaten", 3), 20),
            record("d", user(2, "only then", 1), 11), record("e", user(3, "other", 1), 12), record("f", user(3, "newer", 2), 30)]
    target = StreamTables(VersionedStore(spark, scratch), USERS, buckets=4, by_day=True)
    target.sync({"all": raw_df(spark, rows)})
    assert names(target) == {2: "only then", 3: "newer"}
    target.withdraw(BASE + dt.timedelta(seconds=10), BASE + dt.timedelta(seconds=20), raw_df(spark, rows))
    assert names(target) == {1: "beaten", 3: "newer"}


def test_records_are_found_by_their_keys_alone(spark, scratch):
    rows = [record("a", user(1, "one", 1), 1), record("b", user(2, "two", 1), 2), record("c", {"id": 1}, 3), record("d", "no object", 4)]
    target = StreamTables(VersionedStore(spark, scratch), USERS)
    for sent in (2, sync.SENT_KEYS + 1):
        found = target._records_of(raw_df(spark, rows), spark.createDataFrame([(1,), (7,)], "id long"), sent)
        assert sorted(found.collect()) == sorted(raw_df(spark, [rows[0], rows[2]]).collect())
    assert "first_name" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_each_landed_line_has_one_outcome(spark):
    tables = f"{data_dir()}/sf0.001"
    landed = jobs.table(spark, tables, "user_landing")
    traced = upkeep.users_trace_load(spark, tables).collect()
    ids = lambda rows: collections.Counter(r["_raw_id"] for r in rows)
    assert ids(traced) == ids(landed.collect())
    assert ids(r for r in traced if r["outcome"] == "rejected") == ids(jobs.landing_quarantine(spark, tables).collect())
    final = by_key(jobs.users_bulk_load_and_sync(spark, tables).collect(), "id")
    for r in traced:
        own, current = r["_raw_id"] == r["winner_raw_id"], final.get(r["id"])
        assert r["outcome"] == "rejected" and r["id"] is None and r["winner_raw_id"] is None or own == (r["outcome"] in ("current", "deleted"))
        if r["outcome"] == "current" or r["outcome"] == "superseded" and current:
            assert current["_raw_id"] == r["winner_raw_id"] and current["_extracted_at"] == r["winner_extracted_at"]
    assert {"current", "superseded"} <= {r["outcome"] for r in traced}


def test_the_landed_file_as_a_complete_extract(spark):
    tables = f"{data_dir()}/sf0.001"
    merged = jobs.users_bulk_load_and_sync(spark, tables).collect()
    spec = read_catalog(spark, tables)["users"]
    accepted = jobs.typing.type_records(jobs.users_bulk_load(spark, tables), spec).collect()
    sent, began = {r["id"] for r in accepted}, min(r["_extracted_at"] for r in accepted)
    expected = [repr(r) for r in merged if r["id"] in sent or r["_extracted_at"] >= began]
    assert sorted(map(repr, upkeep.users_full_refresh(spark, tables).collect())) == sorted(expected) and expected
