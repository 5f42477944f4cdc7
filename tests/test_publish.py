"""Publishing, recovery, resets and streaming syncs."""

from __future__ import annotations

import pytest

from helpers import USERS, raw_df, record
from keelson.plans.store import VersionedStore
from keelson.plans.sync import StreamTables, resume_sync, type_and_dedupe
from keelson.sources.tables import RawAppends
from keelson.streaming import stream_sync as streaming


class Stop(RuntimeError):
    pass


def rows(n, offset=0):
    return [record(f"r{i + offset:03d}", {"id": i % 7, "age": i, "updated_at": f"2020-01-01T00:00:{i % 60:02d}Z",
                                          **({"_cdc_deleted_at": True} if i % 9 == 8 else {})}, i)
            for i in range(n)]


def expected_final(spark, data):
    return sorted((r["id"], r["_raw_id"]) for r in type_and_dedupe(raw_df(spark, data), USERS).final.collect())


def ids(df):
    return sorted((r["id"], r["_raw_id"]) for r in df.collect())


def test_readers_see_previous_version_until_commit(spark, scratch):
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    t.sync({"a": raw_df(spark, rows(10))})
    before = ids(t.final())

    def stop(version):
        raise Stop()

    with pytest.raises(Stop):
        t.sync({"b": raw_df(spark, rows(10, 100))}, before_commit=stop)
    reader = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    assert ids(reader.final()) == before and reader.store.latest_version() == 1
    t.sync({"b": raw_df(spark, rows(10, 100))})
    assert ids(t.final()) == expected_final(spark, rows(10) + rows(10, 100))
    assert t.sync({"b": raw_df(spark, rows(10, 100))}) is None


def test_resume_takes_pending_rows_and_then_changes_nothing(spark, scratch):
    data = rows(20)
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS, raw_df(spark, data))
    res = type_and_dedupe(t.raw(), USERS)
    t.store.write("final", 1, res.final)
    res.release()
    assert resume_sync(t) == 1
    assert resume_sync(t) is None
    assert ids(t.final()) == expected_final(spark, data)
    assert t.raw().where("_loaded_at IS NULL").count() == 0


def test_reset_empties_or_drops(spark, scratch):
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    t.sync({"a": raw_df(spark, rows(5))})
    t.reset()
    assert t.raw().count() == 0 and t.final().count() == 0
    assert "address" in t.final().columns
    t.reset(drop=True)
    assert t.raw() is None and t.final() is None
    t.sync({"b": raw_df(spark, rows(5, 50))})
    assert ids(t.final()) == expected_final(spark, rows(5, 50))


def test_stream_sync_survives_stops(spark, scratch):
    data = rows(30)
    landed = f"{scratch}/landed"
    raw_df(spark, data).repartition(5).write.parquet(landed)
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)

    def run(**hooks):
        q = streaming.stream_sync(streaming.read_raw_stream(spark, landed, max_files_per_trigger=1),
                                  t, f"{scratch}/ckpt", **hooks)
        try:
            q.awaitTermination()
        except Exception:
            pass
        t.store.refresh()

    def before_commit(version):
        if version == 2:
            raise Stop()

    def after_batch(batch_id):
        if batch_id == 3:
            raise Stop()

    run(before_commit=before_commit)
    run(after_batch=after_batch)
    run()
    assert ids(t.final()) == expected_final(spark, data)
    batch_ids = [c["batch_id"] for c in t.store.commits()]
    assert len(batch_ids) == len(set(batch_ids)) == 5


def test_raw_appends_are_idempotent(spark, scratch):
    a = RawAppends(spark, f"{scratch}/raw")
    a.append(raw_df(spark, rows(4)), "x")
    a.append(raw_df(spark, rows(4)), "x")
    a.append(raw_df(spark, rows(3, 10)), "y")
    assert a.read().count() == 7


def test_small_batch_ranks_only_its_keys(spark, scratch):
    base = [record(f"k{i:03d}", {"id": i, "age": i, "updated_at": "2020-01-01T00:00:00Z"}, i) for i in range(200)]
    batch = [
        record("upd", {"id": 5, "age": 55, "updated_at": "2020-01-02T00:00:00Z"}, 500),
        record("del", {"id": 6, "updated_at": "2020-01-02T00:00:00Z", "_cdc_deleted_at": True}, 501),
        record("old", {"id": 7, "age": 77, "updated_at": "2019-12-31T00:00:00Z"}, 502),
        record("new", {"id": 999, "age": 9, "updated_at": "2020-01-02T00:00:00Z"}, 503),
    ]
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    t.sync({"base": raw_df(spark, base)})
    t.sync({"batch": raw_df(spark, batch)})
    assert ids(t.final()) == expected_final(spark, base + batch)
    assert t.raw().count() == 201
    assert {r["_raw_id"] for r in t.raw().collect()} >= {"upd", "del", "new", "k007"}


def test_landing_stream_appends_each_line_once_across_restarts(spark, scratch):
    from keelson.sources.landing import bulk_load
    from keelson.streaming.stream_sync import LANDING_SCHEMA

    # Landed lines made up for the test: good ones, a cut-off payload, a bad time.
    lines = [(f"l{i}", f'{{"id": {i}, "updated_at": "2020-01-01T00:00:00Z"}}', "2020-01-01 00:00:00+00", None)
             for i in range(12)]
    lines += [("cut", '{"id": 1', "2020-01-01T00:00:00Z", None), ("when", '{"id": 2}', "2020-02-30 00:00:00", "")]
    landed = f"{scratch}/landed"
    spark.createDataFrame(lines, LANDING_SCHEMA).repartition(4).write.parquet(landed)
    raw = RawAppends(spark, f"{scratch}/raw")

    def run(stop_at=None):
        src = streaming.read_raw_stream(spark, landed, schema=LANDING_SCHEMA, max_files_per_trigger=1)
        fn = streaming.landing_micro_batch(USERS, raw, f"{scratch}/aside")

        def wrapped(batch, batch_id):
            fn(batch, batch_id)
            if batch_id == stop_at:
                raise Stop()

        q = src.writeStream.foreachBatch(wrapped).option("checkpointLocation", f"{scratch}/ckpt") \
            .trigger(availableNow=True).start()
        try:
            q.awaitTermination()
        except Exception:
            pass

    run(stop_at=1)
    run()
    accepted, rejected = bulk_load(spark.createDataFrame(lines, LANDING_SCHEMA), USERS)
    assert sorted(r["_raw_id"] for r in raw.read().collect()) == sorted(r["_raw_id"] for r in accepted.collect())
    aside = spark.read.parquet(f"{scratch}/aside")
    assert sorted(r["_raw_id"] for r in aside.collect()) == sorted(r["_raw_id"] for r in rejected.collect())


def test_record_sent_again_under_a_kept_id(spark, scratch):
    import datetime as dt

    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    first = record("x", {"id": 1, "age": 1, "updated_at": "2020-01-01T00:00:00Z"}, 1)
    t.sync({"a": raw_df(spark, [first, record("y", {"id": 2, "age": 5}, 2)])}, loaded_at=dt.datetime(2021, 1, 1))
    # The same record delivered again: the kept, loaded copy stays.
    t.sync({"b": raw_df(spark, [first])}, loaded_at=dt.datetime(2022, 1, 1))
    raw = {r["_raw_id"]: r for r in t.raw().collect()}
    assert sorted(raw) == ["x", "y"] and raw["x"]["_loaded_at"].year == 2021
    # A different record under the kept id: the greatest row stays.
    other = record("x", {"id": 1, "age": 2, "updated_at": "2020-01-01T00:00:00Z"}, 1)
    t.sync({"c": raw_df(spark, [other])})
    final = {r["id"]: r["age"] for r in t.final().collect()}
    assert final == {1: 2, 2: 5}
    assert sorted(r["_raw_id"] for r in t.raw().collect()) == ["x", "y"]


def test_small_batches_leave_other_buckets_in_place(spark, scratch):
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS, buckets=16)
    base = [record(f"k{i:03d}", {"id": i, "age": i, "updated_at": "2020-01-01T00:00:00Z"}, i) for i in range(100)]
    t.sync({"base": raw_df(spark, base)})
    before = {name: t.store.parts(name)["folders"] for name in ("raw", "final")}
    assert len(before["raw"]) > 10
    # k003 is sent again as it was, k005 with another key: its old key has no record left.
    batch = [base[3], record("k005", {"id": 500, "age": 1, "updated_at": "2020-01-02T00:00:00Z"}, 900),
             record("del", {"id": 6, "updated_at": "2020-01-02T00:00:00Z", "_cdc_deleted_at": True}, 501)]
    version = t.sync({"batch": raw_df(spark, batch)}, record_changes=True)
    for name, folders in before.items():
        after = t.store.parts(name)["folders"]
        assert len([b for b in folders if after.get(b) != folders[b]]) <= 4
    assert ids(t.final()) == expected_final(spark, base + batch)
    assert {r["id"]: (r["change"], r["previous_raw_id"], r["_raw_id"]) for r in t.changes(version).collect()} == {
        5: ("delete", "k005", None), 6: ("delete", "k006", None), 500: ("insert", None, "k005")}
    assert t.raw(1).count() == 100 and t.final(1).count() == 100
