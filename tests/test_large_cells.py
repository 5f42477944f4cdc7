"""Syncs that add to large cells of the tables instead of writing them anew, on records made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from helpers import MEMBERSHIPS, USERS, raw_df, record
from keelson import session
from keelson.plans import sync
from keelson.plans.store import VersionedStore
from keelson.plans.sync import StreamTables
from keelson.streaming.stream_sync import read_raw_stream, stream_sync
from test_publish import expected_final, ids


@pytest.fixture
def large(monkeypatch):
    """Every cell counts as large."""
    monkeypatch.setattr(sync, "ADD_FROM_ROWS", 1)


def batches(days: int, keys: int = 60):
    """Per day some users records: updates, late ones, deletes and records of new keys."""
    rng = random.Random(4)
    out = [[record(f"0-{i}", {"id": i, "age": i, "updated_at": "2020-01-01T00:00:00Z"}, i) for i in range(keys)]]
    for day in range(1, days):
        rows = []
        for i in rng.sample(range(keys + day * 2), 12):
            at = None if rng.random() < 0.1 else f"2020-01-{rng.randrange(1, 28):02d}T00:00:00Z"
            rows.append(record(f"{day}-{i}", {"id": i, "age": day, "updated_at": at, **({"_cdc_deleted_at": True} if rng.random() < 0.3 else {})}, day * 1000 + i))
        out.append(rows)
    return out


def test_added_rows_replace_kept_ones(spark, scratch, large):
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS, buckets=2)
    days, so_far, seen = batches(7), [], {}
    # An id whose record was replaced comes again with another record of another key.
    days.append([record("0-1", {"id": 2, "age": 99, "updated_at": "2021-01-01T00:00:00Z"}, 9000)])
    first = None
    for day, rows in enumerate(days):
        version = t.sync({f"day={day}": raw_df(spark, rows)})
        so_far += rows
        if day < 7:
            assert ids(t.final()) == expected_final(spark, so_far)
        seen[version] = (t.raw().count(), t.final().count())
        info = t.store.history().orderBy("sync_number").collect()[-1]
        assert (info.raw_rows, info.final_rows) == seen[version]
        folders = t.store.parts("raw")["folders"]
        first = first or folders
        if day in (1, 2):
            assert folders == first  # what was written first is not written again
    assert {r["id"]: r["age"] for r in t.final().collect()}[2] == 99
    assert t.raw().select("_raw_id").distinct().count() == t.raw().count()
    assert {v: (t.raw(v).count(), t.final(v).count()) for v in seen} == seen
    t.store.expire(keep=2)
    assert {v: (t.raw(v).count(), t.final(v).count()) for v in list(seen)[-2:]} == {v: seen[v] for v in list(seen)[-2:]}
    assert t.store.unused() == []


def test_shuffles_start_with_more_parts_for_larger_tables(spark, scratch, monkeypatch):
    raw_df(spark, batches(1)[0]).write.parquet(f"{scratch}/raw")
    table, conf = spark.read.parquet(f"{scratch}/raw"), session._SHUFFLE_PARTS
    before = spark.conf.get(conf, None)
    session.size_shuffles(table)
    assert spark.conf.get(conf, None) == before  # a small table changes nothing
    monkeypatch.setattr(session, "SHUFFLE_BYTES", session.file_bytes(table) // 50)
    try:
        session.size_shuffles(table)
        assert 50 <= int(spark.conf.get(conf)) <= 52
    finally:
        spark.conf.unset(conf) if before is None else spark.conf.set(conf, before)


def test_rows_are_added_by_two_field_keys(spark, scratch, large):
    t, so_far = StreamTables(VersionedStore(spark, f"{scratch}/m"), MEMBERSHIPS, buckets=1), []
    for day in range(3):
        rows = [record(f"{day}-{i}", {"user_id": i // 2, "group_code": "ab"[i % 2], "points": day, "updated_at": f"2020-01-0{1 + (day * i) % 3}T00:00:00Z"}, day * 100 + i)
                for i in range(0, 20, day + 1)]
        t.sync({f"day={day}": raw_df(spark, rows)})
        so_far += rows
    assert t.store.parts("raw")["added"]
    expected = sync.type_and_dedupe(raw_df(spark, so_far), MEMBERSHIPS).final
    assert {r["_raw_id"] for r in t.final().collect()} == {r["_raw_id"] for r in expected.collect()}


def test_large_batches_are_joined_with_kept_rows_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sync, "JOINED_RECORDS", 1)
    plans, merge = [], sync.merge_winners

    def merged(*args):
        out = merge(*args)
        plans.append(out._jdf.queryExecution().optimizedPlan().toString())
        return out

    monkeypatch.setattr(sync, "merge_winners", merged)
    t, so_far = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS, buckets=2), []
    for day, rows in enumerate(batches(5)):
        t.sync({f"day={day}": raw_df(spark, rows)})
        so_far += rows
        assert ids(t.final()) == expected_final(spark, so_far)
    assert [p.count("Join ") for p in plans] == [1] * 4


def test_a_micro_batch_of_one_file_is_typed_by_many_tasks(spark, scratch, monkeypatch):
    rows = batches(1)[0]
    raw_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/landed")
    tasks, type_records = [], sync.type_records

    def typed(raw, *args, **options):
        tasks.append(raw.select(F.spark_partition_id()).distinct().count())
        return type_records(raw, *args, **options)

    monkeypatch.setattr(sync, "type_records", typed)
    smallest = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    spark.conf.set(smallest, "1b")
    try:
        t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
        stream_sync(read_raw_stream(spark, f"{scratch}/landed"), t, f"{scratch}/checkpoint").awaitTermination()
    finally:
        spark.conf.unset(smallest)
    t.store.refresh()
    assert ids(t.final()) == expected_final(spark, rows)
    assert tasks[0] > 1
