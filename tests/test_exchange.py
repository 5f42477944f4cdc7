"""Raw tables as files: dumps keep every byte, and streams read tables stored either way."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from helpers import USERS, raw_df, record
from keelson import jobs
from keelson.plans.replay import daily_syncs
from keelson.plans.store import VersionedStore
from keelson.plans.sync import BASE_INPUT, StreamTables
from keelson.sources import tsv


def test_dumps_keep_white_space(spark, scratch):
    rows = [record("  spaced id ", ' \t {"id": 1, "q": "|\\"|"}  ', 1), record("b", '{"id": 2}', 2, loaded=True)]
    tsv.export_raw_tsv(raw_df(spark, rows), f"{scratch}/dump")
    loaded, rejected = tsv.load_raw_tsv(spark, f"{scratch}/dump")
    assert sorted((r["_raw_id"], r["_data"]) for r in loaded.collect()) == sorted((r[0], r[1]) for r in rows)
    assert rejected.isEmpty()


def test_short_and_long_lines(spark, scratch):
    text = "_raw_id\t_data\t_extracted_at\t_loaded_at\na\t{}\t2031-01-01T00:00:00Z\nb\t{}\nc\t{}\t2031-01-01T00:00:00Z\t\textra\n"
    spark.createDataFrame([(text.rstrip("\n"),)], "value string").coalesce(1).write.text(f"{scratch}/lines")
    loaded, rejected = tsv.load_raw_tsv(spark, f"{scratch}/lines")
    assert sorted(r["_raw_id"] for r in loaded.collect()) == ["a", "c"] and [r["_raw_id"] for r in rejected.collect()] == ["b"]


@pytest.mark.parametrize("batch_job,stream_job", [
    (jobs.users_sync, jobs.users_stream_sync), (jobs.memberships_sync, jobs.memberships_stream_sync),
    (jobs.users_bulk_load, jobs.landing_stream_load)])
def test_streams_read_tables_of_several_files(spark, scratch, batch_job, stream_job):
    source = f"{data_dir()}/sf0.001"
    for name in ("user_raw", "membership_raw", "user_landing", "stream_specs", "stream_columns"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/tables/{name}.parquet")
    key = lambda df: sorted(r["_raw_id"] for r in df.collect())
    expected = key(batch_job(spark, source))
    assert expected and key(stream_job(spark, f"{scratch}/tables")) == expected == key(stream_job(spark, source))


def test_commits_list_only_what_is_new(spark, scratch):
    base = raw_df(spark, [record("a", {"id": 1}, 1)])
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS, base)
    t.sync({"monday": raw_df(spark, [record("b", {"id": 2}, 2)])})
    t.sync({"tuesday": raw_df(spark, [record("c", {"id": 3}, 3)])}, batch_id=4)
    reader = VersionedStore(spark, f"{scratch}/t")
    assert reader.latest()["inputs"] == ["tuesday"] and reader.committed_batch(4) and not reader.committed_batch(5)
    assert [c["inputs"] for c in reader.commits()] == [[BASE_INPUT, "monday"], ["tuesday"]]
    assert StreamTables(reader, USERS).sync({"monday": base}) is None


def test_a_replayed_day_is_a_range_of_times_in_the_scan(spark, scratch, monkeypatch):
    raw_df(spark, [record("a", {"id": 1}, 1), record("b", {"id": 2}, 90_000)]).write.parquet(f"{scratch}/raw")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []
    monkeypatch.setattr(StreamTables, "sync", lambda self, batches, **kw: plans.extend(
        b._jdf.queryExecution().executedPlan().toString() for b in batches.values()))
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    daily_syncs(t, spark.read.parquet(f"{scratch}/raw"), [dt.date(2020, 1, 1)])
    assert "GreaterThanOrEqual(_extracted_at" in plans[0] and "LessThan(_extracted_at" in plans[0]


def test_a_replayed_day_reads_no_records_of_other_days(spark, scratch, monkeypatch):
    rows = [record("a", {"id": 1}, 1), record("b", {"id": 2}, 90_000), record("c", {"id": 3}, 2), record("d", {"id": 4}, 3, loaded=True)]
    raw_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/raw")
    read = []
    monkeypatch.setattr(StreamTables, "sync", lambda self, batches, **kw: read.extend(
        sorted(r["_raw_id"] for r in spark.read.parquet(*b.inputFiles()).collect()) for b in batches.values()))
    t = StreamTables(VersionedStore(spark, f"{scratch}/t"), USERS)
    daily_syncs(t, spark.read.parquet(f"{scratch}/raw"))
    assert read == [["a", "c"], ["b"]]
    assert t.store.unused() == []
