"""Reports on what sources send and how fast it loads, repaired lines, and dumps of one line per record."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random
import statistics

import pytest

from conftest import data_dir
from helpers import USERS, UTC, raw_df, record
from keelson import jobs, upkeep
from keelson.functions.lenient import standard_json
from keelson.operators.reports import exact_medians, schema_drift_report
from keelson.plans.store import VersionedStore
from keelson.sources import landing, lines, tsv
from keelson.sources.tables import RawAppends
from keelson.spec import RAW_SCHEMA
from keelson.streaming.stream_sync import LANDING_SCHEMA


@pytest.mark.parametrize(("written", "standard"), [
    ("{n: 123456789012345678901234567890123456789012345, big: 1e400}", '{"n":123456789012345678901234567890123456789012345,"big":1e400}'),
    ('{"a":1,"a":2}', '{"a":1,"a":2}'), ("""{'it\\'s': 'say "hi"\\n', $k : [true , null]}""", """{"it's":"say \\"hi\\"\\n","$k":[true,null]}"""),
    (' "é" ', '"é"'), ("''", '""'), ("1.10", "1.10"), ("{1: 2}", '{"1":2}'), ("{a" + " " * 300 + ":1}", '{"a":1}'),
    ("1 2", None), ("tru e", None), ("{a:1} x", None), ("{a:1", None), ("{a:b}", None), ("[a]", None), ("NaN", None), ("", None), ("'a\nb'", None), ("{a:'b}", None)])
def test_lenient_payloads_keep_what_was_written(written, standard):
    assert standard_json(written) == standard


def test_every_field_a_source_sends_is_counted_once_per_record(spark):
    rng = random.Random(4)
    # Made-up payloads, some broken, some sent again with other fields.
    rows = []
    for i in range(300):
        payload = {k: rng.choice((1, "x", None, True, [1], {"a": 1}, 2.5)) for k in rng.sample(["id", "ltv", "Id", "new field", "_cdc_deleted_at"], rng.randrange(5))}
        rows += [record(f"r{i // 2 if i % 5 else i}", rng.choice((payload, payload, "{cut", "[1]")), i)] * rng.choice((1, 1, 2))
    want = collections.defaultdict(list)
    kinds = {int: "number", float: "number", str: "string", bool: "boolean", list: "array", dict: "object", type(None): "null"}
    for raw_id, data, at, _ in rows:
        if data != "{cut" and data != "[1]":
            for k, v in json.loads(data).items():
                want[k, kinds[type(v)]].append((raw_id, at))
    got = {(r.field_name, r.json_kind): r for r in schema_drift_report(raw_df(spark, rows), USERS).collect()}
    assert got.keys() == want.keys()
    for key, seen in want.items():
        r = got[key]
        assert (r.records, r.first_extracted_at.astimezone(UTC), r.last_extracted_at.astimezone(UTC)) == (
            len({i for i, _ in seen}), min(a for _, a in seen), max(a for _, a in seen))
        assert (r.field_role, r.declared_type) == {"id": ("column", "integer"), "ltv": ("column", "number"), "_cdc_deleted_at": ("delete_marker", None)}.get(
            key[0], ("undeclared", None))


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = {g: [rng.choice((rng.randrange(-10**13, 10**13), rng.randrange(9), 5)) for _ in range(rng.randrange(1, 200))] for g in range(12)}
    groups[99] = [7] * 5000 + [8] * 5000
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g long, v long")
    assert {r.g: r.median for r in exact_medians(values, ["g"], "v").collect()} == {g: statistics.median(v) for g, v in groups.items()}


def test_latencies_equal_a_direct_count(spark):
    folder = f"{data_dir()}/sf0.001"
    waits = collections.defaultdict(list)
    for name, raw_table, job in (("users", "user_raw", "users_sync_raw"), ("memberships", "membership_raw", "memberships_sync_raw")):
        raw = spark.read.parquet(f"{folder}/{raw_table}.parquet")
        published = getattr(jobs, job)(spark, folder)
        loads = {r[0]: r for df in (raw.where("_loaded_at is not null"), published) for r in df.selectExpr(
            "_raw_id", "cast(_loaded_at as date) d", "unix_micros(_loaded_at) - unix_micros(_extracted_at) w").collect()}
        for r in loads.values():
            waits[name, r.d].append(r.w / 1e6)
    got = {(r.stream_name, r.sync_day): r for r in upkeep.sync_latency_report(spark, folder).collect()}
    assert got.keys() == waits.keys()
    for key, w in waits.items():
        r = got[key]
        assert (r.records, r.min_seconds, r.max_seconds) == (len(w), min(w), max(w))
        assert (r.median_seconds, r.avg_seconds) == (pytest.approx(statistics.median(w)), pytest.approx(statistics.mean(w)))


def test_repaired_lines_leave_the_quarantine_once(spark, scratch, monkeypatch):
    time = "2020-01-01 00:00:00+00"
    # Landed lines made up for the test: two can be repaired.
    rows = [("good", '{"id": 1}', time, None), ("loose", "{id: 2, name: 'x'}", time, None), ("loose", "{id: 2, name: 'x'}", time, None),
            ("cut", "{id: 3", time, None), ("key", "{id: 'n/a'}", time, None), ("when", "{id: 4}", "never", None), (None, None, None, None)]
    store, raw = VersionedStore(spark, f"{scratch}/quarantine"), RawAppends(spark, f"{scratch}/raw")
    landing.set_aside(store, spark.createDataFrame(rows, LANDING_SCHEMA), USERS)
    assert store.read(landing.QUARANTINE).count() == 6
    # A run that stops between appending and committing is repeated without a trace.
    with monkeypatch.context() as m:
        m.setattr(store, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing.recover_quarantined(store, raw, USERS)
    got = landing.recover_quarantined(store, raw, USERS).collect()
    assert [(r._raw_id, r._data, r._loaded_at) for r in got] == [("loose", '{"id":2,"name":"x"}', None)] * 2
    left = {(r._raw_id, r._data) for r in store.read(landing.QUARANTINE).collect()}
    assert left == {(r[0], r[1]) for r in rows if r[0] not in ("good", "loose")}
    assert landing.recover_quarantined(store, raw, USERS) is None and raw.read().count() == 2


def awkward_rows():
    at = dt.datetime(2020, 1, 1, 1, 2, 3, 456789, UTC)
    texts = ["", "\\N", "\\", "\\\\", "\\t", "\\\\t\t", "a\tb\nc\r\nd\\", "\\\\\\n\n\\", '{"q": "|\\"|"}', " é😀 ", " \x0b\x0c\x85", "\x00\x01"]
    return [(f"{i}\t\\{t}", t, at + dt.timedelta(microseconds=i), at if i % 2 else None) for i, t in enumerate(texts)] * 2


def plain(df):
    return sorted((r["_raw_id"], r["_data"], r["_extracted_at"].timestamp(), str(r["_loaded_at"])) for r in df.collect())


def test_lines_bring_back_every_character(spark, scratch):
    raw = spark.createDataFrame(awkward_rows(), RAW_SCHEMA).repartition(3)
    lines.dump_lines(raw, f"{scratch}/dump")
    assert spark.read.option("lineSep", "\n").text(f"{scratch}/dump/data").count() == len(awkward_rows())
    target = RawAppends(spark, f"{scratch}/raw")
    assert plain(lines.restore_lines(spark, f"{scratch}/dump", target)) == plain(raw)
    lines.restore_lines(spark, f"{scratch}/dump", target)
    assert target.read().count() == len(awkward_rows())


def test_one_large_file_loads_in_many_tasks(spark, scratch):
    raw = spark.createDataFrame([record(f"r{i}", {"id": i, "text": "line\nbreak" * 20}, i) for i in range(5000)], RAW_SCHEMA)
    lines.dump_lines(raw.coalesce(1), f"{scratch}/dump")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert spark.read.text(f"{scratch}/dump/data").rdd.getNumPartitions() > 5
        restored = lines.restore_lines(spark, f"{scratch}/dump", RawAppends(spark, f"{scratch}/raw"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert plain(restored) == plain(raw)


def test_broken_dumps_are_not_restored(spark, scratch):
    raw = spark.createDataFrame(awkward_rows(), RAW_SCHEMA).repartition(3)
    target = RawAppends(spark, f"{scratch}/raw")
    lines.dump_lines(raw, f"{scratch}/dump")
    with open(f"{scratch}/dump/data/part-extra.txt", "w") as f:
        f.write("not listed\n")
    with pytest.raises(lines.BrokenDump, match="part-extra"):
        lines.restore_lines(spark, f"{scratch}/dump", target)
    with pytest.raises(lines.BrokenDump):
        lines.restore_lines(spark, f"{scratch}/nothing", target)
    assert not os.path.exists(f"{scratch}/raw")


def test_tab_separated_dumps_tell_empty_text_from_null(spark, scratch):
    tsv.export_raw_tsv(raw_df(spark, [record("empty", "", 1), record("full", "{}", 2)]), f"{scratch}/dump")
    loaded, rejected = tsv.load_raw_tsv(spark, f"{scratch}/dump")
    assert {r["_raw_id"]: r["_data"] for r in loaded.collect()} == {"empty": "", "full": "{}"} and rejected.isEmpty()
