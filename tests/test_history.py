"""Version history, what is derived from it, and orphaned memberships against plain Python over the sample tables."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from keelson import jobs
from keelson.functions.payload import canonical_json
from keelson.operators import history, typing
from keelson.spec import read_catalog


def test_history_periods_follow_each_other(spark):
    tables = f"{data_dir()}/sf0.001"
    versions = collections.defaultdict(dict)
    order = lambda r: (r["_extracted_at"], r["_raw_id"])
    for r in jobs.users_type_records(spark, tables).collect():
        known = versions[r["id"]].get(r["updated_at"])
        if r["id"] is not None and (known is None or order(r) > order(known)):
            versions[r["id"]][r["updated_at"]] = r
    expected = set()
    for key, found in versions.items():
        times = sorted(found, key=lambda t: (t is not None, t))
        for at, after in zip(times, [*times[1:], None], strict=True):
            if not found[at]["_is_delete"]:
                expected.add((key, found[at]["_raw_id"], at, after))
    rows = jobs.users_version_history(spark, tables).collect()
    assert {(r["id"], r["_raw_id"], r["valid_from"], r["valid_to"]) for r in rows} == expected and len(rows) == len(expected)
    live = {r["_raw_id"] for r in jobs.users_sync(spark, tables).collect()}
    assert {r["_raw_id"] for r in rows if r["valid_to"] is None} == live


def test_orphans_and_members_with_a_live_user_are_all_members(spark):
    tables = f"{data_dir()}/sf0.001"
    members = {r["_raw_id"]: r["user_id"] for r in jobs.memberships_sync(spark, tables).collect()}
    live = {r["id"] for r in jobs.users_sync(spark, tables).collect()}
    ever = {r["id"] for r in jobs.users_type_records(spark, tables).collect()}
    orphans = jobs.orphan_memberships(spark, tables).collect()
    assert {r["_raw_id"] for r in orphans} == {m for m, u in members.items() if u not in live} and orphans
    assert all((r["user_state"] == "deleted") == (r["user_id"] in ever) == (r["user_deleted_at"] is not None) for r in orphans)


def periods(records, key):
    """``key -> [(valid_from, valid_to, record)]`` in order, deletes included, by plain Python."""
    newest = collections.defaultdict(dict)
    for r in records:
        k = tuple(r[c] for c in key)
        known = newest[k].get(r["updated_at"])
        if None not in k and (known is None or (r["_extracted_at"], r["_raw_id"]) > (known["_extracted_at"], known["_raw_id"])):
            newest[k][r["updated_at"]] = r
    found = {}
    for k, versions in newest.items():
        times = sorted(versions, key=lambda t: (t is not None, t))
        found[k] = [(at, after, versions[at]) for at, after in zip(times, [*times[1:], None], strict=True)]
    return found


def test_field_changes_are_the_differences_between_neighbours(spark):
    tables = f"{data_dir()}/sf0.001"
    texts = {r["_raw_id"]: r for r in jobs.extract_fields(spark, tables).collect()}
    expected = collections.Counter()
    for (key,), versions in periods(jobs.users_type_records(spark, tables).collect(), ["id"]).items():
        for (_, _, old), (at, _, new) in zip(versions, versions[1:]):
            for c in ("first_name", "age", "ltv", "address"):
                value = (lambda r: r[c] and json.loads(r[c])) if c == "address" else (lambda r: r[c])
                if not old["_is_delete"] and not new["_is_delete"] and value(old) != value(new):
                    expected[key, c, at, texts[old["_raw_id"]][c], texts[new["_raw_id"]][c], new["_raw_id"]] += 1
    assert collections.Counter(map(tuple, jobs.users_field_changes(spark, tables).collect())) == expected and expected


def test_members_see_their_user_as_of_each_change(spark):
    tables = f"{data_dir()}/sf0.001"
    accounts = periods(jobs.users_type_records(spark, tables).collect(), ["id"])
    expected = set()
    for r in jobs.memberships_type_records(spark, tables).collect():
        if not r["_is_delete"]:
            at = r["updated_at"]
            fit = [v for start, end, v in accounts.get((r["user_id"],), []) if at and (not start or start <= at) and (not end or at < end) and not v["_is_delete"]]
            account = [fit[0][c] for c in ("_raw_id", "first_name", "age", "ltv")] if fit else [None] * 4
            expected.add((r["_raw_id"], r["user_id"], r["group_code"], r["role"], at, *account))
    rows = [tuple(r) for r in jobs.memberships_point_in_time(spark, tables).collect()]
    assert set(rows) == expected and len(rows) == len(expected) and any(r[5] for r in rows)


def test_group_sizes_are_those_at_each_day_end(spark):
    tables = f"{data_dir()}/sf0.001"
    live = collections.defaultdict(list)
    for (_, group), versions in periods(jobs.memberships_type_records(spark, tables).collect(), ["user_id", "group_code"]).items():
        live[group].append([(start, end) for start, end, r in versions if not r["_is_delete"]])
    expected = set()
    for group, members in live.items():
        days = {t.date() for spans in members for span in spans for t in span if t}
        for day in days:
            midnight = dt.datetime.combine(day, dt.time()) + dt.timedelta(1)
            now, before = ([any((not s or s < m) and (not e or e >= m) for s, e in spans) for spans in members] for m in (midnight, midnight - dt.timedelta(1)))
            joined, left = (sum(a and not b for a, b in zip(x, y)) for x, y in ((now, before), (before, now)))
            if joined or left:
                expected.add((group, day, joined, left, sum(now)))
    rows = jobs.group_size_history(spark, tables).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    last = {r["group_code"]: r["member_count"] for r in sorted(rows, key=lambda r: r["day"])}
    final = collections.Counter(r["group_code"] for r in jobs.memberships_sync(spark, tables).collect())
    assert all(final[g] == n for g, n in last.items())


# Made-up users: each row is one version, minutes apart.
@pytest.mark.parametrize(("old", "new", "changed"), [
    ('{"address":{"a":1,"b":[2.50]}}', '{"address":{"b":[25e-1],"a":1.0}}', {}),
    ('{"address":{"a":1}}', '{"address":{"a":true}}', {"address": ('{"a":1}', '{"a":true}')}),
    ('{"address":"x \\"y"}', '{"address":null}', {"address": ('x "y', None)}),
    ('{"age":"old"}', '{"age":"older"}', {}),
    ('{"age":"old","ltv":1}', '{"age":7,"ltv":1.0}', {"age": ("old", "7")}),
    ('{"first_name":"Ann"}', '{"first_name":"ann "}', {"first_name": ("Ann", "ann ")}),
    ('{"_cdc_deleted_at":"now","age":1}', '{"age":2}', {}),
])
def test_what_counts_as_a_change(spark, old, new, changed):
    spec = read_catalog(spark, f"{data_dir()}/sf0.001")["users"]
    payloads = [json.dumps({"id": 1, "updated_at": f"2025-01-0{i}T00:00:00Z"})[:-1] + "," + text[1:] for i, text in enumerate((old, new), 1)]
    raw = spark.createDataFrame([(str(i), p, dt.datetime(2025, 2, 1), None) for i, p in enumerate(payloads)],
                                "_raw_id string, _data string, _extracted_at timestamp, _loaded_at timestamp")
    rows = history.field_changes(typing.type_records(raw, spec, keep_text=True), spec).collect()
    assert {r["column_name"]: (r["old_value"], r["new_value"]) for r in rows} == changed


def test_values_at_a_time_across_months(spark):
    day = lambda m, d=1: dt.datetime(2025, m, d)
    found = spark.createDataFrame([(1, None, "ever"), (1, day(2), "feb"), (1, day(2, 9), "later"), (2, day(6), "june")], "k int, valid_from timestamp, v string")
    rows = [(1, day(1), "ever"), (1, day(2), "feb"), (1, day(2, 8), "feb"), (1, day(5), "later"), (1, day(5), "later"), (1, None, None),
            (2, day(5), None), (2, day(6, 2), "june"), (2, day(12), "june"), (3, day(1), None), (None, day(1), None)]
    asked = spark.createDataFrame([r[:2] for r in rows], "who long, at timestamp")
    got = history.as_of(asked, "at", {"who": "k"}, found, "v").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(rows)


def test_equal_json_values_have_one_text(spark):
    same = [['{"b":1,"a":[1.0,{"d":0.10,"c":-0}]}', '{"a":[1,{"c":0.0,"d":1E-1}],"b":10e-1}'], ["100", "1e2"], ["not json", "not json"], [None, None]]
    different = [["1", '"1"'], ["1", "true"], ["[1,2]", "[2,1]"], ["12345678901234567890123456789012345678901", "12345678901234567890123456789012345678902"], ["-1", "1"]]
    rows = spark.createDataFrame([(a, b, True) for a, b in same] + [(a, b, False) for a, b in different], "a string, b string, same boolean")
    assert rows.where(canonical_json(F.col("a")).eqNullSafe(canonical_json(F.col("b"))) != F.col("same")).collect() == []
