"""Archives and tool calls, on rows made up for these tests."""

import hashlib
import io
import random

import pytest
import zstandard

from keelson.llm import archives, tool_calls
from keelson.llm.tables import Workspace


def test_pages_come_back_from_seekable_bundles(spark, monkeypatch):
    long = "same page " * 20
    rng = random.Random(1)
    pages = [(i, f"http://x.test/{i}", "".join(rng.choice("ab<>é\r\n") for _ in range(3000))) for i in range(400)]
    pages += [(500, "http://a\r\nb", long), (501, None, long), (502, "u", long), (503, "u", "short"), (504, "u", "short"), (505, "u", None), (None, "u", "")]
    work = Workspace(spark, "test-archives")
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = work.keep(archives.write_archives(table, f"{work.root}/bundles"), "index")
    got = {r.record_id: r for r in archives.read_archives(index).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        octets = (html or "").encode()
        r = got["none" if i is None else str(i)]
        first = "500" if i in (501, 502) else None
        assert (r.payload_digest, r.record_type, r.refers_to) == (hashlib.sha256(octets).hexdigest(), "revisit" if first else "response", first)
        assert r.payload_bytes == (None if first else len(octets))
    # Any Zstandard reader can read a bundle from front to back, seek table included.
    path = index.first().bundle.removeprefix("file:")
    with open(path, "rb") as f:
        plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(f.read()), read_across_frames=True).read()
    assert plain.startswith(b"WARC/1.1\r\n")
    assert archives.write_archives(table.limit(0), f"{work.root}/none").collect() == []


SCHEMAS = {"add": {"type": "object", "required": ["a", "b"], "additionalProperties": False,
                   "properties": {"a": {"type": "number"}, "b": {"type": "number"}}}}
# Made-up calls: (chat, call, turn, tool, arguments).
CALLS = [
    (1, "c", 1, "add", '{"b": {"$result": "b"}, "a": 2}'), (1, "b", 1, "add", '{"a": {"$result": "a"}, "b": 1}'),
    (1, "a", 1, "add", '{"a": 1, "b": 1.5}'), (1, "a", 1, "add", '{"a": 1, "b": 1.5}'), (1, "late", 5, "add", '{"a": 1, "b": 1}'),
    (2, "x", 1, "add", '{"a": {"$result": "y"}, "b": 1}'), (2, "y", 1, "add", '{"a": {"$result": "x"}, "b": 1}'),
    (2, "gone", 1, "add", '{"a": {"$result": "nothing"}, "b": 1}'), (2, "text", 1, "add", '{"a": "1", "c": 1}'), (2, "cut", 1, "add", '{"a":'),
    (2, "tool", None, "subtract", "{}"), (3, "null", None, None, None), (None, "a", 1, "add", "{}"), (3, None, 1, "add", "{}")]
RESULTS = [(1, "a", 2, "2.5"), (1, "b", 3, None), (1, "c", 4, "é"), (1, "late", 4, "too early"), (2, "x", 2, "1"), (9, "a", 2, "no call")]


def test_tool_calls_are_ordered_checked_and_linked(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame(RESULTS, "conv_id long, call_id string, turn long, content string")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, SCHEMAS).collect()}
    assert {k[1]: (r.level, r.status) for k, r in got.items()} == {
        "a": (0, "linked"), "b": (1, "linked"), "c": (2, "linked"), "late": (0, "pending"), "x": (None, "unresolved"), "y": (None, "unresolved"),
        "gone": (None, "unresolved"), "text": (0, "invalid"), "cut": (0, "invalid"), "tool": (0, "invalid"), "null": (0, "invalid")}
    assert got[1, "c"].json == '{"arguments":{"a":2,"b":{"$result":"b"}},"id":"c","name":"add","result":"é"}'
    assert got[2, "text"].problems == ["arguments.b: missing", "arguments.a: not of type number", "arguments.c: not expected"]
    assert tool_calls.link_tool_calls(calls.limit(0), results, SCHEMAS).collect() == []


@pytest.mark.parametrize("value", [{"b": [1, 2.5, None], "a": "é\n"}, [], "x"])
def test_canonical_json_is_the_same_for_any_key_order(value):
    text = tool_calls.canonical_json(value)
    assert " " not in text and text == tool_calls.canonical_json(dict(reversed(value.items())) if isinstance(value, dict) else value)
