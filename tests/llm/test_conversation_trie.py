"""The trie of conversations against a plain one, on chat turns made up for these tests."""

import collections
import hashlib
import random

import pytest

from keelson.llm.conversation_trie import conversation_trie, two_fattest

SCHEMA = "conv_id long, turn long, role string, text string, depth long, node string"


def plain_trie(conversations):
    """Every beginning as a tuple of turns, with the same columns."""
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
        ends[turns].append(conv)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((c[0], len(n), members[n[:-1]][0] if n else None, len(c), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, c in members.items())


def made_up_turns():
    rng = random.Random(2)
    rows = []
    for conv in range(-20, 400):
        texts = [rng.choice(("é", "hello", "")) if rng.random() < 0.8 else str(rng.random()) for _ in range(rng.randrange(0, 9))]
        if conv % 5 == 0:
            texts = ["system prompt", "same"] * rng.randrange(1, 20)
        rows += [(conv, None if t == 0 else t, rng.choice((None, "user")) if conv % 7 == 0 else "user", text or None, 1, "x") for t, text in enumerate(texts)]
    rows += [(900, 1, "user", "again", 1, "x")] * 3 + [(None, 1, "user", "nobody", 1, "x")]
    rows += [(1000 + c, 0, "user", "copied", 1, "x") for c in range(5000)] + [(7000, t, "a", str(t), 1, "x") for t in range(150)]
    return rows


@pytest.mark.parametrize("first_batch", [1, 16])
def test_trie_equals_a_plain_one(spark, first_batch):
    rows = made_up_turns()
    conversations = {c: () for c in (*range(-20, 400), 12345)}
    for conv, _, role, text, *_ in rows:
        if conv is not None:
            conversations[conv] = (*conversations.get(conv, ()), (role or "", text or ""))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in (*conversations, 12345, None)], "conv_id long")
    got = sorted(map(tuple, conversation_trie(turns, ids, first_batch=first_batch).collect()))
    assert got == plain_trie(conversations)


def test_conversations_without_turns_and_none_at_all(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(turns).collect() == []
    ids = spark.createDataFrame([(3,), (2,)], "conv_id long")
    assert [tuple(r) for r in conversation_trie(turns, ids).collect()] == plain_trie({3: (), 2: ()})


def test_two_fattest_numbers(spark):
    pairs = spark.createDataFrame([(low, high) for high in range(70) for low in range(high)], "low long, high long")
    for r in pairs.withColumn("fat", two_fattest(pairs.low, pairs.high)).collect():
        assert r.fat == max(range(r.low + 1, r.high + 1), key=lambda n: n & -n)
