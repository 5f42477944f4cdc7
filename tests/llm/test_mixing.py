"""Source mixing against a plain version, on rows made up for these tests."""

import collections
import random

import pytest

from keelson.llm import mixing


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share out the excess again."""
    target, free, left = {}, set(sizes), share * sum(sizes.values())
    while free:
        per = left / sum(weights[s] for s in free)
        above = {s for s in free if per * weights[s] >= most * sizes[s]}
        if not above:
            return target | {s: per * weights[s] for s in free}
        target |= {s: float(most * sizes[s]) for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    return target


def made_up_rows():
    rng = random.Random(3)
    sources = [None, "b", "a", "É", "z", "aa", "😀", ""]
    rows = [(i, "w " * rng.choice((0, 1, 3, 50, 400)), rng.choice(sources) if i % 3 else "b", i) for i in range(900)]
    rows += [(7, "same text", "aa", 1)] * 300 + [(None, "no id", None, 1), (5000, None, "a", 1), (5001, " \t\r\n\x0b\x0c", "a", 1), (5002, "x y  ", "one", 1)]
    return rows


@pytest.mark.parametrize(("share", "most"), [(1.5, 2), (0.1, 1), (2.0, 2)])
def test_every_source_meets_its_target(spark, share, most):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight long").repartition(5)
    weights = {r.source: r.weight for r in mixing.cyclic_weights(docs).collect()}
    names = sorted((s for s in weights if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    assert [weights[s] for s in names] == [(5, 2, 1)[i % 3] for i in range(len(names))]

    sizes = collections.Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    want = plain_targets(sizes, weights, share, most)
    got = mixing.mix_sources(docs, mixing.cyclic_weights(docs), share=share, most_copies=most).collect()
    assert len(got) == len(rows)
    taken, ids = collections.Counter(), {(i, s) for i, _, s, _ in rows}
    source_of = {i: s for i, s in ids if i != 7}
    for r in got:
        assert 0 <= r.taken <= most * r.size
        if r.doc_id != 7:
            source = source_of[r.doc_id]
            assert (r.source_size, r.target) == (sizes[source], pytest.approx(want[source]))
            taken[source] += r.taken
    repeated = [r for r in got if r.doc_id == 7 and r.size == 2]
    assert len({r.taken for r in repeated}) == 1
    for source in sizes:
        if source not in ("aa", rows[7][2]):
            assert abs(taken[source] - want[source]) <= 1, source


def test_reruns_agree_and_larger_mixes_keep_what_smaller_ones_take(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string, weight long")
    weights = mixing.cyclic_weights(docs)
    small = mixing.mix_sources(docs.where("doc_id <> 7"), weights, share=0.3).collect()
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs.where("doc_id <> 7").repartition(7), weights, share=0.3).collect()}
    large = {r.doc_id: r.taken for r in mixing.mix_sources(docs.where("doc_id <> 7"), weights, share=0.6).collect()}
    assert {r.doc_id: r.taken for r in small} == again
    assert all(large[r.doc_id] >= r.taken for r in small)


def test_empty_tables_and_sources_without_weight(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, source string, weight long")
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.cyclic_weights(none)).collect() == []
    only = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    got = mixing.mix_sources(docs, only, share=0.01).where("taken > 0")
    assert {r.doc_id for r in got.collect()} <= {i for i, _, s, _ in made_up_rows() if s == "a"}
