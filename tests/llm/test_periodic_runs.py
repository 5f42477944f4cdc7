"""Periodic runs against a direct search, on texts made up for these tests."""

import random

from keelson.llm import periodic_runs


def plain_runs(words):
    """Every run, found by comparing all words with those each period later."""
    out = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            equal = i + q < len(words) and words[i] == words[i + q]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + q
                if length >= max(12, 2 * q):
                    out.setdefault((start, length), q)
                start = None
    return sorted((s, q, n) for (s, n), q in out.items())


def made_up_texts():
    rng = random.Random(11)
    word = lambda k: rng.choice("abcdefghijklmnopqrstuvwxyz"[:k])
    texts = [" ".join(word(rng.choice((1, 2, 3, 26))) for _ in range(rng.randrange(0, 90))) for _ in range(250)]
    for _ in range(60):
        words = [str(rng.randrange(500)) for _ in range(rng.randrange(20, 700))]
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // rng.randrange(2, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        texts.append("\t".join(words + [str(rng.randrange(9)) for _ in range(rng.randrange(40))]))
    fib = ["a", "b"]
    while len(fib) < 600:
        fib = fib + fib[:-2] + ["a", "b"] if len(fib) > 2 else fib + ["a"]
    return texts + [" ".join(fib), "x " * 3000, None, "", " \n ", "a a " * 12, "é\x0bé\x0c" * 6, ("long " * 40 + "tail of words ") * 60]


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "ab cd " * 9, 1, "x"), (0, texts[0], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, runs string").repartition(4)
    got = periodic_runs.periodic_runs(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "ab cd " * 9 if r.doc_id is None else texts[r.doc_id]
        words = (text or "").encode().split()
        want = plain_runs(words)
        assert [(x.start, x.period, x.length) for x in r.runs] == want, r.doc_id
        gone = {k for s, q, n in want for k in range(s + q, s + n)}
        assert r.collapsed.encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    digests = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    thrice = digests[texts.index("x " * 3000)]
    assert (thrice.n_runs, thrice.start, thrice.length, thrice.period, thrice.exponent_milli) == (1, 0, 3000, 1, 3_000_000)
    assert digests[texts.index("")].start is None
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []


def test_a_very_long_text():
    words = [str(i * i % 70001) for i in range(60_000)]
    words[20_000:50_000] = [words[20_000 + i % 14_000] for i in range(30_000)]
    codes = periodic_runs.word_codes([w.encode() for w in words])
    found = {f[0]: f[1:] for t in periodic_runs.tiles(codes) for f in periodic_runs.solve_tile(*t[:3], t[3].tolist())}
    assert 14_000 in found
