"""The document operators against plain Python versions, on rows made up for these tests."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from keelson.llm import decontamination, fingerprints, near_duplicates, packing, personal_data, quality, repeated_text, sharding

SCHEMA = "doc_id long, text string, id string, anchor string, count int"


def made_up_rows():
    """Copies, near copies, NULLs, empty, short and long texts, and columns whose names operators use themselves."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(150), text(60)
    rows = [text(rng.randrange(1, 120)) for _ in range(60)]
    for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 30):
        near = base.split()
        for at in rng.sample(range(150), edits):
            near[at] = rng.choice(words)
        rows.append(" ".join(near))
    rows += [text(9) + " " + passage + " " + text(9) for _ in range(6)]
    rows += [None, "", " \n\t ", "one", "One", "a " * 400, "x" * 5000, text(6000), "tail of É 😀 " * 30]
    return [(i, t, "x", "y", i) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]) and component[j] < component[i]:
                    component[i], changed = component[j], True
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (r.component_id, r.n_shingles, r.kept) for i, r in got.items()} == {
        i: (c, len(sets[i]), c == i) for i, c in component.items()}


@pytest.mark.parametrize("sorted_classes", [1000, 4, 1])
def test_repeated_text_equals_counting_every_string(docs, rows, sorted_classes):
    octets = {i: (t or "").encode() for i, t, *_ in rows}
    seen = collections.Counter(b[k:k + 200] for b in octets.values() for k in range(len(b) - 199))
    for r in repeated_text.remove_repeated_text(docs, sorted_classes=sorted_classes).collect():
        b = octets[r.doc_id]
        gone = {x for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1 for x in range(k, k + 200)}
        assert bytes(r.kept) == bytes(c for x, c in enumerate(b) if x not in gone)
        assert r.n_bytes == len(b) and sum(s.end - s.start for s in r.spans) == len(gone)


def test_deep_shallow_sort_orders_suffixes():
    rng = random.Random(1)
    for _ in range(100):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(1, 15))]
        order, shared = repeated_text.deep_shallow_sort(texts)
        assert [texts[i] for i in order] == sorted(texts)
        assert shared[1:] == [len(os.path.commonprefix([texts[a], texts[b]])) for a, b in zip(order, order[1:], strict=False)]


def test_contamination_equals_a_scan_of_every_window(spark, docs, rows):
    passages = [r[1] for r in rows if r[1]]
    items = [(0, " ".join(passages[61].split()[20:45])), (1, "ONE"), (2, None), (3, "...!"), (None, "one"),
             (4, " ".join(passages[3].split()[:12]).upper()), (5, "never seen anywhere"), (1, "ONE")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w and item is not None else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    got = {r.doc_id: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    some = 0
    for i, t, *_ in rows:
        w, hit, found = words(t), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        some += bool(hit)
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))
    assert some >= 3


def test_packing_is_gapless_complete_and_tight(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, t, *_ in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        mine = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]] and sum(r.length for r in mine) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    total = 0
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
        total += at
    assert len(sequences) <= -(-total // 1024) + 1


def test_special_tokens_and_long_white_space_keep_their_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, tokenizer = packing.token_encoder(path), Tokenizer.from_file(path)
    for text in ("a<|endoftext|> b", "x" + " " * 1_000_000 + "y", " \n\t" * 5000, "", "plain  text "):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_local_search_saves_a_sequence():
    # Best fit alone needs three sequences here.
    assert sorted(map(len, packing.pack(np.array([5, 4, 4, 3, 2, 2]), 10))) == [3, 3]


def test_shards_are_even_and_keep_copies_together(docs, rows, spark):
    got = sharding.balanced_shards(docs, 7).collect()
    by_shard, by_text = collections.defaultdict(list), collections.defaultdict(set)
    text = {i: t for i, t, *_ in rows}
    for r in got:
        by_shard[r.shard].append(r.slot)
        by_text[text[r.doc_id]].add(r.shard)
        assert r["size"] == len((text[r.doc_id] or "").encode()) + 16 and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode())
    assert len(got) == len(rows) and all(len(s) == 1 for s in by_text.values())
    assert {len(s) for s in by_shard.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    hot = spark.createDataFrame([(i, "same" if i % 3 else str(i)) for i in range(300)], "doc_id long, text string")
    assert [r["count"] for r in sharding.balanced_shards(hot, 10).groupBy("shard").count().collect()] == [30] * 10


@pytest.mark.parametrize("groups", [[200], [45, 45, 45, 45, 45], [2] * 150, [3] * 100, [31, 29, 17, 13, 7, 2, 2]])
def test_groups_of_copies_fill_as_few_shards_as_hold_them(spark, groups):
    texts = [f"copy {g}" for g, n in enumerate(groups) for _ in range(n)]
    texts += [f"single {i}" for i in range(300 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = sharding.balanced_shards(docs, 10).collect()
    assert sorted(r.doc_id for r in got) == list(range(300))
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(10) for k in range(30)]
    over = collections.defaultdict(set)
    for r in got:
        over[texts[r.doc_id]].add(r.shard)
    assert [len(over[f"copy {g}"]) for g in range(len(groups))] == [-(-n // 30) for n in groups]


def test_fingerprints_follow_the_text(docs, rows):
    text = {i: t or "" for i, t, *_ in rows}
    order = sorted(text, reverse=True)
    code = {}
    for r in fingerprints.edited_likeness(docs).collect():
        after = text[order[(order.index(r.doc_id) + 1) % len(order)]]
        t, half = text[r.doc_id], len(text[r.doc_id]) // 2
        assert r.edited_sha256 == hashlib.sha256((t[:len(t) - half] + after[:half]).encode()).hexdigest() and r.n_chars == len(t)
        assert code.setdefault(t, r.fingerprint) == r.fingerprint
    assert len(code) == len(set(text.values()))
    likeness = lambda a, b: fingerprints.likeness(fingerprints.decode(code[text[a]]), fingerprints.decode(code[text[b]]))
    assert likeness(60, 61) == 1 and likeness(60, 63) > 0.6 and likeness(60, 5) < 0.2


@pytest.mark.parametrize("n", [6, 10, 20, 40, 60, 100, 125, 200])
def test_half_of_a_short_text_is_recognised(n):
    rng, rarity = random.Random(n), np.arange(fingerprints.STEPS + 1)
    text = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    for _ in range(20):
        a, b = text(), text()
        whole, edited, other = (fingerprints.fingerprint(t, rarity) for t in (a, a[:n - n // 2] + b[:n // 2], b))
        assert fingerprints.likeness(whole, edited) > 0.15 and fingerprints.likeness(whole, edited) > fingerprints.likeness(whole, other)


def test_window_entropies_equal_their_definition():
    data = np.random.default_rng(0).integers(60, 75, 300).astype(np.uint8)
    width = fingerprints.WINDOW
    counts = [np.bincount(data[i:i + width]) / width for i in range(len(data) - width + 1)]
    expected = [round(-sum(p * np.log2(p) for p in c if p) * 1000 / np.log2(width)) for c in counts]
    assert np.abs(fingerprints.window_entropies(data) - expected).max() <= 1


# Personal data made up for the test.
PERSONAL = ("Mail a.b@x.org or c@d, 1.2.3.4.5.6.7.8 and 300.1.1.1, card 4111-1111 1111 1111 not 4111111111111112, "
            "call +1 (555) 010-9999 or +12, x@y.z@q.w")


def test_personal_values_equal_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(3)
    texts = [PERSONAL] + ["".join(rng.choice(["a", "@", ".", "1", "25", "+", " ", "-", "(", "4111111111111111", "é", "x.y"])
                                  for _ in range(40)) for _ in range(2000)]
    for text in texts:
        expected = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                luhn = sum(int(d) if k % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                        "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                    expected.append((kind, *m.span()))
        assert personal_data.personal_spans(text) == expected, text


def test_long_numbers_are_no_part_of_an_address():
    # Made-up addresses.
    assert personal_data.personal_spans(f"1{'0' * 400}.2.3.4") == []
    assert personal_data.personal_spans(f"{'0' * 5000}255.2.3.4") == [("ip", 0, 5009)]


def test_words_that_reveal_a_value_are_hidden_too(spark):
    # Made-up people: "zorbo" always stands beside one address, in new surroundings each time.
    rng = random.Random(4)
    filler = ["".join(rng.choice("klmnop") for _ in range(5)) for _ in range(300)]
    say = lambda: " ".join(rng.choice(filler) for _ in range(12))
    texts = [f"{say()} Zorbo z@mail.test {say()}" for _ in range(6)] + [say() for _ in range(60)]
    texts += ["copied words stay here q@mail.test although they always stand together"] * 5 + ["zorbo alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert all("zorbo" not in t.lower() and "@" not in t for t in clean.values()) and clean[len(texts) - 1] == "[WORD] alone"
    assert clean[70] == "copied words stay here [EMAIL] although they always stand together" and clean[20] == texts[20]


def test_names_in_fixed_signatures_are_hidden(spark):
    # Made-up people: one signs every text alike, the other's name is far from the address.
    rng = random.Random(8)
    filler = ["".join(rng.choice("klmnop") for _ in range(5)) for _ in range(300)]
    say = lambda n=12: " ".join(rng.choice(filler) for _ in range(n))
    texts = [f"{say()} Contact Jarla Dovik at j@mail.test" for _ in range(5)] + [f"Quembo {say(40)} q@mail.test" for _ in range(5)]
    texts += [f"{say()} contact at {say()}" for _ in range(90)]
    letter = ["".join(rng.choice("rstuv") for _ in range(6)) for _ in range(80)]
    texts += [" ".join([*letter[:k * 9], "changed", *letter[k * 9 + 1:], "n@mail.test"]) for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert not any(name in t for t in clean.values() for name in ("Jarla", "Dovik", "Quembo", "@"))
    assert all("Contact" in clean[i] for i in range(5)) and all(clean[i] == texts[i] for i in range(10, 100))
    # Near copies of one letter prove nothing about its words.
    assert all(clean[i] == texts[i].replace("n@mail.test", "[EMAIL]") for i in range(100, 105))


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(6)
    good = lambda: " ".join("".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(3)) for _ in range(40)) + "."
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(400, None), (401, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1000, 1), (400, None), (None, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.is_held_out(docs.doc_id).alias("held"), quality.quality_score(model, docs.text).alias("score")).collect()
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held and r.doc_id < 400]
    assert len(held) > 40 and all((r.score >= 0.3) == bool(r.doc_id % 3) for r in held)


def test_quality_is_fitted_on_all_pairs_of_labelled_documents(spark):
    rng = random.Random(8)
    # Good and bad texts overlap, so no model tells them apart without fault.
    rows = [(i, " ".join(rng.choice(["plain", "words", "LOUD", "1234", "!!"][:3 + 2 * (rng.random() < 0.3 + 0.4 * (i % 4 == 0))]) for _ in range(30)), int(i % 4 > 0))
            for i in range(600)]
    model = quality.fit_quality(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"),
                                spark.createDataFrame([r[::2] for r in rows], "doc_id long, quality int"))
    used = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5]
    x = np.clip((np.array([quality.text_features(r[1]) for r in used]) - model.mean) / model.scale, -8, 8)
    good, strengths = np.array([r[2] for r in used]) == 1, x @ model.weights
    upset = 1 / (1 + np.exp(strengths[good][:, None] - strengths[~good]))
    slope = (upset.sum(0) @ x[~good] - upset.sum(1) @ x[good]) / upset.size + quality.RIDGE * model.weights
    assert np.abs(slope).max() < 5e-4
    assert (strengths < model.cut).sum() == (~good).sum()


OPERATORS = {
    "near duplicates": near_duplicates.near_duplicates,
    "repeated text": repeated_text.remove_repeated_text,
    "decontamination": lambda d: decontamination.contamination(d, d.selectExpr("doc_id as item_id", "text")),
    "packing": packing.pack_documents,
    "sharding": lambda d: sharding.balanced_shards(d, 3),
    "fingerprints": fingerprints.fingerprints,
    "likeness": fingerprints.edited_likeness,
    "personal data": personal_data.find_personal_data,
    "sanitise": personal_data.sanitise,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_without_ids(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []
    odd = [(None, "no id " * 50, None, None, None), (None, None, None, None, None), (1, "twice " * 50, "a", "b", 1), (1, "twice " * 50, "a", "b", 1)]
    got = OPERATORS[name](spark.createDataFrame(odd, SCHEMA)).collect()
    assert len(got) == 4
