"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if any string of ``LENGTH`` bytes that covers it also starts
somewhere else.  Classical suffix arrays sort every suffix of the corpus; here
only suffixes at *anchors* are sorted.  The anchor of a string is its
``ANCHOR``-byte piece of the least hash, so equal strings have equal anchors at
equal places, and about one place in fifty is an anchor.

1. Anchors that occur at one place only are dropped by a counting aggregation.
2. For the others, the bytes that a string through the anchor can reach on both
   sides are their *context*.  Equal contexts are one class.
3. Classes that share an anchor are sorted by deep-shallow sorting: multikey
   quicksort orders the suffixes by their first bytes, and blind tries order the
   groups whose common prefixes are longer.  The sorted suffixes show which
   classes share enough to the right, and their left sides how much to the left.
4. An anchor with very many classes is too much for one task.  Its strings are
   halved by how far before the anchor they start.  Strings of one half share more
   bytes around the anchor, which split the classes into smaller groups, and reach
   less far, which makes many classes equal.  Halving goes on until all are sorted.

Equal texts are counted first: they repeat as a whole.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.hashing import chunks, mix, rolling_hashes
from keelson.llm.tables import Workspace, read_table

LENGTH = 200
ANCHOR = 96
# Places in a string at which its anchor can start.
PLACES = LENGTH - ANCHOR + 1
# Depth to which quicksort compares, and the classes of one group sorted in one task.
SHALLOW = 12
SORTED_CLASSES = 1000


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and hash of every anchor in ``texts``."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    first = np.cumsum(size) - size
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    hashes = rolling_hashes(data, ANCHOR)
    least = (hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(hashes) - PLACES + 1], least[PLACES - width:][:len(hashes) - PLACES + 1])
    inside = np.zeros(len(data) + 1, np.int64)  # strings that start here lie in one text
    long = size >= LENGTH
    np.add.at(inside, first[long], 1)
    np.add.at(inside, (first + size - LENGTH + 1)[long], -1)
    starts = np.cumsum(inside)[:len(least)] > 0
    at = np.unique((least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64))
    text = np.searchsorted(first, at, "right") - 1
    # Empty texts share their start with the text after them, which searchsorted finds.
    return text, at - first[text], hashes[at].view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        for lo, hi in chunks(texts):
            text, at, code = anchors(texts[lo:hi])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text + lo)), pa.array(at), pa.array(code)], names=["digest", "at", "anchor"])


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Left and right contexts of the listed anchors; the left one is reversed."""
    for batch in batches:
        for digest, text, places in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            left = [text[max(0, p["at"] - (LENGTH - ANCHOR)):p["at"]][::-1] for p in places]
            right = [text[p["at"]:p["at"] + LENGTH] for p in places]
            yield pa.RecordBatch.from_arrays(
                [pa.array([digest] * len(places), pa.binary()), pa.array([p["at"] for p in places], pa.int64()),
                 pa.array([p["anchor"] for p in places], pa.int64()), pa.array(left, pa.binary()), pa.array(right, pa.binary())],
                names=["digest", "at", "anchor", "left", "right"])


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the longest common prefix; the first ``start`` bytes are known to agree."""
    n = min(len(a), len(b))
    if a[start:n] == b[start:n]:
        return n
    low, high = start, n
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _quicksort(items: list[int], texts: list[bytes], depth: int, limit: int, groups: list[list[int]]) -> None:
    """Multikey quicksort by the bytes from ``depth`` to ``limit``; appends groups that agree so far."""
    todo = [(items, depth)]
    while todo:
        items, depth = todo.pop()
        if len(items) < 2 or depth == limit:
            groups.append(items)
            continue
        byte = [texts[i][depth] if depth < len(texts[i]) else -1 for i in items]
        pivot = byte[len(byte) // 2]
        low = [i for i, b in zip(items, byte, strict=True) if b < pivot]
        same = [i for i, b in zip(items, byte, strict=True) if b == pivot]
        high = [i for i, b in zip(items, byte, strict=True) if b > pivot]
        # The last one pushed comes next, so the groups come out in order.
        todo += [(part, d) for part, d in ((high, depth), (same, depth + 1 if pivot >= 0 else limit), (low, depth)) if part]


class _Node:
    """A branch of a blind trie: the depth at which its texts part, and what follows by byte."""

    __slots__ = ("below", "depth")

    def __init__(self, depth: int):
        self.depth, self.below = depth, {}


def _blind_trie(items: list[int], texts: list[bytes], depth: int) -> _Node | list[int]:
    """Texts that agree up to ``depth``, by the bytes at which they part.

    The search goes down by those bytes alone, blind to what lies between, and
    then compares the text once, with the leaf it has reached."""
    root: _Node | list[int] = [items[0]]
    for i in items[1:]:
        text, node = texts[i], root
        while isinstance(node, _Node):
            byte = text[node.depth] if node.depth < len(text) else -1
            node = node.below.get(byte) or next(iter(node.below.values()))
        other = texts[node[0]]
        shared = common_prefix(text, other, depth)
        if shared == len(text) == len(other):
            node.append(i)
            continue
        parent, byte, node = None, 0, root
        while isinstance(node, _Node) and node.depth < shared:
            parent, byte = node, text[node.depth]
            node = node.below[byte]
        mine = text[shared] if shared < len(text) else -1
        if isinstance(node, _Node) and node.depth == shared:
            node.below[mine] = [i]
            continue
        branch = _Node(shared)
        branch.below = {mine: [i], other[shared] if shared < len(other) else -1: node}
        if parent is None:
            root = branch
        else:
            parent.below[byte] = branch
    return root


def _in_order(node: _Node | list[int], start: int) -> Iterator[tuple[int, int]]:
    """Texts in order, with the prefix that each shares with the one before it (-1: all of it)."""
    todo = [(node, start)]
    while todo:
        node, shared = todo.pop()
        if isinstance(node, _Node):
            first, *rest = sorted(node.below)
            todo += [(node.below[b], node.depth) for b in reversed(rest)] + [(node.below[first], shared)]
        else:
            yield node[0], shared
            yield from ((i, -1) for i in node[1:])


def deep_shallow_sort(texts: list[bytes], known: int = 0) -> tuple[list[int], list[int]]:
    """Order of ``texts``, and the common prefix of each with the one before it.

    All texts agree in their first ``known`` bytes."""
    groups: list[list[int]] = []
    _quicksort(list(range(len(texts))), texts, known, known + SHALLOW, groups)
    order, shared = [], []
    for group in groups:
        start = common_prefix(texts[order[-1]], texts[group[0]], known) if order else 0
        agreed = known if len(group) < 2 else min(known + SHALLOW, *[len(texts[i]) for i in group])
        for i, n in _in_order(_blind_trie(group, texts, agreed), start):
            order.append(i)
            shared.append(len(texts[i]) if n < 0 else n)
    return order, shared


def reach(left: list[bytes], right: list[bytes], known: int, length: int) -> tuple[list[int], list[int]]:
    """How far each context is covered by strings of ``length`` bytes that it shares with another.

    For a prefix shared to the right, the texts between its first and last
    holder stand together in the sorted order.  Among them, the neighbours by
    left context share most to the left."""
    order, shared = deep_shallow_sort(right, known)
    by_left, left_shared = deep_shallow_sort(left)
    rank = {i: r for r, i in enumerate(by_left)}
    to_left, to_right = [0] * len(left), [0] * len(left)

    def settle(first: int, last: int, depth: int) -> None:
        ranks = sorted(rank[order[k]] for k in range(first, last))
        for a, b in zip(ranks, ranks[1:], strict=False):
            common = min(left_shared[a + 1:b + 1])
            if common + depth >= length:
                for i in (by_left[a], by_left[b]):
                    to_left[i], to_right[i] = max(to_left[i], common), max(to_right[i], depth)

    open_: list[tuple[int, int]] = []  # (shared prefix, first text) of the intervals not yet closed
    for k in range(1, len(order) + 1):
        depth, first = shared[k] if k < len(order) else 0, k - 1
        while open_ and open_[-1][0] > depth:
            d, first = open_.pop()
            if d >= known:
                settle(first, k, d)
        if depth and (not open_ or open_[-1][0] < depth):
            open_.append((depth, first))
    return to_left, to_right


def _reach_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reach of every class; the rows of a group come one after the other."""
    waiting: dict[int, list] = defaultdict(list)
    names = ["group", "part", "to_left", "to_right"]

    def settled(ready: list[int]) -> pa.RecordBatch:
        out = []
        for group in ready:
            rows = waiting.pop(group)
            far = reach([r[1] for r in rows], [r[2] for r in rows], ANCHOR, LENGTH)
            out += [(group, r[0], a, b) for r, a, b in zip(rows, *far, strict=True) if a + b >= LENGTH]
        columns = zip(*out, strict=True) if out else ((),) * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    for batch in batches:
        group = None
        for group, *row in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            waiting[group].append(row)
        yield settled([g for g in waiting if g != group])
    yield settled(list(waiting))


def _halves(crowded: DataFrame) -> DataFrame:
    """Classes of crowded groups, dealt into groups for either half of their strings.

    The strings of a group start ``low`` to ``high`` bytes before the anchor.  All
    therefore hold the bytes from ``low`` before it to ``LENGTH - high`` after its
    start, which name the group, and none leaves the bytes kept as context."""
    middle = F.expr("(low + high) div 2").cast("int")
    half = F.inline(F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high"))))
    start = F.lit(1)
    return (crowded.select("anchor", "context", "left", "right", half)
            .where((F.length("left") >= F.col("low")) & (F.length("right") >= LENGTH - F.col("high")))
            .withColumn("group", F.xxhash64("anchor", "low", "high", F.substring("left", start, F.col("low")), F.substring("right", start, LENGTH - F.col("high"))))
            .withColumn("left", F.substring("left", start, F.col("high"))).withColumn("right", F.substring("right", start, LENGTH - F.col("low")))
            .withColumn("part", F.xxhash64("left", F.lit(0), "right")))


def _reach_in_groups(parts: DataFrame, crowds: DataFrame, sorted_classes: int) -> DataFrame:
    """``group, part, to_left, to_right`` by sorting each group that is small enough for one task."""
    return (parts.join(crowds.where(F.col("parts") <= sorted_classes), "group").select("group", "part", "left", "right")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(_reach_rows, "group long, part long, to_left long, to_right long"))


def _reach_of_classes(classes: DataFrame, work: Workspace, sorted_classes: int) -> DataFrame:
    """``anchor, context, to_left, to_right`` of the classes that share strings with others of their anchor."""
    def crowds_of(parts: DataFrame, level: int) -> DataFrame:
        return work.keep(parts.groupBy("group").agg(F.count("*").alias("parts")).where("parts > 1"), f"crowds-{level}")

    parts = classes.select(F.col("anchor").alias("group"), F.col("context").alias("part"), "left", "right")
    crowds = crowds_of(parts, 0)
    found = [_reach_in_groups(parts, crowds, sorted_classes).withColumnsRenamed({"group": "anchor", "part": "context"})]
    rows = classes.select("anchor", "context", "left", "right", F.lit(0).alias("low"), F.lit(LENGTH - ANCHOR).alias("high"), F.col("anchor").alias("group"))
    level = 0
    # Ends when the strings of a group start at one distance: they are equal, so it has one part.
    while not (crowded := crowds.where(F.col("parts") > sorted_classes)).isEmpty():
        level += 1
        rows = work.keep(_halves(rows.join(crowded, "group", "left_semi")), f"halves-{level}")
        parts = work.keep(rows.groupBy("group", "part").agg(F.min("context").alias("first"), F.max("context").alias("last"),
                                                            F.first("left").alias("left"), F.first("right").alias("right")), f"parts-{level}")
        crowds = crowds_of(parts, level)
        equal = parts.where("first <> last").select(
            "group", "part", F.length("left").cast("long").alias("to_left"), F.length("right").cast("long").alias("to_right"))
        far = equal.unionByName(_reach_in_groups(parts, crowds, sorted_classes)).where(F.col("to_left") + F.col("to_right") >= LENGTH)
        found.append(rows.select("anchor", "context", "group", "part").join(far, ["group", "part"]).drop("group", "part"))
    return reduce(DataFrame.unionByName, found)


def repeated_spans(texts: DataFrame, work: Workspace, sorted_classes: int = SORTED_CLASSES) -> DataFrame:
    """``digest, spans`` for the texts (``digest, octets``) that hold repeated strings.

    ``spans`` lists ``start`` and ``end`` of repeated stretches, which may overlap."""
    sizes = texts.select("digest", F.length("octets").cast("long").alias("size"))
    copies = work.keep(sizes.where(F.col("size") >= LENGTH).groupBy("digest", "size").count().where("count > 1"), "copies")

    found = work.keep(texts.select("digest", "octets").mapInArrow(_anchor_rows, "digest binary, at long, anchor long"), "anchors")
    place = F.xxhash64("digest", "at")
    repeated = work.keep(found.select("anchor", place.alias("place")).groupBy("anchor")
                         .agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low <> high").select("anchor"), "repeated")
    wanted = work.keep(found.join(repeated, "anchor").groupBy("digest").agg(F.collect_set(F.struct("at", "anchor")).alias("places")), "wanted")
    contexts = work.keep(
        texts.join(wanted, "digest").select("digest", "octets", "places")
        .mapInArrow(_context_rows, "digest binary, at long, anchor long, left binary, right binary")
        .withColumn("context", F.xxhash64("left", F.lit(0), "right")), "contexts")

    classes = work.keep(
        contexts.groupBy("anchor", "context").agg(F.min(place).alias("low"), F.max(place).alias("high"),
                                                  F.first("left").alias("left"), F.first("right").alias("right")), "classes")
    whole = classes.where("low <> high").select(
        "anchor", "context", F.length("left").cast("long").alias("to_left"), F.length("right").cast("long").alias("to_right"))
    far = work.keep(whole.unionByName(_reach_of_classes(classes, work, sorted_classes)).groupBy("anchor", "context")
                    .agg(F.max("to_left").alias("to_left"), F.max("to_right").alias("to_right"))
                    .where(F.col("to_left") + F.col("to_right") >= LENGTH), "reach")

    stretches = (contexts.select("digest", "at", "anchor", "context").join(far, ["anchor", "context"])
                 .select("digest", (F.col("at") - F.col("to_left")).alias("start"), (F.col("at") + F.col("to_right")).alias("end")))
    return work.keep(stretches.unionByName(copies.select("digest", F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
                     .distinct().groupBy("digest").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _cut(octets: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for data, found in zip(octets.to_pylist(), spans.to_pylist(), strict=True):
        gone, at, kept = merged(found), 0, []
        for start, end in gone:
            kept.append(data[at:start])
            at = end
        rows.append({"kept": b"".join(kept) + data[at:], "spans": [{"start": a, "end": b} for a, b in gone]})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))


def remove_repeated_text(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", sorted_classes: int = SORTED_CLASSES) -> DataFrame:
    """``id_col, n_bytes, kept, spans`` for every row.

    ``kept`` holds the UTF-8 bytes that stay and ``spans`` the removed runs, as
    byte offsets with exclusive ends.  A cut can fall inside a character.  A NULL
    text is empty, and a text shorter than ``LENGTH`` stays whole.  Repeated rows
    are copies of each other, so they go wholly if they are long enough; rows
    without an id are treated alike.  Other columns are not read."""
    work = Workspace(docs.sparkSession, "repeated-text")
    octets = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), octets.alias("octets"), F.unhex(F.md5(octets)).alias("digest"))
    spans = repeated_spans(texts, work, sorted_classes)
    cut = F.arrow_udf(_cut, "struct<kept:binary,spans:array<struct<start:bigint,end:bigint>>>")
    return (texts.join(spans, "digest", "left").select("id", F.length("octets").cast("long").alias("n_bytes"), cut("octets", "spans").alias("cut"))
            .select(F.col("id").alias(id_col), "n_bytes", "cut.*"))


def repeated_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What goes from each text of ``documents``, as counts and a digest of what stays."""
    cut = remove_repeated_text(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
