"""Similarity fingerprints from a text's most improbable byte windows.

Every window of ``WINDOW`` bytes has an entropy.  Entropies that are rare in the
corpus mark windows that say much about their text.  A window is selected when
it is the rarest of many overlapping neighbourhoods.  Selected windows are
hashed into a chain of small Bloom filters, a new one whenever the last is full.

Windows are short, and short texts have smaller neighbourhoods, down to single
windows, so that each half of a short text has its own features too.  What wins
in a large neighbourhood also wins in a small one: texts of different lengths
stay comparable.

Two fingerprints are compared by the bits their filters share, less what
filters so full share by chance, on a scale from 0 to 1.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.hashing import mix
from keelson.llm.tables import Workspace, read_table

WINDOW = 8
# Neighbouring windows that compete at most, and the part of its contests that a window must win.
NEIGHBOURS = 64
WINS = 1 / 4
# Neighbourhoods are so small that a text has this many side by side, if it can.
SIDE_BY_SIDE = 16
# Entropy steps, and the shape of each Bloom filter.
STEPS = 1000
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
# Bytes worked on at once; a longer text is taken in overlapping parts.
PART_BYTES = 1 << 19

_COUNTS = np.arange(WINDOW + 1)
_PLOGP = np.concatenate([[0.0], _COUNTS[1:] * np.log2(_COUNTS[1:])])
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, in ``STEPS`` steps of its largest value.

    When the window slides, the entropy changes by the counts of the byte that
    leaves and of the one that enters; both are found for all places at once."""
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    place = np.argsort(data, kind="stable")
    keys = data[place].astype(np.int64) * (n + WINDOW) + place
    rank = np.arange(n)
    ahead, behind = np.empty(n, np.int64), np.empty(n, np.int64)
    ahead[place] = np.searchsorted(keys, keys + WINDOW - 1, "right") - rank - 1
    behind[place] = rank - np.searchsorted(keys, keys - WINDOW + 1, "left")
    gain = np.diff(_PLOGP)
    first = _PLOGP[np.bincount(data[:WINDOW])].sum()
    change = gain[behind[WINDOW:]] - gain[ahead[:n - WINDOW]]
    total = np.concatenate([[first], first + np.cumsum(change)])
    return np.clip(np.rint((np.log2(WINDOW) - total / WINDOW) * STEPS / np.log2(WINDOW)), 0, STEPS).astype(np.int64)


def _parts(data: np.ndarray, overlap: int) -> Iterator[np.ndarray]:
    for start in range(0, max(len(data) - overlap, 1), PART_BYTES):
        yield data[start:start + PART_BYTES + overlap]


def _neighbours(n_bytes: int) -> int:
    """Windows that compete in a text: a power of two, from 1 to ``NEIGHBOURS``."""
    return min(NEIGHBOURS, 1 << max((n_bytes - WINDOW + 1) // SIDE_BY_SIDE, 1).bit_length() - 1)


def _rarest(rarity: np.ndarray, neighbours: int) -> np.ndarray:
    """Places that are the rarest, leftmost on ties, in enough neighbourhoods."""
    least, width = rarity.astype(np.int64) << 32 | np.arange(len(rarity)), 1
    while width < neighbours:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    wins = np.bincount(least & 0xFFFFFFFF, minlength=len(rarity))
    return np.flatnonzero(wins >= min(max(1, neighbours * WINS), wins.max()))


def features(data: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in order.

    In the shortest texts every window counts, also those that reach over an end,
    so that less than a window of unchanged text still shows."""
    if not len(data):
        return np.zeros(0, np.uint64)
    found, neighbours = [], _neighbours(len(data))
    if neighbours == 1:
        data = np.pad(data, WINDOW - 1)
    for part in _parts(data, WINDOW + neighbours - 2):
        at = _rarest(rarity[window_entropies(part)], neighbours)
        windows = np.lib.stride_tricks.sliding_window_view(part, WINDOW)[at].astype(np.uint64)
        found.append(mix((mix(windows + np.uint64(1)) * _MULTIPLIERS).sum(1)))
    return np.concatenate(found)


def bloom_chain(hashes: np.ndarray) -> np.ndarray:
    """Bit matrix with a row for every ``FILTER_FEATURES`` features."""
    rows = -(-len(hashes) // FILTER_FEATURES)
    bits = np.zeros((rows, FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return bits


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Mean over the shorter chain of each filter's best match in the other.

    Two empty chains are alike; an empty and a filled one are not."""
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    if not len(a):
        return float(not len(b))
    size_a, size_b = a.sum(1)[:, None].astype(float), b.sum(1)[None].astype(float)
    shared = a.astype(np.float32) @ b.T.astype(np.float32)
    chance = size_a * size_b / FILTER_BITS
    best = np.clip((shared - chance) / np.maximum(np.minimum(size_a, size_b) - chance, 1), 0, 1).max(1)
    return float(np.average(best, weights=size_a[:, 0]))


def _text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)


def _entropy_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(STEPS + 1, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for part in _parts(_text_bytes(text or ""), WINDOW - 1):
                total += np.bincount(window_entropies(part), minlength=STEPS + 1)
    step = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(total[step])], names=["step", "n"])


def entropy_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of every entropy step over all texts: 0 for the rarest.  It has ``STEPS + 1`` entries."""
    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(_entropy_counts, "step long, n long")
    counts = np.zeros(STEPS + 1)
    for r in counted.groupBy("step").agg(F.sum("n").alias("n")).collect():
        counts[r.step] = r.n
    rank = np.empty(STEPS + 1, np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(STEPS + 1)
    return rank


def fingerprint(text: str | None, rarity: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a whole text; a NULL or empty text has none."""
    return bloom_chain(features(_text_bytes(text or ""), rarity))


def encode(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def decode(code: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(code), np.uint8)).astype(bool).reshape(-1, FILTER_BITS)


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint`` for every row; equal texts have equal fingerprints.

    A NULL or empty text has an empty fingerprint.  Rows without an id and
    repeated rows have theirs too.  Other columns are not read."""
    rarity = entropy_rarity(docs, text_col)

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([encode(fingerprint(t, rarity)) for t in texts.to_pylist()], pa.string())

    return docs.select(id_col, F.arrow_udf(of, "string")(F.col(text_col).cast("string")).alias("fingerprint"))


def _edit(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last half
    replaced by the beginning of the next document, and against that document.

    Documents follow each other by descending ``doc_id``, those without one at the
    end in any order; the first follows the last.  They are dealt out by ranges of ids, and each range is handed the
    document that follows its last one too."""
    work = Workspace(docs.sparkSession, "fingerprints")
    rarity = entropy_rarity(docs)
    ids = docs.select("doc_id").where("doc_id is not null")
    ranges = max(docs.sparkSession.sparkContext.defaultParallelism * 4, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = ids.select(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 100 * ranges)).first()[0] or []
    cuts = np.unique(np.array(cuts, np.int64))

    range_of = F.arrow_udf(lambda i: pa.array(np.searchsorted(-cuts[::-1], -i.to_numpy(), "left"), pa.int64()), "long")
    text = F.coalesce("text", F.lit("")).alias("text")
    nameless = work.keep(docs.where("doc_id is null").select("doc_id", text, F.monotonically_increasing_id().alias("place")), "nameless")
    placed = docs.where("doc_id is not null").select("doc_id", text, range_of("doc_id").alias("range"), F.col("doc_id").alias("place")).unionByName(
        nameless.withColumn("range", F.pmod(F.xxhash64("place"), F.lit(ranges)) + len(cuts) + 1))
    # The first document of each range also closes the range before; that of the first closes the last.
    heads = work.keep(placed.groupBy("range").agg(F.max("place").alias("place")), "heads")
    order = [r.range for r in heads.select("range").orderBy("range").collect()]
    before = dict(zip(order, order[-1:] + order[:-1], strict=True))
    if not order:
        before = {0: 0}
    closing_of = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    closing = placed.join(F.broadcast(heads), ["range", "place"]).select(
        "doc_id", "text", "place", closing_of[F.col("range")].alias("range"), F.lit(1).alias("closes"))
    dealt = (placed.withColumn("closes", F.lit(0)).unionByName(closing).repartition(ranges, "range")
             .sortWithinPartitions("range", "closes", F.desc("place")).select("doc_id", "text", "range", "closes"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, place, closes in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                chain = fingerprint(text, rarity)
                if last is not None and last[2] == place:
                    edited = _edit(last[1], text)
                    other = fingerprint(edited, rarity)
                    rows.append((last[0], len(last[1]), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                 encode(last[3]), encode(other), likeness(last[3], other), likeness(last[3], chain)))
                last = None if closes else (doc_id, text, place, chain)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                     "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, and how they follow an edit."""
    return edited_likeness(read_table(spark, sf_dir, "documents"))
