"""Periodic runs of words: stretches that repeat themselves at a fixed distance.

A run with period ``q`` is a longest stretch in which words ``q`` apart are equal;
it must hold at least two periods and ``MIN_WORDS`` words.  Periods are searched by
octave (up to 7, 8 to 15, 16 to 31, ...).  Within an octave the places at which a
word equals the one a period later form stretches of a known least length, so one
of a row of evenly spaced boundaries lies in each.  A document is exploded
into overlapping tiles around these boundaries, the smaller the period the more of
them, and every tile is solved alone: two Z-functions at a boundary tell, for
all periods of the octave, how far equality reaches to its right and left.  A
reach ends at the next boundary at the latest, where the next one goes on.

The fragments are shuffled by document and period and stitched together where they
meet.  Of equal stretches with several periods the smallest period counts.

Most documents repeat no six words soon enough for any run; one look at the
distances between equal sequences of six words settles them, and the same
distances tell which boundaries of the others need a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace

# The shortest run, in words.
MIN_WORDS = 12
# Equality a period apart holds for at least this many words in a row (period and rest of the shortest run alike).
GRAM = MIN_WORDS // 2
# Boundaries in one tile.
TILE = 16
_FAR = np.iinfo(np.int64).max

TILES = "row long, low int, at long, start long, words array<int>"
FRAGMENTS = "row long, period long, start long, stop long"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: whatever stands between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def octaves(n_words: int) -> Iterator[tuple[int, int, int]]:
    """``low, high, step`` of each octave that a text can hold: its periods, and the distance between boundaries."""
    yield 1, 8, GRAM
    low = 8
    while 2 * low <= n_words:
        yield low, 2 * low, low
        low *= 2


def next_distances(codes: np.ndarray) -> np.ndarray:
    """For each sequence of ``GRAM`` words, how far ahead the next equal one begins."""
    n = len(codes) - GRAM + 1
    if n < 2:
        return np.full(max(n, 0), _FAR)
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64)
        grams ^= grams >> np.uint64(29)
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    ahead = np.full(n, _FAR)
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def stretch_lengths(mask: np.ndarray) -> np.ndarray:
    """For each true value the length of its stretch of true values, for others 0."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    out = np.zeros(len(mask), np.int64)
    lengths = edges[1::2] - edges[::2]
    out[mask] = np.repeat(lengths, lengths)
    return out


def may_repeat(text: str | None) -> bool:
    """Whether a text can hold a run at all.

    In a run of period ``q`` at least ``q + 1 - GRAM`` sequences in a row occur again within ``q`` words."""
    words = split_words(text)
    if len(words) < MIN_WORDS:
        return False
    ahead = next_distances(np.fromiter(map(hash, words), np.int64, len(words)))
    again = ahead < _FAR
    return bool(again.any() and (ahead[again] < stretch_lengths(again)[again] + GRAM).any())


def word_codes(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words."""
    codes: dict[bytes, int] = {}
    return np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int32, len(words))


def tiles(codes: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``low, at, start, words`` of each tile: its octave, first boundary, first word and words."""
    n, ahead = len(codes), next_distances(codes)
    for low, high, step in octaves(n):
        lengths = stretch_lengths(ahead < high)
        reach = np.concatenate((lengths >= max(1, low + 1 - GRAM), np.zeros(GRAM - 1, bool)))
        # A boundary within a run has such a sequence at most GRAM - 1 words before it.
        near = np.convolve(reach, np.ones(GRAM, np.int64))[:n:step] > 0
        at = 0
        for b in np.flatnonzero(near):
            if b >= at:
                last = b
                while last + 1 < min(len(near), b + TILE) and near[last + 1]:
                    last += 1
                at = last + 1
                start = max(0, (b - 1) * step)
                yield low, int(b) * step, int(start), codes[start:(last + 1) * step + high]


def z_function(s: list[int]) -> list[int]:
    """For each place in ``s``, how many elements from there on equal those from the beginning on."""
    n, z = len(s), [0] * len(s)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and s[k] == s[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(low: int, at: int, start: int, words: list[int]) -> Iterator[tuple[int, int, int]]:
    """``period, start, stop`` of the stretches in a tile whose words equal those a period later."""
    _, high, step = next(o for o in octaves(2 * low) if o[0] == low)
    found: dict[int, tuple[int, int]] = {}
    for b in range(at - start, min(at - start + TILE * step, len(words)), step):
        if b + low >= len(words):
            break
        ahead = z_function(words[b:b + step + high])
        before = words[max(0, b - step):b][::-1]
        end = min(len(words), b + high - 1)
        behind = z_function([*before, -1, *words[max(0, b - step):end][::-1]])
        for q in range(low, min(high, len(ahead))):
            if ahead[q]:
                right = min(ahead[q], step)
                left = behind[len(before) + 1 + end - b - q] if before else 0
                if max(right, left) < step and right + left < max(q, MIN_WORDS - q):
                    continue
                first, stop = found.get(q, (b - left, b - left))
                if stop < b - left:
                    yield q, start + first, start + stop
                    first = b - left
                found[q] = first, b + right
    for q, (first, stop) in found.items():
        yield q, start + first, start + stop


def _explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            found = list(tiles(word_codes(split_words(text))))
            if found:
                low, at, start, words = zip(*found, strict=True)
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, words)]).astype(np.int32), np.concatenate(words))
                yield pa.RecordBatch.from_arrays([pa.array([row] * len(found)), pa.array(low, pa.int32()), pa.array(at), pa.array(start), lists],
                                                 names=["row", "low", "at", "start", "words"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(row, *found) for row, *tile in zip(*[c.to_pylist() for c in batch.columns], strict=True) for found in solve_tile(*tile)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["row", "period", "start", "stop"])


def stitched(fragments: DataFrame) -> DataFrame:
    """``row, start, length, period`` of every run."""
    path = Window.partitionBy("row", "period").orderBy("start", "stop")
    before = F.max("stop").over(path.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.coalesce(before, F.lit(-1)) < F.col("start")).cast("int")
    whole = (fragments.withColumn("begins", begins).withColumn("part", F.sum("begins").over(path.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "period", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    equal = F.col("stop") - F.col("start")
    return (whole.where(equal >= F.greatest("period", MIN_WORDS - F.col("period")))
            .groupBy("row", "start", (equal + F.col("period")).alias("length")).agg(F.min("period").alias("period")))


def collapse(text: str | None, runs: list[dict]) -> str:
    """The words of a text, joined by spaces, without those after the first period of a run."""
    words = split_words(text)
    gone = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        gone[r["start"] + r["period"]] += 1
        gone[r["start"] + r["length"]] -= 1
    return b" ".join(w for w, g in zip(words, np.cumsum(gone).tolist(), strict=False) if not g).decode()


def periodic_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, runs, collapsed`` for every row of ``docs``.

    ``runs`` has a struct ``start, length, period`` (in words, from 0) for each run,
    by start and period; runs may overlap.  ``collapsed`` is the text with each run
    cut to its first period and the words joined by single spaces.

    NULL, empty and short texts have no runs, and NULL collapses to an empty text.
    Repeated rows, and rows without an id, are documents of their own.  Other
    columns are not read.  An empty table gives an empty result."""
    work = Workspace(docs.sparkSession, "periodic-runs")
    text = F.col(text_col).cast("string")
    suspect = F.arrow_udf(lambda texts: pa.array([may_repeat(t) for t in texts.to_pylist()], pa.bool_()), "boolean")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    doubtful = work.keep(rows.where(suspect("text")).withColumn("row", F.monotonically_increasing_id()), "doubtful")
    fragments = doubtful.select("row", "text").mapInArrow(_explode, TILES).mapInArrow(_solve, FRAGMENTS)
    run = F.struct("start", "period", "length")
    by_row = stitched(fragments).groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("found"))
    runs = F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    none = F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")
    cut = F.arrow_udf(lambda texts, found: pa.array([collapse(t, r) for t, r in zip(texts.to_pylist(), found.to_pylist(), strict=True)], pa.string()), "string")
    searched = (doubtful.join(by_row, "row", "left").select("id", "text", F.coalesce(runs, none).alias("runs"))
                .select("id", "runs", cut("text", "runs").alias("collapsed")))
    plain = rows.where(~suspect("text")).select("id", none.alias("runs"), cut("text", none).alias("collapsed"))
    return plain.unionByName(searched).withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text.

    Of runs of equal length that with the smallest start, then period, is shown; without a run its columns are NULL."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return found.withColumn("top", top).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
