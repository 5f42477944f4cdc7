"""Benchmark passages inside documents, by a prefix-filtered set join.

A benchmark item is cut into windows of ``WINDOW_WORDS`` consecutive words,
and a window is seen as its set of short word shingles at known offsets.  To
contain a window, a document must contain all of them, so it is enough to look
for one: the *prefix* of the window when its shingles are ordered by rarity.

1. Occurrences of benchmark shingles in documents are found by a join on the
   shingle; everything else drops out there.
2. The occurrences give each shingle's frequency in the corpus, and each
   window joins the documents by its rarest shingle only.
3. The shingle's position fixes where the window would start; starts before
   the first or past the last possible word are ruled out.
4. The window is there if its shingles, side by side, all occur at their places.
   Occurrences tell this, so no text is read or shuffled again.

Everything runs as DataFrame expressions.  The benchmark's tables are written
first, so Spark knows their size and broadcasts them only if they are small;
otherwise the same joins shuffle, and hot shingles are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# ASCII characters other than digits and letters separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SEPARATORS), "")


def _lower(text: Column) -> Column:
    """``text`` with A to Z lower-cased, and no other letters."""
    return F.translate(text, _UPPER, _LOWER)


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _shingles(words: Column, length: int) -> Column:
    """``(at, shingle)`` for every run of ``length`` words: its place and hash."""
    return F.transform(_positions(F.size(words) - (length - 1)), lambda i: F.struct(i.alias("at"), F.xxhash64(
        F.concat_ws(" ", *[F.get(words, i + (k - 1)) for k in range(length)]), F.lit(length)).alias("shingle")))


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows: ``window`` (its words), ``length`` and the ``items`` that hold it."""
    words = F.col("words")
    size = F.size("words")
    length = F.least(F.lit(WINDOW_WORDS), size)
    return (benchmark.where(F.col(item_col).isNotNull())
            .select(F.col(item_col).cast("string").alias("item"),
                    words_of(_lower(F.col(text_col).cast("string"))).alias("words"))
            .where(size > 0)
            .select("item", length.alias("length"), F.explode(
                F.transform(F.sequence(F.lit(1), size - length + 1), lambda i: _joined(words, i, length))).alias("window"))
            .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists, sorted as strings, the items whose windows occur.  An item
    of fewer than ``WINDOW_WORDS`` words is one window; one without words, or
    without an id, is never found.  A NULL or empty text has no words.  Repeated
    rows, and rows without an id, are each judged on their own text.  Other
    columns are not read.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    windows = work.keep(benchmark_windows(benchmark, item_col, item_text_col), "windows")
    sized = F.least(F.lit(SHINGLE_WORDS), F.col("length"))
    lengths = sorted(r[0] for r in windows.select(sized).distinct().collect())
    # Rows are told apart by two hashes, which stand for rows without an id as well.
    own, content = F.col(id_col).cast("string"), F.col(text_col).cast("string")
    row = ["key", "tag"]
    text = docs.select(F.col(id_col).alias("id"), F.xxhash64(own, content).alias("key"), F.xxhash64(content, own).alias("tag"), content.alias("text"))

    if not lengths:
        return text.select(F.col("id").alias(id_col), F.size(words_of(F.col("text"))).cast("long").alias("n_words"),
                           F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))

    parts = F.split("window", " ")
    by_length = F.when(F.lit(False), F.array().cast("array<struct<at:int,shingle:bigint>>"))
    for n in lengths:
        by_length = by_length.when(sized == n, _shingles(parts, n))
    pieces = work.keep(windows.select("window", F.inline(by_length)), "pieces")

    counted = text.where("text is not null").select(*row, words_of(_lower(F.col("text"))).alias("words"))
    found = (counted.select(*row, F.size("words").alias("n_words"),
                            F.inline(F.concat(*[_shingles(F.col("words"), n) for n in lengths])))
             .join(work.keep(pieces.select("shingle").distinct(), "vocabulary"), "shingle", "left_semi"))
    found = work.keep(found.distinct(), "occurrences")

    frequency = work.keep(found.groupBy("shingle").agg(F.count("*").alias("n")), "frequency")
    prefix = work.keep(
        pieces.join(frequency, "shingle").groupBy("window")
        .agg(F.min(F.struct("n", "shingle", F.col("at").alias("offset"))).alias("rarest"))
        .join(windows, "window").select("window", "length", "rarest.shingle", "rarest.offset"), "prefix")
    start = F.col("at") - F.col("offset") + 1
    candidates = (found.join(prefix, "shingle").select(*row, "n_words", start.alias("start"), "length", "window")
                  .where("start >= 1 and start + length - 1 <= n_words").distinct())

    # Shingles side by side, and the last one, cover a window.
    last = F.col("length") - sized + 1
    cover = work.keep(pieces.join(windows, "window").where(((F.col("at") - 1) % SHINGLE_WORDS == 0) | (F.col("at") == last))
                      .select("window", F.col("at").alias("offset"), "shingle"), "cover")
    needed = cover.groupBy("window").agg(F.count("*").alias("needed"))
    places = candidates.join(cover, "window").select(*row, "window", "start", "length", "shingle", (F.col("start") + F.col("offset") - 1).alias("at"))
    held = (places.join(found.select(*row, "at", "shingle"), [*row, "at", "shingle"])
            .groupBy(*row, "window", "start", "length").agg(F.count("*").alias("n"))
            .join(needed, "window").where("n = needed").join(windows.select("window", "items"), "window"))
    hits = work.keep(held.groupBy(*row).agg(F.collect_set(F.struct("start", "length")).alias("hits"),
                                            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")), "hits")

    hit = F.array_distinct(F.flatten(F.transform("hits", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1))))
    sizes = text.select("id", *row, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (sizes.join(hits.select(*row, F.size(hit).cast("long").alias("n_hit"), "items"), row, "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the ``documents`` table holds of the ``benchmark`` table, as counts and a digest of the items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
