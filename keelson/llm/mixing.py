"""Mixing sources to target weights, by hash thresholds found in histograms.

Every source gets a budget of words.  A budget of several times its source takes
that many whole copies of all its documents; what remains is taken from the
documents whose hash lies below a threshold.  The threshold comes from a histogram
of words by hash bucket: the bucket in which the running sum passes the budget is
split into finer buckets, again and again, until it holds a single hash.  Only the
rows of that one bucket are counted again, and nothing is sorted.

Thresholds are nested: with a larger budget a source keeps what it had and adds to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace, read_table

# The parts into which a range of hashes is split at a time, and the number of such splits.
BUCKET_BITS = 8
SPLITS = 7
# A word is anything between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words in the mix, as a share of all words, and the most copies of a document.
MIX_SHARE = 1.5
MOST_COPIES = 2


def weighted_targets(sources: DataFrame, share: float, most_copies: int) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with the ``target`` of each.

    Targets are in proportion to the weights and add up to ``share`` of all words.
    None exceeds ``most_copies`` times its source: what lies above is shared out
    among the others by weight until no target is too high.  Each round sends
    two sums to the driver."""
    most = F.col("source_size") * F.lit(float(most_copies))
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(per_weight) >= most
        sums = sources.agg(
            F.sum("source_size").alias("words"), F.count_if(above).alias("full"),
            F.sum(F.when(above, most).otherwise(0.0)).alias("settled"), F.sum(F.when(~above, F.col("weight"))).alias("weights")).first()
        if sums.full == full or not sums.weights:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(per_weight), most) if sums.weights else most)
        full = sums.full
        per_weight = max(0.0, share * sums.words - sums.settled) / sums.weights


def mix_sources(docs: DataFrame, weights: DataFrame, *, share: float = MIX_SHARE, most_copies: int = MOST_COPIES,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id_col, size, source_size, target, taken`` for every row of ``docs``.

    ``weights`` has a positive ``weight`` for each ``source``; a source without one is
    not taken.  ``taken`` is the number of words that the mix takes of a document,
    copies counted; of the one document at a source's threshold only the first
    words are taken, so that the sum meets the target.

    A NULL source is a source like others.  NULL and texts without words have the
    size 0.  Repeated rows share a hash: at the threshold each gives an equal part.
    ``share`` may be at most ``most_copies``.  Other columns are not read, and an empty
    table gives an empty result."""
    work = Workspace(docs.sparkSession, "mixing")
    bits = BUCKET_BITS * SPLITS
    text = F.col(text_col).cast("string")
    rows = work.keep(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text), 64 - bits).alias("hash")), "rows")

    sizes = work.keep(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes")
    known = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
    weighed = work.keep(sizes.join(known, F.col("source").eqNullSafe(F.col("of")), "left")
                        .select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), "weights")
    targets = weighted_targets(weighed.where("weight > 0"), share, most_copies).unionByName(weighed.where("weight <= 0").withColumn("target", F.lit(0.0)))
    budget = F.round("target").cast("long")
    copies = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    edges = work.keep(targets.select(
        F.col("source").alias("of"), "source_size", "target", copies.alias("copies"), (budget - copies * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("low"), F.lit(2 ** bits - 1).alias("high"), F.col("source_size").alias("inside")), "edges")

    same = F.col("source").eqNullSafe(F.col("of"))
    within = rows
    for split in range(1, SPLITS + 1):
        # ``left`` words are still to be taken from the hashes ``low`` to ``high``, which hold ``inside`` words.
        open_edges = edges.where("left > 0 and low < high")
        if open_edges.isEmpty():
            break
        within = work.keep(within.join(open_edges.select("of", "low", "high"), same & F.col("hash").between(F.col("low"), F.col("high")), "left_semi"), "within") \
            if split > 1 else within
        bucket = F.shiftright("hash", bits - BUCKET_BITS * split)
        counted = within.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        crossed = (counted.withColumn("before", before).join(open_edges.select("of", "left"), same)
                   .where("before <= left and before + words > left")
                   .select(F.col("of").alias("at"), (F.col("left") - F.col("before")).alias("rest"), "first", "last", "words"))
        edges = work.keep(edges.join(crossed, F.col("of").eqNullSafe(F.col("at")) & (F.col("left") > 0) & (F.col("low") < F.col("high")), "left").select(
            "of", "source_size", "target", "copies", F.coalesce("rest", "left").alias("left"), F.coalesce("first", "low").alias("low"),
            F.coalesce("last", "high").alias("high"), F.coalesce("words", "inside").alias("inside")), "edges")

    size = F.col("size")
    # Decimals: the product may exceed 64 bits.
    part = F.floor(F.col("left").cast("decimal(19,0)") * size.cast("decimal(19,0)") / F.greatest("inside", F.lit(1)).cast("decimal(19,0)")).cast("long")
    last = (F.when(F.col("hash") < F.col("low"), size).when((F.col("hash") <= F.col("high")) & (F.col("left") > 0), part).otherwise(0))
    return rows.join(edges, same).select(F.col("id").alias(id_col), "size", "source_size", "target", (size * F.col("copies") + last).cast("long").alias("taken"))


def cyclic_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, weight``: the sources in the order of their names, NULL last, with ``weights`` repeating.

    Sources are numbered within ranges of names, so that many are no burden for one task."""
    spark, work = docs.sparkSession, Workspace(docs.sparkSession, "weights")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = docs.select("source").distinct()
    dealt = work.keep(names.where("source is not null").repartitionByRange(parts, "source").withColumn("part", F.spark_partition_id())
                      .unionByName(names.where("source is null").withColumn("part", F.lit(2 ** 31 - 1))), "names")
    starts = dealt.groupBy("part").count().withColumn(
        "start", F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("part").orderBy("source")) - 1 + F.col("start")
    cycle = F.array(*[F.lit(w) for w in weights])
    return work.keep(dealt.join(starts, "part").withColumn("place", place)
                     .select("source", F.element_at(cycle, (F.col("place") % len(weights) + 1).cast("int")).alias("weight")), "weights")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by cyclic weights."""
    docs = read_table(spark, sf_dir, "documents")
    return mix_sources(docs, cyclic_weights(docs))
