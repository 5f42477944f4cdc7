"""Near-duplicate documents by tensored MinHash banding.

The similarity of two documents is the Jaccard similarity of their sets of
word shingles.  MinHash tables need keys of several minhashes, and many
tables, to find every similar pair.  Computing fresh minhashes for each table
is the costly part, so the keys are *tensored*: two small collections of
sub-keys are computed (``SUB_KEYS`` each, of ``ROWS`` minhashes), and every
pair (one sub-key of each collection) is the key of one table.  That makes
``SUB_KEYS ** 2`` tables from ``2 * SUB_KEYS * ROWS`` minhashes.

1. Documents with equal sets form one class; its smallest id stands for it.
2. Sub-keys of the first collection that no other class shares cannot
   collide, so only the shared ones are combined with the second collection.
3. In every table bucket the members are compared with one central member.
   The similarity is always confirmed on the full shingle sets.
4. Buckets that still hold several components are settled exactly: their
   members meet across components on their rarest shingles, one of which any
   similar pair must share.
5. Components of all confirmed links give each document its class.

Nothing is capped: the cost of a bucket grows with its unsettled members, not
with the square of its size, and every table is aggregated before it is
shuffled or joined in a way that lets Spark split hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.graph import connected_components
from keelson.llm.hashing import chunks, mix, shingle_hashes
from keelson.llm.tables import Workspace, read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the threshold shares a table with probability
# (1 - (1 - 0.75 ** ROWS) ** SUB_KEYS) ** 2 = 0.9999.
SUB_KEYS = 12
ROWS = 2

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, 2 * SUB_KEYS * ROWS), dtype=np.uint64)


def _prepared(column: pa.Array) -> list[bytes]:
    return [(t or "").encode("utf-8", "replace").lower() for t in column.to_pylist()]


def _lists(values: np.ndarray, width: int) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), flat)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, a 128-bit name of the set and both collections of sub-keys."""
    for batch in batches:
        texts = _prepared(batch.column(1))
        for lo, hi in chunks(texts):
            hashes, at = shingle_hashes(texts[lo:hi], SHINGLE_WORDS)
            owner = np.repeat(np.arange(hi - lo), np.diff(at))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            fresh = np.ones(len(hashes), bool)
            fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[fresh], owner[fresh]
            size = np.bincount(owner, minlength=hi - lo)
            some = size > 0
            name = np.zeros((hi - lo, 2), np.uint64)
            keys = np.zeros((hi - lo, 2 * SUB_KEYS), np.uint64)
            if len(hashes):
                first = np.concatenate([[0], np.cumsum(size[some])[:-1]])
                name[some, 0] = np.add.reduceat(hashes, first)
                name[some, 1] = np.bitwise_xor.reduceat(mix(hashes), first)
                for k in range(2 * SUB_KEYS):
                    key = np.full(int(some.sum()), k, np.uint64)
                    for r in range(ROWS):
                        a, b = _SEEDS[:, k * ROWS + r]
                        low = np.minimum.reduceat((hashes ^ b) * (a | np.uint64(1)), first)
                        key = mix(key * np.uint64(31) + low)
                    keys[some, k] = key
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(size.astype(np.int64)),
                 pa.array(np.ascontiguousarray(name[:, 0]).view(np.int64)),
                 pa.array(np.ascontiguousarray(name[:, 1]).view(np.int64)),
                 _lists(keys[:, :SUB_KEYS], SUB_KEYS), _lists(keys[:, SUB_KEYS:], SUB_KEYS)],
                names=["id", "n_shingles", "set_a", "set_b", "left_keys", "right_keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = _prepared(batch.column(1))
        for lo, hi in chunks(texts):
            hashes, at = shingle_hashes(texts[lo:hi], SHINGLE_WORDS)
            sets = [np.unique(hashes[at[i]:at[i + 1]]).view(np.int64) for i in range(hi - lo)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(lo, hi - lo), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])


def _confirmed(pairs: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    pairs = work.keep(pairs.distinct(), "pairs")
    ids = work.keep(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ids")
    sets = work.keep(texts.join(ids, "id", "left_semi").mapInArrow(_shingle_sets, f"id {dict(texts.dtypes)['id']}, shingles array<long>"), "sets")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return work.keep(
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("either"))
        .where(F.col("common") * 100 >= F.col("either") * SIMILARITY_PERCENT).select("a", "b"), "links")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links between documents
    of similarity ``SIMILARITY_PERCENT`` or more, the document's own included;
    ``kept`` is true for the document that stands for its component.  Words are
    split at ASCII white space after lower-casing A to Z.

    A NULL, empty or blank text has no shingles and is linked with nothing.  A
    row without an id gets a NULL ``component_id`` and ``kept`` false.  Repeated
    rows are equal documents: each gets the same result.  Other columns are not
    read, so their names do not matter.  An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(texts.dtypes)["id"]
    signed = work.keep(texts.mapInArrow(
        _signatures, f"id {id_type}, n_shingles long, set_a long, set_b long, left_keys array<long>, right_keys array<long>"),
        "signatures")

    same_set = ["n_shingles", "set_a", "set_b"]
    classes = work.keep(
        signed.where("n_shingles > 0 and id is not null").groupBy(*same_set)
        .agg(F.min("id").alias("id"), F.first("left_keys").alias("left_keys"), F.first("right_keys").alias("right_keys")),
        "classes")

    left = classes.select("id", F.explode("left_keys").alias("left_key"))
    shared = work.keep(left.groupBy("left_key").agg(F.count("*").alias("sharers")).where("sharers > 1"), "shared")
    candidates = work.keep(
        left.join(shared, "left_key").groupBy("id")
        .agg(F.collect_list("left_key").alias("shared_keys"), F.sum("sharers").alias("central")), "candidates")
    # One row for each document and table: the table's key is a pair of sub-keys.
    entries = (candidates.join(classes.select("id", "n_shingles", "right_keys"), "id")
               .select("id", "n_shingles", "central", F.explode("shared_keys").alias("left_key"), "right_keys")
               .select("id", "n_shingles", "central", F.explode(
                   F.transform("right_keys", lambda r: F.xxhash64("left_key", r))).alias("bucket")))
    buckets = (entries.groupBy("bucket")
               .agg(F.count("*").alias("members"), F.max(F.struct("central", F.col("id").alias("id"))).alias("top"))
               .where("members > 1").select("bucket", F.col("top.id").alias("leader")))
    members = work.keep(entries.select("bucket", "id", "n_shingles").join(work.keep(buckets, "buckets"), "bucket"), "members")

    links = _confirmed(members.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")), texts, work)
    found = connected_components(links, work)

    # Buckets whose members are not yet in one component.
    placed = work.keep(
        members.join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component")), "placed")
    contested = work.keep(
        placed.groupBy("bucket")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n_shingles").alias("smallest"))
        .where("low <> high").select("bucket", "smallest"), "contested")
    if not contested.isEmpty():
        open_members = work.keep(placed.join(contested, "bucket"), "open")
        links = links.unionByName(_across_components(open_members, texts, work))
        found = connected_components(links, work)

    result = (classes.select(*same_set, F.col("id").alias("node"))
              .join(found, "node", "left")
              .select(*same_set, F.coalesce("component", "node").alias("component")))
    return (signed.select("id", *same_set).join(work.keep(result, "components"), same_set, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False))))


def _across_components(members: DataFrame, texts: DataFrame, work: Workspace) -> DataFrame:
    """Confirmed links between contested documents of different components.

    To be similar enough to a partner of at least ``smallest`` shingles, a
    document must share one of its rarest shingles with it: all but the number
    that the two may differ in.  Documents meet on those only, and the places of
    the common shingle in both orders bound how many others they can share.
    """
    c = F.col
    share = SIMILARITY_PERCENT / (100 + SIMILARITY_PERCENT)  # of both sizes, that two similar sets have in common
    docs = work.keep(members.groupBy("id", "n_shingles", "component").agg(F.min("smallest").alias("smallest")), "contested")
    each = work.keep(
        texts.join(docs, "id", "left_semi").mapInArrow(_shingle_sets, f"id {dict(texts.dtypes)['id']}, shingles array<long>")
        .dropDuplicates(["id"]).select("id", F.explode("shingles").alias("shingle")), "shingles")
    common = work.keep(each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "common")
    by_rarity = Window.partitionBy("id").orderBy("holders", "shingle")
    # Shingles of one holder come first in the order; they take places but join nothing.
    ordered = (each.join(common, "shingle")
               .select("id", "shingle", F.row_number().over(by_rarity).alias("rank"),
                       F.count("*").over(Window.partitionBy("id")).alias("shared"))
               .join(docs, "id")
               .select("id", "shingle", "component", "n_shingles", (c("n_shingles") - c("shared") + c("rank")).alias("place"), "smallest"))
    prefix = work.keep(ordered.where(c("place") <= c("n_shingles") - F.ceil(share * (c("n_shingles") + c("smallest")) - 1e-6) + 1)
                       .drop("smallest"), "prefix")
    # Of two components, one at least is not the shingle's largest: start from those.
    largest = work.keep(
        prefix.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
        .agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("components"))
        .where("components > 1").select("shingle", c("top.component").alias("largest")), "largest")
    met = work.keep(prefix.join(largest, "shingle"), "met")
    a = met.where("component <> largest").select("shingle", *[c(x).alias(f"{x}_a") for x in ("id", "component", "n_shingles", "place")])
    b = met.select("shingle", "largest", *[c(x).alias(f"{x}_b") for x in ("id", "component", "n_shingles", "place")])
    most = 1 + F.least(c("n_shingles_a") - c("place_a"), c("n_shingles_b") - c("place_b"))
    pairs = a.join(b, "shingle").where(
        (c("component_a") != c("component_b")) & ((c("id_a") < c("id_b")) | (c("component_b") == c("largest")))
        & (most >= share * (c("n_shingles_a") + c("n_shingles_b")) - 1e-6))
    return _confirmed(pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")), texts, work)


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
