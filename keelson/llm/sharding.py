"""Even shards that keep equal documents together, by balanced label propagation.

Documents with equal texts are linked.  Every document starts in a shard by its
place in a random order.  Then linked documents move in rounds.  In each, a group
asks for the shard that holds most of its members and has room for all, or for one
with room where its own are full; a shard takes groups up to its quota, and those
it refuses ask again in the next round, until none is left.  Unlinked documents cut
no links wherever they are: they fill the rest, so all shards end with equal
counts, at most one apart.

Larger groups move in earlier rounds.  One that fits no shard asks for the emptiest
ones as a whole, as many as it fills, so it is spread over few of them.

Only counts by group and shard are compared, never pairs of documents, so a
group with a third of all rows costs no more than its rows.  Positions within a
shard are counted in small parts whose offsets are summed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace, read_table

SHARDS = 40
# A group with more than this part of a shard's rows is large: there are only a few per shard.
LARGE_PART = 0.1
# Rows that are numbered together in one part.
PART_ROWS = 10_000
# What a document takes besides its text.
OVERHEAD_BYTES = 16


def numbered(rows: DataFrame, by: list[str], name: str, parts: int, work: Workspace, *, key: str = "row", size: str | None = None) -> DataFrame:
    """``rows`` with a gapless number from 0 within ``by``; ``key`` must tell rows apart.

    With ``size``, a row takes as many numbers as it says, and gets the first.
    ``by`` may have few values: each is numbered in ``parts`` parts at once."""
    takes = F.col(size) if size else F.lit(1)
    split = rows.withColumn("part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = work.keep(split.groupBy(*by, "part").agg(F.sum(takes).alias("taken"))
                       .select(*by, "part", F.coalesce(F.sum("taken").over(before), F.lit(0)).alias("start")), "starts")
    earlier = Window.partitionBy(*by, "part").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = split.withColumn("within", F.coalesce(F.sum(takes).over(earlier), F.lit(0)))
    return within.join(starts, [*by, "part"]).withColumn(name, (F.col("within") + F.col("start")).cast("long")).drop("part", "within", "start")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row.

    ``slot`` counts from 0 within each shard.  A NULL text is linked with no
    other and has only the overhead as its size; empty texts are equal texts.
    Repeated rows, and rows without an id, take a place each.  Other columns are
    not read.  An empty table gives an empty result."""
    work = Workspace(docs.sparkSession, "sharding")
    text = F.col(text_col).cast("string")
    octets = F.coalesce(text, F.lit("")).cast("binary")
    rows = work.keep(docs.select(
        F.col(id_col).alias("id"), (F.length(octets) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(octets).alias("text_crc32"), F.md5(text.cast("binary")).alias("link"), F.monotonically_increasing_id().alias("row")), "rows")
    total = rows.count()
    parts = max(32, -(-total // (shards * PART_ROWS)))

    groups = work.keep(rows.where("link is not null").groupBy("link").agg(F.count("*").alias("members")).where("members > 1"), "groups")
    marked = rows.join(groups, "link", "left")
    linked = work.keep(marked.where("members is not null").withColumn("shard", _start("row", shards)), "linked")
    loose = marked.where("members is null").drop("members")

    # Rows that each shard can still take: all alike at first, and one more in the first few.
    free = [total // shards + (s < total % shards) for s in range(shards)]
    placed = work.keep(numbered(_gathered(linked, free, total, parts, work), ["shard"], "slot", parts, work), "placed")
    queue = numbered(loose.withColumn("all", F.lit(0)), ["all"], "turn", parts * shards, work)
    taken = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int") - F.col("free")
    filled = _along(queue, "turn", free).withColumn("slot", taken + F.col("turn") - F.col("from"))
    columns = ["id", "size", "text_crc32", "shard", "slot"]
    return placed.select(*columns).unionByName(filled.select(*columns)).withColumnRenamed("id", id_col)


def _start(row: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("start"), row), F.lit(shards)).cast("int")


def _along(rows: DataFrame, turn: str, free: list[int]) -> DataFrame:
    """``rows`` with the ``shard`` whose free room holds their turn when all room is lined up, its ``free`` and where it begins (``from``)."""
    line = [(s, n, sum(free[:s])) for s, n in enumerate(free) if n]
    room = F.broadcast(rows.sparkSession.createDataFrame(line, "shard int, free long, from long"))
    return rows.join(room, (F.col(turn) >= F.col("from")) & (F.col(turn) < F.col("from") + F.col("free")))


def _wishes(waiting: DataFrame, votes: DataFrame, free: list[int], turn: int) -> DataFrame:
    """``link, first, left, shard, free, takes``: the shards that groups ask for, and for how many members."""
    line = [(s, n) for s, n in enumerate(free) if n]
    room = F.broadcast(waiting.sparkSession.createDataFrame(line, "shard int, free long"))
    near = waiting.join(votes, "link").join(room, "shard").select("link", "first", "left", "shard", "free", "count")
    rooms = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(n).cast("long").alias("free")) for s, n in line])
    fitting = F.filter(rooms, lambda r: r.free >= F.col("left"))
    chance = F.pmod(F.xxhash64("link", F.lit(turn)), F.size("fitting")).cast("int")
    far = waiting.withColumn("fitting", fitting).select(
        "link", "first", "left", F.inline(F.when(F.size("fitting") > 0, F.array(F.get("fitting", chance))).otherwise(rooms)), F.lit(0).cast("long").alias("count"))
    offers = near.unionByName(far).groupBy("link", "first", "left", "shard", "free").agg(F.max("count").alias("count"))

    fits = F.col("free") >= F.col("left")
    best = Window.partitionBy("link").orderBy(
        fits.desc(), F.when(fits, F.col("count")).otherwise(F.col("free")).desc(), F.desc("count"), F.xxhash64("link", "shard", F.lit(turn)))
    ranked = offers.withColumns({"place": F.row_number().over(best), "whole": F.first(fits).over(best),
                                 "filled": F.sum("free").over(best.rowsBetween(Window.unboundedPreceding, 0))})
    wanted = F.when(F.col("whole"), F.col("place") == 1).otherwise(F.col("filled") <= F.col("left"))
    return ranked.where(wanted).select("link", "first", "left", "shard", "free", F.least("left", "free").alias("takes"))


def _gathered(linked: DataFrame, free: list[int], total: int, parts: int, work: Workspace) -> DataFrame:
    """``linked`` with the shards that its groups move to; takes their room from ``free``.

    Every round places at least the first group in line at each shard asked for, so the rounds end."""
    votes = work.keep(linked.groupBy("link", "members", "shard").count(), "votes")
    waiting = work.keep(votes.select("link", F.lit(0).cast("long").alias("first"), F.col("members").alias("left")).distinct(), "waiting")
    sizes = waiting.select("link", F.col("left").alias("members"))
    votes, moved, turn = votes.drop("members"), [], 0
    while (largest := waiting.agg(F.max("left")).first()[0]) is not None:
        least = largest / 2 if largest > LARGE_PART * (total // len(free)) else 0
        now = F.col("left") >= max(least, max(free) + 1 if largest > max(free) else 0)
        wishes = work.keep(_wishes(waiting.where(now), votes, free, turn), "wishes")
        taken = numbered(wishes, ["shard"], "turn", parts, work, key="link", size="takes").where(F.col("turn") + F.col("takes") <= F.col("free"))
        end = F.col("first") + F.sum("takes").over(Window.partitionBy("link").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
        taken = work.keep(taken.select("link", (end - F.col("takes")).alias("first"), end.alias("end"), "shard"), "taken")
        for r in taken.groupBy("shard").agg(F.sum(F.col("end") - F.col("first")).alias("n")).collect():
            free[r.shard] -= r.n
        after = waiting.join(taken.groupBy("link").agg(F.max("end").alias("end")), "link", "left")
        after = after.select("link", F.coalesce("end", "first").alias("first"), (F.col("left") + F.col("first") - F.coalesce("end", "first")).alias("left"))
        waiting = work.keep(after.where("left > 0"), "waiting")
        moved.append(taken)
        turn += 1

    linked = linked.drop("shard")
    if not moved:
        return linked.withColumn("shard", F.lit(0))
    shares = moved[0]
    for more in moved[1:]:
        shares = shares.unionByName(more)
    shares = work.keep(shares.join(sizes, "link"), "shares")
    in_one = (F.col("end") - F.col("first")) == F.col("members")
    whole = linked.join(shares.where(in_one).select("link", "shard"), "link")
    # A group is split only where a part of it fills a shard, so there are at most two parts for each shard.
    split = F.broadcast(shares.where(~in_one).select("link", "first", "end", "shard"))
    members = numbered(linked.join(F.broadcast(shares.where(~in_one).select("link").distinct()), "link", "left_semi"), ["link"], "turn", parts * len(free), work)
    dealt = members.join(split, "link").where((F.col("turn") >= F.col("first")) & (F.col("turn") < F.col("end")))
    return whole.unionByName(dealt.select(*whole.columns))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table in ``SHARDS`` shards whose counts are at most one apart."""
    return balanced_shards(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
