"""Keeping the newest version of each key, compaction and deletes.

The winner of a key is the record with the greatest typed cursor (NULL below
every time), then the greatest extraction time, then the greatest raw id.
Ranking is a grouped ``max_by`` rather than a window: the aggregation is
planned in two phases, so every map task first reduces each key to its local
winner before the shuffle.  A key that holds a large share of all rows
therefore ships one row per map task, not all of its versions, and the
shuffle carries at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelson.spec import RAW_COLUMNS, StreamSpec

WIN = "__win"


def version_order(spec: StreamSpec, prefix: str = "") -> Column:
    """Sort key of record versions: cursor, extraction time, raw id, in columns whose names start with ``prefix``.

    Struct comparison puts a NULL field below any value, which gives the
    NULL-lowest rule for the cursor.  Raw ids compare as UTF-8 bytes, which is
    code point order.
    """
    return F.struct(
        F.col(prefix + spec.cursor).alias("c"), F.col(f"{prefix}_extracted_at").alias("e"), F.col(f"{prefix}_raw_id").alias("r")
    )


def key_is_null(spec: StreamSpec) -> Column:
    cond = F.lit(False)
    for k in spec.primary_key:
        cond = cond | F.col(k).isNull()
    return cond


def drop_repeated_deliveries(raw: DataFrame) -> DataFrame:
    """One row per raw id.  Among differing copies the greatest row stays."""
    rest = [c for c in raw.columns if c != "_raw_id"]
    return (
        raw.groupBy("_raw_id")
        .agg(F.max(F.struct(*rest)).alias(WIN))
        .select("_raw_id", *[F.col(f"{WIN}.{c}").alias(c) for c in rest])
    )


def facts_by_id(raw: DataFrame) -> DataFrame:
    """Per raw id the least and greatest hash of its rows, and of its pending rows' extraction times in microseconds.

    Only the id, the time and a 64-bit row hash are shuffled, and identical copies are
    combined before the shuffle, so this costs far less than collapsing the copies themselves.
    """
    h = F.xxhash64(*[F.col(c) for c in raw.columns if c != "_raw_id"])
    at = F.when(F.col("_loaded_at").isNull(), F.unix_micros("_extracted_at"))
    return (raw.select("_raw_id", h.alias("h"), at.alias("at")).groupBy("_raw_id")
            .agg(F.min("h").alias("lo"), F.max("h").alias("hi"), F.min("at").alias("first"), F.max("at").alias("last")))


def batch_facts(per_id: DataFrame) -> Row:
    """What a sync must know of its new rows before it ranks them, from their :func:`facts_by_id`.

    ``conflicting`` is true when some raw id is carried by rows that differ, ``ids`` counts
    the raw ids and ``records`` the pending ones, and ``first`` and ``last`` are the extraction
    times of these in microseconds.
    """
    return per_id.agg(F.coalesce(F.bool_or(F.col("lo") != F.col("hi")), F.lit(False)).alias("conflicting"), F.count("*").alias("ids"),
                      F.count("first").alias("records"), F.min("first").alias("first"), F.max("last").alias("last")).first()


def has_conflicting_copies(raw: DataFrame) -> bool:
    """True when some raw id is carried by rows that differ."""
    return batch_facts(facts_by_id(raw))["conflicting"]


def rank_latest(typed: DataFrame, spec: StreamSpec, *, count_pending: bool = False) -> DataFrame:
    """One row per key (NULL keys included): the winning version's columns.

    With ``count_pending`` the result also has ``__pending``, the number of
    pending rows (``_loaded_at`` NULL) of the key, which is what the key check
    needs for the NULL-key groups.
    """
    pk = list(spec.primary_key)
    rest = [c for c in typed.columns if c not in pk]
    aggs = [F.max_by(F.struct(*rest), version_order(spec)).alias(WIN)]
    if count_pending:
        aggs.append(F.count_if(F.col("_loaded_at").isNull()).alias("__pending"))
    ranked = typed.groupBy(*pk).agg(*aggs)
    cols = [*pk, *[F.col(f"{WIN}.{c}").alias(c) for c in rest]]
    if count_pending:
        cols.append("__pending")
    return ranked.select(*cols)


def dedupe_latest(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """The winner of every key, deletes included; rows with no key are left out."""
    return rank_latest(typed, spec).where(~key_is_null(spec)).select(*typed.columns)


def compact_raw(winners: DataFrame) -> DataFrame:
    """The raw table reduced to each key's winning record, deletes included.

    Winners carry their raw columns through the ranking, so this is a
    projection; no join back to the raw table is needed.
    """
    return winners.select(*RAW_COLUMNS)


def apply_cdc_deletes(winners: DataFrame) -> DataFrame:
    """Drop keys whose winning version is a delete."""
    return winners.where(~F.col("_is_delete")).drop("_is_delete")


def tombstone_keys(winners: DataFrame, spec: StreamSpec) -> DataFrame:
    """Keys whose winning record is a delete."""
    return winners.where(F.col("_is_delete")).select(*spec.primary_key)


def apply_cdc_deletes_by_keys(typed: DataFrame, deleted: DataFrame, spec: StreamSpec) -> DataFrame:
    """Drop rows whose key is among ``deleted`` keys (an anti join on the key).

    The general form of the delete step, for a typed table that carries no
    delete flag: ``deleted`` must come from the compacted raw table (each
    key's winner), or an old delete would remove a key created again later.
    """
    return typed.join(deleted, list(spec.primary_key), "left_anti")


def merge_incremental(final: DataFrame, batch: DataFrame, spec: StreamSpec) -> DataFrame:
    """Upsert a typed batch into a final table, touching only the batch's keys.

    ``batch`` must hold the new records plus the deletes already loaded
    (see :func:`keelson.operators.raw.replay_tombstones`), since a final
    table keeps no memory of deletes.  Keys absent from the batch keep their
    row: the final table is only filtered by the batch's keys (a semi and an
    anti join, which adaptive execution broadcasts when the batch is small),
    and only the touched keys are ranked again.
    """
    pk = list(spec.primary_key)
    cols = final.columns
    batch_winners = dedupe_latest(batch.select(*cols, "_is_delete"), spec)
    keys = batch_winners.select(*pk)
    touched = final.join(keys, pk, "left_semi").withColumn("_is_delete", F.lit(False))
    untouched = final.join(keys, pk, "left_anti")
    merged = dedupe_latest(touched.unionByName(batch_winners), spec)
    return untouched.unionByName(apply_cdc_deletes(merged).select(*cols))


def changed_rows(before: DataFrame, after: DataFrame, spec: StreamSpec) -> DataFrame:
    """One row per key whose final row differs between two versions of a table.

    ``change`` is insert, update or delete, ``previous_raw_id`` names the record
    behind the earlier row, and the other columns hold the new row (all NULL but
    the key for a delete).
    """
    pk, rest = list(spec.primary_key), [c for c in after.columns if c not in spec.primary_key]
    old = before.select(*pk, F.struct(*rest).alias("__old"))
    new = after.select(*pk, F.struct(*rest).alias("__new"))
    change = (F.when(F.col("__old").isNull(), "insert").when(F.col("__new").isNull(), "delete").otherwise("update"))
    return (old.join(new, pk, "full").where(~F.col("__old").eqNullSafe(F.col("__new")))
            .select(*[c if c in pk else F.col(f"__new.{c}").alias(c) for c in after.columns],
                    change.alias("change"), F.col("__old._raw_id").alias("previous_raw_id")))
