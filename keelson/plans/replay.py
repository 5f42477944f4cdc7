"""Syncs across many batches: daily replays, counts per sync, incremental merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.casts import utc_date
from keelson.operators.dedupe import (
    drop_repeated_deliveries,
    has_conflicting_copies,
    key_is_null,
    version_order,
)
from keelson.operators.raw import select_loaded, select_pending
from keelson.operators.typing import type_records
from keelson.plans.store import DAY
from keelson.plans.sync import StreamTables
from keelson.spec import RAW_COLUMNS, StreamSpec


# How the input of a day's sync is named in its commit, before the day.
DAY_INPUT = "day="
# Where a replay keeps the pending rows of each day until it ends.
SPLIT = "pending"


def day_of(inputs: list[str]) -> dt.date | None:
    """The extraction day that a daily sync consumed, from its commit's inputs."""
    return next((dt.date.fromisoformat(i.removeprefix(DAY_INPUT)) for i in inputs if i.startswith(DAY_INPUT)), None)


def pending_days(raw: DataFrame) -> list[dt.date]:
    """UTC calendar days of extraction among pending rows (one value per day)."""
    days = select_pending(raw).select(utc_date(F.col("_extracted_at")).alias("d")).distinct()
    return sorted(r["d"] for r in days.collect())


def daily_syncs(tables: StreamTables, raw: DataFrame, days: list[dt.date] | None = None) -> list[int]:
    """Replay a raw table as one sync per extraction day.

    The loaded rows are the state before the first sync; each sync ranks one
    day's pending rows together with the winners kept so far, deletes
    included, stamps them at the end of that day and publishes.  Each sync
    reads the previous one's published raw table, so lineage never grows.

    Records of a day may lie in all files of the raw table.  So the pending rows are
    first split by day, in one pass, and each sync reads those of its day alone.
    """
    if tables.store.latest_version() is None and tables.base_raw is None:
        tables.base_raw = select_loaded(raw).select(*RAW_COLUMNS)
    pending = select_pending(raw).select(*RAW_COLUMNS).withColumn(DAY, utc_date(F.col("_extracted_at")))
    if days is not None:
        pending = pending.where(F.col(DAY).isin(days))
    store, versions = tables.store, []
    try:
        split = store.write(SPLIT, (store.latest_version() or 0) + 1, pending)
        for day in (sorted(map(dt.date.fromisoformat, split["rows"])) if days is None else days):
            start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
            stamp = start + dt.timedelta(days=1)
            batch = store.read_parts(split, [day.isoformat()])
            batch = batch.where((F.col("_extracted_at") >= F.lit(start)) & (F.col("_extracted_at") < F.lit(stamp)))
            v = tables.sync({f"{DAY_INPUT}{day.isoformat()}": batch}, loaded_at=stamp)
            if v is not None:
                versions.append(v)
    finally:
        store.discard(SPLIT)
    return versions


def counts_per_sync(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Raw and final row counts after each daily sync, without running the syncs.

    Per key and day the day's best version is found (two-phase aggregation),
    then a running maximum over the key's days gives its winner after each
    sync; only changes in a key's state are counted, and a running sum over
    the days turns them into table sizes.  The per-key window holds at most
    one row per day, however hot the key.
    """
    pk = list(spec.primary_key)
    raw = raw.select(*RAW_COLUMNS)
    ranked_raw = drop_repeated_deliveries(raw) if has_conflicting_copies(raw) else raw
    typed = type_records(ranked_raw, spec, keep_raw=True).where(~key_is_null(spec))
    # Loaded rows form the state before the first sync, dated before any day.
    before = F.lit("0001-01-01").cast("date")
    day = F.when(F.col("_loaded_at").isNull(), utc_date(F.col("_extracted_at"))).otherwise(before)
    per_day = (
        typed.withColumn("day", day)
        .groupBy(*pk, "day")
        .agg(F.max_by(F.col("_is_delete"), version_order(spec)).alias("del"),
             F.max(version_order(spec)).alias("best"))
    )
    w = Window.partitionBy(*pk).orderBy("day")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = per_day.select(
        *pk, "day",
        F.max_by("del", "best").over(run).alias("deleted"),
        F.row_number().over(w).alias("n"),
    ).withColumn("prev_deleted", F.lag("deleted").over(w))
    live = (~F.col("deleted")).cast("int")
    was_live = F.when(F.col("n") == 1, F.lit(0)).otherwise((~F.col("prev_deleted")).cast("int"))
    changes = state.groupBy("day").agg(
        F.sum((F.col("n") == 1).cast("int")).alias("new_keys"),
        F.sum(live - was_live).alias("live_change"),
    )
    pending_ids = (
        select_pending(raw).groupBy(utc_date(F.col("_extracted_at")).alias("day"))
        .agg(F.count_distinct("_raw_id").alias("pending_rows"))
    )
    # One row per day (a few hundred at most), so a global running sum is cheap.
    days = (pending_ids.select("day").unionByName(changes.select("day")).distinct()
            .join(changes, "day", "left").fillna(0, ["new_keys", "live_change"]))
    totals = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sized = days.select(
        "day",
        F.sum("new_keys").over(totals).alias("raw_rows"),
        F.sum("live_change").over(totals).alias("final_rows"),
    )
    return (
        sized.join(pending_ids, "day")
        .select(
            F.col("day").alias("sync_day"),
            F.col("pending_rows").cast("bigint"),
            F.col("raw_rows").cast("bigint"),
            F.col("final_rows").cast("bigint"),
            (F.col("raw_rows") - F.col("final_rows")).cast("bigint").alias("tombstones"),
        )
        .orderBy("sync_day")
    )
