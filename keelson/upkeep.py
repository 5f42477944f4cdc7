"""Jobs that publish, audit and tidy live tables over many syncs.

Like :mod:`keelson.jobs`, each takes a Spark session and the folder of Parquet
tables, works under ``spark.checkpoint.dir`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.jobs import MEMBERSHIPS, USERS, copies_agree, load_and_sync_users, run_stream_sync, stream, table
from keelson.operators import reports
from keelson.operators.typing import type_records
from keelson.plans import replay
from keelson.plans.store import DAY, VersionedStore
from keelson.plans.sync import DEFAULT_SYNC_TIME, StreamTables, buckets_for
from keelson.plans.workspace import new_workspace
from keelson.sources import landing, lines
from keelson.sources.tables import RawAppends, create_namespace
from keelson.spec import RAW_COLUMNS

T = TypeVar("T")

# The catalog namespace of tables that are published partitioned by day.
LIVE_NAMESPACE = "keelson_live"
# The days over which a table is assumed to spread.
DAYS = 365
# Versions that stay readable after old ones expire.
KEPT_VERSIONS = 3
# The UTC day whose users records are taken back.
FAULTY_DAY = dt.datetime(2025, 6, 28, tzinfo=dt.timezone.utc)


def _each_stream(job: Callable[[str], T]) -> list[T]:
    """``job`` for both streams at the same time: their syncs share nothing, and small ones leave cores idle."""
    with ThreadPoolExecutor(2) as pool:
        return list(pool.map(job, (USERS, MEMBERSHIPS)))


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_sizes(published: DataFrame) -> DataFrame:
    """Per day partition of a published table, its rows and their extraction times."""
    day = F.regexp_extract("_metadata.file_path", f"{DAY}=([0-9-]+)", 1).cast("date")
    return published.groupBy(day.alias("extracted_day")).agg(
        F.count("*").alias("row_count"), F.min("_extracted_at").alias("first_extracted_at"), F.max("_extracted_at").alias("last_extracted_at"))


def publish_partitioned_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sync both streams into live tables partitioned by extraction day; what each partition holds."""
    root = new_workspace(spark, "publish_partitioned_streams")
    create_namespace(spark, LIVE_NAMESPACE, root)

    def publish(name: str) -> DataFrame:
        spec, raw = stream(spark, tables_dir, name)
        target = StreamTables(VersionedStore(spark, f"{root}/{name}", new=True), spec, raw, buckets=buckets_for(raw, days=DAYS), by_day=True)
        target.sync(None, loaded_at=DEFAULT_SYNC_TIME)
        return _all([partition_sizes(target.store.read(table)).select(F.lit(name).alias("stream_name"), F.lit(table).alias("table_name"), "*")
                     for table in ("raw", "final")])

    return _all(_each_stream(publish))


def _daily(spark: SparkSession, tables_dir: str, name: str, job: str) -> StreamTables:
    """A stream's tables after one sync for each day of extraction."""
    spec, raw = stream(spark, tables_dir, name)
    target = StreamTables(VersionedStore(spark, new_workspace(spark, f"{job}-{name}"), new=True), spec, buckets=buckets_for(raw))
    replay.daily_syncs(target, raw)
    return target


def expire_old_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily syncs of both streams, then only the newest versions kept; the sizes of those still readable."""
    def sizes(name: str) -> list[tuple]:
        target = _daily(spark, tables_dir, name, "expire_old_versions")
        target.store.expire(KEPT_VERSIONS)
        return [(name, replay.day_of(c["inputs"]), target.raw(c["version"]).count(), target.final(c["version"]).count())
                for c in target.store.readable()]

    return spark.createDataFrame([r for rows in _each_stream(sizes) for r in rows], "stream_name string, sync_day date, raw_rows long, final_rows long")


def sync_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each daily sync of both streams consumed, and how large its tables became."""
    def history(name: str) -> DataFrame:
        found = _daily(spark, tables_dir, name, "sync_history").store.history()
        day = F.regexp_extract(F.array_join("inputs", " "), replay.DAY_INPUT + r"(\S+)", 1).cast("date")
        return found.select(F.lit(name).alias("stream_name"), "sync_number", day.alias("sync_day"), "consumed_rows", "first_extracted_at",
                            "last_extracted_at", "raw_rows", "final_rows", "loaded_at")

    return _all(_each_stream(history))


def users_scrub_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users raw table after a sync, with the personal data of deleted users erased."""
    target = run_stream_sync(spark, tables_dir, USERS, job="users_scrub_deletes")
    target.scrub_deletes()
    return target.raw().select(*RAW_COLUMNS)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload fields and kinds of values that both sources send, against the catalog."""
    return _all([reports.schema_drift_report(raw, spec) for spec, raw in (stream(spark, tables_dir, name) for name in (USERS, MEMBERSHIPS))])


def sync_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long the records of both streams waited for their load, those included that a sync of all pending rows publishes."""
    root = new_workspace(spark, "sync_latency_report")

    def loads(name: str) -> DataFrame:
        _, raw = stream(spark, tables_dir, name)
        published = run_stream_sync(spark, tables_dir, name, job=f"sync_latency_report-{name}").raw()
        times = ["_extracted_at", "_loaded_at"]
        both = copies_agree(raw).where("_loaded_at is not null").select("_raw_id", *times).unionByName(published.select("_raw_id", *times))
        return both.groupBy("_raw_id").agg(F.max(F.struct(*times)).alias("at")).select(F.lit(name).alias("stream_name"), "at.*")

    _all(_each_stream(loads)).write.parquet(f"{root}/loads")
    return reports.sync_latency_report(spark.read.parquet(f"{root}/loads"))


def recover_quarantined_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined users lines with loosely written payloads, repaired and appended to the raw table as pending."""
    spec, _ = stream(spark, tables_dir, USERS)
    root = new_workspace(spark, "recover_quarantined_users")
    held, raw = VersionedStore(spark, f"{root}/quarantine", new=True), RawAppends(spark, f"{root}/raw")
    landing.set_aside(held, table(spark, tables_dir, "user_landing"), spec)
    recovered = landing.recover_quarantined(held, raw, spec)
    return raw.read() if recovered is None else recovered


def migrate_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw tables dumped as text files, one line per record, and restored from them alone."""
    root = new_workspace(spark, "migrate_raw_tables")

    def move(name: str) -> DataFrame:
        _, raw = stream(spark, tables_dir, name)
        lines.dump_lines(raw, f"{root}/{name}-dump")
        return lines.restore_lines(spark, f"{root}/{name}-dump", RawAppends(spark, f"{root}/{name}")).select(F.lit(name).alias("stream_name"), "*")

    return _all(_each_stream(move))


def users_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after the landed file arrived as a complete extract: accounts that it lacks are removed."""
    target = run_stream_sync(spark, tables_dir, USERS, job="users_full_refresh")
    root = new_workspace(spark, "users_full_refresh-extract")
    accepted, rejected = landing.bulk_load(table(spark, tables_dir, "user_landing"), target.spec)
    rejected.write.parquet(f"{root}/quarantine")
    accepted.write.parquet(f"{root}/accepted")
    target.refresh(spark.read.parquet(f"{root}/accepted"), "user_landing", loaded_at=DEFAULT_SYNC_TIME)
    return target.final()


def users_withdraw_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table after daily syncs, with all records extracted on ``FAULTY_DAY`` taken back."""
    _, raw = stream(spark, tables_dir, USERS)
    target = _daily(spark, tables_dir, USERS, "users_withdraw_day")
    target.withdraw(FAULTY_DAY, FAULTY_DAY + dt.timedelta(days=1), raw)
    return target.final()


def trace_lines(landed: DataFrame, target: StreamTables) -> DataFrame:
    """What became of each landed line: ``_raw_id``, its key, ``outcome``, ``winner_raw_id, winner_extracted_at``.

    A line was ``rejected``, or its record is ``current``, was ``superseded`` by the
    current record of its key, or is the delete that removed it (``deleted``).  Current
    records are looked up by the lines' keys, so stored tables are read only in part."""
    spec, pk = target.spec, list(target.spec.primary_key)
    accepted, rejected = landing.bulk_load(landed, spec)
    sent = type_records(accepted, spec).select("_raw_id", *pk)
    winners = target.winners_of(sent.select(*pk).distinct())
    winners = winners.select(*pk, F.col("_raw_id").alias("winner_raw_id"), F.col("_extracted_at").alias("winner_extracted_at"), "_is_delete")
    outcome = F.when(~F.col("_raw_id").eqNullSafe(F.col("winner_raw_id")), "superseded").when(F.col("_is_delete"), "deleted").otherwise("current")
    traced = sent.join(winners, pk, "left").select("_raw_id", *pk, outcome.alias("outcome"), "winner_raw_id", "winner_extracted_at")
    return traced.unionByName(rejected.select("_raw_id", F.lit("rejected").alias("outcome")), allowMissingColumns=True)


def users_trace_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each line of the landed users file once it was loaded and synced."""
    return trace_lines(table(spark, tables_dir, "user_landing"), load_and_sync_users(spark, tables_dir, job="users_trace_load"))
