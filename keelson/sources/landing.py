"""Landed bulk files: raw rows written as text, with bad lines among them.

A landed line becomes a raw record only when its payload is one strict JSON
object, its primary key types, and its extraction time is a real timestamp.
Lines that fail are set aside with the reasons, never dropped silently.
Header lines and short lines fail on their own.  Every check is a column
expression over the line, so a load is one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.casts import cast_column, to_landed_timestamp
from keelson.functions.lenient import lenient_json
from keelson.functions.payload import read_fields
from keelson.plans.store import VersionedStore
from keelson.sources.tables import RawAppends
from keelson.spec import RAW_COLUMNS, StreamSpec

CHECKS = "__checks"


def with_line_checks(landing: DataFrame, spec: StreamSpec) -> DataFrame:
    """Add ``bad_payload``, ``bad_key``, ``bad_extracted_at`` and the parsed time."""
    parsed = read_fields(F.col("_data"), [(k, False) for k in spec.primary_key])
    df = landing.withColumn(CHECKS, parsed)
    ok = F.col(f"{CHECKS}.ok")
    key_ok: Column = F.lit(True)
    for i, k in enumerate(spec.primary_key):
        c = spec.column(k)
        key_ok = key_ok & cast_column(c.declared_type, F.col(f"{CHECKS}.v{i}"),
                                      F.col(f"{CHECKS}.k{i}")).isNotNull()
    ts = to_landed_timestamp(F.col("_extracted_at"))
    return df.select(
        *landing.columns,
        (~ok).alias("bad_payload"),
        (ok & ~key_ok).alias("bad_key"),
        ts.isNull().alias("bad_extracted_at"),
        ts.alias("__extracted_ts"),
    )


def is_accepted() -> Column:
    return ~(F.col("bad_payload") | F.col("bad_key") | F.col("bad_extracted_at"))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Accepted lines as pending raw records; the file's load times are ignored."""
    return checked.where(is_accepted()).select(
        "_raw_id", "_data",
        F.col("__extracted_ts").alias("_extracted_at"),
        F.lit(None).cast("timestamp").alias("_loaded_at"),
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Rejected lines as landed, with one flag per reason."""
    return checked.where(~is_accepted()).select(
        "_raw_id", "_data", "bad_payload", "bad_key", "bad_extracted_at"
    )


def bulk_load(landing: DataFrame, spec: StreamSpec) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (accepted raw rows, quarantined lines)."""
    checked = with_line_checks(landing, spec)
    return accepted_rows(checked), quarantined_rows(checked)


def validate_landing_keys(landing: DataFrame, spec: StreamSpec) -> DataFrame:
    """The primary key check over every landed line, as if all were pending."""
    checked = with_line_checks(landing, spec)
    missing = F.col("bad_payload") | F.col("bad_key")
    return checked.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(missing).alias("missing_key_rows"),
    ).withColumn("passed", F.col("missing_key_rows") == 0)


def normalize_payloads(landing: DataFrame) -> DataFrame:
    """Standard JSON for leniently written payloads (bare keys, single quotes)."""
    norm = lenient_json(F.col("_data"))
    return landing.select("_raw_id", norm.alias("normalized"), norm.isNull().alias("parse_failed"))


# The table of a store that holds quarantined lines, as landed.
QUARANTINE = "quarantine"


def set_aside(store: VersionedStore, landing: DataFrame, spec: StreamSpec) -> None:
    """Put the rejected lines of a landed file in a quarantine table, whole, so that they can be repaired later."""
    rejected = with_line_checks(landing, spec).where(~is_accepted()).select(*RAW_COLUMNS)
    version = (store.latest_version() or 0) + 1
    held = store.read(QUARANTINE)
    store.commit(version, stream=spec.name, tables={QUARANTINE: store.write(QUARANTINE, version, rejected if held is None else held.unionByName(rejected))})


def recover_quarantined(store: VersionedStore, raw: RawAppends, spec: StreamSpec) -> DataFrame | None:
    """Move quarantined lines whose payload is only loosely written JSON to the raw table, as pending records.

    The rows appended are returned, or None when no line can be repaired.  A line leaves
    the quarantine in the same commit for good.  A run that stops before it appended the
    same rows under the same batch name, which the next run replaces, so no line is
    recovered twice or lost."""
    held = store.read(QUARANTINE)
    if held is None:
        return None
    # The payload as landed is kept aside: lines that stay do so unchanged.
    repaired = with_line_checks(held.withColumns({"__landed": F.col("_data"), "_data": lenient_json(F.col("_data"))}), spec)
    batch = f"recovered-{store.latest_version()}"
    raw.append(accepted_rows(repaired), batch)
    recovered = raw.read(batch)
    if recovered.isEmpty():
        return None
    version = store.latest_version() + 1
    left = repaired.where(~is_accepted()).withColumn("_data", F.col("__landed")).select(*RAW_COLUMNS)
    store.commit(version, stream=spec.name, tables={QUARANTINE: store.write(QUARANTINE, version, left)})
    return recovered
