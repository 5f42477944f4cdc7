"""Row selections and stamps on the raw table.

A raw row is *pending* while ``_loaded_at`` is NULL: no sync has typed it
yet, including rows left behind by a run that failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.payload import read_fields
from keelson.spec import RAW_COLUMNS, StreamSpec


def is_pending() -> Column:
    return F.col("_loaded_at").isNull()


def select_pending(raw: DataFrame) -> DataFrame:
    """Rows not yet typed, copies included.  The filter reaches the Parquet scan."""
    return raw.where(is_pending())


def select_loaded(raw: DataFrame) -> DataFrame:
    return raw.where(~is_pending())


def marker_present(spec: StreamSpec) -> Column:
    """True when the payload carries the delete marker with a non-null value."""
    return read_fields(F.col("_data"), [(spec.delete_marker, True)])["k0"].isNotNull()


def select_loaded_tombstones(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    return select_loaded(raw).where(marker_present(spec))


def replay_tombstones(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """What a sync types: pending rows plus deletes already loaded.

    A final table keeps no trace of deletes, so loaded deletes are replayed to
    compete with new versions of their keys.  The two parts are read as
    separate inputs: the pending filter is pushed to the scan, and only loaded
    rows have their payloads read to look for the marker.
    """
    return select_pending(raw).unionByName(select_loaded_tombstones(raw, spec))


def as_timestamp(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def mark_loaded(raw: DataFrame, loaded_at) -> DataFrame:
    """Stamp pending rows with the sync time; earlier stamps stay."""
    return raw.withColumn("_loaded_at", F.coalesce(F.col("_loaded_at"), as_timestamp(loaded_at)))


def reassign_pending_ids(raw: DataFrame) -> DataFrame:
    """Give each pending row (each copy separately) a fresh lower-case UUID.

    ``uuid()`` is seeded in the plan, so a retried task yields the same ids;
    a new plan yields new ones, so write the result before joining on it.
    """
    return raw.withColumn("_raw_id", F.when(is_pending(), F.uuid()).otherwise(F.col("_raw_id")))


def append_raw(payloads: DataFrame, extracted_at, data_col: str = "_data") -> DataFrame:
    """Wrap payload text as pending raw records with fresh ids."""
    return payloads.select(
        F.uuid().alias("_raw_id"),
        F.col(data_col).alias("_data"),
        as_timestamp(extracted_at).alias("_extracted_at"),
        F.lit(None).cast("timestamp").alias("_loaded_at"),
    )
