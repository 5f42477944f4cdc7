"""Checks run before a sync writes anything, and load counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.casts import cast_column
from keelson.functions.payload import read_fields
from keelson.operators.raw import is_pending
from keelson.spec import StreamSpec


class MissingPrimaryKey(RuntimeError):
    """Raised when pending raw rows have no usable primary key."""

    def __init__(self, stream: str, count: int):
        super().__init__(f"Raw table of stream {stream!r} has {count} pending rows missing a primary key")
        self.stream = stream
        self.count = count


def key_missing(spec: StreamSpec, data: Column | None = None) -> Column:
    """True when any key field of the payload is absent, JSON null or fails its type.

    An unparsable payload has no key at all.
    """
    data = F.col("_data") if data is None else data
    fields = [(k, False) for k in spec.primary_key]
    parsed = read_fields(data, fields)
    cond = ~parsed["ok"]
    for i, k in enumerate(spec.primary_key):
        c = spec.column(k)
        cond = cond | cast_column(c.declared_type, parsed[f"v{i}"], parsed[f"k{i}"]).isNull()
    return cond


def validate_primary_keys(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """One row: pending rows, pending rows missing a key, and whether the check passed."""
    pending = raw.where(is_pending()).select(key_missing(spec).alias("missing"))
    return pending.agg(
        F.lit(spec.name).alias("stream_name"),
        F.count(F.lit(1)).alias("pending_rows"),
        F.count_if("missing").alias("missing_key_rows"),
    ).withColumn("passed", F.col("missing_key_rows") == 0)



def table_counts(name: str, raw: DataFrame, pending: Column | None = None) -> DataFrame:
    """One row: all rows, pending rows and distinct raw ids of a raw-shaped table."""
    pending = is_pending() if pending is None else pending
    return raw.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pending).alias("pending_rows"),
        F.count_distinct("_raw_id").alias("distinct_raw_ids"),
    )
