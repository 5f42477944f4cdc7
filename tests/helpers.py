"""Building small raw tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from keelson.spec import RAW_SCHEMA, ColumnSpec, StreamSpec

UTC = dt.timezone.utc
BASE = dt.datetime(2020, 1, 1, tzinfo=UTC)

USERS = StreamSpec(
    name="users",
    columns=(
        ColumnSpec("id", "integer", False),
        ColumnSpec("first_name", "string"),
        ColumnSpec("age", "integer"),
        ColumnSpec("ltv", "number"),
        ColumnSpec("address", "json"),
        ColumnSpec("updated_at", "timestamp"),
    ),
    primary_key=("id",),
    cursor="updated_at",
    delete_marker="_cdc_deleted_at",
)

MEMBERSHIPS = StreamSpec(
    name="memberships",
    columns=(
        ColumnSpec("user_id", "integer", False),
        ColumnSpec("group_code", "string", False),
        ColumnSpec("points", "wide_integer"),
        ColumnSpec("is_admin", "boolean"),
        ColumnSpec("settings", "json"),
        ColumnSpec("updated_at", "timestamp"),
    ),
    primary_key=("user_id", "group_code"),
    cursor="updated_at",
    delete_marker="_cdc_deleted_at",
)


def record(raw_id: str, payload, seconds: int, loaded: bool = False):
    """One raw row; the extraction time is BASE plus ``seconds``."""
    data = payload if isinstance(payload, str) else json.dumps(payload)
    ext = BASE + dt.timedelta(seconds=seconds)
    return (raw_id, data, ext, ext + dt.timedelta(minutes=5) if loaded else None)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def by_key(rows, *key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r for r in rows}
