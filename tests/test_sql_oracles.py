"""Jobs whose result SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import collections
import datetime as dt

import duckdb
import pytest

from conftest import data_dir
from keelson import jobs

UTC = dt.timezone.utc
TABLES = ["user_raw", "membership_raw", "user_landing", "stream_specs", "stream_columns"]

CASES = [
    (jobs.select_pending, jobs.PENDING_ROWS_SQL),
    (jobs.replay_tombstones, jobs.PENDING_ROWS_AND_LOADED_DELETES_SQL),
    (jobs.mark_loaded, jobs.STAMPED_RAW_SQL),
    (jobs.table_counts, jobs.RAW_TABLE_COUNTS_SQL),
    (jobs.repeated_delivery_report, jobs.REPEATED_RAW_IDS_SQL),
    (jobs.validate_primary_keys, jobs.PENDING_KEY_CHECK_SQL),
    (jobs.prepare_raw_table, jobs.RAW_ROWS_SQL),
    (jobs.export_raw_tsv, jobs.RAW_ROWS_SQL),
]


def norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=UTC)).astimezone(UTC)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, scale, job, sql):
    d = f"{data_dir()}/{scale}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = collections.Counter(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())
    got = collections.Counter(tuple(norm(x) for x in r) for r in job(spark, d).collect())
    assert got == expected
