"""Physical plans: the shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from helpers import USERS
from keelson import jobs
from keelson.operators import dedupe, raw as rawops, typing, validate


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def raw_table(spark):
    return jobs.table(spark, f"{data_dir()}/sf0.01", "user_raw")


def test_payloads_are_read_by_an_arrow_batched_udf_only(spark):
    p = formatted(typing.type_records(raw_table(spark), USERS))
    assert "ArrowEvalPython" in p
    assert "BatchEvalPython" not in p
    assert p.count("read_payload_fields") == 1


def test_ranking_reduces_each_key_before_the_shuffle(spark):
    p = formatted(dedupe.dedupe_latest(typing.type_records(raw_table(spark), USERS), USERS))
    # Node details are listed from the scan upwards: the partial aggregate
    # comes before the exchange that shuffles on the key.
    assert p.index("partial_max_by") < p.index("Arguments: hashpartitioning(id")


def test_pending_filter_reaches_the_scan(spark):
    p = formatted(rawops.select_pending(raw_table(spark)))
    assert "PushedFilters: [IsNull(_loaded_at)]" in p


def test_key_check_reads_two_columns(spark):
    p = formatted(validate.validate_primary_keys(raw_table(spark), USERS))
    assert "ReadSchema: struct<_data:string,_loaded_at:timestamp>" in p


def test_merge_touches_only_batch_keys(spark):
    t = typing.type_records(raw_table(spark), USERS)
    final = dedupe.apply_cdc_deletes(dedupe.dedupe_latest(t, USERS))
    merged = dedupe.merge_incremental(final, t.limit(5), USERS)
    p = formatted(merged)
    assert "LeftSemi" in p and "LeftAnti" in p
