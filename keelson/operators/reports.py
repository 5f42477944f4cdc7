"""Reports over typed records and their winners.

Each report starts from typed rows (see
:func:`keelson.operators.typing.type_records`) and the per-key winners (see
:func:`keelson.operators.dedupe.rank_latest`).  Aggregations are two-phase,
so a hot key is reduced map-side; the one join of rows to their key's winner
has exactly one winner row per key, and adaptive execution splits the row
side of a skewed key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.casts import utc_date
from keelson.functions.payload import all_fields
from keelson.operators.dedupe import key_is_null, version_order
from keelson.operators.typing import error_message
from keelson.spec import StreamSpec


def deleted_keys(winners: DataFrame, spec: StreamSpec) -> DataFrame:
    """Keys whose winner is a delete, with that delete and its marker as JSON.

    ``winners`` must carry ``_marker`` (``type_records(..., keep_marker=True)``).
    """
    return winners.where(F.col("_is_delete")).select(
        *spec.primary_key, "_raw_id", spec.cursor, "_extracted_at",
        F.col("_marker").alias("marker_json"),
    )


def recreated_keys(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Keys brought back by a record newer than their delete.

    One aggregation per key: the winner, the number of distinct delete
    records and the newest delete's extraction time.
    """
    pk = list(spec.primary_key)
    per_key = (
        typed.where(~key_is_null(spec))
        .groupBy(*pk)
        .agg(
            F.max_by(F.struct("_raw_id", "_is_delete"), version_order(spec)).alias("w"),
            F.count_distinct(F.when(F.col("_is_delete"), F.col("_raw_id"))).alias("deletes"),
            F.max(F.when(F.col("_is_delete"), F.col("_extracted_at"))).alias("last_delete_extracted_at"),
        )
    )
    return per_key.where(~F.col("w._is_delete") & (F.col("deletes") > 0)).select(
        *pk, "deletes", "last_delete_extracted_at", F.col("w._raw_id").alias("winner_raw_id")
    )


def late_records(typed: DataFrame, winners: DataFrame, spec: StreamSpec) -> DataFrame:
    """Pending records that arrived after the version that beats them.

    ``typed`` must carry ``_loaded_at`` (``keep_raw=True``).  A record is late
    when its key's winner is another record extracted earlier.
    """
    pk = list(spec.primary_key)
    w = winners.select(
        *pk,
        F.col("_raw_id").alias("winner_raw_id"),
        F.col(spec.cursor).alias("winner_updated_at"),
        F.col("_extracted_at").alias("winner_extracted_at"),
        F.col("_is_delete").alias("winner_is_delete"),
    )
    pending = (
        typed.where(F.col("_loaded_at").isNull() & ~key_is_null(spec))
        .select(*pk, "_raw_id", spec.cursor, "_extracted_at")
        .dropDuplicates(["_raw_id"])
    )
    return (
        pending.join(w, pk)
        .where((F.col("_raw_id") != F.col("winner_raw_id"))
               & (F.col("winner_extracted_at") < F.col("_extracted_at")))
        .select("_raw_id", *pk, spec.cursor, "winner_raw_id", "winner_updated_at", "winner_is_delete")
    )


def null_cursor_winners(final: DataFrame, spec: StreamSpec) -> DataFrame:
    """Current rows whose version has no usable cursor, with the cursor's text.

    ``final`` must carry ``<cursor>__text`` (``keep_text=True``).
    """
    return final.where(F.col(spec.cursor).isNull()).select(
        *spec.primary_key, "_raw_id", F.col(f"{spec.cursor}__text").alias("cursor_text")
    )


def repeated_delivery_report(raw: DataFrame, stream_name: str) -> DataFrame:
    """Raw ids delivered more than once, with the number of copies and whether they agree.

    Only the id and two independent row hashes (64 and 32 bits) travel through
    the shuffle, so the report costs a narrow pass even over a huge raw table;
    copies agree when both hashes agree on all of them (differing rows would
    have to collide in both).
    """
    rest = [F.col(c) for c in raw.columns if c != "_raw_id"]
    hashed = raw.select("_raw_id", F.xxhash64(*rest).alias("h1"), F.hash(*rest).alias("h2"))
    return (
        hashed.groupBy("_raw_id")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.min("h1").alias("lo1"), F.max("h1").alias("hi1"),
             F.min("h2").alias("lo2"), F.max("h2").alias("hi2"))
        .where(F.col("copies") > 1)
        .select(F.lit(stream_name).alias("stream_name"), "_raw_id", "copies",
                ((F.col("lo1") == F.col("hi1")) & (F.col("lo2") == F.col("hi2"))).alias("all_equal"))
    )


def type_error_report(final: DataFrame, spec: StreamSpec) -> DataFrame:
    """Per declared column: current rows with its typing error, and rows where it is NULL.

    One pass over the final table computes every count; the result is then
    turned into one row per column, zero counts included.
    """
    aggs = []
    for i, c in enumerate(spec.columns):
        aggs += [
            F.count_if(F.array_contains("_meta.errors", error_message(c.name))).alias(f"e{i}"),
            F.count_if(F.col(c.name).isNull()).alias(f"n{i}"),
        ]
    counts = final.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.col(f"e{i}").alias("error_rows"),
                 F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(spec.columns)
    ])
    return counts.select(F.inline(rows)).select(
        F.lit(spec.name).alias("stream_name"), "column_name", "error_rows", "null_rows"
    )


def key_version_report(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Per key: how many versions and deletes it has, its time span and its winner.

    Keys with many versions are the hot keys a sync has to absorb; the report
    is one two-phase aggregation, so it is cheap even when one key holds a
    large share of all rows.
    """
    pk = list(spec.primary_key)
    return (
        typed.where(~key_is_null(spec))
        .groupBy(*pk)
        .agg(
            F.count_distinct("_raw_id").alias("versions"),
            F.count_distinct(F.when(F.col("_is_delete"), F.col("_raw_id"))).alias("deletes"),
            F.min("_extracted_at").alias("first_extracted_at"),
            F.max("_extracted_at").alias("last_extracted_at"),
            F.max_by(F.struct("_raw_id", "_is_delete"), version_order(spec)).alias("w"),
        )
        .select(*pk, "versions", "deletes", "first_extracted_at", "last_extracted_at",
                F.col("w._raw_id").alias("winner_raw_id"), F.col("w._is_delete").alias("winner_is_delete"))
    )


def schema_drift_report(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Which payload fields and kinds of values a source really sends, against its declared columns.

    Records with the same fields are counted together, so what is shuffled is one narrow
    row per record and not one per field.  Copies of a raw record count once: of its later
    shapes only the fields that the earlier ones lack are counted.
    """
    shapes = (raw.select("_raw_id", "_extracted_at", all_fields(F.col("_data")).alias("fields")).groupBy("_raw_id", "fields")
              .agg(F.min("_extracted_at").alias("first"), F.max("_extracted_at").alias("last")))
    earlier = Window.partitionBy("_raw_id").orderBy("fields").rowsBetween(Window.unboundedPreceding, -1)
    known = F.flatten(F.collect_list("fields").over(earlier))
    counted = (shapes.withColumn("new", F.array_except("fields", known)).groupBy("fields", "new")
               .agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))
    fields = counted.withColumn("f", F.explode("fields")).groupBy("f").agg(
        F.sum(F.when(F.array_contains("new", F.col("f")), F.col("n")).otherwise(0)).alias("records"),
        F.min("first").alias("first_extracted_at"), F.max("last").alias("last_extracted_at"))
    declared = F.create_map(*[F.lit(x) for c in spec.columns for x in (c.name, c.declared_type)])
    role = (F.when(declared[F.col("f.field")].isNotNull(), "column")
            .when(F.col("f.field") == spec.delete_marker, "delete_marker").otherwise("undeclared"))
    return fields.select(
        F.lit(spec.name).alias("stream_name"), F.col("f.field").alias("field_name"), F.col("f.kind").alias("json_kind"), role.alias("field_role"),
        declared[F.col("f.field")].alias("declared_type"), "records", "first_extracted_at", "last_extracted_at")


# Bits of a value that one pass of the median search settles; the passes together cover 64 bits.
MEDIAN_BITS = (40, 26, 13, 0)


def exact_medians(values: DataFrame, by: list[str], value: str) -> DataFrame:
    """``by, median``: the exact middle of a long column in each group, or the mean of the two middle values.

    Values are never gathered.  Each pass counts them in coarse steps, finds the step in
    which the middle ranks fall, and counts only its values again in finer steps, so a group
    is at most some thousands of counts however many rows it has.  ``values`` is read
    once for each pass: give written or persisted rows.
    """
    sizes = values.groupBy(*by).agg(F.count("*").alias("n"))
    wanted = sizes.select(*by, F.explode(F.array_distinct(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))).alias("rank"), F.lit(0).cast("long").alias("step"))
    above = None
    for bits in MEDIAN_BITS:
        step = F.shiftright(value, bits)
        near = values.withColumn("at", step)
        if above is not None:
            near = near.withColumn("step", F.shiftright(value, above)).join(F.broadcast(wanted.select(*by, "step").distinct()), [*by, "step"], "left_semi")
        else:
            near = near.withColumn("step", F.lit(0).cast("long"))
        counts = near.groupBy(*by, "step", "at").agg(F.count("*").alias("n"))
        before = F.sum("n").over(Window.partitionBy(*by, "step").orderBy("at")) - F.col("n")
        wanted = (counts.withColumn("before", before).join(wanted, [*by, "step"]).where("rank >= before and rank < before + n")
                  .select(*by, (F.col("rank") - F.col("before")).alias("rank"), F.col("at").alias("step")))
        above = bits
    return wanted.groupBy(*by).agg(F.avg("step").alias("median"))


def sync_latency_report(loads: DataFrame) -> DataFrame:
    """Per stream and UTC day of load, how long records waited between extraction and load.

    ``loads`` has ``stream_name, _extracted_at, _loaded_at`` and should be persisted."""
    by = ["stream_name", "sync_day"]
    waits = loads.select("stream_name", utc_date(F.col("_loaded_at")).alias("sync_day"), (F.unix_micros("_loaded_at") - F.unix_micros("_extracted_at")).alias("wait"))
    seconds = lambda c: (c / 1_000_000).cast("double")
    totals = waits.groupBy(*by).agg(F.count("*").alias("records"), seconds(F.min("wait")).alias("min_seconds"), seconds(F.avg("wait")).alias("avg_seconds"),
                                    seconds(F.max("wait")).alias("max_seconds"))
    return totals.join(exact_medians(waits, by, "wait"), by).select(
        *by, "records", "min_seconds", seconds(F.col("median")).alias("median_seconds"), "avg_seconds", "max_seconds")
