"""Typing raw records into declared columns.

One payload read feeds every declared column: the field reader returns each
field's text and kind, the casts in :mod:`keelson.functions.casts` turn text
into typed values, and the error list names every column whose value was
present but did not survive its cast.  All of it is a narrow projection: one
output row per input row, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.casts import cast_column
from keelson.functions.payload import read_fields
from keelson.spec import StreamSpec

PARSED = "__payload"


def error_message(column: str) -> str:
    """Text recorded for a column whose value failed its cast."""
    return f"Problem with `{column}`"


def _text(i: int) -> Column:
    return F.col(f"{PARSED}.v{i}")


def _kind(i: int) -> Column:
    return F.col(f"{PARSED}.k{i}")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's cores before reading payloads.

    Reading payloads is the CPU-heavy step.  Tables of many files are read by
    many tasks and are left alone.  One file can be a single row group, and so
    a single task: a table of fewer files than the session has cores is
    redistributed round-robin.  Listing the files runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 0 < len(df.inputFiles()) < cores else df


def with_payload(raw: DataFrame, spec: StreamSpec, *, json_as_text: bool = True,
                 marker: bool = True) -> DataFrame:
    """Add the parsed payload struct: per declared column its text and kind.

    With ``json_as_text`` nested columns come back as JSON text (a string
    value in quotes); otherwise every field comes back as its plain text.
    The delete marker, when requested, is the last field, as JSON text.
    """
    fields = [(c.name, json_as_text and c.declared_type == "json") for c in spec.columns]
    if marker:
        fields.append((spec.delete_marker, True))
    return spread(raw).withColumn(PARSED, read_fields(F.col("_data"), fields))


def extract_fields(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Each declared field's text, before any cast; absent and null give NULL."""
    parsed = with_payload(raw, spec, json_as_text=False, marker=False)
    return parsed.select(
        "_raw_id", "_extracted_at",
        *[_text(i).alias(c.name) for i, c in enumerate(spec.columns)],
    )


def field_texts(raw: DataFrame, spec: StreamSpec, names: list[str], *,
                json_as_text: bool = False, keep: tuple[str, ...] = ("_raw_id",)) -> DataFrame:
    """Text and kind of a few named fields: columns ``<name>_text``, ``<name>_kind``."""
    fields = [(n, json_as_text) for n in names]
    parsed = spread(raw).withColumn(PARSED, read_fields(F.col("_data"), fields))
    cols = [F.col(k) for k in keep]
    for i, n in enumerate(names):
        cols += [_text(i).alias(f"{n}_text"), _kind(i).alias(f"{n}_kind")]
    return parsed.select(*cols)


def type_records(raw: DataFrame, spec: StreamSpec, *, reparse: bool = False,
                 keep_raw: bool = False, keep_text: bool = False,
                 keep_marker: bool = False) -> DataFrame:
    """The safe typed projection of raw records.

    Columns: the declared columns in order, ``_meta`` (``struct<errors>``),
    ``_is_delete``, ``_raw_id`` and ``_extracted_at``; with ``keep_raw`` also
    ``_data`` and ``_loaded_at``, with ``keep_text`` each column's text as
    ``<name>__text``, with ``keep_marker`` the delete marker's JSON text as
    ``_marker``.  Bad values become NULL and add ``Problem with `c```
    to the row's errors, in column order; absent and JSON null values are not
    errors.  A row is a delete when its payload carries the delete marker with
    any value other than JSON null.
    """
    parsed = with_payload(raw, spec, json_as_text=True, marker=True)
    n = len(spec.columns)
    carry = ["_raw_id", "_extracted_at"] + (["_data", "_loaded_at"] if keep_raw else [])
    typed = parsed.select(
        *[
            cast_column(c.declared_type, _text(i), _kind(i), decimal=c.decimal,
                        reparse=reparse, formats=spec.extra_timestamp_formats)
            .cast(c.working_type).alias(c.name)
            for i, c in enumerate(spec.columns)
        ],
        *[_text(i).alias(f"{c.name}__text") for i, c in enumerate(spec.columns)],
        _kind(n).isNotNull().alias("_is_delete"),
        _text(n).alias("_marker"),
        *carry,
    )
    errors = F.array_compact(
        F.array(*[
            F.when(F.col(f"{c.name}__text").isNotNull() & F.col(c.name).isNull(),
                   F.lit(error_message(c.name)))
            for c in spec.columns
        ])
    )
    out = [*spec.column_names, F.struct(errors.alias("errors")).alias("_meta"),
           "_is_delete", *carry]
    if keep_text:
        out += [f"{c}__text" for c in spec.column_names]
    if keep_marker:
        out.append("_marker")
    return typed.select(*out)


def collect_cast_errors(typed: DataFrame) -> DataFrame:
    """Per record, the list of columns that failed their cast and its length."""
    return typed.select(
        "_raw_id",
        F.col("_meta.errors").alias("errors"),
        F.size("_meta.errors").alias("error_count"),
    )


def build_row_meta(typed: DataFrame) -> DataFrame:
    """The row metadata object as JSON text: ``{"errors": [...]}``, never NULL."""
    return typed.select("_raw_id", F.to_json("_meta").alias("meta_json"))
