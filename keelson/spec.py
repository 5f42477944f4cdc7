"""Stream declarations: key, cursor, delete marker and typed columns.

A stream is declared ahead of its data.  The catalog tables ``stream_specs``
(one row per stream) and ``stream_columns`` (one row per declared column) are
small, fixed metadata, so they are read once on the driver and turned into
:class:`StreamSpec` objects that drive every job.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared logical types and the Spark type each becomes in a final table.
SPARK_TYPES = {
    "integer": "bigint",
    "wide_integer": "decimal(38,0)",
    "number": "double",
    "boolean": "boolean",
    "string": "string",
    "timestamp": "timestamp",
    "json": "variant",
}

META_TYPE = "struct<errors:array<string>>"
RAW_COLUMNS = ("_raw_id", "_data", "_extracted_at", "_loaded_at")

RAW_SCHEMA = T.StructType(
    [
        T.StructField("_raw_id", T.StringType(), False),
        T.StructField("_data", T.StringType(), False),
        T.StructField("_extracted_at", T.TimestampType(), False),
        T.StructField("_loaded_at", T.TimestampType(), True),
    ]
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared_type: str
    nullable: bool = True
    description: str = ""
    # Optional exact decimal for ``number`` columns, e.g. (38, 18).
    decimal: tuple[int, int] | None = None

    @property
    def spark_type(self) -> str:
        if self.declared_type == "number" and self.decimal:
            return f"decimal({self.decimal[0]},{self.decimal[1]})"
        return SPARK_TYPES[self.declared_type]

    @property
    def working_type(self) -> str:
        """Type inside a sync: nested JSON stays JSON text, which keeps digits as
        written and, unlike variant, can be ordered and grouped."""
        if self.declared_type == "json":
            return "string"
        return self.spark_type


@dataclass(frozen=True)
class StreamSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...]
    cursor: str
    delete_marker: str
    raw_table: str = ""
    description: str = ""
    # Formats tried, in order, for timestamp text that is not ISO-8601.
    extra_timestamp_formats: tuple[str, ...] = field(default=())

    def __post_init__(self):
        names = [c.name for c in self.columns]
        for k in (*self.primary_key, self.cursor):
            if k not in names:
                raise ValueError(f"{self.name}: {k!r} is not a declared column")
        if self.column(self.cursor).declared_type != "timestamp":
            raise ValueError(f"{self.name}: the cursor must be a timestamp column")

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_decimal(self, name: str, precision: int, scale: int) -> StreamSpec:
        """The same stream with ``name`` typed as an exact decimal."""
        cols = tuple(
            ColumnSpec(c.name, c.declared_type, c.nullable, c.description, (precision, scale))
            if c.name == name
            else c
            for c in self.columns
        )
        return StreamSpec(
            self.name, cols, self.primary_key, self.cursor, self.delete_marker,
            self.raw_table, self.description, self.extra_timestamp_formats,
        )

    def final_ddl(self) -> str:
        """DDL of the final table: declared columns, then the metadata columns."""
        parts = [
            f"`{c.name}` {c.spark_type}{'' if c.nullable and c.name not in self.primary_key else ' NOT NULL'}"
            for c in self.columns
        ]
        parts += [f"_meta {META_TYPE} NOT NULL", "_raw_id string NOT NULL",
                  "_extracted_at timestamp NOT NULL"]
        return ", ".join(parts)

    def final_schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.final_ddl())


def load_catalog(stream_specs: DataFrame, stream_columns: DataFrame) -> dict[str, StreamSpec]:
    """Build a :class:`StreamSpec` per declared stream.

    The catalog is declared metadata (a few rows per stream), so collecting it
    to the driver is bounded.  Copies of a column row are collapsed.
    """
    cols: dict[str, dict[int, ColumnSpec]] = {}
    for r in stream_columns.collect():
        cols.setdefault(r["stream_name"], {}).setdefault(int(r["column_order"]), ColumnSpec(
            r["column_name"], r["declared_type"], bool(r["nullable"]), r["description"] or ""
        ))
    specs = {}
    for r in stream_specs.collect():
        ordered = tuple(c for _, c in sorted(cols.get(r["stream_name"], {}).items()))
        specs[r["stream_name"]] = StreamSpec(
            name=r["stream_name"],
            columns=ordered,
            primary_key=tuple(r["primary_key"]),
            cursor=r["cursor_field"],
            delete_marker=r["delete_marker"],
            raw_table=r["raw_table"],
            description=r["description"] or "",
        )
    return specs


def read_catalog(spark: SparkSession, tables_dir: str) -> dict[str, StreamSpec]:
    """Read ``stream_specs`` and ``stream_columns`` Parquet tables from a folder."""
    return load_catalog(
        spark.read.parquet(f"{tables_dir}/stream_specs.parquet"),
        spark.read.parquet(f"{tables_dir}/stream_columns.parquet"),
    )
