"""Table lifecycle: preparing, declaring, appending, resetting, partitioned writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.casts import utc_date
from keelson.plans.workspace import shared_root
from keelson.spec import META_TYPE, RAW_SCHEMA, StreamSpec

METADATA_COMMENTS = {
    "_meta": "Typing errors of the row",
    "_raw_id": "Id of the raw record the row came from",
    "_extracted_at": "When the record was read from the source",
}


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog namespace, with its tables below ``location``, unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")


def prepare_raw_table(spark: SparkSession, path: str, namespace: str | None = None) -> DataFrame:
    """Make sure a raw table exists at ``path``; existing rows are never touched.

    A missing table is created empty with the raw columns (id, payload and
    extraction time not nullable), and a missing catalog ``namespace`` is created
    under the shared folder.  Running it again changes nothing.
    """
    if namespace is not None:
        create_namespace(spark, namespace, f"{shared_root(spark)}/keelson/{namespace}")
    if not table_exists(spark, path):
        spark.createDataFrame([], RAW_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def final_table_schema(spec: StreamSpec) -> T.StructType:
    """The final table's schema in declared types, with column comments."""
    fields = []
    for c in spec.columns:
        fields.append(T.StructField(
            c.name, T._parse_datatype_string(c.spark_type),
            c.nullable and c.name not in spec.primary_key, {"comment": c.description},
        ))
    fields.append(T.StructField("_meta", T._parse_datatype_string(META_TYPE), False,
                                {"comment": METADATA_COMMENTS["_meta"]}))
    fields.append(T.StructField("_raw_id", T.StringType(), False,
                                {"comment": METADATA_COMMENTS["_raw_id"]}))
    fields.append(T.StructField("_extracted_at", T.TimestampType(), False,
                                {"comment": METADATA_COMMENTS["_extracted_at"]}))
    return T.StructType(fields)


def create_final_table(spark: SparkSession, spec: StreamSpec, path: str) -> T.StructType:
    """Create the stream's empty typed table at ``path``; returns its declared schema.

    Parquet keeps the column comments; Spark reads every Parquet column back
    as nullable, so the declared schema is the one that states the key and
    metadata columns are required.
    """
    schema = final_table_schema(spec)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return schema


def describe_columns(spec: StreamSpec, schema: T.StructType) -> list[tuple]:
    """(stream, order, name, spark type, nullable, comment) for each column of a table."""
    out = []
    for i, f in enumerate(schema.fields, start=1):
        out.append((spec.name, i, f.name, f.dataType.simpleString(), f.nullable,
                    f.metadata.get("comment", "")))
    return out


class RawAppends:
    """A raw table kept as one immutable folder per appended batch.

    Appending a batch under a name it already has replaces that batch, so a
    retried append never duplicates rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def append(self, rows: DataFrame, batch: str) -> None:
        rows.select(*RAW_SCHEMA.names).write.mode("overwrite").parquet(f"{self.root}/batch={batch}")

    def read(self, batch: str | None = None) -> DataFrame:
        """All appended rows, or those of one batch."""
        if not table_exists(self.spark, self.root):
            return self.spark.createDataFrame([], RAW_SCHEMA)
        schema = T.StructType([*RAW_SCHEMA.fields, T.StructField("batch", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(self.root)
        return (rows if batch is None else rows.where(F.col("batch") == batch)).drop("batch")


def write_partitioned(df: DataFrame, path: str, sort_by: list[str],
                      day_column: str = "extracted_day") -> None:
    """Write rows partitioned by the UTC day of extraction, sorted within files.

    Range partitioning on (day, sort keys) spreads a large day over many
    tasks while keeping each file's rows in order, so readers can skip files
    by day and by min/max statistics.  The sort keys should end in a unique
    column (a key or the raw id): rows sharing one range value cannot be
    split, and a sync stamps all its rows with the same load time.
    """
    with_day = df.withColumn(day_column, utc_date(F.col("_extracted_at")))
    (with_day.repartitionByRange(day_column, *sort_by)
     .sortWithinPartitions(day_column, *sort_by)
     .write.mode("overwrite").partitionBy(day_column).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     day_column: str = "extracted_day") -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(day_column, T.DateType())])).parquet(path)
