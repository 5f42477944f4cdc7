"""Tab-separated raw files for bulk loading between systems.

The dump uses ``|`` as both quote and escape character, so the double quotes
of JSON payloads are written as they are.  Timestamps are ISO-8601 UTC text
with microseconds and NULL is an empty field.  Loading binds fields by
position: short lines get NULLs for the missing trailing fields and extra
fields are dropped; lines left without id, payload or extraction time are
rejected.  Source files are only read, never moved or removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.spec import RAW_COLUMNS

TSV_OPTIONS = {
    "sep": "\t",
    "quote": "|",
    "escape": "|",
    "header": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


def export_raw_tsv(raw: DataFrame, path: str) -> None:
    """Write raw rows as UTF-8 tab-separated files, one header line per file."""
    ts = TSV_OPTIONS["timestampFormat"]
    text = raw.select(
        "_raw_id", "_data",
        F.date_format(F.to_utc_timestamp("_extracted_at", F.current_timezone()), ts.replace("XXX", "'Z'"))
        .alias("_extracted_at"),
        F.date_format(F.to_utc_timestamp("_loaded_at", F.current_timezone()), ts.replace("XXX", "'Z'"))
        .alias("_loaded_at"),
    )
    # Empty text is a pair of quotes, as an empty field is NULL.
    text.write.mode("overwrite").options(**TSV_OPTIONS, emptyValue="||").csv(path)


def read_raw_tsv_text(spark: SparkSession, path: str) -> DataFrame:
    """The fields of tab-separated raw files as text, bound by position."""
    return (
        spark.read.schema(TEXT_SCHEMA)
        .options(**TSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("multiLine", "true")
        # Bare empty fields are NULL, quoted ones are empty text.
        .option("emptyValue", "")
        .option("nullValue", "\x00")
        .csv(path)
    )


def load_raw_tsv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(loaded raw rows, rejected lines) of tab-separated raw files under ``path``."""
    text = read_raw_tsv_text(spark, path)
    typed = text.select(
        "_raw_id", "_data",
        F.col("_extracted_at").try_cast("timestamp").alias("_extracted_at"),
        F.col("_loaded_at").try_cast("timestamp").alias("_loaded_at"),
    )
    good = F.col("_raw_id").isNotNull() & F.col("_data").isNotNull() & F.col("_extracted_at").isNotNull()
    return typed.where(good), typed.where(~good)
