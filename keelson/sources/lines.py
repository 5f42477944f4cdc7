"""Raw tables as text files with exactly one line per record.

Fields are separated by tabs; tabs, line breaks and backslashes within them are
written as backslash escapes and NULL as ``\\N``, the text format that warehouses
load in bulk.  No field holds a line break, so a large file can be divided at any
line end and loads in many tasks.

A dump is complete once its manifest is there, which lists every file with its
number of records.  A restore checks all files against it before it writes.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import RawAppends
from keelson.spec import RAW_COLUMNS

# Characters that are escaped besides the backslash itself, and what follows the backslash.
ESCAPES = {"\t": "t", "\n": "n", "\r": "r"}
NULL = "\\N"
TIMES = ("_extracted_at", "_loaded_at")


class BrokenDump(ValueError):
    """Files of a dump are missing, cut off or not listed."""


def _escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, letter in ESCAPES.items():
        out = F.replace(out, F.lit(char), F.lit(f"\\{letter}"))
    return F.coalesce(out, F.lit(NULL))


def _unescape(field: Column) -> Column:
    def plain(piece: Column) -> Column:
        for char, letter in ESCAPES.items():
            piece = F.replace(piece, F.lit(f"\\{letter}"), F.lit(char))
        return piece

    # Doubled backslashes are taken out first, so that no half of one starts another escape.
    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\"), plain), "\\"))


def dump_lines(raw: DataFrame, path: str) -> str:
    """Write raw rows as text files below ``path``, then the manifest; returns the dump's name."""
    fields = [F.unix_micros(c).cast("string") if c in TIMES else F.col(c) for c in RAW_COLUMNS]
    raw.select(F.concat_ws("\t", *map(_escape, fields)).alias("value")).write.option("lineSep", "\n").text(f"{path}/data")
    name = uuid.uuid4().hex
    _records_by_file(raw.sparkSession, path).withColumn("dump", F.lit(name)).coalesce(1).write.json(f"{path}/manifest")
    return name


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(f"{path}/data")


def _records_by_file(spark: SparkSession, path: str) -> DataFrame:
    return _lines(spark, path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("records"), F.sum(F.octet_length("value") + 1).alias("octets"))


def restore_lines(spark: SparkSession, path: str, target: RawAppends) -> DataFrame:
    """The rows of a dump, appended to ``target``; restoring the same dump again adds nothing.

    Raises :class:`BrokenDump` before anything is written when the files are not those
    of the manifest."""
    try:
        listed = spark.read.schema("file string, records long, octets long, dump string").json(f"{path}/manifest")
        found = _records_by_file(spark, path).withColumnsRenamed({"records": "n", "octets": "size"})
        wrong = (listed.join(found, "file", "full").where(~(F.col("records").eqNullSafe(F.col("n")) & F.col("octets").eqNullSafe(F.col("size"))))
                 .select("file").orderBy("file").limit(5).collect())
    except AnalysisException as e:
        raise BrokenDump(f"{path}: no files or no manifest") from e
    if wrong:
        raise BrokenDump(f"{path}: files that differ from the manifest: {', '.join(r['file'] for r in wrong)}")
    name = listed.select("dump").first()
    if name is None:
        return target.read("")
    fields = F.split("value", "\t", -1)
    texts = {c: _unescape(F.get(fields, i)) for i, c in enumerate(RAW_COLUMNS)}
    target.append(_lines(spark, path).select(*[
        (F.timestamp_micros(t.cast("long")) if c in TIMES else t).alias(c) for c, t in texts.items()]), name["dump"])
    return target.read(name["dump"])
