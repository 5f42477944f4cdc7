"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The most values that a filter hands to the Parquet reader one by one, for it to look up in Bloom filters.
LOOKUP_VALUES = 500
# The part of a table's files whose rows one task of a shuffle should get.
SHUFFLE_BYTES = 16 << 20
_SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs assume on an existing session.

    Timestamps are instants shown in UTC, and adaptive execution re-plans joins
    and shuffles from runtime sizes (broadcasting only a side measured to be
    small, splitting skewed partitions).  Lists of up to ``LOOKUP_VALUES`` values
    are handed to the Parquet reader value by value.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.parquet.pushdown.inFilterThreshold", str(LOOKUP_VALUES))
    return spark


def file_bytes(rows: DataFrame) -> int:
    """The size of a table, by its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def size_shuffles(rows: DataFrame) -> DataFrame:
    """Let the session's shuffles start with enough parts for ``rows``, a table; returns it.

    A fixed number of parts would make the memory of a task grow with the table.
    Adaptive execution joins parts that turn out small."""
    conf = rows.sparkSession.conf
    parts = file_bytes(rows) // SHUFFLE_BYTES
    if parts > int(conf.get(_SHUFFLE_PARTS, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(_SHUFFLE_PARTS, str(parts))
    return rows


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "keelson") -> SparkSession:
    """A local session for trying the jobs on one machine."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
