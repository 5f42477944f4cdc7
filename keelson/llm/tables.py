"""Written intermediate tables and table readers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.plans.workspace import new_workspace


# How much text a Python worker gets at a time.  Counting rows alone, batches of long texts would fill its memory.
BATCH_BYTES = 4 << 20


class Workspace:
    """A fresh shared folder for the intermediate tables of one run.

    A written table cuts the lineage, survives lost executors, and gives the
    optimiser its true size, so a join against it is broadcast only when it is
    really below the session's broadcast threshold.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_workspace(spark, name)
        self._n = 0
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def keep(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Write ``df`` and return it read back."""
        self._n += 1
        path = f"{self.root}/{self._n:03d}-{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
