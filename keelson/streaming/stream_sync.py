"""Continuous syncs with Structured Streaming.

Raw records (or landed lines) are read as a file stream and each micro-batch
runs as one sync inside ``foreachBatch``.  Ranking needs every version of a
key, and late records of any age must still compete, so there is no
watermark and no state store: the state lives in the published tables.  The
micro-batch id is written into each commit marker; a micro-batch delivered
again after a failure (Spark replays the last uncommitted batch from its
checkpoint) finds its id committed and is skipped.  A stop between writing a
version and committing it leaves that version uncommitted, and the replay
rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.plans.sync import DEFAULT_SYNC_TIME, StreamTables
from keelson.sources.landing import accepted_rows, quarantined_rows, with_line_checks
from keelson.sources.tables import RawAppends
from keelson.spec import RAW_SCHEMA, StreamSpec

LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_SCHEMA.names])


def read_raw_stream(spark: SparkSession, path: str, *, schema: T.StructType = RAW_SCHEMA,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in the folder ``path`` as a stream.

    A table may also be a single file; a stream needs a folder, so the file's
    folder is read, and of it only this file."""
    reader = spark.readStream.schema(schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        reader, path = reader.option("pathGlobFilter", place.getName()), place.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def sync_micro_batch(tables: StreamTables, *, loaded_at=DEFAULT_SYNC_TIME, before_commit=None,
                     after_batch=None):
    """The ``foreachBatch`` function: one sync per micro-batch, replays skipped.

    ``before_commit(version)`` runs between writing a version and committing
    it, ``after_batch(batch_id)`` once a micro-batch is done (hooks for
    monitoring and for tests that stop the stream at those points).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        tables.store.refresh()
        if not tables.store.committed_batch(batch_id):
            tables.sync({f"batch={batch_id}": batch}, loaded_at=loaded_at, batch_id=batch_id,
                        before_commit=before_commit)
        if after_batch is not None:
            after_batch(batch_id)

    return run


def stream_sync(raw_stream: DataFrame, tables: StreamTables, checkpoint: str, *,
                loaded_at=DEFAULT_SYNC_TIME, available_now: bool = True,
                before_commit=None, after_batch=None) -> StreamingQuery:
    """Start the continuous sync of a stream of raw rows into ``tables``."""
    run = sync_micro_batch(tables, loaded_at=loaded_at, before_commit=before_commit,
                           after_batch=after_batch)
    writer = raw_stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landing_micro_batch(spec: StreamSpec, raw: RawAppends, quarantine: RawAppends | str):
    """The ``foreachBatch`` function of a landing load: accepted rows to raw, the rest aside.

    Each micro-batch writes its own batch folders, replaced on a replay, so a
    line is appended exactly once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = with_line_checks(batch, spec)
        raw.append(accepted_rows(checked), str(batch_id))
        (quarantined_rows(checked).write.mode("overwrite")
         .parquet(f"{quarantine}/batch={batch_id}"))

    return run


def stream_landing_load(landed: DataFrame, spec: StreamSpec, raw: RawAppends, quarantine: str,
                        checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    writer = (landed.writeStream.foreachBatch(landing_micro_batch(spec, raw, quarantine))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
