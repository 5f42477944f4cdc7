"""Versioned raw and final tables with an atomic commit.

Parquet files cannot be updated in place, so each sync writes what it changed
into new folders and then commits the version by writing a small marker, which
names the folders that make up each table.  Readers take the newest committed
version, so they never see half a sync, and a run that stops before its commit
leaves the previous version in place; its folders are named by no marker.
This is a write convention over plain Parquet, not a table format.

A table may be kept in cells: buckets by key, also within days.  A new version
then holds only the cells that changed, and its marker names the older folders
of all others.  A cell may also be added to: later folders then hold further rows
of it, and others the ids of its rows that these replaced, which readers leave out.

Layout under ``root``::

    raw/<version>-<attempt>/[__day=<date>/]__bucket=<n>/part-*.parquet
    final/<version>-<attempt>/[__day=<date>/]__bucket=<n>/part-*.parquet
    _commits/<version>/part-*.json     one line describing the version
    _expired/<version>                 data of versions before this one may be gone

A marker is written under a hidden name and then renamed, so it appears whole or
not at all.  Paths starting with ``_`` are hidden from readers of the data
folders.  Assumes one writer per root.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.spec import StreamSpec

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("stream", T.StringType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("loaded_at", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
        T.StructField("info", T.StringType()),
        T.StructField("tables", T.StringType()),
    ]
)

# The columns that name a row's cell while a table is written: its day, where tables are kept by day, and its bucket.
DAY = "__day"
BUCKET = "__bucket"


def _v(version: int) -> str:
    return f"{version:08d}"


def _listed(found: str | list[str]) -> list[str]:
    return [found] if isinstance(found, str) else found


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str, *, new: bool = False):
        """``new=True`` states that ``root`` was just made for this store, so
        there are no commits to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[dict] | None = [] if new else None
        self._latest: dict | None = None
        # Folders that this object wrote, with their cells; only these does it ever remove.
        self._made: dict[str, list[str]] = {}

    def _place(self, path: str):
        """A path under the root, and the file system that it lies in."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{path}")
        return place.getFileSystem(self.spark._jsc.hadoopConfiguration()), place

    def _found(self, pattern: str) -> list:
        """Paths under the root that fit a pattern."""
        fs, place = self._place(pattern)
        return [f.getPath() for f in fs.globStatus(place) or []]

    # -- commits -----------------------------------------------------------
    def commits(self) -> list[dict]:
        """Committed versions, oldest first.  There is one small row per sync.

        The list is kept after the first read; with one writer per root only
        this object's own commits can change it.
        """
        if self._commits is None:
            self._commits = self._read_commits()
        return list(self._commits)

    def refresh(self) -> None:
        self._commits = self._latest = None

    def _read_commits(self) -> list[dict]:
        try:
            df = (self.spark.read.schema(COMMIT_SCHEMA)
                  .option("recursiveFileLookup", "true").json(f"{self.root}/_commits"))
            rows = df.collect()
        except AnalysisException:
            return []
        out = [r.asDict() for r in rows if r["version"] is not None]
        return sorted(out, key=lambda r: r["version"])

    def latest(self) -> dict | None:
        """The newest commit.  Its marker alone is read, however many came before."""
        if self._commits is not None:
            return self._commits[-1] if self._commits else None
        if self._latest is None:
            found = self._found("_commits/*/part-*.json")
            if found:
                newest = max(found, key=lambda p: p.getParent().getName())
                self._latest = self.spark.read.schema(COMMIT_SCHEMA).json(newest.toString()).first().asDict()
        return self._latest

    def latest_version(self) -> int | None:
        c = self.latest()
        return None if c is None else int(c["version"])

    def consumed_inputs(self) -> set[str]:
        """Names of all inputs taken so far; each marker lists those new in its version."""
        return {i for c in self.commits() for i in c["inputs"] or []}

    def committed_batch(self, batch_id: int) -> bool:
        """Whether a micro-batch is published; their ids rise, and every commit carries the last one on."""
        c = self.latest()
        return c is not None and c["batch_id"] is not None and c["batch_id"] >= batch_id

    # -- data --------------------------------------------------------------
    def _commit_of(self, version: int | None) -> dict | None:
        latest = self.latest()
        if latest is None or version in (None, latest["version"]):
            return latest
        return next((c for c in self.readable() if c["version"] == version), None)

    def readable(self) -> list[dict]:
        """Committed versions whose data is kept, oldest first."""
        oldest = max((int(p.getName()) for p in self._found("_expired/*")), default=0)
        return [c for c in self.commits() if c["version"] >= oldest]

    def parts(self, table: str, version: int | None = None) -> dict | None:
        """A committed table's schema and its folders and row counts by cell, or None where the version has no such table."""
        c = self._commit_of(version)
        return None if c is None else json.loads(c["tables"] or "{}").get(table)

    def read(self, table: str, version: int | None = None, *, cells: Iterable[str] | None = None) -> DataFrame | None:
        """A committed table, or only the given cells of it."""
        parts = self.parts(table, version)
        return None if parts is None else self.read_parts(parts, cells)

    def read_parts(self, parts: dict, cells: Iterable[str] | None = None) -> DataFrame:
        """The rows of written folders, committed or not."""
        return self.without_replaced(self.read_stored(parts, cells), parts, cells)

    def read_stored(self, parts: dict, cells: Iterable[str] | None = None) -> DataFrame:
        """All rows in written folders, those included that later ones replaced."""
        schema = T.StructType.fromJson(parts["schema"])
        paths = self._paths([parts["folders"], parts.get("added", {})], cells)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def without_replaced(self, rows: DataFrame, parts: dict, cells: Iterable[str] | None = None) -> DataFrame:
        """Stored ``rows`` without those that later ones replaced."""
        paths = self._paths([parts.get("replaced", {})], cells)
        return rows.join(self.spark.read.schema("_raw_id string").parquet(*paths), "_raw_id", "left_anti").select(*rows.columns) if paths else rows

    def _paths(self, folders: list[dict], cells: Iterable[str] | None) -> list[str]:
        wanted = None if cells is None else set(cells)
        return [f"{self.root}/{p}" for f in folders for c, found in f.items() if wanted is None or c in wanted for p in _listed(found)]

    def write(self, table: str, version: int, df: DataFrame, **options) -> dict:
        """Write one table of an uncommitted version into a folder of its own; returns its parts.

        Rows with a ``__bucket`` column are written in cells.  Their counts are then read
        from the files' footers, so they hold whatever became of the tasks that wrote them."""
        folder = f"{table}/{_v(version)}-{uuid.uuid4().hex[:8]}"
        self._made[folder] = []
        by = [c for c in (DAY, BUCKET) if c in df.columns]
        schema = T.StructType([f for f in df.schema if f.name not in by])
        parts = {"schema": schema.jsonValue(), "folders": {"all": folder}, "rows": {}}
        if not by:
            df.write.parquet(f"{self.root}/{folder}")
            return parts
        df.write.options(**options).partitionBy(*by).parquet(f"{self.root}/{folder}")
        written = self.spark.read.schema(T.StructType([*schema, *[df.schema[c] for c in by]])).parquet(f"{self.root}/{folder}")
        counted = {tuple(str(r[c]) for c in by): r["count"] for r in written.groupBy(*by).count().collect()}
        parts["rows"] = {"/".join(cell): n for cell, n in sorted(counted.items())}
        parts["folders"] = {"/".join(cell): "/".join([folder, *[f"{c}={v}" for c, v in zip(by, cell)]]) for cell in sorted(counted)}
        self._made[folder] = list(parts["folders"].values())
        return parts

    def commit(self, version: int, *, stream: str = "", loaded_at=None, inputs=(),
               batch_id: int | None = None, info: dict | None = None, tables: dict[str, dict] | None = None) -> None:
        """Make ``version``, made up of the parts in ``tables``, visible.  The marker is the last thing written."""
        before = self.latest()
        if batch_id is None and before is not None:
            batch_id = before["batch_id"]
        row = (
            int(version), stream, dt.datetime.now(dt.timezone.utc).isoformat(),
            None if loaded_at is None else str(loaded_at), sorted(set(inputs)),
            batch_id, json.dumps(info or {}, sort_keys=True), json.dumps(tables or {}),
        )
        latest = dict(zip(COMMIT_SCHEMA.names, row))
        fs, draft = self._place(f"_commits/_{_v(version)}-{uuid.uuid4().hex[:8]}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(latest).encode()))
        out.close()
        _, marker = self._place(f"_commits/{_v(version)}/part-0.json")
        fs.mkdirs(marker.getParent())
        if not fs.rename(draft, marker):
            raise RuntimeError(f"version {version} could not be committed: is there another writer?")
        self._latest = latest
        if self._commits is not None:
            self._commits = [c for c in self._commits if c["version"] != version] + [self._latest]

    def discard(self, table: str) -> None:
        """Remove what this object wrote of a table that no version has."""
        for folder in [f for f in self._made if f.startswith(f"{table}/")]:
            del self._made[folder]
            fs, place = self._place(folder)
            fs.delete(place, True)

    # -- expiry ------------------------------------------------------------
    def expire(self, keep: int = 3) -> list[str]:
        """Remove the data that only versions before the newest ``keep`` use; returns the folders removed.

        Folders that a kept version shares stay, and so do all commit markers: they
        tell which inputs were taken.  The expiry is announced before anything is
        removed, so readers are never offered a version that is half gone.

        Only folders that this object wrote are removed, those of runs that stopped
        before their commit included.  :meth:`unused` lists what others left."""
        kept = self.readable()[-max(1, keep):]
        if not kept:
            return []
        fs, sign = self._place(f"_expired/{_v(kept[0]['version'])}")
        if not fs.exists(sign):
            fs.create(sign).close()
        used = self._used(kept)
        gone = []
        for folder, cells in list(self._made.items()):
            left = [c for c in cells if c in used]
            if left or folder in used:
                gone += [c for c in cells if c not in used]
                self._made[folder] = left
            else:
                gone.append(folder)
                del self._made[folder]
        for path in gone:
            fs.delete(self._place(path)[1], True)
        return gone

    def _used(self, commits: list[dict]) -> set[str]:
        return {p for c in commits for t in json.loads(c["tables"] or "{}").values()
                for kind in ("folders", "added", "replaced") for found in t.get(kind, {}).values() for p in _listed(found)}

    def unused(self) -> list[str]:
        """Folders of data that no readable version uses, whoever wrote them."""
        used = {p.split("/")[1] for p in self._used(self.readable())}
        return sorted(f"{p.getParent().getName()}/{p.getName()}" for p in self._found("[^_]*/*") if p.getName() not in used)

    def history(self) -> DataFrame:
        """One row per committed sync, read from the commit markers: ``sync_number, inputs, consumed_rows,
        first_extracted_at, last_extracted_at, raw_rows, final_rows, loaded_at``.

        Commits that consumed nothing, such as resets, have no row.  Markers stay when data expires."""
        info = F.from_json("info", "consumed_rows long, first long, last long, raw_rows long, final_rows long")
        commits = self.spark.createDataFrame(
            [(c["version"], c["inputs"], c["info"], c["loaded_at"]) for c in self.commits()],
            "version long, inputs array<string>, info string, loaded_at string").withColumn("info", info)
        return (commits.where("info.consumed_rows is not null").select(
            F.row_number().over(Window.orderBy("version")).cast("long").alias("sync_number"), "inputs", "info.consumed_rows",
            F.timestamp_micros("info.first").alias("first_extracted_at"), F.timestamp_micros("info.last").alias("last_extracted_at"),
            "info.raw_rows", "info.final_rows", F.col("loaded_at").cast("timestamp").alias("loaded_at")))


def _exact(column: str) -> str:
    return f"_{column}_text"


def to_storage(final: DataFrame, spec: StreamSpec) -> DataFrame:
    """Final rows in their declared types: nested JSON text becomes variant.

    A variant keeps no more digits than its number types hold, so the exact
    text is stored beside it.  Text that no variant can hold has a NULL one."""
    return final.select(
        *[F.try_parse_json(c.name).alias(c.name) if c.declared_type == "json" else F.col(c.name)
          for c in spec.columns],
        *[F.col(c.name).alias(_exact(c.name)) for c in spec.columns if c.declared_type == "json"],
        *[c for c in final.columns if c not in spec.column_names],
    )


def from_storage(final: DataFrame, spec: StreamSpec) -> DataFrame:
    """Final rows with nested values as JSON text again, exactly as they came."""
    def text(name: str):
        return F.col(_exact(name)) if _exact(name) in final.columns else F.to_json(name)

    exact = {_exact(c.name) for c in spec.columns}
    return final.select(
        *[text(c.name).alias(c.name) if c.declared_type == "json" else F.col(c.name) for c in spec.columns],
        *[c for c in final.columns if c not in spec.column_names and c not in exact],
    )
