"""The sync: validate, type, dedupe, compact, delete, stamp, publish.

For each key the winner is the record with the greatest (cursor, extraction
time, raw id) among all records ever received.  After a sync the raw table
holds exactly the winners, deletes included (they are the only memory of a
delete), and the final table holds the typed winners that are not deletes.
Given that total order the result depends neither on arrival order nor on
batch boundaries, and rerunning a sync on its own output changes nothing.

Plan of one sync over new records:

0. a cheap check that no raw id is carried by rows that differ (only ids and
   row hashes are shuffled); only if one is are the copies collapsed.  Whether a
   kept record has one of these ids is told by the Bloom filters that raw files
   carry, so a small batch reads no ids but those that may be its own;
1. one narrow pass that reads each new payload once and types every column;
2. one shuffle on the key: a two-phase ``max_by`` keeps each key's winner
   with all its raw and typed columns, and counts pending rows per key;
3. the NULL-key groups give the key check; it raises before anything is
   written;
4. both tables are kept in cells: buckets by key and, on request, within the day
   of extraction.  Of the winners kept by earlier syncs (stored typed, next to
   their raw columns) only the cells that hold the new keys, or will, are read;
   in them, touched keys are ranked once more;
5. those cells of raw and final are written anew and committed together with
   the untouched folders of all others.  To large cells the new winners are added
   instead, with the ids of the records they replace, so a sync writes no more than
   its batch; once replaced rows outnumber the others, the cells are written anew.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from keelson.functions.casts import utc_date
from keelson.functions.payload import keep_fields
from keelson.operators.dedupe import (
    apply_cdc_deletes,
    batch_facts,
    changed_rows,
    compact_raw,
    dedupe_latest,
    drop_repeated_deliveries,
    facts_by_id,
    has_conflicting_copies,
    key_is_null,
    rank_latest,
    version_order,
)
from keelson.operators.raw import mark_loaded
from keelson.operators.typing import error_message, type_records
from keelson.operators.validate import MissingPrimaryKey
from keelson.plans.store import BUCKET, DAY, VersionedStore, from_storage, to_storage
from keelson.session import LOOKUP_VALUES, file_bytes
from keelson.sources.tables import final_table_schema
from keelson.spec import RAW_COLUMNS, RAW_SCHEMA, StreamSpec

# The sync time used when a caller gives none in tests and examples.
DEFAULT_SYNC_TIME = dt.datetime(2025, 7, 3, tzinfo=dt.timezone.utc)

# The name under which a commit lists the raw table given before the first sync.
BASE_INPUT = "base raw table"

# What a cell of a table should hold when it is first written, and the fewest buckets of a table that is not kept by day.
CELL_BYTES = 1 << 30
LEAST_BUCKETS = 8

# Cells of fewer rows than this in all are written anew by each sync that touches them.
ADD_FROM_ROWS = 500_000
# Up to so many keys or ids of a batch are sent to every executor, so that kept rows need no shuffle to find theirs.
SENT_KEYS = 4_000_000
# From so many records on, a batch is too large to be sent to the kept rows, which then meet it in one shuffle.
JOINED_RECORDS = 500_000

# Raw files carry Bloom filters of their ids, sized by their rows: about 30 bits an id for one false hit in a million.
RAW_ID_FILTERS = {
    "parquet.bloom.filter.enabled#_raw_id": "true", "parquet.bloom.filter.adaptive.enabled#_raw_id": "true",
    "parquet.bloom.filter.fpp#_raw_id": "0.000001", "parquet.bloom.filter.max.bytes": str(4 << 20),
}


def final_columns(spec: StreamSpec) -> list[str]:
    return [*spec.column_names, "_meta", "_raw_id", "_extracted_at"]


@dataclass
class SyncResult:
    raw: DataFrame
    final: DataFrame
    winners: DataFrame
    state: DataFrame
    pending: int = 0

    def release(self) -> None:
        self.winners.unpersist()


def typed_state_columns(spec: StreamSpec) -> list[str]:
    """Columns of a published raw version: raw columns, then the typed winner.

    Keeping each winner's typed values next to its raw record lets the next
    sync rank new records against the kept state without reading its payloads
    again.  Readers of the raw table select the four raw columns.
    """
    return [*RAW_COLUMNS, *spec.column_names, "_meta", "_is_delete"]


def winner_columns(spec: StreamSpec) -> list[str]:
    return [*spec.column_names, "_meta", "_is_delete", "_raw_id", "_extracted_at"]


def has_typed_state(df: DataFrame, spec: StreamSpec) -> bool:
    return set(typed_state_columns(spec)) <= set(df.columns)


def key_bucket(spec: StreamSpec, buckets: int) -> Column:
    """The bucket of a row's key."""
    return F.pmod(F.xxhash64(*spec.primary_key), F.lit(buckets)).cast("int")


def extracted_within(periods: list[list[int]]) -> Column:
    """Whether a record was extracted in one of the periods, given in microseconds from start to end."""
    found = F.lit(False)
    for start, end in periods:
        found |= (F.col("_extracted_at") >= F.timestamp_micros(F.lit(start))) & (F.col("_extracted_at") < F.timestamp_micros(F.lit(end)))
    return found


def buckets_for(raw: DataFrame, days: int = 1) -> int:
    """In how many buckets to keep a table, or each of its ``days``, by the size of its files."""
    return max(LEAST_BUCKETS if days == 1 else 1, math.ceil(file_bytes(raw) / (days * CELL_BYTES)))


def rank_records(raw: DataFrame, spec: StreamSpec, facts: Row | None = None) -> tuple[DataFrame, int, Row]:
    """The typed winner of every key in ``raw``, persisted, the number of pending rows, and the batch's facts.

    The facts are those of :func:`keelson.operators.dedupe.batch_facts`, where the caller has them already.

    Raises :class:`MissingPrimaryKey` when a pending row has no usable key.
    Copies of a raw record count once.  Identical copies need nothing: they
    rank together and one of them wins.  When some raw id is carried by rows
    that differ, the greatest row stays (see
    :func:`keelson.operators.dedupe.drop_repeated_deliveries`).
    """
    raw = raw.select(*RAW_COLUMNS)
    facts = facts or batch_facts(facts_by_id(raw))
    if facts["conflicting"]:
        raw = drop_repeated_deliveries(raw)
    typed = type_records(raw, spec, keep_raw=True)
    ranked = rank_latest(typed, spec, count_pending=True).persist(StorageLevel.MEMORY_AND_DISK)
    checks = ranked.agg(
        F.sum(F.when(key_is_null(spec), F.col("__pending"))).alias("missing"),
        F.sum("__pending").alias("pending"),
    ).first()
    if checks["missing"]:
        ranked.unpersist()
        raise MissingPrimaryKey(spec.name, int(checks["missing"]))
    return ranked, int(checks["pending"] or 0), facts


def rows_like(rows: DataFrame, found: DataFrame, columns: list[str], count: int) -> DataFrame:
    """The ``rows`` that agree with one of the ``count`` different rows of ``found`` in ``columns``, and perhaps a few others.

    Hashes are compared, which are small enough to send to where the rows are.  Of too many nothing is compared."""
    if count > SENT_KEYS:
        return rows
    hashes = F.broadcast(found.select(F.xxhash64(*columns).alias("__hash")))
    return rows.join(hashes, F.xxhash64(*columns) == F.col("__hash"), "left_semi")


def rows_with(rows: DataFrame, found: DataFrame, columns: list[str], count: int) -> DataFrame:
    """The ``rows`` that agree with one of the ``count`` different rows of ``found`` in ``columns``."""
    return rows_like(rows, found, columns, count).join(found.select(*columns), columns, "left_semi").select(*rows.columns)


def merge_winners(winners: DataFrame, kept: DataFrame, spec: StreamSpec, pending: int = 0) -> DataFrame:
    """The new winners of ``pending`` records merged into kept ones; only keys that both have are ranked again.

    While the new keys are few, the join broadcasts them and the kept rows are
    not shuffled.  Otherwise both sides, which have each key once, are joined once."""
    pk = list(spec.primary_key)
    if pending >= JOINED_RECORDS:
        new, old = winners.select(*pk, F.struct(*winners.columns).alias("__new")), kept.select(*pk, F.struct(*winners.columns).alias("__old"))
        newer = F.col("__old").isNull() | (version_order(spec, "__new.") > version_order(spec, "__old."))
        newest = new.join(old, pk, "full").select(F.when(newer, F.col("__new")).otherwise(F.col("__old")).alias("__newest"))
        return newest.select("__newest.*")
    marked = kept.select(*winners.columns).join(winners.select(*pk, F.lit(True).alias("__touched")), pk, "left")
    untouched = marked.where(F.col("__touched").isNull()).drop("__touched")
    touched = marked.where(F.col("__touched")).drop("__touched")
    return untouched.unionByName(dedupe_latest(winners.unionByName(touched), spec))


def type_and_dedupe(raw: DataFrame, spec: StreamSpec, loaded_at=DEFAULT_SYNC_TIME) -> SyncResult:
    """One sync over a whole raw table: persisted winners, lazy raw and final tables.

    Call :meth:`SyncResult.release` once the outputs are written.
    """
    ranked, pending, _ = rank_records(raw, spec)
    winners = ranked.where(~key_is_null(spec)).drop("__pending")
    stamped = mark_loaded(winners, loaded_at)
    return SyncResult(compact_raw(stamped), apply_cdc_deletes(winners).select(*final_columns(spec)), ranked,
                      stamped.select(*typed_state_columns(spec)), pending)


def _joined_parts(kept: dict, new: dict, replaced: dict[str, str], gone: dict[str, int]) -> dict:
    """The parts of a table whose cells were added to: ``gone`` counts the rows that were ``replaced``."""
    def longer(what: str, more: dict[str, str]) -> dict[str, list[str]]:
        old = kept.get(what, {})
        return old | {c: [*old.get(c, []), p] for c, p in more.items()}

    def summed(what: str, more: dict[str, int], sign: int = 1) -> dict[str, int]:
        old = kept.get(what, {})
        return old | {c: old.get(c, 0) + sign * n for c, n in more.items()}

    rows = summed("rows", new["rows"])
    return kept | {"added": longer("added", new["folders"]), "replaced": longer("replaced", replaced), "replaced_rows": summed("replaced_rows", gone),
                   "rows": rows | {c: rows[c] - n for c, n in gone.items()}}


class StreamTables:
    """The raw and final tables of one stream, published as versions.

    ``base_raw`` is the raw table before the first sync (for example a landed
    table the job may not rewrite); after a commit the newest committed raw
    version takes its place.

    ``buckets`` is the number of parts by key that new tables are kept in: a
    sync rewrites only the parts its keys fall into.  Choose it so that a part
    of the largest table is a few gigabytes.  With ``by_day`` both tables are
    partitioned by the day of extraction first, final clustered by key and raw by
    load time; a key's row moves to another partition with its version.  A table
    keeps the layout it was first written with.
    """

    def __init__(self, store: VersionedStore, spec: StreamSpec, base_raw: DataFrame | None = None,
                 buckets: int = 32, by_day: bool = False):
        self.store = store
        self.spec = spec
        self.base_raw = base_raw
        self.buckets = buckets
        self.by_day = by_day

    @property
    def spark(self):
        return self.store.spark

    def raw(self, version: int | None = None) -> DataFrame | None:
        """The raw table readers see: the four raw columns."""
        df = self.state(version)
        return None if df is None else df.select(*RAW_COLUMNS)

    def state(self, version: int | None = None) -> DataFrame | None:
        """The published raw version with its typed columns (or the base raw table)."""
        df = self.store.read("raw", version)
        return self.base_raw if df is None and self.store.latest_version() is None else df

    def final(self, version: int | None = None) -> DataFrame | None:
        df = self.store.read("final", version)
        return None if df is None else from_storage(df, self.spec)

    def changes(self, version: int | None) -> DataFrame:
        """The final rows that a sync changed, where it recorded them.

        ``version`` is what the sync returned.  One that had nothing to do returned
        None and changed no rows."""
        df = None if version is None else self.store.read("changes", version)
        if df is None:
            none = from_storage(self.spark.createDataFrame([], final_table_schema(self.spec)), self.spec)
            return changed_rows(none, none, self.spec)
        return from_storage(df, self.spec)

    # -- cells -------------------------------------------------------------
    def _take_layout(self) -> None:
        """Use the layout that the published tables have."""
        parts = self.store.parts("raw") or {}
        self.buckets, self.by_day = parts.get("buckets", self.buckets), parts.get("by_day", self.by_day)

    def _placed(self, df: DataFrame) -> DataFrame:
        """Rows with the columns that name their cell."""
        placed = df.withColumn(DAY, utc_date(F.col("_extracted_at"))) if self.by_day else df
        return placed.withColumn(BUCKET, key_bucket(self.spec, self.buckets))

    def _cells_of(self, rows: DataFrame) -> set[str]:
        """The cells that rows fall into: at most one for each bucket and day."""
        by = [DAY, BUCKET] if self.by_day else [BUCKET]
        return {"/".join(map(str, r)) for r in self._placed(rows).select(*by).distinct().collect()}

    def _cells_of_keys(self, keys: DataFrame) -> set[str]:
        """The cells in which kept rows of these keys lie, found by the keys' columns alone."""
        buckets = {str(r[0]) for r in keys.select(key_bucket(self.spec, self.buckets)).distinct().collect()}
        parts = self.store.parts("raw")
        cells = [c for c in parts["folders"] | parts.get("added", {}) if c.split("/")[-1] in buckets]
        if not self.by_day:
            return set(cells)
        pk = list(self.spec.primary_key)
        held = self.store.read("raw", cells=cells).select(*pk, "_extracted_at")
        return self._cells_of(held.join(keys.select(*pk), pk, "left_semi"))

    def with_raw_ids(self, rows: DataFrame, ids: DataFrame) -> DataFrame:
        """The ``rows`` of a published raw table whose id is among ``ids``.

        Few ids are looked up in the files' Bloom filters, so only row groups that
        hold one are read.  Many are joined with the id column."""
        listed = [r[0] for r in ids.distinct().limit(LOOKUP_VALUES + 1).collect()]
        if len(listed) > LOOKUP_VALUES:
            ids = ids.distinct()
            return rows_with(rows, ids, ["_raw_id"], ids.count())
        return rows.where(F.col("_raw_id").isin(listed))

    def _delivered_again(self, stored: DataFrame, ids: DataFrame, count: int) -> tuple[DataFrame, set[str]]:
        """The ``stored`` rows whose id is among ``count`` different ``ids``, and the cells that they lie in.

        Mostly there are none, which the ids' hashes tell without a shuffle."""
        if LOOKUP_VALUES < count <= SENT_KEYS and not self._cells_of(rows_like(stored, ids, ["_raw_id"], count)):
            return stored.limit(0), set()
        found = self.with_raw_ids(stored, ids)
        return found, self._cells_of(found)

    def _publish(self, state: DataFrame, touched: set[str] | None, *, record_changes: bool = False,
                 before_commit=None, info: dict | None = None, **commit) -> int:
        """Write the touched cells of raw and final (all, for None), then commit them with the others.

        Raw (winners with their typed columns) is written first, sorted within its
        files; final is a projection of those files, so it needs no shuffle and the
        ranking runs once for both."""
        store, spec = self.store, self.spec
        version, pk = (store.latest_version() or 0) + 1, list(spec.primary_key)
        cell = [DAY, BUCKET] if self.by_day else [BUCKET]
        rows = self._placed(state).hint("rebalance", *map(F.col, cell))
        rows = rows.sortWithinPartitions(*cell, *(["_loaded_at"] if self.by_day else []), *pk)
        raw = store.write("raw", version, rows, **RAW_ID_FILTERS)
        live = apply_cdc_deletes(store.read_parts(raw).select(*winner_columns(spec))).select(*final_columns(spec))
        live = self._placed(to_storage(live, spec))
        final = store.write("final", version, live.sortWithinPartitions(*cell, *pk, "_extracted_at") if self.by_day else live)
        tables = {"raw": raw, "final": final}
        if record_changes:
            before = None if touched is None else store.read("final", cells=touched)
            after = from_storage(store.read_parts(final), spec)
            before = after.limit(0) if before is None else from_storage(before, spec)
            tables["changes"] = store.write("changes", version, to_storage(changed_rows(before, after, spec), spec))
        if touched is not None:
            for name in ("raw", "final"):
                for what in ("folders", "rows", "added", "replaced", "replaced_rows"):
                    kept = {c: v for c, v in store.parts(name).get(what, {}).items() if c not in touched}
                    if kept or what in tables[name]:
                        tables[name][what] = kept | tables[name].get(what, {})
        raw |= {"buckets": self.buckets, "by_day": self.by_day}
        if before_commit is not None:
            before_commit(version)
        sizes = {f"{name}_rows": sum(tables[name]["rows"].values()) for name in ("raw", "final")}
        store.commit(version, stream=spec.name, tables=tables, info={"withdrawn": self.withdrawn(), **(info or {}), **sizes}, **commit)
        return version

    def _can_add(self, touched: set[str], pending: int) -> bool:
        """Whether to add to the touched cells rather than write them anew."""
        parts = self.store.parts("raw")
        kept = sum(n for c, n in parts["rows"].items() if c in touched)
        return not self.by_day and kept >= ADD_FROM_ROWS and pending < kept and sum(parts.get("replaced_rows", {}).values()) <= sum(parts["rows"].values())

    def _add(self, winners: DataFrame, touched: set[str], pending: int, loaded_at, *, before_commit=None, info: dict, **commit) -> int:
        """Publish those of a batch's ``winners`` that beat the kept record of their key, beside the kept rows.

        Of the kept rows only those of the batch's keys are looked at, in few columns.
        A replaced row is older than the one that replaced it, so the newest is the kept one."""
        store, spec, pk = self.store, self.spec, list(self.spec.primary_key)
        version, before = (store.latest_version() or 0) + 1, {name: store.parts(name) for name in ("raw", "final")}
        columns = list(dict.fromkeys([*pk, spec.cursor, "_extracted_at", "_raw_id", "_is_delete"]))
        held = dedupe_latest(rows_like(store.read_stored(before["raw"], touched).select(*columns), winners, pk, pending), spec)
        held = held.select(*pk, F.struct(version_order(spec).alias("version"), "_raw_id", "_is_delete").alias("__held"))
        newer = F.col("__held").isNull() | (version_order(spec) > F.col("__held.version"))
        rows = mark_loaded(winners.join(held, pk, "left").where(newer), loaded_at)
        rows = self._placed(rows.select(*typed_state_columns(spec), F.col("__held._raw_id").alias("__replaced"), (~F.col("__held._is_delete")).alias("__was_live")))
        # A filter needs 4 bytes an id; cells differ a little in size.
        filters = RAW_ID_FILTERS | {"parquet.bloom.filter.max.bytes": str(min(4 << 20, 1024 + 8 * pending // len(touched)))}
        raw = store.write("raw", version, rows.hint("rebalance", F.col(BUCKET)).sortWithinPartitions(BUCKET, *pk), **filters)
        written = store.read_parts(raw)
        live = apply_cdc_deletes(written.select(*winner_columns(spec))).select(*final_columns(spec))
        final = store.write("final", version, self._placed(to_storage(live, spec)))
        gone = self._placed(written.where("__replaced is not null")).select(F.col("__replaced").alias("_raw_id"), "__was_live", BUCKET)
        replaced = store.write("replaced", version, gone.coalesce(1 + pending // ADD_FROM_ROWS))
        live_gone = {str(r[0]): r[1] for r in self._placed(written.where("__was_live")).groupBy(BUCKET).count().collect()}
        tables = {name: _joined_parts(before[name], new, replaced["folders"], gone)
                  for name, new, gone in (("raw", raw, replaced["rows"]), ("final", final, live_gone))}
        if before_commit is not None:
            before_commit(version)
        sizes = {f"{name}_rows": sum(tables[name]["rows"].values()) for name in ("raw", "final")}
        store.commit(version, stream=spec.name, tables=tables, info={"withdrawn": self.withdrawn(), **info, **sizes}, **commit, loaded_at=loaded_at)
        return version

    def sync(self, batches: dict[str, DataFrame] | None = None, *, loaded_at=DEFAULT_SYNC_TIME,
             batch_id: int | None = None, record_changes: bool = False, before_commit=None) -> int | None:
        """Run one sync over the current raw table plus new raw batches.

        ``batches`` maps an input name to raw-shaped rows; inputs listed in the
        latest commit are skipped, so a batch delivered again changes nothing.
        Pending rows left in the raw table by a failed run are taken too.
        With nothing pending the tables are left as they are and ``None`` is
        returned; otherwise the committed version.  With ``record_changes`` the
        final rows that changed are published in the same commit.
        """
        # A micro-batch is known by its id, so its sync need not read earlier commits.
        consumed = self.store.consumed_inputs() if batches and batch_id is None else set()
        fresh = {k: v for k, v in (batches or {}).items() if k not in consumed}
        current = self.state()
        if not fresh and (current is None or has_typed_state(current, self.spec)):
            # A published raw version holds only loaded rows: nothing is pending.
            return None
        new = [b.select(*RAW_COLUMNS) for b in fresh.values()]
        state, inputs = None, set(fresh)
        if current is not None and has_typed_state(current, self.spec):
            state = current
        elif current is not None:
            new.append(current.select(*RAW_COLUMNS))
            inputs.add(BASE_INPUT)
        raw = new[0]
        for p in new[1:]:
            raw = raw.unionByName(p)
        raw, spread = raw.where(~extracted_within(self.withdrawn())), None
        if batch_id is not None:
            # A micro-batch does not name its files, so typing cannot tell when only a few tasks read them.
            raw = spread = raw.repartition("_raw_id").persist(StorageLevel.MEMORY_AND_DISK)
        again, facts, ranked, per_id = set(), None, None, facts_by_id(raw)
        try:
            if state is not None:
                self._take_layout()
                # Kept records whose id is delivered again compete with the new copies.
                per_id.persist(StorageLevel.MEMORY_AND_DISK)
                facts, ids, parts = batch_facts(per_id), per_id.select("_raw_id"), self.store.parts("raw")
                # So are the cells of replaced rows with such an id written anew, as readers leave the id out.
                stored, again = self._delivered_again(self.store.read_stored(parts), ids, facts["ids"])
                if again:
                    repeated = self.store.without_replaced(stored, parts)
                    raw, facts = raw.unionByName(repeated.select(*RAW_COLUMNS)), None
            ranked, pending, facts = rank_records(raw, self.spec, facts)
            if not fresh and pending == 0:
                return None
            info = {"consumed_rows": facts["records"], "first": facts["first"], "last": facts["last"]}
            winners, touched = ranked.where(~key_is_null(self.spec)).drop("__pending"), None
            if state is not None:
                touched = again | self._cells_of(winners) | (self._cells_of_keys(winners) if self.by_day else set())
                if not again and not record_changes and self._can_add(touched, pending):
                    return self._add(winners, touched, pending, loaded_at, before_commit=before_commit, inputs=inputs, batch_id=batch_id, info=info)
                kept = self.store.read("raw", cells=touched)
                winners = merge_winners(winners, kept.join(ids, "_raw_id", "left_anti") if again else kept, self.spec, pending)
            stamped = mark_loaded(winners, loaded_at).select(*typed_state_columns(self.spec))
            return self._publish(stamped, touched, record_changes=record_changes, before_commit=before_commit,
                                 loaded_at=loaded_at, inputs=inputs, batch_id=batch_id, info=info)
        finally:
            per_id.unpersist()
            if spread is not None:
                spread.unpersist()
            if ranked is not None:
                ranked.unpersist()

    def refresh(self, extract: DataFrame, name: str, *, loaded_at=DEFAULT_SYNC_TIME) -> int | None:
        """Sync a complete extract of the source, the input ``name``, and remove the keys that it no longer has.

        A key vanished when no record of the extract has it and its current record was
        extracted before the extract began; a later one may be too new for the extract.
        Each removal is kept in raw as a delete with the cursor of the record it ends and
        the time of the extract, so older records stay beaten and newer ones bring the key
        back.  An empty extract removes nothing.  All of it is one commit."""
        if name in self.store.consumed_inputs():
            return None
        if self.store.latest_version() is None:
            self.sync(None, loaded_at=loaded_at)
        extract = extract.select(*RAW_COLUMNS)
        began = extract.agg(F.min(F.unix_micros("_extracted_at"))).first()[0]
        state = self.store.read("raw")
        if began is not None and state is not None and has_typed_state(state, self.spec):
            extract = extract.unionByName(self._removals(state, extract, began))
        return self.sync({name: extract}, loaded_at=loaded_at)

    def _removals(self, state: DataFrame, extract: DataFrame, began: int) -> DataFrame:
        """A delete for every live key that a complete extract, begun at ``began`` (microseconds), should have and has not."""
        spec, pk = self.spec, list(self.spec.primary_key)
        at = F.timestamp_micros(F.lit(began))
        sent = type_records(extract, spec).select(*pk)
        gone = state.where(~F.col("_is_delete") & (F.col("_extracted_at") < at)).join(sent, pk, "left_anti")
        gone = gone.withColumn("_data", keep_fields(F.col("_data"), [*pk, spec.cursor]))
        time = dt.datetime.fromtimestamp(began / 1e6, dt.timezone.utc).isoformat()
        marker = json.dumps({spec.delete_marker: time}, ensure_ascii=False)[1:]
        return gone.select(F.concat(F.lit("removed-"), "_raw_id").alias("_raw_id"),
                           F.concat(F.col("_data").substr(F.lit(1), F.length("_data") - 1), F.lit("," + marker)).alias("_data"),
                           at.alias("_extracted_at"), F.lit(None).cast("timestamp").alias("_loaded_at"))

    def winners_of(self, keys: DataFrame) -> DataFrame:
        """The key, ``_raw_id``, ``_extracted_at`` and ``_is_delete`` of the current record of each of ``keys``.

        Published raw tables keep the typed key beside every raw id, in cells by key, so
        only the cells of these keys are read, and of them only these columns."""
        pk = list(self.spec.primary_key)
        self._take_layout()
        held = self.store.read("raw", cells=self._cells_of_keys(keys)).select(*pk, "_raw_id", "_extracted_at", "_is_delete")
        return held.join(keys.select(*pk), pk, "left_semi")

    # -- changes to what is kept ---------------------------------------------
    def withdrawn(self) -> list[list[int]]:
        """The periods of extraction, in microseconds from start to end, whose records were withdrawn."""
        latest = self.store.latest()
        return [] if latest is None else json.loads(latest["info"] or "{}").get("withdrawn", [])

    def withdraw(self, start: dt.datetime, end: dt.datetime, archive: DataFrame, *, loaded_at=DEFAULT_SYNC_TIME) -> int | None:
        """Take back all records extracted from ``start`` until before ``end``, as if they had never arrived.

        Syncs drop the records that lost, so what a withdrawn record had beaten comes from
        ``archive``: raw rows with every record received so far.  Only keys whose current
        record is withdrawn are ranked again, and keys of records that share a raw id with a
        withdrawn one.  Later syncs skip records of the period.  Withdrawing it again changes
        nothing and returns None."""
        period = [round(t.timestamp() * 1e6) for t in (start, end)]
        periods = self.withdrawn()
        state = self.store.read("raw")
        if period in periods or state is None:
            return None
        spec, pk = self.spec, list(self.spec.primary_key)
        periods = [*periods, period]
        self._take_layout()
        archive = archive.select(*RAW_COLUMNS)
        left = archive.where(~extracted_within(periods))
        taken = archive.where(extracted_within([period])).select("_raw_id").distinct()
        copies = rows_with(left, taken, ["_raw_id"], taken.count())
        keys = state.where(extracted_within([period])).select(*pk).unionByName(type_records(copies, spec).where(~key_is_null(spec)).select(*pk)).distinct()
        if has_conflicting_copies(left):
            left = drop_repeated_deliveries(left)
        keys = keys.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            restored = dedupe_latest(type_records(self._records_of(left, keys, keys.count()), spec, keep_raw=True), spec)
            restored = mark_loaded(restored, loaded_at).select(*typed_state_columns(spec))
            touched = self._cells_of_keys(keys) | (self._cells_of(restored) if self.by_day else set())
            others = self.store.read("raw", cells=touched).join(keys, pk, "left_anti").select(*typed_state_columns(spec))
            return self._publish(others.unionByName(restored), touched, info={"withdrawn": periods})
        finally:
            keys.unpersist()

    def _records_of(self, raw: DataFrame, keys: DataFrame, count: int) -> DataFrame:
        """The ``raw`` records of ``count`` different ``keys``.  Of all others only key and cursor are read."""
        pk = list(self.spec.primary_key)
        needed = tuple(c for c in self.spec.columns if c.name in (*pk, self.spec.cursor))
        keyed = type_records(raw, replace(self.spec, columns=needed), keep_raw=True)
        return rows_with(keyed, keys, pk, count).select(*RAW_COLUMNS)

    def redeclare(self, spec: StreamSpec) -> int | None:
        """Publish the tables with other declared columns, typed from the kept raw records.

        Every current record is kept, so nothing is read from the source again.  The raw
        rows stay as they are, and readers see the old table until the new one is
        complete.  Key and cursor must stay, as the winners were chosen by them."""
        if (spec.primary_key, spec.cursor, spec.delete_marker) != (self.spec.primary_key, self.spec.cursor, self.spec.delete_marker):
            raise ValueError(f"{spec.name}: key, cursor and delete marker cannot change over kept records")
        kept = None if self.store.latest_version() is None else self.raw()
        self.spec = spec
        if kept is None:
            return None
        self._take_layout()
        return self._publish(type_records(kept, spec, keep_raw=True).select(*typed_state_columns(spec)), None)

    def scrub_deletes(self) -> int | None:
        """Erase what deleted records hold besides their key, cursor and delete marker; None when nothing is left to erase.

        These fields are all that later syncs need to remember a delete.  Older versions,
        which hold the erased fields, expire; see :meth:`VersionedStore.expire` for those
        written by other runs.  The raw table given before the first sync is not touched."""
        spec, state = self.spec, self.store.read("raw")
        if state is None or not has_typed_state(state, spec):
            return None
        needed = [*spec.primary_key, *([] if spec.cursor in spec.primary_key else [spec.cursor]), spec.delete_marker]
        version = None
        scrubbed = F.when(F.col("_is_delete"), keep_fields(F.col("_data"), needed)).otherwise(F.col("_data"))
        # Replaced rows of large cells may be those of deleted users.
        touched = self._cells_of_changed(state, scrubbed) | set(self.store.parts("raw").get("replaced", {}))
        if touched:
            self._take_layout()
            errors = F.when(F.col("_is_delete"), F.struct(F.filter("_meta.errors", lambda e: e.isin([error_message(c) for c in needed])).alias("errors")))
            rows = self.store.read("raw", cells=touched).withColumns({
                "_data": scrubbed, "_meta": F.coalesce(errors, F.col("_meta")),
                **{c: F.when(~F.col("_is_delete"), F.col(c)) for c in spec.column_names if c not in needed}})
            version = self._publish(rows.select(*typed_state_columns(spec)), touched)
        self.store.expire(keep=1)
        return version

    def _cells_of_changed(self, state: DataFrame, data: Column) -> set[str]:
        """The cells of the deletes that ``data`` would change."""
        self._take_layout()
        return self._cells_of(state.where("_is_delete").where(data != F.col("_data")))

    def reset(self, *, drop: bool = False) -> int:
        """Empty both tables (schemas kept), or drop them, as a new committed version.

        Nothing is deleted: earlier versions stay on disk and readers of the
        newest version see empty tables, or none after a drop.
        """
        version = (self.store.latest_version() or 0) + 1
        schemas = {} if drop else {"final": final_table_schema(self.spec), "raw": RAW_SCHEMA}
        tables = {name: self.store.write(name, version, self.spark.createDataFrame([], schema))
                  for name, schema in schemas.items()}
        self.store.commit(version, stream=self.spec.name, info={"dropped": drop, "reset": True}, tables=tables)
        self.base_raw = None
        return version


def resume_sync(tables: StreamTables, *, loaded_at=DEFAULT_SYNC_TIME) -> int | None:
    """Recover from a sync that stopped part way.

    Whatever the failed run wrote without committing is ignored and rewritten;
    every row still pending in the committed raw table is taken.  With
    nothing pending, nothing changes.
    """
    return tables.sync(None, loaded_at=loaded_at)
