"""Jobs over a folder of tables.

Each job takes a Spark session and the folder holding the Parquet tables
(``<name>.parquet``: the raw tables ``user_raw`` and ``membership_raw``, the
landed file ``user_landing`` and the catalog ``stream_specs`` /
``stream_columns``) and returns a DataFrame.  Jobs that publish tables write
them under ``spark.checkpoint.dir`` and return what a reader then sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.casts import cast_column, to_timestamp
from keelson.operators import dedupe, history, raw as rawops, reports, typing, validate
from keelson.plans import replay
from keelson.plans.store import VersionedStore
from keelson.plans.sync import DEFAULT_SYNC_TIME, StreamTables, buckets_for, type_and_dedupe
from keelson.plans.workspace import new_workspace
from keelson.session import configure, size_shuffles
from keelson.sources import landing, tables, tsv
from keelson.spec import RAW_COLUMNS, StreamSpec, read_catalog
from keelson.streaming import stream_sync as streaming

USERS = "users"
MEMBERSHIPS = "memberships"

# The catalog namespace of raw tables.
RAW_NAMESPACE = "keelson_raw"

# SQL (DuckDB dialect) stating what some jobs return, over the tables
# registered as views under their own names; used to test those jobs.
RAW_ROWS_SQL = "SELECT _raw_id, _data, _extracted_at, _loaded_at FROM user_raw"

PENDING_ROWS_SQL = RAW_ROWS_SQL + " WHERE _loaded_at IS NULL"

PENDING_ROWS_AND_LOADED_DELETES_SQL = RAW_ROWS_SQL + """
WHERE _loaded_at IS NULL
   OR coalesce(json_type(json_extract(_data, '$._cdc_deleted_at')), 'NULL') <> 'NULL'"""

STAMPED_RAW_SQL = """
SELECT _raw_id, _data, _extracted_at,
       coalesce(_loaded_at, TIMESTAMPTZ '2025-07-03 00:00:00+00') AS _loaded_at
FROM user_raw"""

RAW_TABLE_COUNTS_SQL = """
SELECT 'user_raw' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE _loaded_at IS NULL) AS pending_rows,
       count(DISTINCT _raw_id) AS distinct_raw_ids
FROM user_raw
UNION ALL
SELECT 'membership_raw', count(*), count(*) FILTER (WHERE _loaded_at IS NULL),
       count(DISTINCT _raw_id)
FROM membership_raw
UNION ALL
SELECT 'user_landing', count(*), count(*) FILTER (WHERE _loaded_at IS NULL OR _loaded_at = ''),
       count(DISTINCT _raw_id)
FROM user_landing"""

REPEATED_RAW_IDS_SQL = """
SELECT 'users' AS stream_name, _raw_id, count(*) AS copies,
       count(DISTINCT (_data, _extracted_at, _loaded_at)) = 1 AS all_equal
FROM user_raw GROUP BY _raw_id HAVING count(*) > 1
UNION ALL
SELECT 'memberships', _raw_id, count(*),
       count(DISTINCT (_data, _extracted_at, _loaded_at)) = 1
FROM membership_raw GROUP BY _raw_id HAVING count(*) > 1"""

PENDING_KEY_CHECK_SQL = """
WITH users AS (
  SELECT json_extract_string(_data, '$.id') AS id_text FROM user_raw WHERE _loaded_at IS NULL
), memberships AS (
  SELECT json_extract_string(_data, '$.user_id') AS uid_text,
         json_extract_string(_data, '$.group_code') AS group_code
  FROM membership_raw WHERE _loaded_at IS NULL
), checked AS (
  SELECT 'users' AS stream_name,
         NOT coalesce(regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL,
                      false) AS missing
  FROM users
  UNION ALL
  SELECT 'memberships',
         NOT coalesce(regexp_full_match(uid_text, '-?[0-9]+') AND TRY_CAST(uid_text AS BIGINT) IS NOT NULL,
                      false) OR group_code IS NULL
  FROM memberships
)
SELECT stream_name, count(*) AS pending_rows, count(*) FILTER (WHERE missing) AS missing_key_rows,
       count(*) FILTER (WHERE missing) = 0 AS passed
FROM checked GROUP BY stream_name"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream(spark: SparkSession, tables_dir: str, name: str) -> tuple[StreamSpec, DataFrame]:
    """A stream's spec and its raw table, both from the catalog."""
    configure(spark)
    spec = read_catalog(spark, tables_dir)[name]
    return spec, size_shuffles(table(spark, tables_dir, spec.raw_table))


def copies_agree(raw: DataFrame) -> DataFrame:
    """The raw table with differing copies of a raw id collapsed to the greatest row.

    Identical copies are left for later steps to drop on narrow projections;
    the check shuffles only ids and row hashes.
    """
    raw = raw.select(*RAW_COLUMNS)
    return dedupe.drop_repeated_deliveries(raw) if dedupe.has_conflicting_copies(raw) else raw


def one_per_raw_id(df: DataFrame) -> DataFrame:
    """One row per raw id of a projection of :func:`copies_agree` rows."""
    return df.dropDuplicates(["_raw_id"])


# -- typing --------------------------------------------------------------

def users_type_records(spark, tables_dir):
    """Every users raw record typed into the declared columns, copies included."""
    spec, raw = stream(spark, tables_dir, USERS)
    return typing.type_records(raw, spec)


def memberships_type_records(spark, tables_dir):
    """Every memberships raw record typed, with wide integers and booleans."""
    spec, raw = stream(spark, tables_dir, MEMBERSHIPS)
    return typing.type_records(raw, spec)


def extract_fields(spark, tables_dir):
    """The text of each declared users field, before any cast."""
    spec, raw = stream(spark, tables_dir, USERS)
    return typing.extract_fields(raw, spec)


def collect_cast_errors(spark, tables_dir):
    """Per users record, the declared columns whose value failed its cast."""
    spec, raw = stream(spark, tables_dir, USERS)
    return one_per_raw_id(typing.collect_cast_errors(typing.type_records(copies_agree(raw), spec)))


def build_row_meta(spark, tables_dir):
    """Per users record, the row metadata object as JSON text."""
    spec, raw = stream(spark, tables_dir, USERS)
    return one_per_raw_id(typing.build_row_meta(typing.type_records(copies_agree(raw), spec)))


def _typed_field(raw: DataFrame, spec: StreamSpec, name: str, typed_name: str,
                 text_name: str, *, decimal=None) -> DataFrame:
    col = spec.column(name)
    t = typing.field_texts(copies_agree(raw), spec, [name])
    value = cast_column(col.declared_type, F.col(f"{name}_text"), F.col(f"{name}_kind"),
                        decimal=decimal)
    out = t.select(
        "_raw_id",
        F.col(f"{name}_text").alias(text_name),
        value.alias(typed_name),
    ).withColumn("error", F.col(text_name).isNotNull() & F.col(typed_name).isNull())
    return one_per_raw_id(out)


def type_integer_columns(spark, tables_dir):
    """The users age field as a 64-bit integer, with failures flagged."""
    spec, raw = stream(spark, tables_dir, USERS)
    return _typed_field(raw, spec, "age", "age", "age_text").select("_raw_id", "age_text", "age", "error")


def type_wide_integer_columns(spark, tables_dir):
    """The memberships points field as an integer of up to 38 digits."""
    spec, raw = stream(spark, tables_dir, MEMBERSHIPS)
    return _typed_field(raw, spec, "points", "points", "points_text").select(
        "_raw_id", "points_text", "points", "error")


def type_boolean_columns(spark, tables_dir):
    """The memberships is_admin field as a boolean."""
    spec, raw = stream(spark, tables_dir, MEMBERSHIPS)
    return _typed_field(raw, spec, "is_admin", "is_admin", "flag_text").select(
        "_raw_id", "flag_text", "is_admin", "error")


def type_decimal_columns(spark, tables_dir):
    """The users ltv field as an exact decimal(38,18)."""
    spec, raw = stream(spark, tables_dir, USERS)
    spec = spec.with_decimal("ltv", 38, 18)
    return _typed_field(raw, spec, "ltv", "ltv", "ltv_text", decimal=(38, 18)).select(
        "_raw_id", "ltv_text", "ltv", "error")


def type_number_columns(spark, tables_dir):
    """The users ltv and memberships balance fields as doubles."""
    parts = []
    for name, field in ((USERS, "ltv"), (MEMBERSHIPS, "balance")):
        spec, raw = stream(spark, tables_dir, name)
        parts.append(_typed_field(raw, spec, field, "value", "value_text")
                     .select(F.lit(name).alias("stream_name"), "_raw_id", "value_text", "value", "error"))
    return parts[0].unionByName(parts[1])


def type_string_columns(spark, tables_dir):
    """The users first_name field as text, with its length in code points."""
    spec, raw = stream(spark, tables_dir, USERS)
    t = typing.field_texts(copies_agree(raw), spec, ["first_name"])
    return one_per_raw_id(t.select(
        "_raw_id", F.col("first_name_text").alias("first_name"),
        F.char_length("first_name_text").alias("char_length"),
    ))


def type_timestamp_columns(spark, tables_dir):
    """Every timestamp field of both streams as a UTC timestamp."""
    parts = []
    for name in (USERS, MEMBERSHIPS):
        spec, raw = stream(spark, tables_dir, name)
        fields = [c.name for c in spec.columns if c.declared_type == "timestamp"]
        t = one_per_raw_id(typing.field_texts(copies_agree(raw), spec, fields))
        for f in fields:
            txt = F.col(f"{f}_text")
            parts.append(t.select(
                F.lit(name).alias("stream_name"), "_raw_id", F.lit(f).alias("field"),
                txt.alias("ts_text"), to_timestamp(txt, fraction_digits=6).alias("ts"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("error", F.col("ts_text").isNotNull() & F.col("ts").isNull())


def _json_fields(spark, tables_dir, reparse: bool):
    parts = []
    for name in (USERS, MEMBERSHIPS):
        spec, raw = stream(spark, tables_dir, name)
        field = next(c.name for c in spec.columns if c.declared_type == "json")
        t = one_per_raw_id(typing.field_texts(copies_agree(raw), spec, [field], json_as_text=True))
        txt, kind = F.col(f"{field}_text"), F.col(f"{field}_kind")
        value = F.when(kind.isin("o", "a"), txt) if reparse else txt
        cols = [F.lit(name).alias("stream_name"), "_raw_id", value.alias("value_json")]
        if reparse:
            cols.append((txt.isNotNull() & ~kind.isin("o", "a")).alias("error"))
        parts.append(t.select(*cols))
    return parts[0].unionByName(parts[1])


def type_json_columns(spark, tables_dir):
    """The nested users address and memberships settings values as JSON text."""
    return _json_fields(spark, tables_dir, reparse=False)


def type_json_columns_reparse(spark, tables_dir):
    """Strict nested fields: only objects and arrays count as JSON."""
    return _json_fields(spark, tables_dir, reparse=True)


# -- raw table selections --------------------------------------------------

def select_pending(spark, tables_dir):
    """The users raw rows not yet typed."""
    return rawops.select_pending(table(spark, tables_dir, "user_raw"))


def replay_tombstones(spark, tables_dir):
    """Pending users rows plus deletes already loaded."""
    spec, raw = stream(spark, tables_dir, USERS)
    return rawops.replay_tombstones(raw, spec)


def mark_loaded(spark, tables_dir):
    """The users raw table with pending rows stamped at the sync time."""
    configure(spark)
    return rawops.mark_loaded(table(spark, tables_dir, "user_raw"), DEFAULT_SYNC_TIME)


def reassign_pending_ids(spark, tables_dir):
    """The users raw table with a fresh id on every pending row."""
    return rawops.reassign_pending_ids(table(spark, tables_dir, "user_raw"))


def drop_repeated_deliveries(spark, tables_dir):
    """One users raw row per raw id."""
    return dedupe.drop_repeated_deliveries(table(spark, tables_dir, "user_raw")).select(*RAW_COLUMNS)


# -- ranking -------------------------------------------------------------

def _winners(spec: StreamSpec, raw: DataFrame, **kw) -> DataFrame:
    return dedupe.dedupe_latest(typing.type_records(copies_agree(raw), spec, **kw), spec)


def dedupe_latest(spark, tables_dir):
    """The newest version of each users key, deletes included."""
    spec, raw = stream(spark, tables_dir, USERS)
    return _winners(spec, raw)


def dedupe_composite_key(spark, tables_dir):
    """The newest version of each memberships (user_id, group_code), deletes included."""
    spec, raw = stream(spark, tables_dir, MEMBERSHIPS)
    return _winners(spec, raw)


def compact_raw(spark, tables_dir):
    """The users raw table reduced to each key's winning record."""
    spec, raw = stream(spark, tables_dir, USERS)
    return dedupe.compact_raw(_winners(spec, raw, keep_raw=True))


def apply_cdc_deletes(spark, tables_dir):
    """The users winners without the keys whose winner is a delete."""
    spec, raw = stream(spark, tables_dir, USERS)
    return dedupe.apply_cdc_deletes(_winners(spec, raw))


# -- checks and counts ---------------------------------------------------

def validate_primary_keys(spark, tables_dir):
    """Per declared stream: pending rows, those missing a key, and the verdict."""
    configure(spark)
    specs = read_catalog(spark, tables_dir)
    parts = [validate.validate_primary_keys(table(spark, tables_dir, s.raw_table), s)
             for s in specs.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(spark, tables_dir):
    """Row, pending and distinct raw id counts of the raw and landed tables."""
    landing = table(spark, tables_dir, "user_landing")
    parts = [
        validate.table_counts("user_raw", table(spark, tables_dir, "user_raw")),
        validate.table_counts("membership_raw", table(spark, tables_dir, "membership_raw")),
        validate.table_counts("user_landing", landing,
                              F.col("_loaded_at").isNull() | (F.col("_loaded_at") == "")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- the sync ------------------------------------------------------------

def run_stream_sync(spark, tables_dir, name: str, *, job: str | None = None) -> StreamTables:
    """Sync a stream's whole raw table into a fresh versioned target."""
    spec, raw = stream(spark, tables_dir, name)
    tables = StreamTables(VersionedStore(spark, new_workspace(spark, job or f"{name}_sync"), new=True), spec, raw, buckets_for(raw))
    tables.sync(None, loaded_at=DEFAULT_SYNC_TIME)
    return tables


def users_sync(spark, tables_dir):
    """The flagship sync of the users stream; the published final table."""
    return run_stream_sync(spark, tables_dir, USERS).final()


def users_sync_raw(spark, tables_dir):
    """The users raw table as the sync publishes it: winners only, stamped."""
    return run_stream_sync(spark, tables_dir, USERS).raw().select(*RAW_COLUMNS)


def memberships_sync(spark, tables_dir):
    """The full sync of the memberships stream (two-field key)."""
    return run_stream_sync(spark, tables_dir, MEMBERSHIPS).final()


def memberships_sync_raw(spark, tables_dir):
    """The memberships raw table as its sync publishes it."""
    return run_stream_sync(spark, tables_dir, MEMBERSHIPS).raw().select(*RAW_COLUMNS)


# -- reports -------------------------------------------------------------

def _winners_of(spark, tables_dir, name, **kw):
    spec, raw = stream(spark, tables_dir, name)
    return spec, raw, _winners(spec, raw, **kw)


def deleted_keys(spark, tables_dir):
    """Users keys removed by a delete, with the delete that won."""
    spec, _, winners = _winners_of(spark, tables_dir, USERS, keep_marker=True)
    return reports.deleted_keys(winners, spec)


def recreated_keys(spark, tables_dir):
    """Users keys brought back by a record newer than their delete."""
    spec, raw = stream(spark, tables_dir, USERS)
    return reports.recreated_keys(typing.type_records(copies_agree(raw), spec), spec)


def late_records(spark, tables_dir):
    """Pending users records that arrived after the version that beats them."""
    spec, raw = stream(spark, tables_dir, USERS)
    typed = typing.type_records(copies_agree(raw), spec, keep_raw=True)
    return reports.late_records(typed, dedupe.dedupe_latest(typed, spec), spec)


def key_version_report(spark, tables_dir):
    """Per users key: versions, deletes, extraction span and the winning record."""
    spec, raw = stream(spark, tables_dir, USERS)
    return reports.key_version_report(typing.type_records(copies_agree(raw), spec), spec)


def null_cursor_winners(spark, tables_dir):
    """Current users rows whose version has no usable cursor."""
    spec, _, winners = _winners_of(spark, tables_dir, USERS, keep_text=True)
    return reports.null_cursor_winners(dedupe.apply_cdc_deletes(winners), spec)


def repeated_delivery_report(spark, tables_dir):
    """Raw ids delivered more than once, per stream."""
    configure(spark)
    specs = read_catalog(spark, tables_dir)
    parts = [reports.repeated_delivery_report(table(spark, tables_dir, s.raw_table), s.name)
             for s in specs.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_error_report(spark, tables_dir):
    """Per stream and declared column: current rows with a typing error, and NULL rows."""
    configure(spark)
    specs = read_catalog(spark, tables_dir)
    parts = []
    for s in specs.values():
        raw = table(spark, tables_dir, s.raw_table)
        parts.append(reports.type_error_report(dedupe.apply_cdc_deletes(_winners(s, raw)), s))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- landed files --------------------------------------------------------

def normalize_payloads(spark, tables_dir):
    """Landed users payloads parsed leniently into standard JSON."""
    configure(spark)
    return landing.normalize_payloads(table(spark, tables_dir, "user_landing"))


def _landing(spark, tables_dir):
    spec, _ = stream(spark, tables_dir, USERS)
    return spec, table(spark, tables_dir, "user_landing")


def users_bulk_load(spark, tables_dir):
    """Accepted landed users lines as pending raw rows, appended to a raw table.

    Rejected lines are written aside; the result is the appended rows as
    a reader of the raw table sees them.
    """
    spec, landed = _landing(spark, tables_dir)
    accepted, rejected = landing.bulk_load(landed, spec)
    root = new_workspace(spark, "users_bulk_load")
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    appends = tables.RawAppends(spark, f"{root}/raw")
    appends.append(accepted, "user_landing")
    return appends.read()


def landing_quarantine(spark, tables_dir):
    """Landed users lines that cannot become raw records, with the reasons."""
    spec, landed = _landing(spark, tables_dir)
    return landing.bulk_load(landed, spec)[1]


def validate_landing_keys(spark, tables_dir):
    """The primary key check over every landed users line."""
    spec, landed = _landing(spark, tables_dir)
    return landing.validate_landing_keys(landed, spec)


def load_and_sync_users(spark, tables_dir, *, job: str) -> StreamTables:
    """The users tables after the landed file was loaded and everything pending synced."""
    spec, landed = _landing(spark, tables_dir)
    raw = table(spark, tables_dir, spec.raw_table)
    root = new_workspace(spark, job)
    accepted, rejected = landing.bulk_load(landed, spec)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine")
    appends = tables.RawAppends(spark, f"{root}/appends")
    appends.append(accepted, "user_landing")
    target = StreamTables(VersionedStore(spark, f"{root}/users", new=True), spec, raw, buckets_for(raw))
    target.sync({"user_landing": appends.read()}, loaded_at=DEFAULT_SYNC_TIME)
    return target


def users_bulk_load_and_sync(spark, tables_dir):
    """Load the landed file into the users raw table, then run the full sync."""
    return load_and_sync_users(spark, tables_dir, job="users_bulk_load_and_sync").final()


# Extraction time given to payloads appended by ``append_raw``.
APPEND_EXTRACTED_AT = "2025-07-02T12:00:00+00:00"


def append_raw(spark, tables_dir):
    """Accepted landed payloads wrapped as new pending raw records and appended."""
    spec, landed = _landing(spark, tables_dir)
    accepted, _ = landing.bulk_load(landed, spec)
    appends = tables.RawAppends(spark, new_workspace(spark, "append_raw"))
    appends.append(rawops.append_raw(accepted, APPEND_EXTRACTED_AT), "payloads")
    return appends.read()


# -- tables --------------------------------------------------------------

def prepare_raw_table(spark, tables_dir):
    """Prepare the users raw table where it lies, in the catalog's raw namespace: it exists, so it is kept as is."""
    configure(spark)
    spec = read_catalog(spark, tables_dir)[USERS]
    return tables.prepare_raw_table(spark, f"{tables_dir.rstrip('/')}/{spec.raw_table}.parquet", RAW_NAMESPACE)


def create_final_table(spark, tables_dir):
    """Create each declared stream's empty final table; describe its columns."""
    configure(spark)
    specs = read_catalog(spark, tables_dir)
    root = new_workspace(spark, "create_final_table")
    rows = []
    for s in specs.values():
        schema = tables.create_final_table(spark, s, f"{root}/{s.name}_final")
        rows += tables.describe_columns(s, schema)
    return spark.createDataFrame(
        rows, "stream_name string, column_order int, column_name string, spark_type string, "
              "nullable boolean, comment string")


def write_partitioned(spark, tables_dir):
    """The users tables written partitioned by extraction day; the final table read back."""
    spec, raw = stream(spark, tables_dir, USERS)
    result = type_and_dedupe(raw, spec, DEFAULT_SYNC_TIME)
    root = new_workspace(spark, "write_partitioned")
    try:
        tables.write_partitioned(result.final, f"{root}/final", [*spec.primary_key, "_extracted_at"])
        tables.write_partitioned(result.raw, f"{root}/raw", ["_loaded_at", "_raw_id"])
    finally:
        result.release()
    schema = spark.read.parquet(f"{root}/final").drop("extracted_day").schema
    return tables.read_partitioned(spark, f"{root}/final", schema)


def export_raw_tsv(spark, tables_dir):
    """The users raw table dumped as tab-separated files, read back with the same options."""
    configure(spark)
    path = f"{new_workspace(spark, 'export_raw_tsv')}/users_raw_tsv"
    tsv.export_raw_tsv(table(spark, tables_dir, "user_raw"), path)
    return tsv.load_raw_tsv(spark, path)[0]


# -- replays and merges --------------------------------------------------

def _daily(spark, tables_dir, name):
    spec, raw = stream(spark, tables_dir, name)
    target = StreamTables(VersionedStore(spark, new_workspace(spark, f"{name}_daily_syncs"), new=True), spec, buckets=buckets_for(raw))
    replay.daily_syncs(target, raw)
    return target.final()


def users_daily_syncs(spark, tables_dir):
    """The users stream replayed as one sync per extraction day."""
    return _daily(spark, tables_dir, USERS)


def memberships_daily_syncs(spark, tables_dir):
    """The memberships stream replayed as one sync per extraction day."""
    return _daily(spark, tables_dir, MEMBERSHIPS)


def users_counts_per_sync(spark, tables_dir):
    """Users raw and final table sizes after each daily sync."""
    spec, raw = stream(spark, tables_dir, USERS)
    return replay.counts_per_sync(raw, spec)


def users_publish_sync(spark, tables_dir):
    """The users final table a reader sees once the sync has committed."""
    target = run_stream_sync(spark, tables_dir, USERS, job="users_publish_sync")
    reader = StreamTables(VersionedStore(spark, target.store.root), target.spec)
    return reader.final()


def orphan_memberships(spark, tables_dir):
    """Live memberships without a live user, with what became of the user."""
    users = run_stream_sync(spark, tables_dir, USERS, job="orphan_memberships-users").state()
    found = run_stream_sync(spark, tables_dir, MEMBERSHIPS, job="orphan_memberships").final()
    users = users.select(F.col("id").alias("user_id"), "_is_delete", F.col("_extracted_at").alias("user_deleted_at"))
    return (found.select("user_id", "group_code", "_raw_id").join(users, "user_id", "left")
            .where(F.coalesce("_is_delete", F.lit(True)))
            .select("user_id", "group_code", "_raw_id",
                    F.when(F.col("_is_delete"), "deleted").otherwise("unknown").alias("user_state"), "user_deleted_at"))


def _history_records(spark, tables_dir, name, **options):
    """A stream's spec and its typed records, without differing copies of a raw id."""
    spec, raw = stream(spark, tables_dir, name)
    return spec, typing.type_records(copies_agree(raw), spec, **options)


def users_version_history(spark, tables_dir):
    """Every version of every users key, with the period in which it was valid."""
    spec, typed = _history_records(spark, tables_dir, USERS)
    return history.live_versions(typed, spec)


def users_field_changes(spark, tables_dir):
    """Audit trail of the users stream: which field of which account changed when, from what to what."""
    spec, typed = _history_records(spark, tables_dir, USERS, keep_text=True)
    return history.field_changes(typed, spec)


def memberships_point_in_time(spark, tables_dir):
    """Every membership change with its user's data as it was at that moment, free of later values."""
    users, accounts = _history_records(spark, tables_dir, USERS)
    _, changes = _history_records(spark, tables_dir, MEMBERSHIPS)
    changes = one_per_raw_id(changes.where(~F.col("_is_delete")).select("_raw_id", "user_id", "group_code", "role", "updated_at"))
    columns = ["first_name", "age", "ltv"]
    accounts = accounts.select("id", "updated_at", "_is_delete", "_extracted_at", "_raw_id", *columns)
    found = history.as_of(changes, "updated_at", {"user_id": "id"}, history.versions(accounts, users), "version")
    known = lambda c: F.when(~F.col("version._is_delete"), F.col(f"version.{c}"))
    return found.select("_raw_id", "user_id", "group_code", "role", "updated_at",
                        known("_raw_id").alias("user_version_id"), *[known(c).alias(c) for c in columns])


def group_size_history(spark, tables_dir):
    """How many members each group gained, lost and had on each day, late records counted on their own day."""
    spec, typed = _history_records(spark, tables_dir, MEMBERSHIPS)
    return history.group_sizes(typed, spec, "group_code")


def sync_all_streams(spark, tables_dir):
    """Sync every stream in the catalog; table sizes per stream.

    A stream whose key check fails is reported with NULL sizes; the others
    still sync.
    """
    configure(spark)
    specs = read_catalog(spark, tables_dir)
    root = new_workspace(spark, "sync_all_streams")
    parts = []
    for s in specs.values():
        raw = table(spark, tables_dir, s.raw_table)
        target = StreamTables(VersionedStore(spark, f"{root}/{s.name}", new=True), s, raw, buckets_for(raw))
        try:
            target.sync(None, loaded_at=DEFAULT_SYNC_TIME)
        except validate.MissingPrimaryKey:
            parts.append(spark.createDataFrame(
                [(s.name, None, None, None, None)],
                "stream_name string, raw_rows bigint, final_rows bigint, tombstones bigint, "
                "error_rows bigint"))
            continue
        raw_rows = target.raw().count()
        fin = target.final().agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.size("_meta.errors") > 0).alias("e")).first()
        parts.append(spark.createDataFrame(
            [(s.name, raw_rows, fin["n"], raw_rows - fin["n"], fin["e"])],
            "stream_name string, raw_rows bigint, final_rows bigint, tombstones bigint, "
            "error_rows bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- streams -------------------------------------------------------------

def _stream_sync(spark, tables_dir, name):
    spec, _ = stream(spark, tables_dir, name)
    root = new_workspace(spark, f"{name}_stream_sync")
    target = StreamTables(VersionedStore(spark, f"{root}/tables"), spec)
    source = streaming.read_raw_stream(spark, f"{tables_dir.rstrip('/')}/{spec.raw_table}.parquet")
    streaming.stream_sync(source, target, f"{root}/checkpoint").awaitTermination()
    return target.final()


def users_stream_sync(spark, tables_dir):
    """The users raw table read as a stream, synced per micro-batch."""
    return _stream_sync(spark, tables_dir, USERS)


def memberships_stream_sync(spark, tables_dir):
    """The memberships raw table read as a stream, synced per micro-batch."""
    return _stream_sync(spark, tables_dir, MEMBERSHIPS)


def landing_stream_load(spark, tables_dir):
    """The landed users file read as a stream: accepted lines appended to raw."""
    spec, _ = stream(spark, tables_dir, USERS)
    root = new_workspace(spark, "landing_stream_load")
    source = streaming.read_raw_stream(spark, f"{tables_dir.rstrip('/')}/user_landing.parquet",
                                       schema=streaming.LANDING_SCHEMA)
    appends = tables.RawAppends(spark, f"{root}/raw")
    streaming.stream_landing_load(source, spec, appends, f"{root}/quarantine",
                                  f"{root}/checkpoint").awaitTermination()
    return appends.read()
