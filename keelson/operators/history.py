"""Versions of each key over time: when each was valid, what changed, what held at a moment.

All functions take typed change records (:func:`keelson.operators.typing.type_records`).
A key may have any number of versions: they are looked up within calendar months
first, and only one row per key and month is ordered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.casts import utc_date
from keelson.functions.payload import canonical_json
from keelson.operators import dedupe
from keelson.spec import StreamSpec


def _month(at: str) -> Column:
    return F.date_trunc("month", F.col(at))


def versions(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """The key, ``valid_from``, ``valid_to`` and ``version`` of every version, deletes included.

    ``version`` holds the other columns of ``typed``.  Of records with equal
    cursors the greatest counts.  A NULL cursor comes before every time: its
    ``valid_from`` is NULL.  ``valid_to`` is NULL for a key's newest version.
    Records without a key have no versions."""
    pk, cursor = list(spec.primary_key), F.col(spec.cursor)
    rest = [c for c in typed.columns if c not in (*pk, spec.cursor)]
    found = (typed.where(~dedupe.key_is_null(spec)).groupBy(*pk, spec.cursor)
             .agg(F.max_by(F.struct(*rest), dedupe.version_order(spec)).alias("version"))
             .withColumn("month", _month(spec.cursor)))
    months = found.groupBy(*pk, "month").agg(F.min(cursor).alias("first"))
    months = months.select(*pk, F.col("month").alias("of_month"), F.lead("first").over(
        Window.partitionBy(*pk).orderBy(F.asc_nulls_first("month"))).alias("later"))
    within = F.lead(cursor).over(Window.partitionBy(*pk, "month").orderBy(spec.cursor))
    joined = found.withColumn("next", within).join(months.withColumnsRenamed({k: f"of_{k}" for k in pk}), [
        *[F.col(k) == F.col(f"of_{k}") for k in pk], F.col("month").eqNullSafe(F.col("of_month"))])
    return joined.select(*pk, cursor.alias("valid_from"), F.coalesce("next", "later").alias("valid_to"), "version")


def live_versions(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """One row per version that is not a delete: declared columns, its period and metadata."""
    pk = spec.primary_key
    return versions(typed, spec).where(~F.col("version._is_delete")).select(
        *[c if c in pk else F.col(f"version.{c}").alias(c) for c in spec.column_names if c != spec.cursor],
        "valid_from", "valid_to", *[F.col(f"version.{c}").alias(c) for c in ("_meta", "_raw_id", "_extracted_at")])


def _plain(name: str, declared_type: str) -> Column:
    """A field's text; that of a nested column is JSON, in which a lone string has quotes."""
    text = F.col(f"{name}__text")
    if declared_type != "json":
        return text
    return F.when(text.startswith('"'), F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")[0]).otherwise(text)


def field_changes(typed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Which field of which key changed when: one row per version and changed column.

    ``typed`` must carry field texts (``keep_text``).  A version is compared with
    the one that it ended; a key's first version, and the first after a delete,
    change nothing.  Typed values decide, so two failed values are alike; nested
    columns compare as parsed JSON.  ``old_value`` and ``new_value`` are the texts
    as sent.

    The end of a version and the start of the next share key and time, so both
    sides meet in one aggregation, however many versions a key has."""
    pk = list(spec.primary_key)
    columns = [c for c in spec.columns if c.name not in (*pk, spec.cursor)]
    typed = typed.select(*pk, spec.cursor, "_is_delete", "_extracted_at", "_raw_id", *[c.name for c in columns],
                         *[_plain(c.name, c.declared_type).alias(f"{c.name}__text") for c in columns])
    ends = versions(typed, spec).where(~F.col("version._is_delete"))
    nothing = F.lit(None)
    ends = ends.select(*pk, F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.col("version").alias("new"), F.when(nothing.cast("boolean"), F.col("version")).alias("old")),
        F.struct(F.col("valid_to").alias("at"), F.when(nothing.cast("boolean"), F.col("version")).alias("new"), F.col("version").alias("old")))))
    steps = (ends.where("at is not null").groupBy(*pk, "at")
             .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("new", "old")])
             .where("new is not null and old is not null"))

    def change(name: str, nested: bool) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        json = [(v if nested else F.lit(None)).cast("string").alias(a) for v, a in ((old, "old_json"), (new, "new_json"))]
        return F.struct(F.lit(name).alias("column_name"), F.col(f"old.{name}__text").alias("old_value"),
                        F.col(f"new.{name}__text").alias("new_value"), (~old.eqNullSafe(new)).alias("differs"), F.lit(nested).alias("nested"), *json)

    changes = steps.select(*pk, F.col("at").alias("changed_at"), F.col("new._raw_id").alias("_raw_id"),
                           F.inline(F.array(*[change(c.name, c.declared_type == "json") for c in columns]))).where("differs")
    same = canonical_json(F.col("old_json")).eqNullSafe(canonical_json(F.col("new_json")))
    return changes.where(~F.col("nested") | ~same).select(*pk, "column_name", "changed_at", "old_value", "new_value", "_raw_id")


def as_of(rows: DataFrame, at: str, key: dict[str, str], found: DataFrame, value: str) -> DataFrame:
    """``rows`` with the ``value`` that ``found`` had for their key at the time ``at``.

    ``key`` maps columns of ``rows`` to those of ``found``.  ``found`` has one row
    per key and ``valid_from`` (NULL: since ever), and a value holds until the
    next.  Rows without a time or key, or before their key's first value, get NULL.

    Rows are lined up with the values of their month; those before the month's
    first value take the last of an earlier month.  No pairs are formed."""
    by = list(key)
    rows = rows.select(*by, F.col(at).alias("__at"), F.lit(1).alias("__kind"), F.struct(*rows.columns).alias("__row"),
                       F.lit(None).cast(found.schema[value].dataType).alias("__value"))
    values = found.select(*[F.col(theirs).cast(rows.schema[ours].dataType).alias(ours) for ours, theirs in key.items()],
                          F.col("valid_from").alias("__at"), F.lit(0).alias("__kind"),
                          F.lit(None).cast(rows.schema["__row"].dataType).alias("__row"), F.col(value).alias("__value"))
    # Rows without a time would meet values that hold since ever, and those without a key would all meet in one task.
    placed = F.col("__at").isNotNull()
    for column in by:
        placed &= F.col(column).isNotNull()
    timeless, timed = rows.where(~placed), rows.where(placed)
    line = timed.unionByName(values).withColumn("__month", _month("__at"))
    so_far = Window.partitionBy(*by, "__month").orderBy("__at", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumn("__value", F.last("__value", ignorenulls=True).over(so_far)).where("__kind = 1")

    months = (values.withColumn("__month", _month("__at")).groupBy(*by, "__month")
              .agg(F.max_by("__value", F.struct("__at")).alias("__last"))
              .unionByName(timed.select(*by, _month("__at").alias("__month")).distinct(), allowMissingColumns=True)
              .groupBy(*by, "__month").agg(F.first("__last", ignorenulls=True).alias("__last")))
    earlier = Window.partitionBy(*by).orderBy(F.asc_nulls_first("__month")).rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("__before", F.last("__last", ignorenulls=True).over(earlier)).where("__before is not null").drop("__last")
    out = line.join(months, [*by, "__month"], "left").select("__row", F.coalesce("__value", "__before").alias(value))
    return out.unionByName(timeless.select("__row", F.col("__value").alias(value))).select("__row.*", value)


def group_sizes(typed: DataFrame, spec: StreamSpec, group: str) -> DataFrame:
    """How many keys of each ``group``, a key column, joined and left on each UTC day, and how many it then had.

    A key counts on a day when it is live at the day's end.  Days on which nobody
    joined or left have no row.  Keys live since ever count without a day of joining."""
    pk = list(spec.primary_key)
    typed = typed.select(*pk, spec.cursor, "_is_delete", "_extracted_at", "_raw_id")
    live = (versions(typed, spec).where(~F.col("version._is_delete"))
            .select(*pk, utc_date(F.col("valid_from")).alias("start"), utc_date(F.col("valid_to")).alias("end")))
    steps = live.select(*pk, F.inline(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("step"), F.lit(True).alias("counts")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"), F.col("end").isNotNull().alias("counts"))))).where("counts")
    # A version that ends as the next begins is neither a leaving nor a joining.
    net = steps.groupBy(*pk, "day").agg(F.sum("step").alias("step")).where("step != 0")
    days = net.groupBy(group, "day").agg(F.count_if(F.col("step") > 0).alias("joined_count"), F.count_if(F.col("step") < 0).alias("left_count"))
    so_far = Window.partitionBy(group).orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("member_count", F.sum(F.col("joined_count") - F.col("left_count")).over(so_far))
            .where("day is not null").select(group, "day", "joined_count", "left_count", "member_count"))
