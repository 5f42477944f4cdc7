"""Safe casts from field text to declared types, as native Spark expressions.

Every function takes the field's text column (see
:mod:`keelson.functions.payload`) and returns the typed column, NULL when the
text is not a valid value of the type.  None of them fails a job.  Patterns
guard the casts because Spark's own casts are more lenient than the typing
rules (``try_cast`` to double accepts ``NaN`` and ``1d``, to timestamp it
accepts ``2021`` and a bare time of day).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted by each type, anchored at both ends.
# \z is the very end; $ would also stand before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"
WIDE_INTEGER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Date, optional time with a fraction, optional Z or +hh:mm.
TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
# Boolean words, compared in lower case after trimming white space.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def to_integer(txt: Column) -> Column:
    """64-bit integer: optional minus and digits, within range."""
    return F.when(txt.rlike(INTEGER_TEXT), txt.try_cast("bigint"))


def to_wide_integer(txt: Column, digits: int = 38) -> Column:
    """Integer of up to ``digits`` digits; a fraction is cut off toward zero."""
    whole = F.regexp_extract(txt, r"^(-?[0-9]+)", 1)
    return F.when(txt.rlike(WIDE_INTEGER_TEXT), whole.try_cast(f"decimal({digits},0)"))


def to_number(txt: Column) -> Column:
    """Nearest double of a decimal or exponent numeral; no NaN or infinities."""
    x = txt.try_cast("double")
    return F.when(txt.rlike(NUMBER_TEXT) & (F.abs(x) != F.lit(float("inf"))), x)


def to_decimal(txt: Column, precision: int, scale: int) -> Column:
    """Exact decimal; extra fraction digits round half away from zero.

    A zero mantissa, or a value below 10^-(scale + 1), gives zero; both are
    recognised from the digits and the exponent, because the cast itself
    gives up on exponents beyond the 32-bit range.
    """
    whole = F.regexp_replace(F.regexp_extract(txt, r"^[+-]?([0-9]+)", 1), r"^0+", "")
    exponent = F.regexp_extract(txt, r"[eE]([+-]?[0-9]+)\z", 1)
    zero = ~F.regexp_replace(txt, r"[eE].*$", "").rlike("[1-9]")
    tiny = (exponent != "") & (
        F.length(whole).cast("double") + exponent.try_cast("double") < F.lit(-(scale + 1)))
    value = F.when(zero | tiny, F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(
        txt.try_cast(f"decimal({precision},{scale})"))
    return F.when(txt.rlike(NUMBER_TEXT), value)


def to_boolean(txt: Column) -> Column:
    word = F.lower(F.regexp_replace(txt, r"^\s+|\s+$", ""))
    return F.when(word.isin(TRUE_WORDS), F.lit(True)).when(word.isin(FALSE_WORDS), F.lit(False))


def to_string(txt: Column) -> Column:
    return txt


def _iso_timestamp(txt: Column, pattern: str) -> Column:
    """Timestamp of text already known to match ``pattern`` (date first, zone last).

    The pattern is checked once; the rest uses positions, which are fixed by
    it: a date alone is 10 characters, and a zone is ``Z`` or ends with
    ``+hh`` / ``+hh:mm``.  Zone-less text gets ``Z``, so every canonical
    text carries its zone and the session time zone plays no part; the cast
    rejects impossible dates and times.
    """
    zoned = (
        (F.substring(txt, -1, 1) == "Z")
        | F.substring(txt, -3, 1).isin("+", "-")
        | F.substring(txt, -6, 1).isin("+", "-")
    )
    canonical = (
        F.when(F.length(txt) == 10, F.concat(txt, F.lit("T00:00:00Z")))
        .when(zoned, txt)
        .otherwise(F.concat(txt, F.lit("Z")))
    )
    # Fractions beyond microseconds are cut off.
    canonical = F.when(F.length(txt) > 26, F.regexp_replace(canonical, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(canonical)
    return F.when(txt.rlike(pattern), canonical.try_cast("timestamp"))


def to_timestamp(txt: Column, formats: tuple[str, ...] = (), *, fraction_digits: int | None = None) -> Column:
    """UTC timestamp of ISO-8601 text; zone-less text is UTC, a date is midnight.

    ``formats`` are extra datetime patterns tried, in order, on text that is
    not ISO-8601 (read in UTC).  Fractions of any length are read to the
    microsecond, unless ``fraction_digits`` rejects longer ones.
    """
    pattern = TIMESTAMP_TEXT
    if fraction_digits is not None:
        pattern = pattern.replace(r"\.[0-9]+", rf"\.[0-9]{{1,{fraction_digits}}}")
    ts = _iso_timestamp(txt, pattern)
    for fmt in formats:
        ts = F.coalesce(ts, F.try_to_timestamp(F.concat(txt, F.lit(" +0000")), F.lit(fmt + " Z")))
    return ts


# Extraction times in landed files: the time is required, the fraction may be
# longer, and the zone may also be written +hh.
LANDED_TIMESTAMP_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?)(Z|[+-][0-9]{2}(?::[0-9]{2})?)?\z"
)


def to_landed_timestamp(txt: Column) -> Column:
    return _iso_timestamp(txt, LANDED_TIMESTAMP_TEXT)


def to_json_text(txt: Column) -> Column:
    """Nested value kept as JSON text; never an error."""
    return txt


def to_strict_json(txt: Column, kind: Column) -> Column:
    """Nested value only when it is an object or array."""
    return F.when(kind.isin("o", "a"), txt)


def cast_column(declared_type: str, txt: Column, kind: Column, *, decimal=None,
                reparse: bool = False, formats: tuple[str, ...] = ()) -> Column:
    """Typed value of a declared column from its text and kind."""
    if declared_type == "integer":
        return to_integer(txt)
    if declared_type == "wide_integer":
        return to_wide_integer(txt)
    if declared_type == "number":
        return to_decimal(txt, *decimal) if decimal else to_number(txt)
    if declared_type == "boolean":
        return to_boolean(txt)
    if declared_type == "string":
        return to_string(txt)
    if declared_type == "timestamp":
        return to_timestamp(txt, formats)
    if declared_type == "json":
        return to_strict_json(txt, kind) if reparse else to_json_text(txt)
    raise ValueError(f"unknown declared type {declared_type!r}")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
