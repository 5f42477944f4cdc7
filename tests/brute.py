"""A slow, row-by-row model of the typing and ranking rules, for tests.

It reads Parquet with pyarrow and applies each rule with plain Python, so the
Spark jobs can be compared with a second, independent implementation.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc


class Num(str):
    pass


def _const(c):
    raise ValueError(c)


def loads(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_int=Num, parse_float=Num, parse_constant=_const)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def dump(v):
    if isinstance(v, Num):
        return str.__str__(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + dump(x) for k, x in v.items()) + "}"
    return "[" + ",".join(dump(x) for x in v) + "]"


def text_of(obj, name):
    if obj is None or obj.get(name) is None:
        return None
    v = obj[name]
    return v if (isinstance(v, str) and not isinstance(v, Num)) else dump(v)


def json_of(obj, name):
    if obj is None or obj.get(name) is None:
        return None
    return dump(obj[name])


def kind_of(obj, name):
    if obj is None or obj.get(name) is None:
        return None
    v = obj[name]
    if isinstance(v, Num):
        return "n"
    if isinstance(v, str):
        return "s"
    if isinstance(v, bool):
        return "b"
    if isinstance(v, dict):
        return "o"
    return "a"


def t_integer(s):
    if s is None or not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


def t_wide(s):
    if s is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", s):
        return None
    whole = s.split(".")[0]
    digits = whole.lstrip("-").lstrip("0")
    if len(digits) > 38:
        return None
    return decimal.Decimal(int(whole))


NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def t_number(s):
    if s is None or not re.fullmatch(NUM, s):
        return None
    v = float(s)
    return None if v in (float("inf"), float("-inf")) else v


def t_decimal(s, p=38, sc=18):
    m = re.fullmatch(r"([+-]?)([0-9]+)(\.[0-9]+)?(?:[eE]([+-]?[0-9]+))?", s or "")
    if m is None:
        return None
    sign, whole, frac, exp = m.groups()
    exp = int(exp or 0)
    digits = whole.lstrip("0")
    if not re.search("[1-9]", whole + (frac or "")):
        return decimal.Decimal(0).quantize(decimal.Decimal(1).scaleb(-sc))
    if digits and len(digits) + exp > p - sc:
        return None
    if len(digits) + exp < -(sc + 1) and (digits or not (frac or "").strip(".0")) or exp < -(10 ** 6):
        return decimal.Decimal(0).quantize(decimal.Decimal(1).scaleb(-sc))
    if exp > 10 ** 6:
        return None
    with decimal.localcontext(prec=1000):
        d = decimal.Decimal(sign + whole + (frac or "") + "e" + str(exp))
        if abs(d) >= decimal.Decimal(10) ** (p - sc):
            return None
        return d.quantize(decimal.Decimal(1).scaleb(-sc), rounding=decimal.ROUND_HALF_UP)


TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def t_boolean(s):
    if s is None:
        return None
    w = s.strip().lower()
    return True if w in TRUE else False if w in FALSE else None


TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def t_timestamp(s, fraction_digits=None):
    if s is None:
        return None
    m = TS.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, z = m.groups()
    if fraction_digits and len(fr or "") > fraction_digits + 1:
        return None
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                        int((fr or ".0")[1:7].ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    return t


CASTS = {"integer": t_integer, "wide_integer": t_wide, "number": t_number,
         "boolean": t_boolean, "string": lambda s: s, "timestamp": t_timestamp,
         "json": lambda s: s}


def read(path):
    return pq.read_table(path).to_pylist()


def catalog(tables_dir):
    specs = {r["stream_name"]: r for r in read(f"{tables_dir}/stream_specs.parquet")}
    cols = {}
    for r in read(f"{tables_dir}/stream_columns.parquet"):
        cols.setdefault(r["stream_name"], {})[r["column_order"]] = (r["column_name"], r["declared_type"])
    return {k: (v, [c for _, c in sorted(cols[k].items())]) for k, v in specs.items()}


def as_utc(t):
    if t is None:
        return None
    return t.astimezone(UTC) if t.tzinfo else t.replace(tzinfo=UTC)


def type_row(row, columns, marker):
    obj = loads(row["_data"])
    out, errors = {}, []
    for name, ty in columns:
        txt = json_of(obj, name) if ty == "json" else text_of(obj, name)
        val = CASTS[ty](txt)
        out[name] = val
        if txt is not None and val is None:
            errors.append(f"Problem with `{name}`")
    out["_errors"] = errors
    out["_is_delete"] = obj is not None and obj.get(marker) is not None
    out["_raw_id"] = row["_raw_id"]
    out["_extracted_at"] = as_utc(row["_extracted_at"])
    out["_loaded_at"] = as_utc(row["_loaded_at"])
    out["_data"] = row["_data"]
    return out


def order_key(r, cursor):
    c = r[cursor]
    return (c is not None, c or dt.datetime.min.replace(tzinfo=UTC), r["_extracted_at"],
            r["_raw_id"].encode("utf-8"))


def _row_key(r):
    # Greatest row first: payload, then extraction time, then load time; None lowest.
    return tuple((v is not None, v if v is not None else 0) if not isinstance(v, str)
                 else (True, v.encode("utf-8")) for v in (r["_data"], r["_extracted_at"], r["_loaded_at"]))


def one_copy(rows):
    """One row per raw id: the greatest of its copies."""
    best = {}
    for r in rows:
        k = r["_raw_id"]
        if k not in best or _row_key(r) > _row_key(best[k]):
            best[k] = r
    return list(best.values())


def winners(rows, spec, columns):
    """Per key the newest version among typed rows (copies of a raw id once)."""
    pk = tuple(spec["primary_key"])
    best = {}
    for r in one_copy(rows):
        k = tuple(r[c] for c in pk)
        if any(x is None for x in k):
            continue
        if k not in best or order_key(r, spec["cursor_field"]) > order_key(best[k], spec["cursor_field"]):
            best[k] = r
    return best


def sync(tables_dir, stream):
    """(winners by key, typed rows) of a stream over its whole raw table."""
    spec, columns = catalog(tables_dir)[stream]
    rows = [type_row(r, columns, spec["delete_marker"]) for r in read(f"{tables_dir}/{spec['raw_table']}.parquet")]
    return winners(rows, spec, columns), rows, spec, columns


LANDED_TS = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(?::[0-9]{2})?)?"
)


def t_landed(s):
    if s is None:
        return None
    m = LANDED_TS.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, z = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se),
                        int((fr or ".0")[1:7].ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6] or 0))
    return t


def landing_checks(row):
    """(bad_payload, bad_key, bad_extracted_at, extracted_at) of a landed line."""
    obj = loads(row["_data"])
    bad_payload = obj is None
    bad_key = (not bad_payload) and t_integer(text_of(obj, "id")) is None
    ts = t_landed(row["_extracted_at"])
    return bad_payload, bad_key, ts is None, ts
