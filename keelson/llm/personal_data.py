"""Personal data in texts, and the words that give it away.

Four kinds of values are personal by their form: email addresses, IP
addresses, card numbers and phone numbers.  Removing the values alone can
still leave them disclosed: a name that always stands beside one address
points to its owner.  How much a word ``t`` reveals about a value ``e`` is
measured on the corpus as pointwise mutual information over the value's own
information,

    disclosure(t, e) = log(N n(t, e) / (n(t) n(e))) / log(N / n(e)),

with document counts ``n``: 1 means the word tells as much as the value
itself.  Words at or above ``REMOVE_FROM`` are removed, those at or above
``GENERALISE_FROM`` are replaced by a general placeholder.

Copies of one text repeat all their words together, which proves nothing, so
every different text is counted once.  A word counts wherever it stands in a text
that holds the value, if the two share at least ``MIN_TEXTS`` texts that are no
near copies of each other.  Beside a
value that is in many texts, some rare words stand by accident only: a word is
left out when chance alone would give one or more like it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.tables import Workspace, read_table

KINDS = ("email", "ip", "card", "phone")
MIN_TEXTS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{2,}")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def personal_spans(text: str) -> list[Span]:
    """Personal values by form, in order of kind and start; ends are exclusive."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _values_and_words(text: str) -> tuple[list[str], list[str]]:
    """The different personal values of a text, and its different words outside them in order."""
    spans = personal_spans(text)
    if not spans:
        return [], []
    words, at = {}, 0
    for start, end in sorted((s, e) for _, s, e in spans) + [(len(text), len(text))]:
        words.update((m[0].lower(), None) for m in _WORD.finditer(text, at, max(at, start)))
        at = max(at, end)
    return sorted({text[s:e] for _, s, e in spans}), list(words)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(key, *_values_and_words(text)) for key, text in zip(*[c.to_pylist() for c in batch.columns], strict=True) if text]
        found = [f for f in found if f[1]]
        kinds = {"key": pa.int64(), "held": pa.list_(pa.string()), "words": pa.list_(pa.string())}
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds.values())], names=list(kinds))


def revealing_terms(docs: DataFrame, work: Workspace, *, id_col: str, text_col: str) -> DataFrame | None:
    """``id, terms`` for the documents that hold words which reveal a personal value.

    ``terms`` lists each word with ``remove`` true or false.  None when no word
    shares enough texts with one value to be considered."""
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
             .withColumn("key", F.xxhash64("text")))
    evidence = work.keep(texts.select("key", "text").mapInArrow(_evidence, "key long, held array<string>, words array<string>")
                         .dropDuplicates(["key"]), "evidence")
    holders = evidence.select("key", F.explode("held").alias("value"))
    # Values that stand in the same texts, as those of a directory do, are revealed alike: one stands for all.
    same_texts = [F.expr(f"bit_xor(xxhash64(key, {k}))").alias(f"mixed_{k}") for k in (1, 2)]
    values = work.keep(holders.groupBy("value").agg(F.count("*").alias("with_value"), *same_texts).where(F.col("with_value") >= MIN_TEXTS)
                       .groupBy("with_value", "mixed_1", "mixed_2").agg(F.min("value").alias("value")).select("value", "with_value"), "values")
    if values.isEmpty():
        return None
    held = holders.join(values, "value", "left_semi").groupBy("key").agg(F.collect_list("value").alias("held"))
    shared = work.keep(evidence.select("key", "words").join(held, "key"), "shared")
    classes = near_duplicates(shared.select(F.col("key").alias("doc_id"), F.concat_ws(" ", "words").alias("text"))).select(
        F.col("doc_id").alias("key"), F.col("component_id").alias("class"))
    pairs = work.keep(
        shared.join(classes, "key").select("held", "class", F.explode("words").alias("term"))
        .select("term", "class", F.explode("held").alias("value")).groupBy("value", "term")
        .agg(F.count("*").alias("together"), F.countDistinct("class").alias("classes"))
        .where(F.col("classes") >= MIN_TEXTS).drop("classes"), "pairs")
    considered = pairs.select("term").distinct().count()
    if not considered:
        return None
    n = F.lit(float(texts.select("key").distinct().count()))

    def disclosure(with_term: str) -> Column:
        return F.log(n * F.col("together") / (F.col(with_term) * F.col("with_value"))) / F.log((n + 1) / F.col("with_value"))

    # The more texts hold a word, the less it reveals.  Most words are already too
    # frequent among the texts with values, so only the others are looked up in all texts.
    at_least = evidence.select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("at_least"))
    pairs = work.keep(pairs.join(values, "value").join(at_least, "term").where(disclosure("at_least") >= GENERALISE_FROM), "rare-pairs")
    terms = work.keep(pairs.select("term").distinct(), "terms")
    places = work.keep(
        texts.select("id", "key", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
        .join(terms, "term", "left_semi"), "places")
    with_term = places.select("term", "key").distinct().groupBy("term").agg(F.count("*").alias("with_term"))
    # Chernoff's bound: of with_term texts, so many or more hold the value by accident.
    share, chance = F.col("together") / F.col("with_term"), F.col("with_value") / n
    apart = F.when((share < 1) & (chance < 1), (1 - share) * F.log((1 - share) / (1 - chance))).otherwise(0)
    accidents = considered * F.exp(-F.col("with_term") * (share * F.log(share / chance) + apart))
    revealing = work.keep(
        pairs.join(with_term, "term").where((share > chance) & (accidents < 1))
        .groupBy("term").agg(F.max(disclosure("with_term")).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISE_FROM)
        .select("term", (F.col("disclosure") >= REMOVE_FROM).alias("remove")), "revealing")
    return work.keep(places.join(revealing, "term").groupBy("id").agg(F.collect_set(F.struct("term", "remove")).alias("terms")), "by-document")


def _all_spans(text: str, terms: list[dict] | None) -> list[Span]:
    spans = personal_spans(text)
    if terms:
        kinds = {t["term"]: "removed" if t["remove"] else "generalised" for t in terms}
        spans += sorted((kinds[m[0].lower()], *m.span()) for m in _WORD.finditer(text) if m[0].lower() in kinds)
    return spans


def _sanitised(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for start, negative_end, kind in sorted((s, -e, k) for k, s, e in spans):
        if start >= at:
            out += [text[at:start], "" if kind == "removed" else "[WORD]" if kind == "generalised" else f"[{kind.upper()}]"]
            at = -negative_end
        elif -negative_end > at:  # overlaps the value before: extend what is hidden
            at = -negative_end
    return "".join(out) + text[at:]


def _spans_udf(texts: pa.Array, terms: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in _all_spans(t or "", x)]
                     for t, x in zip(texts.to_pylist(), terms.to_pylist(), strict=True)], kind)


def _sanitise_udf(texts: pa.Array, terms: pa.Array) -> pa.Array:
    return pa.array([None if t is None else _sanitised(t, _all_spans(t, x))
                     for t, x in zip(texts.to_pylist(), terms.to_pylist(), strict=True)], pa.string())


_NO_TERMS = "array<struct<term:string,remove:boolean>>"


def _with_terms(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Column]:
    work = Workspace(docs.sparkSession, "personal-data")
    found = revealing_terms(docs, work, id_col=id_col, text_col=text_col)
    if found is None:
        return docs, F.lit(None).cast(_NO_TERMS)
    found = found.select(F.col("id").alias("__revealing_id"), F.col("terms").alias("__revealing_terms"))
    return docs.join(found, docs[id_col] == found["__revealing_id"], "left"), F.col("__revealing_terms")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every row: ``kind``, ``start`` and ``end`` of each finding.

    Values come first, by kind and start, then revealing words.  Positions count
    code points and ends are exclusive.  A NULL or empty text has no spans, and
    each repeated row has its own result.  A row without an id is searched for
    values but gives no evidence about words.  Other columns are not read."""
    joined, terms = _with_terms(docs.select(id_col, text_col), id_col, text_col)
    return joined.select(id_col, F.arrow_udf(_spans_udf, "array<struct<kind:string,start:bigint,end:bigint>>")(
        F.col(text_col).cast("string"), terms).alias("spans"))


def sanitise(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal values replaced by their kind, such as ``[EMAIL]``, and
    revealing words replaced by ``[WORD]`` or removed.  All other columns and rows,
    and NULL texts, stay as they are."""
    joined, terms = _with_terms(docs, id_col, text_col)
    clean = F.arrow_udf(_sanitise_udf, "string")(F.col(text_col).cast("string"), terms)
    return joined.select(*[clean.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings in the ``documents`` table as counts, a digest and a list of spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
