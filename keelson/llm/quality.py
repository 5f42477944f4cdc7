"""Document quality by Bradley-Terry pairwise ranking.

Labelled documents give preference pairs: every document marked good should
beat every one marked bad.  The Bradley-Terry model says it does so with
probability ``sigmoid(s(good) - s(bad))``, with ``s`` linear in features of the
text.  The cut between keeping and rejecting is a quantile of the scores: the
share of bad documents among the labelled ones.

All pairs count, but none is formed.  What a document adds to the fit depends
on the others through their strengths alone, so each step adds up documents of
about equal strength, in parallel, and pairs these few groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace, read_table

# The weight of the ridge penalty.
RIDGE = 1e-3
# Documents whose strengths fall into the same of these steps are paired as a
# group, at their mean strength.  Those beyond the last step count with it.
STEP = 1 / 8
STEPS = 512
# The fit ends when a step lowers the loss by less than this.
LEAST_GAIN = 1e-5
# Scores are shifted so that the quantile cut lies here.
CUT = 0.3

_SYMBOLS = np.array([c for c in range(33, 127) if not chr(c).isalnum()])


def text_features(text: str | None) -> np.ndarray:
    """Length, repetition, letter and symbol statistics of a whole text."""
    text = text or ""
    words = text.split()
    lines = text.split("\n")
    raw = text.encode("utf-8", "replace")
    bytes_ = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, w = max(len(raw), 1), max(len(words), 1)
    upper, lower = bytes_[65:91].sum(), bytes_[97:123].sum()
    return np.concatenate([
        [np.log1p(len(words)), min(n / w, 50) / 10, len(set(words)) / w, len(set(lines)) / len(lines),
         sum(map(eq, words, words[1:])) / w, upper / max(upper + lower, 1), bytes_[48:58].sum() / n,
         bytes_[128:].sum() / n, bytes_[:32].sum() / n],
        np.sqrt(bytes_[_SYMBOLS] / w)])


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; ``weights`` is None when there was nothing to learn from."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    cut: float = 0.0

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.weights is None:
            return np.full(len(texts), 0.5)
        s = np.array([self.strengths(text_features(t)) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(s - self.cut, -40, 40)) * (1 - CUT) / CUT)


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part(features, labels)``, an array of ``shape``, over all rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column(0)), batch.column(1).to_numpy())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["at", "value"])

    out = np.zeros(shape)
    for at, value in rows.select("features", "label").mapInArrow(add, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        out.flat[at] = value
    return out


def _step_of(strengths: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(strengths / STEP) + STEPS // 2, 0, STEPS - 1).astype(int)


class _Fit:
    """Loss and derivatives of a model over all pairs of a good and a bad document."""

    def __init__(self, rows: DataFrame, model: QualityModel):
        self.rows, self.model = rows, model
        width = len(model.weights)

        def groups(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            x = model.standard(features)
            s = x @ model.weights
            found = np.zeros((2, STEPS, width + 2))
            place = labels * STEPS + _step_of(s)
            for i, column in enumerate([None, s, *x.T]):
                found[:, :, i] = np.bincount(place, column, 2 * STEPS).reshape(2, STEPS)
            return found

        found = _total(rows, groups, (2, STEPS, width + 2))
        (self.n_bad, self.n_good), (s_bad, s_good) = found[:, :, 0], found[:, :, 1] / np.maximum(found[:, :, 0], 1)
        self.x_bad, self.x_good = found[:, :, 2:]
        self.pairs = self.n_good.sum() * self.n_bad.sum()
        lead = s_good[:, None] - s_bad
        self.upset = 1 / (1 + np.exp(np.clip(lead, -40, 40)))
        w = model.weights
        self.loss = self.n_good @ np.logaddexp(0, -lead) @ self.n_bad / self.pairs + RIDGE / 2 * w @ w

    def newton_step(self) -> np.ndarray:
        model, spread = self.model, self.upset * (1 - self.upset)
        gradient = ((self.upset.T @ self.n_good) @ self.x_bad - (self.upset @ self.n_bad) @ self.x_good) / self.pairs + RIDGE * model.weights
        weight = np.stack([spread.T @ self.n_good, spread @ self.n_bad])

        def squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            x = model.standard(features)
            return (x * weight[labels, _step_of(x @ model.weights)][:, None]).T @ x

        size = len(model.weights)
        across = self.x_good.T @ spread @ self.x_bad
        curvature = (_total(self.rows, squares, (size, size)) - across - across.T) / self.pairs
        return np.linalg.solve(curvature + RIDGE * np.eye(size), gradient)


def fit_bradley_terry(rows: DataFrame) -> QualityModel:
    """Fit on all ``rows``: the ``features`` of a document and its ``label``, 1 for good and 0 for bad.

    Both labels must occur.  Weights are rounded, so that the order in which Spark adds up rows does not show."""
    each = sorted(rows.select(F.posexplode("features").alias("at", "x")).groupBy("at").agg(F.avg("x"), F.stddev_pop("x")).collect())
    mean, scale = np.round([r[1] for r in each], 9), np.round([r[2] for r in each], 9) + 1e-6
    fit = _Fit(rows, QualityModel(mean, scale, np.zeros(len(each))))
    for _ in range(30):  # Newton steps, halved until the loss falls
        step, size = fit.newton_step(), 1.0
        found = _Fit(rows, QualityModel(mean, scale, np.round(fit.model.weights - step, 6)))
        while found.loss > fit.loss and size > 1e-2:
            size /= 2
            found = _Fit(rows, QualityModel(mean, scale, np.round(fit.model.weights - size * step, 6)))
        gain = fit.loss - found.loss
        if gain > 0:
            fit = found
        if gain < LEAST_GAIN:
            break
    model = fit.model
    strengths = F.arrow_udf(lambda x: pa.array(model.strengths(_matrix(x)), pa.float64()), "double")
    return replace(model, cut=cut_above(rows.select(strengths("features").alias("value")), int(fit.n_bad.sum())))


def cut_above(values: DataFrame, rank: int) -> float:
    """Half way between the ``rank``-th smallest ``value`` and the next, found by counting in ever smaller ranges."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        place = F.floor((F.col("value") - low) / (high - low) * 1000)
        ranges = sorted(values.where(F.col("value").between(low, high)).groupBy(place.alias("place"))
                        .agg(F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")).collect())
        at = 0
        while rank > ranges[at]["n"]:
            rank -= ranges[at]["n"]
            at += 1
        low, high = ranges[at]["low"], ranges[at]["high"]
        if rank == ranges[at]["n"]:
            return (high + ranges[at + 1]["low"]) / 2 if at + 1 < len(ranges) else high
    return low


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fit on labelled documents that are not held out.

    Labels other than 0 and 1, and labels without a document, are not used.
    Without documents of both labels every score is 0.5."""
    work = Workspace(docs.sparkSession, "quality")
    usable = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & ~is_held_out(F.col("id"))))
    # Features are taken before the join, which may shuffle them, but never texts.
    features = F.arrow_udf(_features_of, "array<double>")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("id").isNotNull() & ~is_held_out(F.col("id")))
    rows = work.keep(texts.select("id", features("text").alias("features")).join(usable, "id").select("features", "label"), "labelled")
    if rows.select("label").distinct().count() < 2:
        return QualityModel()
    return fit_bradley_terry(rows)


def _features_of(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of a whole text; NULL and empty texts are scored too."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return F.arrow_udf(score, "double")(text.cast("string"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
