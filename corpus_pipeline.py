"""From raw documents to packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, sf_dir)`` with the documents the stage before
it kept, and returns documents with the same columns; the last one returns the
packed pieces.  A stage's result is written and read back before the next
begins, so a lost executor costs at most one stage's work.

Rows without a ``doc_id`` are judged on their text where a stage can do so and
kept otherwise.  Repeated rows stay repeated: they are one document.  An empty
table passes through all stages as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.decontamination import contamination
from keelson.llm.near_duplicates import near_duplicates
from keelson.llm.packing import pack_documents
from keelson.llm.personal_data import sanitise
from keelson.llm.quality import CUT, fit_quality, quality_score
from keelson.llm.tables import Workspace, read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """``docs`` without the ids in ``rejected``, which is written first so that its size is known."""
    ids = Workspace(docs.sparkSession, name).keep(rejected.select(F.col("doc_id").alias("rejected_id")).distinct(), "rejected")
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= CUT)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id is not null and not kept"), "copies")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return _without(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"), "contaminated")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced and their length counted anew."""
    clean = sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
