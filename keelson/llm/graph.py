"""Connected components of a link table, by joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """``node, component`` for the undirected ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable.  In every round each node
    takes the smallest label among its neighbours and then the label of its
    label, so the rounds grow with the logarithm of the longest path, not with
    its length.  Hot nodes are pre-aggregated before each shuffle.
    """
    both = work.keep(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                     .where("a <> b").distinct(), "links")
    labels = work.keep(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        offers = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer"))
        better = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        better = work.keep(better, "offers")
        jump = better.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = work.keep(better.join(jump, "label", "left")
                        .select("node", "old", F.least("label", "next").alias("label")), "labels")
        settled = new.where("label <> old").isEmpty()
        labels = new.select("node", "label")
        if settled:
            return labels.withColumnRenamed("label", "component")
