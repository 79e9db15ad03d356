"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from piezoflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every linked node.

    ``links`` has ``a`` and ``b``. Every round takes the smallest label among a
    node's neighbours and then that label's own label, so chains shorten by half.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        closer = materialize(labels.join(near, F.col("node") == F.col("a"))
                             .select("node", "label", F.least("label", "near").alias("next")), "labels")
        own = closer.select(F.col("node").alias("of"), F.col("next").alias("onward"))
        found = materialize(closer.join(own, F.col("next") == F.col("of"))
                            .select("node", F.col("onward").alias("label"), (F.col("label") != F.col("onward")).alias("moved")), "labels")
        labels = found.drop("moved")
        if found.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
