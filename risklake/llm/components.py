"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that can be reached) for every end of a link.

    ``links`` has ``a`` and ``b``.  Each round takes the smallest label among the neighbours and then
    the label of that label, which shortens long chains quickly.  Labels are written once a round.
    """
    links = links.select("a", "b").distinct().checkpoint()
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = ways.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select(
        "id", F.least("id", "near").alias("component"))
    while True:
        near = (ways.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("before"),
                                               F.least("component", "near").alias("component"))
        jump = lower.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = lower.join(jump, "component").select("id", "before", F.col("next").alias("component")).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("before != component").isEmpty():
            return labels
