"""Connected components of a large undirected graph as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regimekit.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id that each node of ``edges`` (a, b) reaches.

    Every round gives a node the smallest label among its neighbours, then the
    label of that label, so paths halve and few rounds are needed. Each round
    is stored, and no part of the graph is collected. Loops and repeated edges
    do no harm; an empty graph gives no rows.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("component")),
        "labels",
    )
    while True:
        nearest = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = labels.join(nearest, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = stored(
            lower.join(jump, "next", "left").select(
                "node", F.least("next", "beyond").alias("component"), "before"
            ),
            "labels",
        )
        labels = moved.drop("before")
        if moved.filter("component <> before").isEmpty():
            return labels
