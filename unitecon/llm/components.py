"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.text import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``.

    A component is named by its smallest node. Each round points every node
    at the smallest label next to it and then at that label's own label, so
    the rounds grow with the logarithm of the longest chain. Sums and minima
    combine before each shuffle, so a node with very many links is no hot key.
    NULL ends and links of a node to itself name no neighbour.
    """
    links = links.where("a is not null and b is not null")
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialise(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).select(F.col("a").alias("node"), "label"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("to"))
        moved = materialise(
            step.join(jump, F.col("label") == F.col("at")).select("node", "old", F.least("label", "to").alias("label"))
        )
        labels = moved.select("node", "label")
        if moved.where("old <> label").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
