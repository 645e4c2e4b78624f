"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and ``component`` (its smallest node), for links (a, b) in either direction.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so long chains need few rounds. Nothing but the count of
    changes reaches the driver, and a node with very many links is pre-aggregated.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        stepped = labels.join(near, labels["node"] == near["a"], "left").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        above = labels.select(F.col("node").alias("label"), F.col("component").alias("above"))
        moved = staged(
            stepped.join(above, "label", "left").select("node", "old", F.least("label", "above").alias("component")), "labels"
        )
        labels = moved.select("node", "component")
        if moved.filter("component != old").isEmpty():
            return labels
