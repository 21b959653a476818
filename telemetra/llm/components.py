"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b); component is the smallest id reachable.

    Each round every id takes the smallest label among its own and its
    neighbours', and then the label of that label, which doubles the distance
    that labels travel. Labels are stored each round, so no lineage builds up,
    and nothing but the count of changed labels reaches the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")),
                    "labels")
    while True:
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"], "left").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("id").alias("mid"), F.col("component").alias("far"))
        new = stored(lower.join(jump, "mid", "left").select("id", "old", F.least("mid", "far").alias("component")),
                     "labels")
        labels = new.select("id", "component")
        if new.where("component <> old").isEmpty():
            return labels
