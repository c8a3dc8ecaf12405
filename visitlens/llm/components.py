"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that links lead to.

    Each pass points every node at the smallest node among its neighbours' labels and
    then follows that label once more, so that the longest path halves about every pass.
    Labels are checkpointed after each pass; no links or labels come to the driver.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = both.union(both.select("other", "node")).where("node <> other").distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = lower.join(jump, "component", "left").select("node", F.least("component", "further").alias("component"), "old").checkpoint()
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
