"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of `links` (a, b); nodes of one component share their least node as label.

    Every round takes the least label among neighbours and then the label of that label, so long chains halve each
    time. Labels are kept by checkpoints; none of them is collected.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("next"), "label")
        jump = lower.select(F.col("node").alias("next"), F.col("next").alias("far"))
        after = (lower.join(jump, "next").select("node", F.least("next", "far").alias("label"),
                                                 (F.least("next", "far") < F.col("label")).alias("changed")).checkpoint())
        labels = after.select("node", "label")
        if after.filter("changed").isEmpty():
            return labels
