"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm.storage import written


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest member of each of `size` items' component, for links that fit in a task."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, labels[left], low)
        np.minimum.at(labels, labels[right], low)
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (long columns a and b) with the smallest node that it is connected to.

    Returns node and component.  Each round gives nodes the least label around them and then that node's own
    label, so that rounds grow with the logarithm of a component's width.  Rounds end when no label changes.
    `links` is computed once, so it may hold other links with the same components whenever it is computed.
    """
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.filter("a != b").select(F.inline(directions)).distinct()
    both = written(both, "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        around = (
            both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        nearer = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        after = written(
            nearer.join(jump, "via").select("node", F.least("via", "far").alias("component"), (F.least("via", "far") < F.col("old")).alias("moved")), "labels"
        )
        labels = after.select("node", "component")
        if after.filter("moved").isEmpty():
            return labels
