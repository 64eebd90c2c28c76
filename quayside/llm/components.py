"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from quayside.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a, b) the smallest node it can reach: node, component.

    Each round a node takes the smallest label among its neighbours and then that
    label's own label, so labels travel twice as far every round.  Labels are
    written to the shared work folder between rounds.
    """
    ways = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("at")).agg(F.min("component").alias("near"))
        near = labels.join(seen, labels["node"] == seen["at"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        target = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        moved = stored(near.join(target, F.col("near") == F.col("at"), "left")
                       .select("node", "old", F.least("near", "further").alias("component")), "labels")
        labels = moved.select("node", "component")
        if not moved.where("old <> component").limit(1).count():
            return labels


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that the links a-b lead to."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
