"""Connected components of large graphs, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.stores import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component_id) for every node of `links` (a, b); the id is the component's smallest node.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until only stars around the smallest
    nodes are left.  Rounds grow with the logarithm of the longest path; edges
    never outnumber the links, and only their count and checksum reach the driver.
    """
    def mark(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()

    big, small = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a <> b").select(big.alias("u"), small.alias("v")).distinct(), "edges")
    before = mark(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("low")), "lowest")
        hung = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        edges = stored(hung, "edges")
        low = stored(edges.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        joined = edges.join(low, "u")
        hung = joined.where("v <> low").select("v", "low").union(low.select("u", "low")).toDF("u", "v").distinct()
        edges = stored(hung, "edges")
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select("v").distinct().select("v", F.col("v").alias("component_id"))
    return edges.select("u", "v").union(roots).toDF("node", "component_id")


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest connected index of each of `n` nodes, given links between indices a and b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (label[a], label[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
