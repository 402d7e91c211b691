"""Connected components of a link table, without gathering links on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.texts import keep


def group_locally(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected index of each of ``n`` points under the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame, purpose: str) -> DataFrame:
    """``node, label`` for every end of ``links`` (``a, b``); label is the smallest node reachable.

    Rounds of hooking and shortcutting: each node links its neighbours to the
    smallest of them, first those above it, then those below.  Every round is
    written to the shared folder; rounds grow with the logarithm of a
    component's length.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), purpose)
    before = None
    while True:
        # Every node above its smallest neighbour: neighbours larger than the node join that smallest one.
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        # Neighbours smaller than the node, and the node itself, join the smallest.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        edges = keep(small, purpose)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
