"""Connected components of links that may not fit one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.scratch import Scratch


class Forest:
    """Components of a small graph whose links arrive in blocks; each is named by its smallest node."""

    def __init__(self, nodes: int):
        self.label = np.arange(nodes)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            if not (apart := x != y).any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while (above := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = above


def connected(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b``.  Each round hangs all larger
    neighbours of a node onto its smallest one, then the smaller ones; chains
    shrink by half, and a link is one row all the time.  Returns ``node``,
    ``component`` for nodes that aren't the smallest themselves.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stored, turn = scratch.save(links, f"{name}-0"), 0
    while True:
        ends = stored.select(F.col("a").alias("n"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionAll(
            stored.select(F.col("b"), F.lit(0), F.lit(1)))
        deep = ends.groupBy("n").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs + holds > 1 and hangs > 0")
        if deep.isEmpty():
            return stored.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = stored.unionAll(stored.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both).withColumn("low", F.least("node", "low"))
        large = both.join(low, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = scratch.save(large, f"{name}-{turn}-large")
        low = lowest(large)
        small = large.join(low, F.col("a") == F.col("node")).where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        turn += 1
        stored = scratch.save(small.unionAll(low.select(F.col("node").alias("a"), F.col("low").alias("b"))).distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}", f"{name}-{turn - 1}-large")
