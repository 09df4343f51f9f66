"""Groups of records that chains of links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import materialize


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs on one node only, which itself hangs on none."""
    if not links.groupBy("a").count().where("count > 1").isEmpty():
        return False
    return links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns ``a`` and ``b``) that isn't the smallest of its group: ``node``, ``smallest``.

    Each round hangs the larger neighbours of a node onto its smallest one,
    then the smaller neighbours too.  That shortens chains by half, so a few
    rounds suffice for long ones, and no step gathers a group in one place.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = materialize(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = materialize(larger.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .unionByName(low.withColumnRenamed("low", "b")).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
