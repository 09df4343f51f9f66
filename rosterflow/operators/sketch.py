"""Approximate distinct counts with an exact answer for small groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str = "estimate", rsd: float = 0.01,
                       exact_below: int = 1000) -> DataFrame:
    """Per group, an estimate of the number of distinct non-NULL ``col`` values.

    A HyperLogLog++ sketch (``approx_count_distinct``) is built per group
    with map-side partial aggregation, so no distinct shuffle of the values
    is needed.  Groups whose estimate is below ``exact_below`` are then
    counted exactly: those groups are small by construction, so the exact
    pass only moves their few distinct values.  The relative standard
    error is ``rsd`` for the rest.  Only groups with at least one value
    appear.
    """
    ks = list(keys)
    est = (df.where(F.col(col).isNotNull()).groupBy(*ks)
           .agg(F.approx_count_distinct(col, rsd).alias("_est")))
    # Null-safe equality: a NULL group key is a group of its own.
    small = est.where(F.col("_est") < exact_below).select(*[F.col(k).alias(f"_small_{k}") for k in ks])
    is_small = [F.col(k).eqNullSafe(F.col(f"_small_{k}")) for k in ks]
    exact = (df.where(F.col(col).isNotNull()).join(small, is_small, "left_semi").select(*ks, col).distinct()
             .groupBy(*ks).agg(F.count(F.lit(1)).alias("_exact")))
    joined = est.alias("e").join(exact.alias("x"), [F.col(f"e.{k}").eqNullSafe(F.col(f"x.{k}")) for k in ks], "left")
    return joined.select(*[F.col(f"e.{k}").alias(k) for k in ks],
                         F.coalesce(F.col("x._exact"), F.col("e._est")).cast("double").alias(out))
