"""Running sums whose groups need not fit one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, group: str, block: str, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group before this one.

    ``block`` cuts each group into consecutive ranges of its order, so that only
    a block is sorted in one task; a table of block sums supplies what earlier
    blocks add.  NULL groups and blocks are groups and blocks of their own
    (a NULL block comes first).
    """
    sums = df.groupBy(F.col(group).alias("_g"), F.col(block).alias("_b")).agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_g", "_b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(out, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(sums, F.col(group).eqNullSafe(F.col("_g")) & F.col(block).eqNullSafe(F.col("_b")))
            .withColumn(out, F.col(out) + F.col("_earlier")).drop("_g", "_b", "_earlier"))
