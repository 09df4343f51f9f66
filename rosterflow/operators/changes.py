"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def line_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines that only one of two sets has, with ``change`` telling whether they were added or removed."""
    return changed_lines(before.select("line", F.lit(False).alias("is_after")).unionByName(after.select("line", F.lit(True).alias("is_after"))))


def changed_lines(lines: DataFrame) -> DataFrame:
    """As :func:`line_changes`, for both sets in one table whose column ``is_after`` tells them apart."""
    only_one = F.min("is_after") == F.max("is_after")
    return (lines.groupBy("line").agg(F.when(F.min("is_after"), "added").otherwise("removed").alias("change"), only_one.alias("_one"))
            .where("_one").drop("_one"))


def value_set_changes(left: DataFrame, right: DataFrame, key: str, fields: Sequence[str], left_values: str,
                      right_values: str, in_both: bool = False) -> DataFrame:
    """Per key and field whose sets of distinct non-NULL values differ: both sets as sorted arrays.

    Rows without a key are left out.  ``in_both`` keeps only keys that both
    tables have; otherwise a key missing from one has empty sets there.
    """
    both = (left.select(key, *fields, F.lit(True).alias("is_left"))
            .unionByName(right.select(key, *fields, F.lit(False).alias("is_left"))))
    return changed_value_sets(both, "is_left", key, fields, left_values, right_values, in_both)


def changed_value_sets(rows: DataFrame, is_left: str, key: str, fields: Sequence[str], left_values: str,
                       right_values: str, in_both: bool = False) -> DataFrame:
    """As :func:`value_set_changes`, for both sides in one table whose column ``is_left`` tells them apart."""
    def values(side: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(side, F.col("value"))))

    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    left = F.col("_left")
    sets = (rows.where(F.col(key).isNotNull()).select(key, F.explode(pairs).alias("_f"), F.col(is_left).alias("_left"))
            .select(key, "_f.*", "_left").distinct().groupBy(key, "field")
            .agg(values(left).alias(left_values), values(~left).alias(right_values), (F.max(left) & ~F.min(left)).alias("_both")))
    wanted = F.col(left_values) != F.col(right_values)
    return sets.where(wanted & F.col("_both") if in_both else wanted).drop("_both")
