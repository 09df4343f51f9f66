"""Joins, set operations and strict enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cols(xs: str | Sequence[str]) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs)


def flag_exists(df: DataFrame, right: DataFrame, on: str | Sequence[str], name: str,
                yes: str = "Y", no: str = "N") -> DataFrame:
    """Add ``name`` = ``yes`` when a match exists in ``right``, else ``no``.

    The right side is reduced to its distinct keys first, so the join never
    fans out and a heavily repeated key is combined map-side.
    """
    ks = _cols(on)
    marks = right.select(*ks).distinct().withColumn("_hit", F.lit(True))
    return (df.join(marks, ks, "left")
            .withColumn(name, F.when(F.col("_hit"), F.lit(yes)).otherwise(F.lit(no)))
            .drop("_hit"))


def keep_matched(df: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi join against the distinct keys of ``right`` (pre-aggregated before the shuffle)."""
    ks = _cols(on)
    return df.join(right.select(*ks).distinct(), ks, "left_semi")


def guard_unique(df: DataFrame, n_cols: Sequence[str], message: str) -> DataFrame:
    """Fail the job when any row has a count above one in ``n_cols``, then drop the counts.

    The check is a filter that raises, so it runs for every row the plan
    reads and cannot be pruned away by a consumer that reads few columns.
    Error messages carry no looked-up values.
    """
    worst = F.greatest(*[F.col(c) for c in n_cols]) if len(n_cols) > 1 else F.col(n_cols[0])
    check = F.when(worst > 1, F.raise_error(F.lit(message))).otherwise(F.lit(True))
    return df.where(check).drop(*n_cols)


def columns_by_type(df: DataFrame, key: str | Sequence[str], type_col: str, types: Sequence[str],
                    cols: Sequence[str]) -> DataFrame:
    """One row per key with a column group per type: ``<col>_<type>`` from the row of that type.

    Expects at most one row per (key, type), as for current addresses.  A
    conditional aggregation rather than one join per type, so the child
    table is shuffled once.
    """
    ks = _cols(key)
    aggs = [F.max(F.when(F.col(type_col) == t, F.col(c))).alias(f"{c}_{t}") for t in types for c in cols]
    return df.where(F.col(type_col).isin(*types)).groupBy(*ks).agg(*aggs)
