"""Point-in-time selection over effective-dated histories.

These operators express "the latest version per key" in the forms the
jobs need.  Top-1 selections use ``rank``/``row_number`` filters, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so a
key with very many rows is cut down map-side before it is exchanged.
Selections that must keep rows other than the winner (a composite target
compared for equality) use an aggregate and a join, which also combines
map-side and lets adaptive execution split skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.scan import YEAR, running_max


def _cols(xs: str | Sequence[str]) -> list[str]:
    return [xs] if isinstance(xs, str) else list(xs)


def keep_max(df: DataFrame, keys: str | Sequence[str], order: str, scope: Column | None = None,
             then: Column | None = None) -> DataFrame:
    """Rows holding their key's maximum of ``order`` within ``scope``; ties are kept.

    A NULL key or ``order`` value never matches the maximum.  ``then`` is
    applied after the maximum, so a winning row that fails it yields
    nothing rather than falling back to an older row.
    """
    ks = _cols(keys)
    base = df if scope is None else df.where(scope)
    base = base.where(F.col(order).isNotNull())
    for k in ks:
        base = base.where(F.col(k).isNotNull())
    w = Window.partitionBy(*ks).orderBy(F.col(order).desc())
    out = base.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")
    return out if then is None else out.where(then)


def snapshot_as_of(df: DataFrame, keys: str | Sequence[str], effective: str, as_of: Column,
                   then: Column | None = None) -> DataFrame:
    """As-of selection: per key, the rows at the greatest ``effective`` not after ``as_of``."""
    return keep_max(df, keys, effective, scope=F.col(effective) <= as_of, then=then)


def latest_from(df: DataFrame, keys: str | Sequence[str], order: str, floor: str,
                then: Column | None = None) -> DataFrame:
    """The latest version at or after ``floor``; keys with only older versions vanish."""
    return keep_max(df, keys, order, scope=F.col(order) >= F.lit(floor), then=then)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column],
                   where: Column | None = None) -> DataFrame:
    """One row per key: the first by ``order`` (sort expressions with explicit NULL placement)."""
    base = df if where is None else df.where(where)
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return base.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_with_default(df: DataFrame, keys: str | Sequence[str], order: str, default: str,
                        tiebreak: Sequence[Column] = ()) -> DataFrame:
    """As :func:`latest_per_key`, with a NULL ``order`` value counted as ``default``."""
    return latest_per_key(df, keys, [F.coalesce(F.col(order), F.lit(default)).desc(), *tiebreak])


def latest_composite(df: DataFrame, keys: str | Sequence[str], parts: Sequence[str], eligible: Column,
                     where: Column | None = None) -> DataFrame:
    """Rows whose ``parts`` tuple equals the key's greatest tuple over eligible rows.

    The returned rows need not be eligible themselves.  Rows with a NULL
    part never match.  The target is an aggregate joined back on the key.
    """
    ks = _cols(keys)
    base = df if where is None else df.where(where)
    tup = F.struct(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parts)])
    complete = F.lit(True)
    for p in parts:
        complete = complete & F.col(p).isNotNull()
    target = (base.where(eligible & complete).groupBy(*ks).agg(F.max(tup).alias("_target")))
    return (base.where(complete).join(target, ks, "inner")
            .where(tup == F.col("_target")).drop("_target"))


def validity_intervals(df: DataFrame, keys: str | Sequence[str], effective: str,
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Add ``[valid_from, valid_to)`` per row: its effective time and the key's next greater one.

    Tied rows share their bounds; the last version is open (``valid_to`` NULL).
    The distinct effective times of each key are scanned in descending
    order (a running maximum of the negated time over strictly earlier
    entries) and joined back, year by year, so a key with very many versions
    does not occupy one task.
    """
    ks = _cols(keys)
    base = F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", base, F.col(effective))
    times = df.select(*ks, effective).where(F.col(effective).isNotNull()).distinct().withColumn("_neg", -micros)
    bounds = running_max(times, ks, ["_neg"], YEAR, before={"_next": "_neg"}).select(
        *ks, effective, F.timestamp_add("MICROSECOND", -F.col("_next"), base).alias(valid_to))
    return (df.join(bounds, [*ks, effective], "left")
            .withColumn(valid_from, F.col(effective)))
