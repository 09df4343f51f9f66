"""Row filters and predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def current_rows(df: DataFrame, marker: str) -> DataFrame:
    """Rows whose change or status marker is NULL (an empty marker counts as NULL)."""
    return df.where(F.nullif(F.col(marker), F.lit("")).isNull())


def keep_codes(df: DataFrame, col: str, codes: Iterable[str] | DataFrame) -> DataFrame:
    """Allow-list filter.

    ``codes`` is either literal codes (planned as ``IN``/``InSet``) or a
    one-column DataFrame of codes, applied as a left-semi join so the list
    never passes through the driver; Spark broadcasts it when it is small.
    """
    if isinstance(codes, DataFrame):
        code_col = codes.columns[0]
        allowed = codes.select(F.col(code_col).alias("_code")).distinct()
        return df.join(allowed, F.col(col) == F.col("_code"), "left_semi")
    return df.where(F.col(col).isin(list(codes)))


def not_among(col: str | Column, codes: Iterable[str]) -> Column:
    """True for a code outside the deny-list, false for one on it and for a NULL code."""
    return _c(col).isNotNull() & ~_c(col).isin(list(codes))


def still_open(end: str | Column, as_of: Column) -> Column:
    """No end, or an end strictly after ``as_of``."""
    e = _c(end)
    return e.isNull() | (e > as_of)


def valid_at(start: str | Column, end: str | Column, as_of: Column) -> Column:
    """``start <= as_of < end``; a NULL bound fails."""
    return (_c(start) <= as_of) & (as_of < _c(end))


def from_term(df: DataFrame, col: str, term: str) -> DataFrame:
    """Rows at or after ``term``, compared as text; a NULL term never qualifies."""
    return df.where(F.col(col) >= F.lit(term))


def rows_per_case(df: DataFrame, name: str, cases: Mapping[str, Column]) -> DataFrame:
    """Each row once for every case whose condition it meets, with the case's key in column ``name``.

    So one scan serves several cut-offs: what follows adds ``name`` to its keys.
    """
    met = F.array_compact(F.array(*[F.when(condition, F.lit(case)) for case, condition in cases.items()]))
    return df.withColumn(name, F.explode(met))
