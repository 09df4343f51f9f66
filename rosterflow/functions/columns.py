"""Column expressions used by the rosters and feeds.

All of these are native Catalyst expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_null(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.nullif(_c(c), F.lit(""))


def default_if_missing(c: str | Column, value: str) -> Column:
    """The value, or ``value`` when it is NULL or empty."""
    return F.coalesce(blank_null(c), F.lit(value))


def concat_present(*parts: str | Column) -> Column:
    """Concatenate, treating NULL parts as empty text; NULL when the result is empty."""
    return F.nullif(F.concat(*[F.coalesce(_c(p), F.lit("")) for p in parts]), F.lit(""))


def concat_text(*parts: str | Column) -> Column:
    """Concatenate, treating NULL parts as empty text; never NULL."""
    return F.concat(*[F.coalesce(_c(p), F.lit("")) for p in parts])


def format_phone(area: str | Column, number: str | Column) -> Column:
    """``area-ddd-dddd`` from characters 1-3 and 4-7 of the number; ``N/A`` without an area.

    Missing characters give empty text, so a NULL number yields ``area--``.
    """
    a, n = _c(area), _c(number)
    num = F.coalesce(n, F.lit(""))
    return F.when(a.isNull(), F.lit("N/A")).otherwise(
        F.concat(a, F.lit("-"), F.substring(num, 1, 3), F.lit("-"), F.substring(num, 4, 4))
    )


def normalize_email(c: str | Column) -> Column:
    """Lower-cased address (Unicode aware); padding is kept."""
    return F.lower(_c(c))


def clean_field(c: str | Column, drop_commas: bool = False, null_token: str | None = None) -> Column:
    """Feed field cleaning: commas to spaces, NULL to a token, then trim spaces.

    The token is applied before trimming, so a blank value ends up empty,
    not the token.
    """
    v = _c(c)
    if drop_commas:
        v = F.replace(v, F.lit(","), F.lit(" "))
    v = F.coalesce(v, F.lit(null_token if null_token is not None else ""))
    return F.btrim(v, F.lit(" "))


def recode_foreign_state(state: str | Column, nation: str | Column) -> Column:
    """``FC`` for a province name (longer than two characters) outside the US."""
    s, n = _c(state), _c(nation)
    return F.when((F.length(s) > 2) & (F.coalesce(n, F.lit("US")) != F.lit("US")), F.lit("FC")).otherwise(s)


def year_label(c: str | Column, default: str = "TBD") -> Column:
    """Four-digit year of a date as text, or ``default``."""
    return F.coalesce(F.lpad(F.year(_c(c)).cast("string"), 4, "0"), F.lit(default))


def day_text(c: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A date or timestamp reduced to its day and rendered with ``fmt``."""
    return F.date_format(F.to_date(_c(c)), fmt)


def shift_seconds(ts: str | Column, seconds: int) -> Column:
    """Add a whole number of seconds to a timestamp, keeping the time of day."""
    return _c(ts) + F.make_dt_interval(secs=F.lit(seconds))


def ts_micros(ts: str | Column) -> Column:
    """Microseconds of a ``timestamp_ntz`` since 1900-01-01, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))
