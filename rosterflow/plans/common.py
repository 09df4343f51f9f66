"""Parameters and shared building blocks of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.filters import current_rows
from rosterflow.sources.tables import Sources, blank_to_null

# Default cut-off and term of a run.
DEFAULT_AS_OF = "2026-10-01 00:00:00"
DEFAULT_TERM = "202630"


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def codes(src: Sources, code_type: str) -> DataFrame:
    """Rows of one code type from ``code_values``."""
    return src.code_values.where(F.col("code_type") == F.lit(code_type))


def program_codes(src: Sources) -> DataFrame:
    return codes(src, "PROGRAM").select(F.col("code").alias("program"), F.col("description").alias("program_description"))


def ethnicity_codes(src: Sources) -> DataFrame:
    return codes(src, "ETHN").select(F.col("code").alias("ethnicity_code"), F.col("description").alias("ethnicity"))


def org_versions(src: Sources) -> DataFrame:
    return codes(src, "ORG").select(
        F.col("code").alias("org_code"), F.col("description").alias("department"), "valid_from", "valid_to")


def programs_ending_in(src: Sources, suffix: str = "T") -> DataFrame:
    """Programme codes of ``code_values`` ending in ``suffix``, as a one-column DataFrame.

    Jobs take the allow-list as a DataFrame so it is applied as a (broadcast)
    semi join and never collected to the driver.
    """
    return codes(src, "PROGRAM").where(F.col("code").endswith(suffix)).select(F.col("code").alias("program"))


def current_name_rows(src: Sources) -> DataFrame:
    """``person_names`` rows not marked as changed, with empty strings as NULL."""
    return current_rows(blank_to_null(src.person_names), "change_ind")


def current_names(src: Sources) -> DataFrame:
    """One row per distinct current (person_id, public_id, last, first, middle name)."""
    return current_name_rows(src).select(
        "person_id", "public_id", "last_name", "first_name", "middle_name").distinct()


def public_id_links(src: Sources) -> DataFrame:
    """Distinct (public_id, person_id) pairs of current name rows: how lookups reach a person."""
    return (current_name_rows(src).where(F.col("public_id").isNotNull())
            .select("public_id", "person_id").distinct())
