"""Registration analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.sketch import approx_distinct_by
from rosterflow.plans.staff import REGISTERED_STATUSES
from rosterflow.sources.tables import Sources


def approx_registrants_by_term(src: Sources) -> DataFrame:
    """Estimated distinct registered people per term (statuses compared exactly).

    Registrations are the largest table and one placeholder person holds a
    large share of them; the per-term sketch is combined map-side, so that
    person costs one register update per partition, not a hot shuffle key.
    """
    regs = src.registrations.where(F.col("term").isNotNull() & F.col("status").isin(*REGISTERED_STATUSES))
    return approx_distinct_by(regs, ["term"], "person_id", out="registrants_estimate")


def registration_retention(src: Sources) -> DataFrame:
    """Per entry term and later term: how many of the people who first registered in the one are registered in the other.

    ``share`` is their part of the entry term's people.  Rows are reduced to
    one per person and term before a person's terms meet.
    """
    terms = (src.registrations.where((F.col("term") != "") & F.col("status").isin(*REGISTERED_STATUSES))
             .select("person_id", "term").distinct())
    entered = terms.withColumn("cohort_term", F.min("term").over(Window.partitionBy("person_id")))
    counts = entered.groupBy("cohort_term", "term").agg(F.count(F.lit(1)).alias("students"))
    entrants = F.max(F.when(F.col("term") == F.col("cohort_term"), F.col("students"))).over(Window.partitionBy("cohort_term"))
    return counts.select("cohort_term", "term", "students", (F.col("students") / entrants).alias("share"))
