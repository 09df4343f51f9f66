"""Upkeep of the current-address table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.plans.common import ts_lit
from rosterflow.plans.student import ADDRESS_COLUMNS, current_addresses_from
from rosterflow.sources.sinks import Run, read_output, stored_start
from rosterflow.sources.tables import Sources

ADDRESS_KEY = ["person_id", "address_type"]


def merge_current_addresses(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge newly entered address rows into a stored current-address table.

    Only keys present in the new rows can change: their stored row and the
    best new active row compete on sequence, and every other stored row is
    carried over untouched (an anti join).  A new inactive row never
    displaces a stored active one.
    """
    fresh = current_addresses_from(new_rows)
    touched = fresh.select(*ADDRESS_KEY)
    kept = stored.join(touched, ADDRESS_KEY, "left_anti")
    contenders = stored.join(touched, ADDRESS_KEY, "left_semi").unionByName(fresh)
    best = current_addresses_from(contenders.withColumn("status", F.lit(None).cast("string")))
    return kept.unionByName(best).select(*ADDRESS_COLUMNS)


def current_addresses_upsert(src: Sources, table_root: str, t0: str = "2026-07-01 00:00:00",
                             t1: str = "2026-10-01 00:00:00") -> DataFrame:
    """Merge the rows entered in ``(t0, t1]`` into the table stored as of ``t0`` and publish the next table.

    The table of ``t0`` is the one that an earlier run published; only where there is none is it built from all rows up to then.
    """
    rows, entered = src.postal_addresses, F.col("activity_ts")

    def build(run: Run) -> None:
        run.table("addresses", current_addresses_from(rows.where(entered <= ts_lit(t0))))

    place, name = stored_start(src.spark, table_root, {"entered_until": t0}, build)
    stored = read_output(src.spark, place, "addresses", name)
    with Run(src.spark, table_root, {"entered_until": t1}) as run:
        return run.table("addresses", merge_current_addresses(stored, rows.where((entered > ts_lit(t0)) & (entered <= ts_lit(t1)))))
