"""A copy of the source tables for development and training, without real names, ids, addresses or tokens."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.plans.audit import VALUE_SLOTS, blank_value, for_every_column, missing_value, table_cells
from rosterflow.sources.schemas import SCHEMAS, SOURCE_TABLES
from rosterflow.sources.sinks import Run, find_run, read_output
from rosterflow.sources.tables import Sources

# Text columns that identify a person or grant access, wherever they occur.
MASKED_TEXTS = ("public_id", "net_id", "last_name", "first_name", "middle_name", "preferred_first_name", "email_address", "number",
                "line1", "line2", "state_code", "access_token")


def _keyed_hash(text: Column, secret: str, purpose: str) -> Column:
    """64 hex digits that only the holder of ``secret`` can compute from ``text``; each purpose has its own."""
    inner, outer = (hmac.new(secret.encode(), f"{purpose}:{part}".encode(), hashlib.sha256).hexdigest() for part in ("inner", "outer"))
    return F.sha2(F.concat(F.lit(outer), F.sha2(F.concat(F.lit(inner), text), 256)), 256)


def _masked_id(secret: str, attempt: int) -> Column:
    """A positive stand-in for ``person_id``, made of 60 bits of its keyed hash."""
    digits = F.substring(_keyed_hash(F.col("person_id").cast("string"), secret, f"person_id {attempt}"), 1, 15)
    return F.conv(digits, 16, 10).cast("long")


def _usable_attempt(src: Sources, secret: str) -> int:
    """The first attempt that gives all persons different stand-ins, none of them an id in use.

    60 bits are few enough for chance hits among a billion persons, so this is checked, by one aggregation.
    """
    tables = [name for name in SOURCE_TABLES if "person_id" in SCHEMAS[name].names]
    ids = reduce(DataFrame.unionByName, [src.table(name).select("person_id").distinct() for name in tables]).where("person_id IS NOT NULL").distinct()
    attempt = 0
    while True:
        both = ids.select(F.explode(F.array("person_id", _masked_id(secret, attempt))).alias("id"))
        if both.groupBy("id").count().where("count > 1").isEmpty():
            return attempt
        attempt += 1


def masked_table(df: DataFrame, secret: str, attempt: int = 0) -> DataFrame:
    """``df`` with stand-ins for whatever identifies a person; NULLs, blank texts and all other columns stay.

    Equal values of a column get equal stand-ins in every table, so joins and
    counts work as before.  Birth dates become 1 January of their year.
    """
    def stand_in(field: T.StructField) -> Column:
        value = F.col(field.name)
        if field.name == "person_id":
            value = F.when(value.isNotNull(), _masked_id(secret, attempt))
        elif field.name == "birth_date":
            value = F.trunc(value, "year")
        elif field.name in MASKED_TEXTS:
            value = F.when(F.btrim(value, F.lit(" ")) != "", _keyed_hash(value, secret, field.name)).otherwise(value)
        return value.alias(field.name)

    return df.select(*[stand_in(f) for f in df.schema.fields])


def masked_source_tables(src: Sources, out_root: str, secret: str) -> DataFrame:
    """Publish a masked copy of all source tables, and measure it against the sources.

    Per table and column of the written copy: rows, NULLs, distinct values
    that are neither NULL nor blank, and how many of these the source column
    also ``kept``.  The same secret gives the same copy.  Query plans hold
    keys derived from the secret, so guard the session's event log as well.
    """
    attempt = _usable_attempt(src, secret)
    with Run(src.spark, out_root) as run:
        copies = {name: run.table(name, masked_table(src.table(name), secret, attempt)) for name in SOURCE_TABLES}
        cells = reduce(DataFrame.unionByName, [table_cells(df, name).withColumn("copied", F.lit(copied))
                                               for name in SOURCE_TABLES for df, copied in ((copies[name], True), (src.table(name), False))])
        per_value = cells.groupBy("table_name", "column_name", *VALUE_SLOTS).agg(
            F.count_if("copied").alias("n"), F.bool_or(~F.col("copied")).alias("in_source")).where("n > 0")
        value = ~missing_value() & ~F.coalesce(blank_value(), F.lit(False))
        stats = per_value.groupBy("table_name", "column_name").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(missing_value(), F.col("n"))).alias("nulls"),
            F.count_if(value).alias("n_distinct"), F.count_if(value & F.col("in_source")).alias("kept"))
        return run.table("column_report", for_every_column(stats, ["n_rows", "nulls", "n_distinct", "kept"]))


def masked_sources(spark: SparkSession, out_root: str) -> Sources:
    """The newest masked copy under ``out_root``, as input of any job."""
    name = find_run(spark, out_root)
    if name is None:
        raise FileNotFoundError(f"no masked copy under {out_root}")
    return Sources.from_frames(spark, {table: read_output(spark, out_root, table, name) for table in SOURCE_TABLES})
