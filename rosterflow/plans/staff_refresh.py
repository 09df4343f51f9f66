"""Bring a stored staff roster to a later cut-off by recomputing only people who can have changed.

With the roster, a run stores a fingerprint of each person: a sum of hashes over
the source rows that count at the cut-off, in any order, and the sign-on and public ids by
which people touch each other's rows.  A later run computes the fingerprints
again.  Who differs is recomputed, and so is everyone who shares an id with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.filters import from_term, still_open
from rosterflow.plans.common import DEFAULT_AS_OF, DEFAULT_TERM, current_name_rows, ts_lit
from rosterflow.plans.staff import EXTRACT_COLUMNS, REGISTERED_STATUSES, staff_extract_table, valid_orgs
from rosterflow.session import materialize
from rosterflow.sources.sinks import Run, read_output, stored_start
from rosterflow.sources.tables import Sources, blank_to_null

PERSON_TABLES = ("job_records", "job_contracts", "person_names", "person_details", "student_records", "registrations",
                 "contact_points", "postal_addresses", "emergency_contacts")


def _entered(df: DataFrame) -> str | None:
    """The column that says when a row was entered, if the table has one."""
    return next((c for c in ("activity_ts", "status_ts") if c in df.columns), None)


def known_at(src: Sources, t: str) -> Sources:
    """The staff export's source tables without the rows entered after ``t``."""
    frames = {"code_values": src.code_values}
    for name in PERSON_TABLES:
        df = src.table(name)
        entered = _entered(df)
        frames[name] = df if entered is None else df.where(F.col(entered).isNull() | (F.col(entered) <= ts_lit(t)))
    return Sources.from_frames(src.spark, frames)


def fingerprints(src: Sources, as_of: str, term: str) -> DataFrame:
    """Per person: ``rows`` (hash sum of what counts at ``as_of``), ``registered`` and ``ids``.

    A job that has not begun and a contract that has ended are left out, so
    the passing of time alone changes a fingerprint where it changes the roster.
    Of registrations only their existence counts.
    """
    counts = {"job_records": F.col("effective_ts") <= ts_lit(as_of), "job_contracts": still_open("end_ts", ts_lit(as_of))}
    none, parts = F.lit(None), []

    def part(df: DataFrame, hashed: Column = none, registered: Column = none, id_: Column = none) -> None:
        parts.append(df.select("person_id", hashed.cast("decimal(20,0)").alias("hash"), registered.cast("boolean").alias("registered"),
                               id_.cast("string").alias("id")))

    for name in PERSON_TABLES:
        df = src.table(name)
        if name == "registrations":
            part(from_term(df, "term", term).where(F.col("status").isin(*REGISTERED_STATUSES)), registered=F.lit(True))
        else:
            values = [F.struct(F.col(c)) for c in df.columns if c != _entered(df)]
            part(df.where(counts.get(name, F.lit(True))), F.xxhash64(F.lit(name), *values))
    part(blank_to_null(src.person_details).where("net_id is not null"), id_=F.concat(F.lit("sign-on "), "net_id"))
    part(current_name_rows(src).where("public_id is not null"), id_=F.concat(F.lit("public "), "public_id"))
    together = parts[0]
    for more in parts[1:]:
        together = together.unionByName(more)
    return together.groupBy("person_id").agg(F.sum("hash").alias("rows"), F.max("registered").alias("registered"), F.collect_set("id").alias("ids"))


def _store(run: Run, roster: DataFrame, people: DataFrame, orgs: DataFrame) -> DataFrame:
    run.table("people", people)
    run.table("orgs", orgs)
    return run.table("staff_rows", roster)


def _changed(src: Sources, before: DataFrame, now: DataFrame, orgs_before: DataFrame, orgs_now: DataFrame) -> DataFrame:
    """``person_id`` and ``ids`` (old and new) of people whose own inputs differ."""
    old = before.select("person_id", F.struct("rows", "registered", F.array_sort("ids").alias("ids")).alias("old"))
    new = now.select("person_id", F.struct("rows", "registered", F.array_sort("ids").alias("ids")).alias("new"))
    both = old.join(new, "person_id", "full").withColumn("ids", F.array_union(F.coalesce("old.ids", F.array().cast("array<string>")),
                                                                              F.coalesce("new.ids", F.array().cast("array<string>"))))
    retitled = orgs_before.exceptAll(orgs_now).unionByName(orgs_now.exceptAll(orgs_before)).select("org_code")
    moved = src.job_records.join(retitled, "org_code", "left_semi").select("person_id").distinct().withColumn("moved", F.lit(True))
    return both.join(moved, "person_id", "left").where(~F.col("old").eqNullSafe(F.col("new")) | F.col("moved")).select("person_id", "ids")


def _sharing(people: DataFrame, ids: DataFrame) -> DataFrame:
    """People who hold one of ``ids`` (column ``id``)."""
    return people.select("person_id", F.explode("ids").alias("id")).join(ids, "id", "left_semi").select("person_id")


def staff_extract_refresh(src: Sources, out_root: str, t0: str = "2026-09-01 00:00:00", t1: str = DEFAULT_AS_OF,
                          term: str = DEFAULT_TERM) -> DataFrame:
    """The staff roster as of ``t1`` over the rows known then, made from the stored roster of ``t0``.

    The roster of ``t0`` is the one that an earlier run published, or is built
    once.  People whose inputs changed, and those who share a sign-on or public
    id with them, are recomputed from their own rows and those of people who
    share ids with them in turn; all other stored rows stay.  A conflict that
    would stop a full build stops the refresh, and the stored roster stays current.
    """
    spark = src.spark

    def build(run: Run) -> None:
        then = known_at(src, t0)
        _store(run, staff_extract_table(then, t0, term, by_person=True), fingerprints(then, t0, term), valid_orgs(then, t0))

    place, name = stored_start(spark, out_root, {"as_of": t0, "term": term}, build)
    before = {output: read_output(spark, place, output, name) for output in ("staff_rows", "people", "orgs")}

    now = known_at(src, t1)
    with Run(spark, out_root, {"as_of": t1, "term": term}) as run:
        people, orgs = run.table("people", fingerprints(now, t1, term)), run.table("orgs", valid_orgs(now, t1))
        changed = materialize(_changed(now, before["people"], people, before["orgs"], orgs))
        touched = changed.select(F.explode("ids").alias("id"))
        again = materialize(changed.select("person_id").unionByName(_sharing(people, touched)).distinct())
        their_ids = people.join(again, "person_id", "left_semi").select(F.explode("ids").alias("id"))
        needed = materialize(again.unionByName(_sharing(people, their_ids)).distinct())
        some = Sources.from_frames(spark, {"code_values": now.code_values, **{
            table: now.table(table).join(needed, "person_id", "left_semi") for table in PERSON_TABLES}})
        fresh = staff_extract_table(some, t1, term, by_person=True).join(again, "person_id", "left_semi")
        kept = before["staff_rows"].join(again, "person_id", "left_anti")
        stored = run.table("staff_rows", kept.unionByName(fresh))
    return stored.select(EXTRACT_COLUMNS).distinct()
