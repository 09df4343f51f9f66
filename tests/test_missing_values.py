"""NULL groups, empty tables, empty intervals and blank keys, which plain joins and sums lose."""

from __future__ import annotations

import pytest

from rosterflow.operators.sketch import approx_distinct_by
from rosterflow.plans import audit, student
from rosterflow.sources.tables import SchemaMismatch, scan_table
from tables import BASE_CODES, sources, ts


def test_small_null_group_is_counted_exactly(spark):
    df = spark.createDataFrame([(None, i) for i in range(99)] + [("a", 1)], "department string, person_id long")
    got = {r["department"]: r["estimate"] for r in approx_distinct_by(df, ["department"], "person_id").collect()}
    assert got == {None: 99.0, "a": 1.0}


def test_empty_tables_have_no_rows_rather_than_null(spark):
    counts = audit.duplicate_row_report(sources(spark, code_values=[])).collect()
    assert counts and all((r["n_rows"], r["distinct_rows"], r["duplicate_rows"]) == (0, 0, 0) for r in counts)


def test_empty_interval_overlaps_nothing(spark):
    inside = {"code_type": "ORG", "code": "D1", "description": "Never", "valid_from": ts("2010-01-01"), "valid_to": ts("2010-01-01")}
    assert audit.org_version_overlaps(sources(spark, code_values=[*BASE_CODES, inside])).count() == 0


def test_missing_term_fails_a_count_too(spark):
    with pytest.raises(Exception, match="no single term"):
        student.current_term_at(sources(spark), "1990-01-01 00:00:00").count()
    with pytest.raises(student.TermResolutionError):
        student.resolve_term(sources(spark), as_of="1990-01-01 00:00:00")


def test_zoned_timestamp_is_refused(spark, scratch_dir):
    wanted = spark.createDataFrame([], "person_id long, activity_ts timestamp_ntz").schema
    spark.sql("select 1L as person_id, timestamp'2026-01-01' as activity_ts").write.parquet(f"{scratch_dir}/t.parquet")
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch_dir, "t", wanted)
