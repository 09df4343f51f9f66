"""Whole runs: versioned outputs, reruns, and failures that leave the previous output current."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from rosterflow.plans import staff, student
from feeds import read_feed_text
from rosterflow.sources.sinks import committed_versions, current_version
from rosterflow.sources.tables import Sources


def test_staff_run_is_repeatable_and_a_conflict_keeps_the_old_output(spark, scratch_dir):
    out = os.path.join(scratch_dir, "staff")
    src = Sources(spark, data_dir("sf0.01"))
    first = sorted(r.line for r in staff.staff_extract_run(src, out).collect())
    feed_v1 = current_version(spark, out + "/staff_feed")
    table_v1 = current_version(spark, out + "/staff_roster")
    second = sorted(r.line for r in staff.staff_extract_run(src, out).collect())
    assert first == second and len(committed_versions(spark, out + "/staff_feed")) == 2
    text = read_feed_text(spark, current_version(spark, out + "/staff_feed"))
    assert text.startswith(staff.STAFF_FEED_HEADER + "\r\n")
    assert sorted(text.split("\r\n")[1:-1]) == first
    assert staff.read_staff_roster(spark, out).count() == src.spark.read.parquet(table_v1).count()
    # The odd tables hold a strict-lookup conflict for a roster member: the run must fail.
    with pytest.raises(Exception, match="strict lookup"):
        staff.staff_extract_run(Sources(spark, data_dir("odd")), out)
    assert len(committed_versions(spark, out + "/staff_roster")) == 2
    assert len(committed_versions(spark, out + "/staff_feed")) == 2
    assert feed_v1 in committed_versions(spark, out + "/staff_feed")
    assert table_v1 in committed_versions(spark, out + "/staff_roster")


def test_student_run_and_file_step_alone(spark, scratch_dir):
    out = os.path.join(scratch_dir, "students")
    src = Sources(spark, data_dir("sf0.01"))
    lines = sorted(r.line for r in student.student_extract_run(src, out).collect())
    again = sorted(r.line for r in student.student_feed_from_stored(spark, out).collect())
    assert lines == again and len(committed_versions(spark, out + "/student_feed")) == 2
    text = read_feed_text(spark, current_version(spark, out + "/student_feed"))
    assert text.split("\r\n")[0] == student.STUDENT_FEED_HEADER and text.endswith("\r\n")
    # No single term contains the cut-off in the odd tables: nothing new is written.
    with pytest.raises(student.TermResolutionError):
        student.student_extract_run(Sources(spark, data_dir("odd")), out)
    assert len(committed_versions(spark, out + "/student_roster")) == 1
