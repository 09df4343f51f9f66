"""The command line publishes the staff export and catalogued jobs."""

from __future__ import annotations

import os

from conftest import data_dir
from feeds import read_feed_text
from rosterflow.__main__ import main
from rosterflow.sources.sinks import committed_versions, current_version, read_table


def test_cli_staff_and_job(spark, scratch_dir):
    root = data_dir("sf0.001")
    main(["staff", "--root", root, "--out", os.path.join(scratch_dir, "staff")])
    assert len(committed_versions(spark, os.path.join(scratch_dir, "staff", "staff_feed"))) == 1
    main(["job", "staff_headcount_by_department", "--root", root, "--out", os.path.join(scratch_dir, "hc")])
    assert read_table(spark, os.path.join(scratch_dir, "hc")).count() > 0


def test_cli_student_options(spark, scratch_dir):
    root = data_dir("sf0.01")
    roster = f"{scratch_dir}/all/student_roster"
    main(["students", "--root", root, "--out", f"{scratch_dir}/all"])
    programs = sorted({r.program for r in read_table(spark, roster).collect()})[:2]
    for command in ("students", "nightly"):
        out = f"{scratch_dir}/{command}"
        main([command, "--root", root, "--out", out, "--programs", *programs, "--birth-format", "dd.MM.yyyy", "--double-quotes", "--min-lines", "1"])
        stored = read_table(spark, f"{out}/student_roster").collect()
        assert {r.program for r in stored} == set(programs)
        text = read_feed_text(spark, current_version(spark, f"{out}/student_feed"))
        assert all(r.birth_date is None or f'"{r.birth_date:%d.%m.%Y}"' in text for r in stored)
