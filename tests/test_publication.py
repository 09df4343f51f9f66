"""Outputs of one run become current together, and an interrupted run changes nothing."""

from __future__ import annotations

import os

import pytest

from conftest import data_dir
from rosterflow.plans import addresses, exports, ledger, staff, student
from rosterflow.sources import sinks
from rosterflow.sources.tables import Sources


class Stopped(Exception):
    pass


def stop_after(monkeypatch, outputs: int) -> None:
    """Let runs write so many outputs more, then stop them."""
    left, write = [outputs], sinks.Run._observed

    def limited(self, *args, **kwargs):
        if not left[0]:
            raise Stopped
        left[0] -= 1
        return write(self, *args, **kwargs)

    monkeypatch.setattr(sinks.Run, "_observed", limited)


def current(spark, root: str) -> dict[str, str | None]:
    return {name: sinks.current_version(spark, os.path.join(root, name)) for name in sorted(os.listdir(root)) if not name.startswith(("_", "start"))}


RUNS = {
    "ledger": (lambda src, out, t1: ledger.auth_ledger_apply_calls(src, out, "2026-09-15 00:00:00", t1), ["2026-10-01 00:00:00", "2026-10-20 00:00:00"]),
    "addresses": (lambda src, out, t1: addresses.current_addresses_upsert(src, out, "2026-07-01 00:00:00", t1), ["2026-09-01 00:00:00", "2026-10-01 00:00:00"]),
    "tolerant": (lambda src, out, t1: staff.staff_extract_tolerant_run(src, out, t1), ["2026-09-01 00:00:00", "2026-10-01 00:00:00"]),
    "nightly": (lambda src, out, t1: exports.nightly_exports_run(src, out, t1), ["2026-09-01 00:00:00", "2026-10-01 00:00:00"]),
}


@pytest.mark.parametrize("job", RUNS)
def test_a_stopped_run_leaves_every_output_current(spark, scratch_dir, monkeypatch, job):
    run, (first, second) = RUNS[job]
    src = Sources(spark, data_dir("sf0.001"))
    run(src, scratch_dir, first)
    before = current(spark, scratch_dir)
    assert before and all(before.values())
    assert len({version.rsplit("/", 1)[-1] for version in before.values()}) == 1
    with monkeypatch.context() as patch:
        stop_after(patch, len(before) - 1)
        with pytest.raises(Stopped):
            run(src, scratch_dir, second)
    assert current(spark, scratch_dir) == before
    lines = run(src, scratch_dir, second).collect()
    after = current(spark, scratch_dir)
    assert len({version.rsplit("/", 1)[-1] for version in after.values()}) == 1 and not set(after.values()) & set(before.values())
    assert sorted(map(str, run(src, scratch_dir, second).collect())) == sorted(map(str, lines))


def test_a_second_batch_starts_from_the_stored_ledger(spark, scratch_dir, monkeypatch):
    src = Sources(spark, data_dir("sf0.01"))
    ledger.auth_ledger_apply_calls(src, scratch_dir, "2026-09-01 00:00:00", "2026-10-01 00:00:00")
    want = sorted(map(tuple, ledger.auth_ledger_as_of(src, "2026-11-10 00:00:00").collect()), key=str)
    monkeypatch.setattr(ledger, "auth_ledger_as_of", None)  # earlier calls must not be replayed
    got = ledger.auth_ledger_apply_calls(src, scratch_dir, "2026-10-01 00:00:00", "2026-11-10 00:00:00")
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_counts_are_stored_and_small_feeds_are_not_published(spark, scratch_dir):
    src = Sources(spark, data_dir("sf0.001"))
    lines = exports.nightly_exports_run(src, scratch_dir, min_lines=1).collect()
    name = sinks.find_run(spark, scratch_dir, {"as_of": "2026-10-01 00:00:00", "term": "202630"})
    facts = sinks.run_facts(spark, scratch_dir, name)["outputs"]
    for feed in ("staff", "student"):
        assert facts[f"{feed}_feed"]["rows"] == sum(r.feed == feed for r in lines) > 0
    roster = sinks.read_output(spark, scratch_dir, "staff_roster", name)
    assert facts["staff_roster"] == {"rows": roster.count(), **{f"missing {c}": roster.where(f"{c} is null").count() for c in roster.columns}}
    before = current(spark, scratch_dir)
    with pytest.raises(sinks.TooFewRows, match="staff_feed"):
        exports.nightly_exports_run(src, scratch_dir, min_lines=100_000)
    assert current(spark, scratch_dir) == before


def test_a_newer_roster_does_not_mix_into_a_feed(spark, scratch_dir, monkeypatch):
    src = Sources(spark, data_dir("sf0.01"))
    want = sorted(r.line for r in student.student_extract_file(student.student_table_maintain(src)).collect())
    write, once = sinks.Run.feed, []

    def other_run_first(self, *args, **kwargs):
        if not once:  # another run publishes its roster between this run's table and feed
            once.append(True)
            student.student_extract_run(src, scratch_dir, "202620")
        return write(self, *args, **kwargs)

    monkeypatch.setattr(sinks.Run, "feed", other_run_first)
    assert sorted(r.line for r in student.student_extract_run(src, scratch_dir, "202630").collect()) == want
