"""Jobs that compare rosters, persons and terms, against plain versions of the same rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from conftest import data_dir
from rosterflow.operators.components import smallest_reachable
from rosterflow.plans import audit, registrations, staff, student
from rosterflow.sources.sinks import read_table
from rosterflow.sources.tables import Sources

SCALES = ["sf0.001", "odd"]


def _groups(links):
    """Smallest member of each member's group, by repeated relabelling."""
    low = {n: n for pair in links for n in pair}
    while True:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
        if not changed:
            return low


def test_long_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 102), (101, 102), (7, 7), (102, 100)]
    got = {r.node: r.smallest for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: low for n, low in _groups(links).items() if n != low}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_person_duplicate_groups(spark, scale):
    src = Sources(spark, data_dir(scale))
    holders = defaultdict(set)
    for r in src.person_details.collect():
        holders["net", r.net_id].add(r.person_id)
    for r in src.person_names.collect():
        holders["public", r.public_id].add(r.person_id)
    for r in src.contact_points.where("channel = 'EMAIL'").collect():
        holders["email", r.email_address and r.email_address.strip(" ").lower()].add(r.person_id)
    low = _groups([(min(ids), i) for (_, value), ids in holders.items() if value for i in ids])
    sizes = defaultdict(int)
    for least in low.values():
        sizes[least] += 1
    got = sorted(map(tuple, audit.person_duplicate_groups(src).collect()))
    assert got == sorted((p, least, sizes[least]) for p, least in low.items() if sizes[least] > 1)


@pytest.mark.parametrize("scale", SCALES)
def test_registration_retention(spark, scale):
    src = Sources(spark, data_dir(scale))
    terms = defaultdict(set)
    for r in src.registrations.collect():
        if r.term and r.status in ("AU", "FL", "RE", "RW"):
            terms[r.person_id].add(r.term)
    people, cohorts = defaultdict(int), defaultdict(int)
    for found in terms.values():
        cohorts[min(found)] += 1
        for term in found:
            people[min(found), term] += 1
    got = {(r.cohort_term, r.term): (r.students, r.share) for r in registrations.registration_retention(src).collect()}
    assert got == {k: (n, n / cohorts[k[0]]) for k, n in people.items()}


def _value_sets(rows, fields):
    sets = defaultdict(set)
    for r in rows:
        for f in fields:
            if r["public_id"] is not None and r[f] is not None:
                sets[r["public_id"], f].add(r[f])
    return sets


def _scans(df):
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_several_rosters_from_one_scan(spark):
    src = Sources(spark, data_dir("sf0.001"))
    exports = {"spring": ("2026-03-01 00:00:00", "202610"), "summer": ("2026-07-01 00:00:00", "202620"), "fall": ("2026-10-01 00:00:00", "202630")}
    together = staff.staff_extract_tables(src, exports)
    rows = Counter(tuple(r) for r in together.collect())
    assert rows == Counter((name, *r) for name, (as_of, term) in exports.items() for r in staff.staff_extract_table(src, as_of, term).collect())
    assert len({r[0] for r in rows}) == 3
    single = _scans(staff.staff_extract_table(src))
    assert _scans(together) <= single and _scans(staff.staff_feed_delta(src)) <= single and _scans(staff.staff_roster_snapshot_diff(src)) <= single


def test_roster_diff_and_mismatches(spark):
    src = Sources(spark, data_dir("sf0.001"))
    before = staff.staff_extract_table(src, "2026-07-01 00:00:00", "202620").collect()
    after = staff.staff_extract_table(src).collect()
    a, b = _value_sets(before, staff.EXTRACT_COLUMNS), _value_sets(after, staff.EXTRACT_COLUMNS)
    want = {k: (sorted(a[k]), sorted(b[k])) for k in {*a, *b} if a[k] != b[k]}
    assert {(r.public_id, r.field): (r.values_before, r.values_after) for r in staff.staff_roster_snapshot_diff(src).collect()} == want

    fields = ["net_id", "last_name", "first_name", "email"]
    students = student.student_table_maintain(src).collect()
    lowered = [{**r.asDict(), "email": r.email and r.email.lower()} for r in after]
    a, b = _value_sets(lowered, fields), _value_sets([r.asDict() for r in students], fields)
    shared = {r.public_id for r in after} & {r.public_id for r in students} - {None}
    want = {(p, f): (sorted(a[p, f] - {""}), sorted(b[p, f] - {""})) for p in shared for f in fields if a[p, f] - {""} != b[p, f] - {""}}
    assert {(r.public_id, r.field): (r.staff_values, r.student_values) for r in student.staff_student_mismatches(src).collect()} == want


def test_tolerant_export_equals_the_strict_one_without_conflicts(spark, scratch_dir):
    src = Sources(spark, data_dir("sf0.001"))
    escaped = staff.staff_extract_file(staff.staff_extract_table(src), escape=True)
    got = staff.staff_extract_tolerant_run(src, scratch_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, escaped.collect()))


def test_tolerant_export_sets_conflicts_aside(spark, scratch_dir):
    src = Sources(spark, data_dir("odd"))
    lines = [r.line for r in staff.staff_extract_tolerant_run(src, scratch_dir).collect()]
    assert lines and all(line.count("\t") == 21 and "\n" not in line and "\r" not in line for line in lines)
    emails = defaultdict(list)
    for r in staff.staff_preferred_email(src).collect():
        emails[r.public_id].append(r.email)
    for r in staff.staff_extract_table(src, on_conflict="first").collect():
        assert r.email == min(emails[r.public_id], key=lambda e: (e is None, e or ""), default=None)
    assert read_table(spark, f"{scratch_dir}/staff_conflicts").count() == staff.staff_lookup_conflicts(src).count() > 0
