"""Hand-written cases for the rules that a plausible translation gets silently wrong."""

from __future__ import annotations

import pytest

from tables import contract, day, job, name, sources, ts, BASE_CODES
from rosterflow.plans import staff, student
from feeds import read_feed_text

AS_OF = "2026-07-01 00:00:00"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_as_of_row_hides_older_active_row(spark):
    src = sources(spark, job_records=[job(1, "2026-01-01"), job(1, "2026-06-01", status="T"),
                                      job(2, "2026-01-01", pos="J2"), job(2, "2026-12-01", status="T", pos="J2")],
                  job_contracts=[contract(1), contract(2, pos="J2")])
    got = staff.eligible_jobs(src, AS_OF)
    assert rows(got, "person_id", "position") == [(2, "J2")]


def test_bounds_equal_to_cut_off(spark):
    codes = BASE_CODES + [
        {"code_type": "ORG", "code": "D2", "description": "Starts now", "valid_from": ts(AS_OF), "valid_to": ts("2099-01-01")},
        {"code_type": "ORG", "code": "D3", "description": "Ends now", "valid_from": ts("2000-01-01"), "valid_to": ts(AS_OF)}]
    src = sources(spark, code_values=codes,
                  job_records=[job(1, "2026-01-01", org="D2"), job(2, "2026-01-01", org="D3"), job(3, "2026-01-01")],
                  job_contracts=[contract(1), contract(2), contract(3, end=AS_OF)])
    assert rows(staff.eligible_jobs(src, AS_OF), "person_id", "department") == [(1, "Starts now")]


def test_employee_class_deny_list_drops_null(spark):
    src = sources(spark, job_records=[job(1, "2026-01-01", cls=None), job(2, "2026-01-01", cls="LR"),
                                      job(3, "2026-01-01", cls="TF"), job(4, "2026-01-01", cls="")],
                  job_contracts=[contract(i) for i in (1, 2, 3, 4)])
    assert rows(staff.eligible_jobs(src, AS_OF), "person_id") == [(3,)]


def test_job_without_current_name_is_kept_with_defaults(spark):
    src = sources(spark, job_records=[job(1, "2026-01-01", status="B", suffix="01")],
                  job_contracts=[contract(1, suffix="01")],
                  person_names=[name(1, "P1", change="N")],
                  person_details=[{"person_id": 1, "net_id": "n1", "employee_status": "A"}])
    (r,) = staff.staff_primary_jobs(src, AS_OF, "202630").collect()
    assert (r.net_id, r.public_id, r.middle_name, r.hr_flag) == (None, None, " ", "N")


def test_tier_merge_on_net_id(spark):
    src = sources(spark,
                  job_records=[job(1, "2026-01-01", title="Prof"), job(1, "2026-01-01", pos="J2", title="Dean"),
                               job(2, "2026-01-01", title="Tutor"), job(2, "2026-01-01", pos="J2", title="Coach")],
                  job_contracts=[contract(1), contract(1, "S", pos="J2"), contract(2), contract(2, "S", pos="J2")],
                  person_names=[name(1, "P1"), name(2, "P2")],
                  person_details=[{"person_id": 1, "net_id": "n1"}, {"person_id": 2, "net_id": ""}])
    got = rows(staff.staff_roster_base(src, AS_OF, "202630"), "public_id", "title")
    assert got == [("P1", "Prof"), ("P2", "Coach"), ("P2", "Tutor")]


def _one_person(spark, **extra):
    base = dict(job_records=[job(1, "2026-01-01")], job_contracts=[contract(1)],
                person_names=[name(1, "P1")], person_details=[{"person_id": 1, "net_id": "n1"}])
    base.update(extra)
    return sources(spark, **base)


def test_strict_lookup_fails_only_for_roster_members(spark):
    emails = [{"person_id": 1, "channel": "EMAIL", "type_code": "WORK", "preferred_ind": "Y", "email_address": "a@x"},
              {"person_id": 1, "channel": "EMAIL", "type_code": "PERS", "preferred_ind": "Y", "email_address": "b@x"}]
    with pytest.raises(Exception, match="strict lookup"):
        staff.staff_extract_table(_one_person(spark, contact_points=emails)).collect()
    other = [dict(e, person_id=9) for e in emails] + [dict(emails[0]), dict(emails[0])]
    src = _one_person(spark, contact_points=other, person_names=[name(1, "P1"), name(9, "P9")])
    assert rows(staff.staff_extract_table(src), "public_id", "email") == [("P1", "a@x")]


def test_emergency_contact_greatest_priority_and_name_text(spark):
    ec = [{"person_id": 1, "priority": 1, "last_name": "One", "first_name": "A", "area": "555", "number": "0100"},
          {"person_id": 1, "priority": 2, "last_name": "Doe", "first_name": None, "area": None, "number": "0101"}]
    (r,) = staff.staff_extract_table(_one_person(spark, emergency_contacts=ec)).collect()
    assert (r.emergency_name, r.emergency_phone) == ("Doe, ", "0101")


def test_inactive_latest_address_gives_nothing(spark):
    pa = [{"person_id": 1, "address_type": "MA", "seq": 1, "line1": "1 Old St", "activity_ts": ts("2020-01-01")},
          {"person_id": 1, "address_type": "MA", "seq": 2, "status": "I", "line1": "2 New St",
           "activity_ts": ts("2021-01-01")},
          {"person_id": 1, "address_type": "EO", "seq": 1, "line1": "Office", "state": "NSW", "nation": "AU",
           "activity_ts": ts("2021-01-01")}]
    (r,) = staff.staff_extract_table(_one_person(spark, postal_addresses=pa)).collect()
    assert r.home_line1 is None and r.home_city is None and (r.work_line1, r.work_state) == ("Office", "NSW")


def test_foreign_province_recode(spark):
    pa = [{"person_id": p, "address_type": "MA", "seq": 1, "state": s, "nation": n, "activity_ts": ts("2020-01-01")}
          for p, s, n in ((1, "NSW", "AU"), (2, "NSW", None), (3, "ON", "CA"))]
    src = sources(spark, postal_addresses=pa, person_names=[name(1, "P1"), name(2, "P2"), name(3, "P3")])
    assert rows(staff.staff_home_address(src), "public_id", "home_state") == [("P1", "FC"), ("P2", "NSW"), ("P3", "ON")]


def test_undated_phone_counts_as_latest_and_format(spark):
    cp = [{"person_id": 1, "channel": "PHONE", "type_code": "MA", "area": "555", "number": "5550100",
           "activity_ts": ts("2026-01-01")},
          {"person_id": 1, "channel": "PHONE", "type_code": "MA", "area": "555", "number": None, "activity_ts": None},
          {"person_id": 1, "channel": "PHONE", "type_code": "CEL", "area": None, "number": "5550100",
           "activity_ts": ts("2026-01-01")},
          {"person_id": 2, "channel": "PHONE", "type_code": "CEL", "area": "555", "number": "5550100",
           "activity_ts": ts("2026-01-01")}]
    got = rows(student.student_phones(sources(spark, contact_points=cp)), "person_id", "phone", "cell_phone")
    assert got == [(1, "555--", "N/A"), (2, None, "555-555-0100")]


def test_college_null_term_loses_to_real_term(spark):
    sr = [{"person_id": 1, "term_eff": None, "status": "AS", "college": "AA", "activity_ts": ts("2020-01-01")},
          {"person_id": 1, "term_eff": "202410", "status": "AS", "college": "BB", "activity_ts": ts("2020-01-01")}]
    reg = [{"person_id": 1, "term": "202630", "crn": "1", "status": "RE", "status_ts": ts("2026-08-01")}] * 3
    assert rows(staff.staff_college(sources(spark, student_records=sr, registrations=reg)),
                "person_id", "college") == [(1, "BB")]


def test_latest_record_before_term_is_dropped_and_inactive_latest_hides(spark):
    sr = [{"person_id": 1, "term_eff": "202610", "status": "AS", "activity_ts": ts("2020-01-01")},
          {"person_id": 2, "term_eff": "202630", "status": "AS", "activity_ts": ts("2020-01-01")},
          {"person_id": 2, "term_eff": "202710", "status": "IS", "activity_ts": ts("2020-01-01")},
          {"person_id": 3, "term_eff": "202710", "status": "AS", "activity_ts": ts("2020-01-01")}]
    got = rows(student.student_latest_record(sources(spark, student_records=sr), "202630"), "person_id", "term_eff")
    assert got == [(3, "202710")]


def test_curriculum_sequence_order_and_shared_target(spark):
    cur = [{"person_id": 1, "seq": 9, "program": "BA-XT", "status": "ACTIVE", "activity_ts": ts("2026-01-01 08:00:00")},
           {"person_id": 1, "seq": 10, "program": "BA-XT", "status": "ACTIVE", "activity_ts": ts("2026-01-01 09:00:00")},
           {"person_id": 1, "seq": 10, "program": "BA-YT", "status": "INACTIVE", "activity_ts": ts("2026-01-01")},
           {"person_id": 2, "seq": 1, "program": "BA-XT", "status": "INACTIVE", "activity_ts": ts("2026-01-01")}]
    got = rows(student.student_current_curriculum(sources(spark, curricula=cur)), "person_id", "program", "seq")
    assert got == [(1, "BA-XT", 10), (1, "BA-YT", 10)]


def _student(spark, **extra):
    base = dict(curricula=[{"person_id": 1, "seq": 1, "program": "BA-XT", "status": "ACTIVE",
                            "activity_ts": ts("2026-01-01")}],
                student_records=[{"person_id": 1, "term_eff": "202630", "status": "AS",
                                  "expected_grad_date": None, "activity_ts": ts("2026-01-01")}],
                person_names=[name(1, "P1", last='A"B,C', first="Ann")],
                person_details=[{"person_id": 1, "net_id": "n1", "preferred_first_name": "", "sex": "F",
                                 "birth_date": day("1990-02-03"), "ethnicity_code": "E1"}])
    base.update(extra)
    return sources(spark, **base)


def test_student_roster_rules(spark):
    cp = [{"person_id": 1, "channel": "EMAIL", "type_code": t, "status": "A", "preferred_ind": "Y",
           "email_address": e} for t, e in (("CAMP", "Ann@X.org"), ("PERS", "ann@y.org"))]
    pa = [{"person_id": 1, "address_type": "LL", "seq": 1, "line1": "1 Local", "city": None, "activity_ts": ts("2020-01-01")},
          {"person_id": 1, "address_type": "MA", "seq": 1, "line1": "2 Mail", "city": "Mailton", "activity_ts": ts("2020-01-01")}]
    got = rows(student.student_table_maintain(_student(spark, contact_points=cp, postal_addresses=pa), "202630"),
               "email", "first_name", "street1", "city", "grad_year", "phone")
    assert got == [("ann@x.org", "Ann", "1 Local", "Mailton", "TBD", "N/A"), ("ann@y.org", "Ann", "1 Local", "Mailton", "TBD", "N/A")]


def test_unknown_ethnicity_drops_student(spark):
    src = _student(spark, person_details=[{"person_id": 1, "ethnicity_code": None}])
    assert student.student_table_maintain(src, "202630").count() == 0


def test_student_feed_bytes(spark, scratch_dir):
    src = _student(spark)
    table = student.student_table_maintain(src, "202630")
    version = student.write_student_feed(table, scratch_dir + "/feed")
    text = read_feed_text(spark, version)
    header, line, rest = text.split("\r\n")
    assert header == student.STUDENT_FEED_HEADER and rest == ""
    assert line == ('"P1","Ann","A"B C","F","1990-02-03","Group One","n1","","null","N/A","N/A","TBD","BA-XT",'
                    '"BA in X","No LL, MA, or PM address in Banner","null","","",""')


def test_clean_field_token_before_trim(spark):
    from pyspark.sql import functions as F
    from rosterflow.functions.columns import clean_field
    df = spark.createDataFrame([(None,), ("   ",), (" a,b ",)], "v string")
    got = [r[0] for r in df.select(clean_field("v", drop_commas=True, null_token="null")).collect()]
    assert got == ["null", "", "a b"]


def test_staff_feed_bytes_and_empty_feed(spark, scratch_dir):
    src = _one_person(spark, person_names=[name(1, "P1", middle=None)])
    version = staff.write_staff_feed(staff.staff_extract_table(src, AS_OF, "202630"), scratch_dir + "/a")
    header, line, rest = read_feed_text(spark, version).split("\r\n")
    assert header == staff.STAFF_FEED_HEADER and rest == ""
    assert line.count("\t") == 21 and line.split("\t")[3] == " "
    empty = staff.staff_extract_table(sources(spark), AS_OF, "202630")
    version = staff.write_staff_feed(empty, scratch_dir + "/b")
    assert read_feed_text(spark, version) == staff.STAFF_FEED_HEADER + "\r\n"
    version = staff.write_staff_feed(empty, scratch_dir + "/c", single_file=True)
    assert read_feed_text(spark, version) == staff.STAFF_FEED_HEADER + "\r\n"


def test_term_resolution_needs_exactly_one_term(spark):
    none = sources(spark, code_values=[c for c in BASE_CODES if c["code_type"] != "TERM"])
    two = sources(spark, code_values=BASE_CODES + [dict(BASE_CODES[-1], code="202631")])
    for src in (none, two):
        with pytest.raises(student.TermResolutionError):
            student.resolve_term(src, None, "2026-10-01 00:00:00")
    assert student.resolve_term(sources(spark), None, "2026-10-01 00:00:00") == "202630"


def test_guard_survives_column_pruning(spark):
    emails = [{"person_id": 1, "channel": "EMAIL", "type_code": "WORK", "preferred_ind": "Y", "email_address": a}
              for a in ("a@x", "b@x")]
    table = staff.staff_extract_table(_one_person(spark, contact_points=emails))
    with pytest.raises(Exception, match="strict lookup"):
        table.count()
    with pytest.raises(Exception, match="strict lookup"):
        table.select("department").distinct().collect()


def test_curriculum_text_key_order(spark):
    cur = [{"person_id": 1, "seq": s, "program": "BA-XT", "status": "ACTIVE", "activity_ts": ts("2026-01-01")}
           for s in (9, 10)]
    src = sources(spark, curricula=cur)
    assert rows(student.student_current_curriculum(src), "seq") == [(10,)]
    assert rows(student.student_current_curriculum(src, text_key=True), "seq") == [(9,)]


def test_student_feed_escape(spark):
    table = student.student_table_maintain(_student(spark), "202630")
    (plain,) = student.student_extract_file(table).collect()
    (escaped,) = student.student_extract_file(table, escape=True).collect()
    assert '"A"B C"' in plain.line and '"A""B C"' in escaped.line


def test_escaped_feed_lines_are_these(spark):
    values = {"last_name": "Back\\slash", "first_name": "Tab\there", "title": "Line\nfeed\r", "email": "plain"}
    row = spark.createDataFrame([tuple(values.get(c) for c in staff.EXTRACT_COLUMNS)], ", ".join(f"{c} string" for c in staff.EXTRACT_COLUMNS))
    [line] = staff.staff_extract_file(row, escape=True).collect()
    assert line.line == "\tBack\\\\slash\tTab\\there\t\tplain\tLine\\nfeed\\r" + "\t" * 16
