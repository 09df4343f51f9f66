"""A refreshed staff roster equals a full build, whatever made people change; the people are made up."""

from __future__ import annotations

import pytest

from conftest import data_dir
from rosterflow.plans import staff, staff_refresh
from rosterflow.sources.tables import Sources
from tables import BASE_CODES, contract, job, name, sources, ts

T0, T1, T2 = "2026-09-01 00:00:00", "2026-10-01 00:00:00", "2026-11-01 00:00:00"


def full(src, t):
    return sorted(map(str, staff.staff_extract_table(staff_refresh.known_at(src, t), t).collect()))


def refreshed(src, out, t0, t1):
    return sorted(map(str, staff_refresh.staff_extract_refresh(src, out, t0, t1).collect()))


def email(pid, address, entered):
    return {"person_id": pid, "channel": "EMAIL", "type_code": "WORK", "status": "A", "preferred_ind": "Y", "email_address": address, "activity_ts": ts(entered)}


def people(spark, **changes):
    """Persons 1 to 9 with a job each; ``changes`` replaces or adds tables."""
    ids = range(1, 10)
    tables = {"job_records": [job(i, "2020-01-01", org="D2" if i == 8 else "D1") for i in ids], "job_contracts": [contract(i) for i in ids],
              "person_names": [name(i, f"P{i}") for i in ids],
              "person_details": [{"person_id": i, "net_id": f"n{i}", "employee_status": "A"} for i in ids],
              "code_values": [*BASE_CODES, {"code_type": "ORG", "code": "D2", "description": "Old title", "valid_from": ts("2000-01-01"), "valid_to": ts("2026-09-10")},
                              {"code_type": "ORG", "code": "D2", "description": "New title", "valid_from": ts("2026-09-10"), "valid_to": ts("2099-12-31")}]}
    return sources(spark, **{**tables, **changes})


def test_every_kind_of_change_is_noticed(spark, scratch_dir):
    """Each person changes in another way: 8 by a department's title alone, the others as commented."""
    begins = {**job(1, "2026-09-15", title="Head"), "activity_ts": ts("2026-01-01")}  # 1: a job known before begins
    net_ids = {2: "leaves", 3: "leaves", 4: "joins", 5: "joins"}  # 3 and 5 are secondary, behind 2 and 4
    contracts = [contract(2, end="2026-09-20"), contract(3, "S"), contract(5, "S"), contract(9, end="2026-09-20")]  # 2 leaves the primary tier, 9 the roster
    src = people(
        spark, job_records=[*(job(i, "2026-09-20" if i == 4 else "2020-01-01", org="D2" if i == 8 else "D1") for i in range(1, 10)), begins],  # 4 joins it
        job_contracts=[*contracts, *(contract(i) for i in (1, 4, 6, 7, 8))],
        person_details=[{"person_id": i, "net_id": net_ids.get(i, f"n{i}"), "employee_status": "A"} for i in range(1, 10)],
        person_names=[*(name(i, f"P{i}") for i in range(1, 10)), name(50, "P6")],  # 50 is not on the roster but shares the public id of 6
        contact_points=[email(50, "new@x.example", "2026-09-20"), email(7, "late@x.example", "2026-09-02")])
    before, want = full(src, T0), full(src, T1)
    assert not set(before) & set(want) and len(want) == 6
    assert refreshed(src, scratch_dir, T0, T1) == want


def test_steps_equal_one_refresh_and_few_people_are_recomputed(spark, scratch_dir, monkeypatch):
    src = Sources(spark, data_dir("sf0.001"))
    sizes, keep = [], staff_refresh.materialize
    monkeypatch.setattr(staff_refresh, "materialize", lambda df: (stored := keep(df), sizes.append(stored.count()))[0])
    refreshed(src, f"{scratch_dir}/a", T0, T1)
    assert refreshed(src, f"{scratch_dir}/a", T1, T2) == refreshed(src, f"{scratch_dir}/b", T0, T2) == full(src, T2)
    assert max(sizes) < src.person_details.count() / 2


def test_rows_corrected_without_a_time_are_noticed(spark, scratch_dir):
    refreshed(people(spark), scratch_dir, T0, T1)
    details = [{"person_id": i, "net_id": "changed" if i == 4 else f"n{i}", "employee_status": "T" if i == 5 else "A"} for i in range(1, 10)]
    src = people(spark, person_details=details)
    assert refreshed(src, scratch_dir, T1, T2) == full(src, T2)


def test_a_conflict_stops_the_refresh(spark, scratch_dir):
    src = people(spark, contact_points=[email(5, "one@x.example", "2026-08-01"), email(5, "two@x.example", "2026-09-02")])
    with pytest.raises(Exception, match="strict lookup"):
        refreshed(src, scratch_dir, T0, T1)
