"""Jobs about people and the masked copy, against plain versions of the same rules."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from rosterflow.plans import audit, masking, people
from rosterflow.session import materialize
from rosterflow.sources.schemas import SCHEMAS
from rosterflow.sources.sinks import find_run, read_output
from rosterflow.sources.tables import Sources
from tables import day, name, sources, ts

SCALES = ["sf0.001", "odd"]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain_lookalikes(src: Sources, max_edits: int) -> dict:
    group = {r.person_id: r.group_id for r in audit.person_duplicate_groups(src).collect()}
    born = {r.person_id: r.birth_date for r in src.person_details.collect()}
    names, dates = defaultdict(set), defaultdict(set)
    for r in src.person_names.collect():
        last, first = ((part or "").lower().strip(" ") for part in (r.last_name, r.first_name))
        if last and first and born.get(r.person_id):
            names[r.person_id].add(f"{last} {first}")
            dates[born[r.person_id]].add(r.person_id)
    found = {}
    for date, ids in dates.items():
        for a, b in combinations(sorted(ids), 2):
            least = min(_edits(x, y) for x in names[a] for y in names[b])
            if least <= max_edits and group.get(a, a) != group.get(b, b):
                found[a, b] = (date, least)
    return found


def _lookalikes(src: Sources, **options) -> dict:
    rows = people.person_lookalikes(src, **options).collect()
    found = {(r.person_id_1, r.person_id_2): (r.birth_date, r.edits) for r in rows}
    assert len(found) == len(rows)
    return found


def test_lookalikes_on_one_shared_birth_date(spark):
    # Made-up persons: all born on one day, with names that differ by little, by accents or only beyond the keyed length.
    long = "Abcdefgh" * 10
    given = [("Doe", "Ann"), (" DOE", "ann "), ("Dö", "Ann"), ("Do", "Anna"), ("Roe", "Anne"), ("D", "A"), ("", "Ann"), (None, "Ann"), ("  ", "Ann"),
             (long, "Bo"), (long, "Boa"), ("x" + long, "Bo"), (long[1:], "Bob"), ("Eod", "Ann"), ("Łoe", "Ann"), ("E", "B"), ("Doe", "Ann"), ("Doe", "Ann")]
    rows = [name(i, f"P{i}", last, first) for i, (last, first) in enumerate(given)] + [name(5, "P5", "Doe", "Anne")]
    rows += [name(17, "P16")]  # shares an id with person 16
    details = [{"person_id": i, "birth_date": day("1900-01-01")} for i in range(len(given))]
    src = sources(spark, person_names=rows, person_details=details)
    for max_edits in (0, 1, 2, 3):
        want = _plain_lookalikes(src, max_edits)
        assert want and _lookalikes(src, max_edits=max_edits) == want
    assert (16, 17) not in want and (0, 16) in want


@pytest.mark.parametrize("crowded", [0, 5000])
def test_similar_names_are_all_found(spark, monkeypatch, crowded):
    # Made-up names of few letters, so that many are alike, on a day that counts as crowded or not.
    monkeypatch.setattr(people, "CROWDED_DATE", crowded)
    rng = random.Random(5)
    texts = sorted({"".join(rng.choices("abö ", k=rng.randint(1, 11))) for _ in range(250)})
    names = spark.createDataFrame([(day("1900-01-01"), t) for t in texts] + [(day("1900-01-02"), texts[0])], "birth_date date, name string")
    for max_edits in (0, 1, 2, 3):
        rows = [(r.name_1, r.name_2, r.edits) for r in people.similar_names(names, max_edits).collect()]
        want = {(a, b, e) for a, b in combinations(texts, 2) if (e := _edits(a, b)) <= max_edits}
        assert len(rows) == len(set(rows)) and set(rows) == want


def test_lookalikes_send_no_growing_table_through_the_driver(spark, scratch_dir):
    # Made-up persons whose birth dates take little room in a file: a broadcast would be planned by that size.
    ids = spark.range(50_000).select(F.col("id").alias("person_id"))
    filled = {"person_names": {"last_name": F.hex(F.xxhash64("person_id")), "first_name": F.lit("Ann")},
              "person_details": {"birth_date": F.date_add(F.lit("1950-01-01").cast("date"), (F.col("person_id") % 9000).cast("int"))}, "contact_points": {}}
    for table, values in filled.items():
        columns = [F.col("person_id") if f.name == "person_id" else values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields]
        ids.select(*columns).write.parquet(f"{scratch_dir}/{table}.parquet")
    stored = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(people, "materialize", lambda df: stored.append(df) or materialize(df))
        assert people.person_lookalikes(Sources(spark, scratch_dir)).count() == 0
    plan = stored[0]._jdf.queryExecution().sparkPlan().toString().splitlines()
    joins = [line.strip(" :+-").split()[0] for line in plan if "Join" in line and line.count("[person_id#") == 2]
    assert joins == ["SortMergeJoin", "SortMergeJoin"]  # with the groups of known duplicates and the birth dates


@pytest.mark.parametrize("scale", SCALES)
def test_lookalikes(spark, scale):
    src = Sources(spark, data_dir(scale))
    assert _lookalikes(src) == _plain_lookalikes(src, 2)


def _plain_masters(src: Sources) -> set:
    group = {r.person_id: r.group_id for r in audit.person_duplicate_groups(src).collect()}
    tables = {t: [{k: None if v == "" else v for k, v in r.asDict().items()} for r in src.table(t).collect()]
              for t in ("person_names", "person_details", "contact_points")}
    members, names, details, contacts = (defaultdict(set) for _ in range(4))
    for t, rows in tables.items():
        for r in rows:
            human = group.get(r["person_id"], r["person_id"])
            members[human].add(r["person_id"])
            if t == "person_names" and r["change_ind"] is None:
                names[human].add((r["activity_ts"], tuple(r[c] for c in ("public_id", "last_name", "first_name", "middle_name"))))
            elif t == "person_details":
                for c in ("net_id", "birth_date"):
                    if r[c] is not None:
                        details[human, c].add((r["person_id"], r[c]))
            elif t == "contact_points":
                address = (r["email_address"] or "").lower().strip(" ")
                if r["channel"] == "EMAIL" and r["status"] == "A" and r["preferred_ind"] == "Y" and address:
                    contacts[human, "EMAIL"].add((r["activity_ts"], address))
                elif r["channel"] == "PHONE" and r["status"] is None:
                    number = r["number"] or ""
                    contacts[human, r["type_code"]].add((r["activity_ts"], f"{r['area']}-{number[:3]}-{number[3:7]}" if r["area"] else "N/A"))

    def latest(found):
        top = max((when or ts("9999-01-01") for when, _ in found), default=None)
        return min(value for when, value in found if (when or ts("9999-01-01")) == top) if found else None

    def of_name(found):
        top = max((when for when, _ in found), default=None)
        return min((v for when, v in found if when == top), key=lambda v: [(x is None, x or "") for x in v]) if found else (None,) * 4

    return {(human, len(ids), *of_name(names[human]), *[min(details[human, c], default=(0, None))[1] for c in ("net_id", "birth_date")],
             *[latest(contacts[human, kind]) for kind in ("EMAIL", "MA", "CEL")]) for human, ids in members.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_master_records(spark, scale, scratch_dir):
    src = Sources(spark, data_dir(scale))
    got = [tuple(r) for r in people.person_master_records(src, scratch_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_masters(src)
    masters = read_output(spark, scratch_dir, "person_masters", find_run(spark, scratch_dir)).collect()
    assert len(masters) == len({r.person_id for r in masters}) == sum(r[1] for r in got)
    assert {r.master_id for r in masters} == {r[0] for r in got}


def test_masking_depends_on_the_secret_alone(spark):
    rows = sources(spark, person_names=[name(1, "P1"), name(2, "P2", " ", "")]).person_names
    first, again, other = ([tuple(r) for r in masking.masked_table(rows, secret).collect()] for secret in ("one", "one", "two"))
    assert first == again and not {r[:2] for r in first} & {r[:2] for r in other}
    assert [r[2:4] for r in first][1] == (" ", "") and first[0][2] == first[0][2].strip() != "Doe"


def test_people_jobs_accept_empty_tables(spark, scratch_dir):
    src = sources(spark)
    assert people.emergency_notification_list(src).count() == people.person_lookalikes(src).count() == audit.broken_references(src).count() == 0
    assert people.person_master_records(src, scratch_dir).count() == 0
