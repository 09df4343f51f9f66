"""Small made-up source tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from rosterflow.sources.schemas import SCHEMAS
from rosterflow.sources.tables import Sources


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


# Code table used by most cases: one valid org unit, ethnicity and programme codes, terms.
BASE_CODES = [
    {"code_type": "ORG", "code": "D1", "description": "Dept One", "valid_from": ts("2000-01-01"), "valid_to": ts("2099-12-31")},
    {"code_type": "ETHN", "code": "E1", "description": "Group One"},
    {"code_type": "PROGRAM", "code": "BA-XT", "description": "BA in X"},
    {"code_type": "PROGRAM", "code": "BA-YT", "description": None},
    {"code_type": "TERM", "code": "202630", "description": "Fall", "valid_from": ts("2026-08-20"), "valid_to": ts("2027-01-08")},
]


def sources(spark, **tables) -> Sources:
    """Sources over made-up rows; unspecified tables are empty, missing columns NULL."""
    frames = {}
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, BASE_CODES if name == "code_values" else [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return Sources.from_frames(spark, frames)


def job(pid, eff, status="A", cls="FA", pos="J1", suffix="00", title="Clerk", org="D1"):
    return {"person_id": pid, "position": pos, "suffix": suffix, "effective_ts": ts(eff), "status": status,
            "title": title, "org_code": org, "employee_class": cls, "activity_ts": ts(eff)}


def contract(pid, ctype="P", end=None, pos="J1", suffix="00"):
    return {"person_id": pid, "position": pos, "suffix": suffix, "contract_type": ctype,
            "begin_ts": ts("2000-01-01"), "end_ts": ts(end) if end else None}


def name(pid, public_id, last="Doe", first="Ann", middle=None, change=None):
    return {"person_id": pid, "public_id": public_id, "last_name": last, "first_name": first, "middle_name": middle,
            "change_ind": change, "activity_ts": ts("2020-01-01")}
