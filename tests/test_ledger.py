"""Token ledger plans against a literal sequential replay of the call log."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from ledger_replay_model import lifetimes, replay
from rosterflow.plans import ledger as L
from rosterflow.sources.schemas import SCHEMAS
from rosterflow.sources.tables import Sources

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _ledger_map(df):
    return {r.call_id: (r.state_code, r.entered_ts, r.access_token, r.expires_ts) for r in df.collect()}


def _model_map(led):
    return {k: (v["state_code"], v["entered_ts"], v["access_token"], v["expires_ts"]) for k, v in led.items()}


def _check_all(src, calls):
    led, checks, assigns, reads = replay(calls)
    assert _ledger_map(L.auth_ledger_replay(src)) == _model_map(led)
    assert {r.call_id: (r.state_code, r.result) for r in L.auth_state_checks(src).collect()} == checks
    assert {r.call_id: (r.assigned, r.target_call_id, r.expires_ts)
            for r in L.auth_token_assignments(src).collect()} == assigns
    assert {r.call_id: r.token for r in L.auth_active_token_reads(src).collect()} == reads


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_matches_replay(spark, scale):
    src = Sources(spark, data_dir(scale))
    calls = [r.asDict() for r in src.auth_calls.collect()]
    _check_all(src, calls)
    as_of = dt.datetime(2026, 10, 1)
    led, _, _, _ = replay(calls, until=as_of)
    assert _ledger_map(L.auth_ledger_as_of(src)) == _model_map(led)


def _calls_frame(spark, rows):
    return Sources.from_frames(spark, {"auth_calls": spark.createDataFrame(rows, SCHEMAS["auth_calls"])})


def _at(**kw):
    return T0 + dt.timedelta(**kw)


def test_handmade_ledger_cases(spark):
    # Made-up calls covering retries, purges at the 30-day edge, ties and blanks.
    rows = [
        (1, _at(), "STATE", "aaa", None),
        (2, _at(minutes=1), "CHECK", "aaa", None),            # Valid: one pending row
        (3, _at(minutes=2), "STATE", "aaa", None),            # a retry: two pending rows
        (4, _at(minutes=3), "CHECK", "aaa", None),            # Invalid
        (5, _at(minutes=4), "TOKEN", "aaa", "tok-5"),         # two pending: nothing attached
        (6, _at(days=30, minutes=1), "TOKEN", "zzz", "x"),     # purges rows 1 (entered 30 days + 1 min before)
        (7, _at(days=30, minutes=2), "CHECK", "aaa", None),    # row 3 entered exactly 30 days before: kept, Valid
        (8, _at(days=30, minutes=2), "TOKEN", "aaa", "tok-8"),  # attaches to row 3
        (9, _at(days=30, minutes=2), "ACTIVE", None, None),     # same instant, larger id: sees tok-8
        (10, _at(days=30, minutes=2), "TOKEN", "aaa", "tok-10"),  # same instant: nothing pending any more
        (11, _at(days=31), "STATE", "", None),                 # empty code: no row
        (12, _at(days=31), "CHECK", None, None),               # Invalid
        (13, _at(days=30, minutes=2, seconds=85_535), "ACTIVE", None, None),  # a second before expiry
        (14, _at(days=30, minutes=2, seconds=85_536), "ACTIVE", None, None),  # exactly at expiry: NoActive
        (15, _at(days=31, minutes=5), "TOKEN", "aaa", ""),     # empty token: purge only
        (8, _at(days=30, minutes=2), "TOKEN", "aaa", "tok-8"),  # delivered twice
        (16, _at(days=40), "BOGUS", "aaa", None),
    ]
    src = _calls_frame(spark, rows)
    calls = [dict(zip(SCHEMAS["auth_calls"].fieldNames(), r)) for r in rows]
    _check_all(src, calls)
    checks = {r.call_id: r.result for r in L.auth_state_checks(src).collect()}
    assert checks == {2: "Valid", 4: "Invalid", 7: "Valid", 12: "Invalid"}
    reads = {r.call_id: r.token for r in L.auth_active_token_reads(src).collect()}
    assert reads[9] == "tok-8" and reads[13] == "tok-8" and reads[14] == "NoActive"
    q = {r.call_id: r.problem for r in L.auth_call_quarantine(src).collect()}
    assert q == {11: "no_state_code", 12: "no_state_code", 15: "no_token", 16: "unknown_kind"}


def test_retention_is_idempotent(spark):
    src = Sources(spark, data_dir("sf0.01"))
    once = L.auth_ledger_retention(src)
    twice = L.retain(once, L.RETENTION_AS_OF)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    cutoff = dt.datetime(2026, 11, 15) - dt.timedelta(days=30)
    assert all(r.entered_ts >= cutoff for r in once.collect())


def test_hot_state_codes_split_into_chunks(spark):
    """A code with calls on many days is scanned day by day; what is carried over must complete it."""
    src = Sources(spark, data_dir("odd"))
    calls = [r.asDict() for r in src.auth_calls.collect()]
    # Made-up retries: one state code registered and tokened many times over the whole period.
    hot = [dict(c, call_id=10_000_000 + i, state_code="hot-code", call_kind=("STATE" if i % 3 else "TOKEN"),
                access_token=(None if i % 3 else f"t{i}")) for i, c in enumerate(calls)]
    frame = spark.createDataFrame([tuple(c[f] for f in SCHEMAS["auth_calls"].fieldNames()) for c in calls + hot],
                                  SCHEMAS["auth_calls"])
    model = L.LedgerModel(L.ledger_calls(Sources.from_frames(spark, {"auth_calls": frame})))
    led, checks, assigns, reads = replay(calls + hot)
    assert _ledger_map(model.ledger()) == _model_map(led)
    assert {r.call_id: (r.state_code, r.result) for r in model.state_checks().collect()} == checks
    assert {r.call_id: (r.assigned, r.target_call_id, r.expires_ts) for r in model.token_assignments().collect()} == assigns
    assert {r.call_id: r.token for r in model.active_token_reads().collect()} == reads


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_applied_batches_equal_a_whole_replay(spark, scale, scratch_dir):
    src = Sources(spark, data_dir(scale))
    calls = [r.asDict() for r in src.auth_calls.collect()]
    want = _model_map(replay(calls, until=dt.datetime(2026, 10, 1))[0])
    assert _ledger_map(L.auth_ledger_apply_calls(src, scratch_dir)) == want
    assert _ledger_map(L.auth_ledger_apply_calls(src, scratch_dir, t0="2026-05-01 00:00:00")) == want
    pending = {}
    for code, _, token, _ in want.values():
        n, free = pending.get(code, (0, 0))
        pending[code] = (n + 1, free + (token is None))
    assert {r.state_code: (r.n_rows, r.pending) for r in L.auth_pending_counts(src).collect()} == pending
    later = _model_map(replay(calls, until=dt.datetime(2026, 11, 15))[0])
    kept = {k: v for k, v in later.items() if v[1] >= dt.datetime(2026, 10, 16)}
    assert _ledger_map(L.auth_ledger_retention(src)) == kept


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_token_lifetimes_match_replay(spark, scale):
    src = Sources(spark, data_dir(scale))
    calls = [r.asDict() for r in src.auth_calls.collect()]
    got = {r.call_id: (r.state_code, r.assigned_by, r.assigned_ts, r.expires_ts, r.purged_ts, r.purged_before_expiry)
           for r in L.auth_token_lifetimes(src).collect()}
    assert got == lifetimes(calls)


def test_snapshot_operations(spark):
    # Made-up ledger rows and calls for the one-kind-at-a-time operations.
    schema = "call_id long, state_code string, entered_ts timestamp_ntz, access_token string, expires_ts timestamp_ntz"
    ledger = spark.createDataFrame([(1, "a", _at(), None, None), (2, "b", _at(), None, None),
                                    (3, "b", _at(minutes=1), None, None)], schema)
    reqs = spark.createDataFrame([(4, "c", _at(minutes=2)), (5, "", _at(minutes=2)), (6, None, _at(minutes=2))],
                                 "call_id long, state_code string, entered_ts timestamp_ntz")
    ledger = L.register_states(ledger, reqs)
    assert sorted(r.call_id for r in ledger.collect()) == [1, 2, 3, 4]
    probes = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "state_code string")
    assert sorted((str(r.state_code), r.result) for r in L.validate_states(ledger, probes).collect()) == [
        ("None", "Invalid"), ("a", "Valid"), ("b", "Invalid"), ("z", "Invalid")]
    grants = spark.createDataFrame([("a", "late", _at(minutes=9)), ("a", "first", _at(minutes=5)),
                                    ("b", "t", _at(minutes=5)), ("c", None, _at(minutes=5))],
                                   "state_code string, access_token string, grant_ts timestamp_ntz")
    after = {r.call_id: (r.access_token, r.expires_ts) for r in L.assign_tokens(ledger, grants).collect()}
    assert after[1] == ("first", _at(minutes=5, seconds=85_536))
    assert after[2] == (None, None) and after[3] == (None, None) and after[4] == (None, None)
    nxt = L.assign_tokens(ledger, grants)
    assert L.active_token(nxt, str(_at(minutes=6))).collect()[0].token == "first"
    assert L.active_token(nxt, str(_at(minutes=5, seconds=85_536))).collect()[0].token == "NoActive"
