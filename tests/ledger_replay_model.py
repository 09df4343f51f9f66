"""A literal, sequential replay of the token ledger rules, for checking the Spark plans."""

from __future__ import annotations

import datetime as dt

RETENTION = dt.timedelta(days=30)
TTL = dt.timedelta(seconds=85_536)


def _blank(v):
    return None if v == "" else v


def replay(calls, until=None):
    """Apply calls one at a time; return (ledger rows, checks, assignments, reads) as dicts by call_id."""
    by_id = {}
    for c in calls:
        by_id.setdefault(c["call_id"], c)
    ordered = sorted(by_id.values(), key=lambda c: (c["call_ts"], c["call_id"]))
    if until is not None:
        ordered = [c for c in ordered if c["call_ts"] <= until]
    ledger = {}
    purged = {}
    checks, assigns, reads = {}, {}, {}
    for c in ordered:
        kind, ts, cid = c["call_kind"], c["call_ts"], c["call_id"]
        code, token = _blank(c["state_code"]), _blank(c["access_token"])
        if kind == "STATE" and code is not None:
            ledger[cid] = {"state_code": code, "entered_ts": ts, "access_token": None, "expires_ts": None}
        elif kind == "TOKEN":
            for rid in [r for r, row in ledger.items() if row["entered_ts"] < ts - RETENTION]:
                purged[rid] = (ledger.pop(rid), ts)
            result = (False, None, None)
            if code is not None and token is not None:
                pending = [r for r, row in ledger.items() if row["state_code"] == code and row["access_token"] is None]
                if len(pending) == 1:
                    row = ledger[pending[0]]
                    row["access_token"], row["expires_ts"] = token, ts + TTL
                    result = (True, pending[0], row["expires_ts"])
            assigns[cid] = result
        elif kind == "CHECK":
            n = 0 if code is None else sum(
                1 for row in ledger.values() if row["state_code"] == code and row["access_token"] is None)
            checks[cid] = (c["state_code"], "Valid" if n == 1 else "Invalid")
        elif kind == "ACTIVE":
            live = [(row["expires_ts"], row["access_token"]) for row in ledger.values()
                    if row["access_token"] is not None and row["expires_ts"] > ts]
            reads[cid] = max(live)[1] if live else "NoActive"
    replay.purged = purged
    return ledger, checks, assigns, reads


def lifetimes(calls):
    """Per attached token: (state_code, attaching call, attach time, expiry, purge time, purged before expiry)."""
    ledger, _, assigns, _ = replay(calls)
    rows = {rid: (row, None) for rid, row in ledger.items()}
    rows.update(replay.purged)
    out = {}
    for tok_id, (ok, rid, expires) in assigns.items():
        if ok:
            row, purged_ts = rows[rid]
            out[rid] = (row["state_code"], tok_id, expires - TTL, expires, purged_ts,
                        purged_ts is not None and purged_ts < expires)
    return out
