"""Token ledger rebuilt from its call log.

Calls (deduplicated by ``call_id``) apply in ``(call_ts, call_id)`` order
to a ledger that starts empty:

* ``STATE`` adds a pending row for its state code;
* ``TOKEN`` first purges every row entered more than 30 days before the
  call, then attaches its token to the code's pending row if exactly one
  is pending, expiring 0.99 day (85,536 s) after the call;
* ``CHECK`` answers Valid when exactly one pending row holds the code;
* ``ACTIVE`` reads the unexpired token with the latest expiry.

Replaying that order row by row would serialise the whole log.  Two
facts make it a set computation instead.  The purge cut-off only moves
forward, so the latest token call so far tells which rows are purged.  And a token attaches only
when exactly one row is pending, so per state code the pending rows are
always the rows registered since the last attachment that are not purged
yet.  With the code's rows numbered ``k = 1, 2, ...``, row ``k`` gets a
token exactly when the recurrence ``A_k = X_k or (Y_k and A_{k-1})``
holds, where ``Y_k`` says the first valid token call after row ``k``
(before row ``k+1``) finds it alive and ``X_k`` says some such call also
finds row ``k-1`` purged.  That recurrence is solved with two running
maxima per code.  Which token is active at a read is looked up
with :func:`rosterflow.operators.scan.greatest_in_force`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.columns import shift_seconds, ts_micros
from rosterflow.operators.scan import DAY, HOUR, greatest_in_force, running_max
from rosterflow.plans.common import DEFAULT_AS_OF, ts_lit
from rosterflow.session import materialize
from rosterflow.sources.sinks import Run, read_output, stored_start
from rosterflow.sources.tables import Sources

# Seconds a token stays valid (0.99 day).
TOKEN_TTL_SECONDS = 85_536
# Days a ledger row is kept before a token call purges it.
RETENTION_DAYS = 30
RETENTION_SECONDS = RETENTION_DAYS * 86_400
KINDS = ("STATE", "CHECK", "TOKEN", "ACTIVE")
NO_ACTIVE = "NoActive"
LEDGER_COLUMNS = ["call_id", "state_code", "entered_ts", "access_token", "expires_ts"]


def _before(ts_a: Column, id_a: Column, ts_b: Column, id_b: Column) -> Column:
    """Position ``(ts_a, id_a)`` comes strictly before ``(ts_b, id_b)``."""
    return (ts_a < ts_b) | ((ts_a == ts_b) & (id_a < id_b))


def ledger_calls(src: Sources, until: str | None = None) -> DataFrame:
    """The call log with one row per call_id; empty codes and tokens are NULL."""
    calls = src.auth_calls.dropDuplicates(["call_id"])
    if until is not None:
        calls = calls.where(F.col("call_ts") <= ts_lit(until))
    return calls.select("call_id", "call_ts", "call_kind", "state_code",
                        F.nullif("state_code", F.lit("")).alias("code"),
                        F.nullif("access_token", F.lit("")).alias("token"))


def retained(entered: Column, token_ts: Column) -> Column:
    """Whether a row entered at ``entered`` outlives a token call at ``token_ts`` (NULL: there was none)."""
    return token_ts.isNull() | (token_ts <= shift_seconds(entered, RETENTION_SECONDS))


def drop_purged(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """The rows that the token calls among ``calls`` leave: the latest of these calls decides."""
    latest = calls.where(F.col("call_kind") == "TOKEN").agg(F.max("call_ts")).scalar()
    return rows.where(retained(F.col("entered_ts"), latest))


class LedgerModel:
    """One replay: the call log, and each registered row with the token it got."""

    def __init__(self, calls: DataFrame):
        # Both feed several branches; storing them keeps the log from being read and deduplicated per branch.
        self.calls = materialize(calls)
        self.state_rows = materialize(self._state_rows())

    def _state_rows(self) -> DataFrame:
        """One row per registered state code, with whether and by whom it got a token.

        Rows and valid token calls of one code are ordered by position
        ``(ts, id)``.  A running maximum gives each row its predecessor, a
        second one gives each token call the row whose segment it falls in,
        and a third one solves the recurrence, so no step joins a code's
        rows with each other.
        """
        states = (self.calls.where((F.col("call_kind") == "STATE") & F.col("code").isNotNull())
                  .select("code", F.col("call_ts").alias("ts"), F.col("call_id").alias("id"),
                          F.struct(F.col("call_ts").alias("ts"), F.col("call_id").alias("id")).alias("pos")))
        rows = materialize(running_max(states, ["code"], ["ts", "id"], DAY, before={"prev": "pos"}))
        tokens = (self.calls.where((F.col("call_kind") == "TOKEN") & F.col("code").isNotNull()
                                   & F.col("token").isNotNull())
                  .select("code", F.col("call_ts").alias("ts"), F.col("call_id").alias("id"), "token"))
        marks = rows.select("code", "ts", "id", F.struct("pos", "prev").alias("_row"))
        placed = running_max(tokens.unionByName(marks, allowMissingColumns=True), ["code"], ["ts", "id"], DAY,
                             before={"_in": "_row"}).where(F.col("_row").isNull() & F.col("_in").isNotNull())

        # Valid token calls grouped by the row whose segment they fall in.
        call = F.struct("ts", "id", "token")
        prev_gone = F.col("_in.prev").isNull() | ~retained(F.col("_in.prev.ts"), F.col("ts"))
        witnesses = placed.groupBy("code", F.col("_in.pos").alias("pos")).agg(
            F.min(call).alias("first_call"), F.min(F.when(prev_gone, call)).alias("first_clear_call"))

        def in_time(witness: str) -> Column:
            return F.col(witness).isNotNull() & retained(F.col("ts"), F.col(f"{witness}.ts"))

        # A_k = X_k or (Y_k and A_{k-1}): row k is assigned when the latest X at or before it comes
        # after the latest failed Y at or before it; the same over earlier rows gives A_{k-1}.
        rows = (rows.join(witnesses, ["code", "pos"], "left")
                .withColumn("_x", F.when(in_time("first_clear_call"), F.col("pos")))
                .withColumn("_not_y", F.when(~in_time("first_call"), F.col("pos"))))
        rows = running_max(rows, ["code"], ["ts", "id"], DAY, up_to={"_last_x": "_x", "_last_not_y": "_not_y"},
                           before={"_prev_x": "_x", "_prev_not_y": "_not_y"})

        def holds(last_x: str, last_not_y: str) -> Column:
            return F.col(last_x).isNotNull() & (F.col(last_not_y).isNull() | (F.col(last_x) > F.col(last_not_y)))

        witness = F.when(holds("_last_x", "_last_not_y"), F.when(holds("_prev_x", "_prev_not_y"), F.col("first_call"))
                         .otherwise(F.col("first_clear_call")))
        return (rows.withColumn("by_call", witness)
                .select(F.col("id").alias("row_id"), "code", F.col("ts").alias("entered_ts"), "pos",
                        F.col("prev.ts").alias("prev_entered"), holds("_prev_x", "_prev_not_y").alias("prev_assigned"),
                        F.col("by_call").isNotNull().alias("assigned"), F.col("by_call.id").alias("assigned_by"),
                        F.col("by_call.ts").alias("assigned_ts"), F.col("by_call.token").alias("access_token"),
                        shift_seconds(F.col("by_call.ts"), TOKEN_TTL_SECONDS).alias("expires_ts")))

    def rows(self) -> DataFrame:
        """Every row ever registered, as a ledger row."""
        return self.state_rows.select(F.col("row_id").alias("call_id"), F.col("code").alias("state_code"), "entered_ts",
                                      "access_token", "expires_ts")

    def ledger(self) -> DataFrame:
        """Rows left after the last call: never purged, with their token if one was attached."""
        return drop_purged(self.rows(), self.calls)

    def token_assignments(self) -> DataFrame:
        """Per token call: whether it attached its token, to which row, and the expiry."""
        tok = self.calls.where(F.col("call_kind") == "TOKEN").select("call_id")
        hits = (self.state_rows.where(F.col("assigned"))
                .select(F.col("assigned_by").alias("call_id"), F.col("row_id").alias("target_call_id"), "expires_ts"))
        return (tok.join(hits, "call_id", "left")
                .select("call_id", F.col("target_call_id").isNotNull().alias("assigned"), "target_call_id",
                        "expires_ts"))

    def state_checks(self) -> DataFrame:
        """Per check call: Valid when exactly one pending row holds its code at that point.

        A row is purged by then if the latest token call before the check
        came more than the retention after the row.
        """
        calls = (self.calls.where(F.col("call_kind").isin("CHECK", "TOKEN"))
                 .select(F.col("call_ts").alias("ts"), F.col("call_id").alias("id"), "code", "state_code", "call_kind",
                         F.when(F.col("call_kind") == "TOKEN", F.col("call_ts")).alias("_token_ts")))
        checks = (running_max(calls, [], ["ts", "id"], HOUR, before={"purge_ts": "_token_ts"})
                  .where(F.col("call_kind") == "CHECK").select("ts", "id", "code", "state_code", "purge_ts"))
        marks = self.state_rows.select(
            "code", F.col("entered_ts").alias("ts"), F.col("row_id").alias("id"),
            F.struct("pos", "prev_entered", "prev_assigned", "assigned_ts", "assigned_by").alias("_row"))
        coded = checks.where(F.col("code").isNotNull()).unionByName(marks, allowMissingColumns=True)
        placed = running_max(coded, ["code"], ["ts", "id"], DAY, before={"_in": "_row"}).where(F.col("_row").isNull())
        row = F.col("_in")
        taken = row["assigned_ts"].isNotNull() & _before(row["assigned_ts"], row["assigned_by"], F.col("ts"), F.col("id"))
        alone = (row["prev_entered"].isNull() | row["prev_assigned"]
                 | ~retained(row["prev_entered"], F.col("purge_ts")))
        valid = row.isNotNull() & retained(row["pos"]["ts"], F.col("purge_ts")) & ~taken & alone
        answers = placed.select(F.col("id").alias("call_id"), "state_code",
                                F.when(valid, F.lit("Valid")).otherwise(F.lit("Invalid")).alias("result"))
        return answers.unionByName(checks.where(F.col("code").isNull())
                                   .select(F.col("id").alias("call_id"), "state_code", F.lit("Invalid").alias("result")))

    def assigned_rows(self) -> DataFrame:
        """Rows that got a token, with ``purged_at``: time and id of the token call that purged them, if any.

        That is the first token call later than the end of a row's
        retention.  Read backwards in time, it is the last one seen before
        the row's own end.
        """
        rows = (self.state_rows.where(F.col("assigned"))
                .withColumn("_x", -ts_micros(shift_seconds("entered_ts", RETENTION_SECONDS))).withColumn("_side", F.lit(0)))
        tokens = (self.calls.where(F.col("call_kind") == "TOKEN")
                  .select((-ts_micros("call_ts")).alias("_x"), F.lit(1).alias("_side"),
                          F.struct((-ts_micros("call_ts")).alias("x"), (-F.col("call_id")).alias("y"),
                                   F.col("call_ts").alias("ts"), F.col("call_id").alias("id")).alias("_call")))
        return (running_max(rows.unionByName(tokens, allowMissingColumns=True), [], ["_x", "_side"], HOUR,
                            before={"purged_at": "_call"})
                .where(F.col("_side") == 0).drop("_x", "_side", "_call"))

    def active_token_reads(self) -> DataFrame:
        """Per active-token read: the visible token with the latest expiry (then greatest token), else NoActive.

        A token is visible from just after the call that attached it until
        it expires or the first call that purges its row, whichever comes first.
        """
        reads = self.calls.where(F.col("call_kind") == "ACTIVE").select(F.struct(F.col("call_ts").alias("ts"), F.col("call_id").alias("id")).alias("at"))
        expiry = F.struct(F.col("expires_ts").alias("ts"), F.lit(-2 ** 63).alias("id"))
        purge = F.struct(F.col("purged_at.ts").alias("ts"), F.col("purged_at.id").alias("id"))
        spans = self.assigned_rows().select(
            F.struct(F.col("assigned_ts").alias("ts"), F.col("assigned_by").alias("id")).alias("from"),
            F.when(F.col("purged_at").isNotNull() & (purge < expiry), purge).otherwise(expiry).alias("to"),
            F.struct(F.col("expires_ts").alias("expires"), F.col("access_token").alias("token")).alias("value"))
        return greatest_in_force(reads, spans).select(F.col("at.id").alias("call_id"), F.coalesce("greatest.token", F.lit(NO_ACTIVE)).alias("token"))


# ---------------------------------------------------------------- operations on a ledger snapshot
#
# The replay above answers whole call logs.  These apply one kind of call, given as a table of
# requests, to a stored ledger snapshot (columns LEDGER_COLUMNS) and return the next snapshot or
# the answers, for callers that process calls in batches of one kind.


def register_states(ledger: DataFrame, requests: DataFrame, first_id: str = "call_id") -> DataFrame:
    """Add a pending row per request with a state code (``requests``: call_id, state_code, entered_ts)."""
    new = (requests.where(F.nullif("state_code", F.lit("")).isNotNull())
           .select(first_id, "state_code", "entered_ts",
                   F.lit(None).cast("string").alias("access_token"),
                   F.lit(None).cast("timestamp_ntz").alias("expires_ts")))
    return ledger.select(*LEDGER_COLUMNS).unionByName(new.withColumnRenamed(first_id, "call_id"))


def validate_states(ledger: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe (``state_code``): Valid when exactly one row without a token holds the code."""
    pending = (ledger.where(F.col("access_token").isNull()).groupBy("state_code")
               .agg(F.count(F.lit(1)).alias("_pending")))
    return (probes.join(pending, "state_code", "left")
            .select("state_code", F.when(F.nullif("state_code", F.lit("")).isNotNull() & (F.col("_pending") == 1),
                                         F.lit("Valid")).otherwise(F.lit("Invalid")).alias("result")))


def assign_tokens(ledger: DataFrame, grants: DataFrame, ttl_seconds: int = TOKEN_TTL_SECONDS) -> DataFrame:
    """Attach tokens (``grants``: state_code, access_token, grant_ts) to codes with exactly one pending row.

    Per code the earliest grant (then the smallest token) wins; grants with
    a NULL or empty code or token are ignored; several pending rows block
    the assignment.  Run :func:`retain` first to apply the purge.
    """
    g = (grants.where(F.nullif("state_code", F.lit("")).isNotNull() & F.nullif("access_token", F.lit("")).isNotNull())
         .groupBy("state_code").agg(F.min(F.struct("grant_ts", "access_token")).alias("_g")))
    pending = (ledger.where(F.col("access_token").isNull()).groupBy("state_code")
               .agg(F.count(F.lit(1)).alias("_pending")))
    take = g.join(pending, "state_code").where(F.col("_pending") == 1).select("state_code", "_g")
    joined = ledger.join(take, "state_code", "left")
    hit = F.col("_g").isNotNull() & F.col("access_token").isNull()
    return joined.select(
        "call_id", "state_code", "entered_ts",
        F.when(hit, F.col("_g.access_token")).otherwise(F.col("access_token")).alias("access_token"),
        F.when(hit, shift_seconds(F.col("_g.grant_ts"), ttl_seconds)).otherwise(F.col("expires_ts"))
        .alias("expires_ts"))


def active_token(ledger: DataFrame, as_of: str) -> DataFrame:
    """One row: the token expiring latest after ``as_of`` (then the greatest token), else NoActive."""
    live = ledger.where(F.col("access_token").isNotNull() & (F.col("expires_ts") > ts_lit(as_of)))
    best = live.agg(F.max(F.struct("expires_ts", "access_token")).alias("_b"))
    return best.select(F.coalesce(F.col("_b.access_token"), F.lit(NO_ACTIVE)).alias("token"))


def auth_token_lifetimes(src: Sources) -> DataFrame:
    """Every token attachment: the row, the attaching call, expiry, and whether a purge removed it first.

    ``purged_ts`` is the time of the token call that purged the row (NULL if
    it is still in the ledger); ``purged_before_expiry`` tells whether the
    token stopped being readable before it expired.
    """
    rows = LedgerModel(ledger_calls(src)).assigned_rows()
    purged_ts = F.col("purged_at.ts")
    return rows.select(F.col("row_id").alias("call_id"), F.col("code").alias("state_code"), "assigned_by",
                       "assigned_ts", "expires_ts", purged_ts.alias("purged_ts"),
                       F.coalesce(purged_ts < F.col("expires_ts"), F.lit(False)).alias("purged_before_expiry"))


def auth_ledger_replay(src: Sources) -> DataFrame:
    """The ledger after the whole call log."""
    return LedgerModel(ledger_calls(src)).ledger()


def auth_ledger_as_of(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The ledger after the calls with ``call_ts <= as_of``."""
    return LedgerModel(ledger_calls(src, until=as_of)).ledger()


def auth_pending_counts(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per state code at ``as_of``: ledger rows, and those still without a token."""
    return (auth_ledger_as_of(src, as_of).groupBy("state_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("access_token").isNull(), 1)).alias("pending")))


def retain(ledger: DataFrame, as_of: str, days: int = RETENTION_DAYS) -> DataFrame:
    """Drop rows entered strictly before ``as_of`` minus ``days``; idempotent."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(days=F.lit(days))
    return ledger.where(F.col("entered_ts").isNull() | (F.col("entered_ts") >= cutoff))


def apply_calls(ledger: DataFrame, calls: DataFrame) -> DataFrame:
    """The ledger after further ``calls`` (as from :func:`ledger_calls`), all later than those behind ``ledger``.

    Rows still without a token take part as if registered by these calls;
    rows with one can only be purged.
    """
    pending = F.col("access_token").isNull()
    waiting = ledger.where(pending).select("call_id", F.col("entered_ts").alias("call_ts"), F.lit("STATE").alias("call_kind"),
                                           "state_code", F.col("state_code").alias("code"), F.lit(None).cast("string").alias("token"))
    model = LedgerModel(waiting.unionByName(calls))
    return drop_purged(model.rows().unionByName(ledger.where(~pending).select(*LEDGER_COLUMNS)), model.calls)


def auth_ledger_apply_calls(src: Sources, ledger_root: str, t0: str = "2026-09-15 00:00:00",
                            t1: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply the calls in ``(t0, t1]`` to the ledger stored as of ``t0`` and publish the next ledger.

    The ledger of ``t0`` is the one that an earlier run published, whose calls
    are not read again.  Only where there is none is it built from the call log.
    """
    place, name = stored_start(src.spark, ledger_root, {"as_of": t0}, lambda run: run.table("ledger", auth_ledger_as_of(src, t0)))
    stored = read_output(src.spark, place, "ledger", name)
    calls = ledger_calls(src, until=t1).where(F.col("call_ts") > ts_lit(t0))
    with Run(src.spark, ledger_root, {"as_of": t1}) as run:
        return run.table("ledger", apply_calls(stored, calls))


RETENTION_AS_OF = "2026-11-15 00:00:00"


def auth_ledger_retention(src: Sources, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """The ledger at ``as_of`` with rows older than the retention period removed."""
    return retain(auth_ledger_as_of(src, as_of), as_of)


def auth_state_checks(src: Sources) -> DataFrame:
    """Every check call answered: Valid when exactly one pending row holds its code at that point, else Invalid."""
    return LedgerModel(ledger_calls(src)).state_checks()


def auth_token_assignments(src: Sources) -> DataFrame:
    """Every token call: whether it attached its token, to which registered row, and the expiry."""
    return LedgerModel(ledger_calls(src)).token_assignments()


def auth_active_token_reads(src: Sources) -> DataFrame:
    """Every active-token read: the unexpired visible token with the latest expiry, else NoActive."""
    return LedgerModel(ledger_calls(src)).active_token_reads()


def auth_call_quarantine(src: Sources) -> DataFrame:
    """Calls that can have no effect, with the first problem that applies."""
    calls = src.auth_calls.dropDuplicates(["call_id"])
    kind = F.col("call_kind")
    code_missing = F.nullif("state_code", F.lit("")).isNull()
    token_missing = F.nullif("access_token", F.lit("")).isNull()
    problem = (F.when(~kind.isin(*KINDS) | kind.isNull(), "unknown_kind")
               .when(kind.isin("STATE", "CHECK", "TOKEN") & code_missing, "no_state_code")
               .when((kind == "TOKEN") & token_missing, "no_token"))
    return (calls.select("call_id", "call_kind", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
