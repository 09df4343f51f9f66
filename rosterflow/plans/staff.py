"""Staff roster and the tab-separated staff feed.

The roster lists current job holders at a cut-off: each job's as-of
version must be active, of an allowed employee class, under an open
contract and in an organisation unit valid at the cut-off.  Primary
contracts form the first tier; secondary contracts add people whose
sign-on id is not already present.  Five strict lookups by public id add
contact details, and the result is rendered as a tab-separated feed.

Everything is one lazy plan per job; only the sinks trigger execution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.functions.columns import concat_present, concat_text, default_if_missing, recode_foreign_state
from rosterflow.operators.changes import changed_lines, changed_value_sets
from rosterflow.operators.combine import flag_exists, guard_unique, keep_matched
from rosterflow.operators.filters import from_term, not_among, rows_per_case, still_open, valid_at
from rosterflow.operators.temporal import keep_max, latest_with_default, snapshot_as_of
from rosterflow.plans.common import (DEFAULT_AS_OF, DEFAULT_TERM, current_name_rows, org_versions,
                                     public_id_links, ts_lit)
from rosterflow.sources.sinks import Run, read_table, write_feed
from rosterflow.sources.tables import Sources, blank_to_null

# Job statuses that count as active.
ACTIVE_JOB_STATUSES = ("A", "B")
# Employee classes kept off the staff roster.
EXCLUDED_EMPLOYEE_CLASSES = ("LR", "S1", "S2")
# Registration statuses that make a person count as registered.
REGISTERED_STATUSES = ("AU", "FL", "RE", "RW")
# Term that stands in for a missing student-record term when picking the latest record.
MISSING_TERM = "190010"
# Contract types of the two roster tiers.
PRIMARY, SECONDARY = "P", "S"

JOB_KEY = ["person_id", "position", "suffix"]
ROSTER_COLUMNS = ["net_id", "last_name", "first_name", "middle_name", "title", "department",
                  "public_id", "college", "hr_flag"]
EXTRACT_COLUMNS = ["net_id", "last_name", "first_name", "middle_name", "email", "title", "department",
                   "public_id", "home_line1", "home_line2", "home_city", "home_state", "home_postal",
                   "home_phone", "work_line1", "work_city", "work_state", "work_postal",
                   "emergency_name", "emergency_phone", "college", "hr_flag"]
# Header labels of the staff feed, in column order.
STAFF_FEED_LABELS = ["PERS_NET_ID", "LAST_NAME", "GIVEN_NAME", "MIDDLE_NAME", "PRIMARY_EMAIL", "TITLE",
                     "DEPARTMENT", "STUDENT_ID", "PERM_ADDR_LINE1", "PERM_ADDR_LINE2", "PERM_ADDR_CITY",
                     "PERM_ADDR_STATE", "PERM_ADDR_POSTAL", "PERM_ADDR_PHONE", "BILL_ADDR_LINE1",
                     "BILL_ADDR_CITY", "BILL_ADDR_STATE", "BILL_ADDR_POSTAL", "EMER_ADDR_NAME",
                     "EMER_ADDR_PHONE", "COLLEGE", "HR_CODE"]
STAFF_FEED_HEADER = "\t".join(STAFF_FEED_LABELS)


# ---------------------------------------------------------------- job rules

def job_snapshot_as_of(src: Sources, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each job's rows at its latest effective time not after ``as_of``; values as stored.

    Exact copies are counted map-side first and the distinct rows ranked,
    then each winner is repeated as often as it was stored, so a key made of
    a huge group of copies is not ranked row by row in one task.
    """
    cols = src.job_records.columns
    counted = src.job_records.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    top = snapshot_as_of(counted, JOB_KEY, "effective_ts", ts_lit(as_of))
    return (top.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
            .select(*cols))


def active_job_rows(src: Sources, as_of: str) -> DataFrame:
    """As-of job rows that are active and of an allowed employee class (empty strings as NULL)."""
    return snapshot_as_of(_distinct_jobs(src), JOB_KEY, "effective_ts", ts_lit(as_of), then=_allowed_job())


def _distinct_jobs(src: Sources) -> DataFrame:
    # Exact copies are collapsed (map-side) before ranking; the roster is distinct anyway.
    return blank_to_null(src.job_records.select(*JOB_KEY, "effective_ts", "status", "title", "org_code",
                                                "employee_class")).distinct()


def _allowed_job() -> Column:
    return F.col("status").isin(*ACTIVE_JOB_STATUSES) & not_among("employee_class", EXCLUDED_EMPLOYEE_CLASSES)


def open_contracts(src: Sources, as_of: str, types: Sequence[str]) -> DataFrame:
    """Distinct (job key, contract type) of contracts of ``types`` still open at ``as_of``."""
    c = blank_to_null(src.job_contracts.select(*JOB_KEY, "contract_type", "end_ts"))
    return (c.where(F.col("contract_type").isin(*types) & still_open("end_ts", ts_lit(as_of)))
            .select(*JOB_KEY, "contract_type").distinct())


def valid_orgs(src: Sources, as_of: str) -> DataFrame:
    """Distinct (org_code, department) of organisation versions valid at ``as_of``."""
    return org_versions(src).where(valid_at("valid_from", "valid_to", ts_lit(as_of))).select("org_code", "department").distinct()


def tier_jobs(src: Sources, as_of: str, types: Sequence[str]) -> DataFrame:
    """Active job rows joined to their open contracts of ``types`` and valid organisation units."""
    return (active_job_rows(src, as_of)
            .join(open_contracts(src, as_of, types), JOB_KEY, "inner")
            .join(valid_orgs(src, as_of), "org_code", "inner"))


def eligible_jobs(src: Sources, as_of: str, types: Sequence[str] = (PRIMARY, SECONDARY)) -> DataFrame:
    """Distinct (job key, department) of jobs eligible at ``as_of`` under a contract of ``types``."""
    return tier_jobs(src, as_of, types).select(*JOB_KEY, "department").distinct()


# ---------------------------------------------------------------- person attributes

def registered_people(src: Sources, term: str = DEFAULT_TERM) -> DataFrame:
    """Distinct ``person_id`` of people registered in ``term`` or later.

    Registrations are reduced to distinct persons map-side, so a person
    holding a large share of all registrations costs one row.
    """
    regs = from_term(src.registrations, "term", term).where(F.col("status").isin(*REGISTERED_STATUSES))
    return regs.select("person_id").distinct()


def staff_college(src: Sources, term: str = DEFAULT_TERM) -> DataFrame:
    """College of the latest student record of people registered in ``term`` or later."""
    records = blank_to_null(src.student_records.select("person_id", "term_eff", "college"))
    qualified = records.join(registered_people(src, term), "person_id", "left_semi")
    return _latest_colleges(qualified)


def _latest_colleges(records: DataFrame) -> DataFrame:
    latest = latest_with_default(records, "person_id", "term_eff", MISSING_TERM,
                                 tiebreak=[F.col("college").asc_nulls_last()])
    return latest.select("person_id", "college")


def staff_hr_flag(src: Sources) -> DataFrame:
    """Per job holder: ``Y`` with a current name row and an active employee record, else ``N``."""
    holders = src.job_records.select("person_id").distinct()
    active = src.person_details.where(F.col("employee_status") == F.lit("A"))
    return flag_exists(holders, keep_matched(current_name_rows(src), active, "person_id"), "person_id", "hr_flag")


def _with_person(jobs: DataFrame, src: Sources, colleges: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add name, ids, college and HR flag to job rows (all keyed by person_id; colleges by the columns ``also``, too)."""
    names = (current_name_rows(src).select("person_id", "public_id", "last_name", "first_name", "middle_name")
             .withColumn("_named", F.lit(True)))
    details = blank_to_null(src.person_details.select("person_id", "net_id", "employee_status"))
    return (jobs.join(names, "person_id", "left")
            .join(details, "person_id", "left")
            .join(colleges, ["person_id", *also], "left")
            .select(
                *also, "person_id", F.when(F.col("_named"), F.col("net_id")).alias("net_id"),
                "last_name", "first_name",
                default_if_missing("middle_name", " ").alias("middle_name"),
                "title", "department", "public_id", "college",
                F.when(F.col("_named") & (F.col("employee_status") == F.lit("A")), F.lit("Y"))
                .otherwise(F.lit("N")).alias("hr_flag"),
                "contract_type"))


def _tiers(src: Sources, as_of: str, term: str) -> DataFrame:
    """Both tiers in one plan: distinct roster rows per person, with their contract type."""
    jobs = tier_jobs(src, as_of, (PRIMARY, SECONDARY)).select("person_id", "title", "department", "contract_type")
    return _with_person(jobs, src, staff_college(src, term)).distinct()


def _tiers_marked(both: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Rows of both tiers flagged with whether their net id also holds a primary-tier row.

    One window over net id answers that for every row, so the roster needs
    no second pass over the tiers and no anti join.  Rows without a net id
    never match anything; they get a per-row salt in the window key so
    they spread over partitions instead of forming one large group.
    """
    salt = F.when(F.col("net_id").isNull(), F.xxhash64(*ROSTER_COLUMNS, "contract_type"))
    w = Window.partitionBy(*also, "net_id", salt)
    return both.withColumn("_net_id_in_primary",
                           F.max((F.col("contract_type") == PRIMARY).cast("int")).over(w) == 1)


def _is_addition() -> Column:
    return (F.col("contract_type") == SECONDARY) & (F.col("net_id").isNull() | ~F.col("_net_id_in_primary"))


def staff_primary_jobs(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM,
                       contract_type: str = PRIMARY) -> DataFrame:
    """Nine-column roster rows of jobs under an open contract of ``contract_type``."""
    jobs = tier_jobs(src, as_of, (contract_type,)).select("person_id", "title", "department", "contract_type")
    return _with_person(jobs, src, staff_college(src, term)).select(*ROSTER_COLUMNS).distinct()


def staff_secondary_additions(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM) -> DataFrame:
    """Secondary-tier rows whose net id is NULL or absent from the primary tier."""
    return _tiers_marked(_tiers(src, as_of, term)).where(_is_addition()).select(*ROSTER_COLUMNS).distinct()


def staff_roster_base(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM, by_person: bool = False) -> DataFrame:
    """Distinct union of the primary tier and the secondary additions; ``by_person`` keeps the rows of each ``person_id`` apart."""
    marked = _tiers_marked(_tiers(src, as_of, term))
    columns = ["person_id", *ROSTER_COLUMNS] if by_person else ROSTER_COLUMNS
    return marked.where((F.col("contract_type") == PRIMARY) | _is_addition()).select(*columns).distinct()


# ---------------------------------------------------------------- strict lookups by public id

def _by_public_id(per_person: DataFrame, src: Sources) -> DataFrame:
    return per_person.join(public_id_links(src), "person_id", "inner").drop("person_id")


def staff_preferred_email(src: Sources) -> DataFrame:
    """Distinct preferred email values per public id (status and type ignored, case kept)."""
    cp = blank_to_null(src.contact_points.select("person_id", "channel", "preferred_ind", "email_address"))
    emails = (cp.where((F.col("channel") == "EMAIL") & (F.col("preferred_ind") == "Y"))
              .select("person_id", F.col("email_address").alias("email")).distinct())
    return _by_public_id(emails, src).select("public_id", "email").distinct()


def staff_emergency_contact(src: Sources) -> DataFrame:
    """Greatest-priority emergency contacts per public id, as display name and phone text."""
    ec = blank_to_null(src.emergency_contacts.select("person_id", "priority", "last_name", "first_name",
                                                     "area", "number"))
    top = keep_max(ec.distinct(), "person_id", "priority").select("person_id", "last_name", "first_name", "area",
                                                                  "number")
    rows = _by_public_id(top.distinct(), src).distinct()
    return rows.select(
        "public_id",
        concat_text("last_name", F.lit(", "), "first_name").alias("emergency_name"),
        concat_present("area", "number").alias("emergency_phone"))


def staff_home_phone(src: Sources) -> DataFrame:
    """Primary phone tied to the latest mailing-address sequence, per public id; no fallback."""
    cp = blank_to_null(src.contact_points.select("person_id", "channel", "address_type", "address_seq",
                                                 "primary_ind", "area", "number"))
    ma = cp.where((F.col("channel") == "PHONE") & (F.col("address_type") == "MA")).distinct()
    top = keep_max(ma, "person_id", "address_seq", then=F.col("primary_ind") == "Y")
    rows = _by_public_id(top.select("person_id", "area", "number").distinct(), src).distinct()
    return rows.select("public_id", concat_present("area", "number").alias("home_phone"))


def _latest_active_address(src: Sources, address_type: str) -> DataFrame:
    pa = blank_to_null(src.postal_addresses.select("person_id", "address_type", "seq", "status", "line1",
                                                   "line2", "city", "state", "postal", "nation"))
    return keep_max(pa.where(F.col("address_type") == address_type).distinct(), "person_id", "seq",
                    then=F.col("status").isNull())


def staff_home_address(src: Sources) -> DataFrame:
    """Latest mailing address if still active, per public id; foreign provinces become ``FC``."""
    top = _latest_active_address(src, "MA").select(
        "person_id", F.col("line1").alias("home_line1"), F.col("line2").alias("home_line2"),
        F.col("city").alias("home_city"), recode_foreign_state("state", "nation").alias("home_state"),
        F.col("postal").alias("home_postal")).distinct()
    return _by_public_id(top, src).select("public_id", "home_line1", "home_line2", "home_city", "home_state",
                                          "home_postal").distinct()


def staff_work_address(src: Sources) -> DataFrame:
    """Latest office address if still active, per public id."""
    top = _latest_active_address(src, "EO").select(
        "person_id", F.col("line1").alias("work_line1"), F.col("city").alias("work_city"),
        F.col("state").alias("work_state"), F.col("postal").alias("work_postal")).distinct()
    return _by_public_id(top, src).select("public_id", "work_line1", "work_city", "work_state",
                                          "work_postal").distinct()


CONFLICT_MESSAGE = "staff roster: a strict lookup found several values for one roster public id"

# Roster columns that each of the five lookups fills.
_LOOKUP_COLUMNS = {
    "email": ["email"],
    "home_address": ["home_line1", "home_line2", "home_city", "home_state", "home_postal"],
    "home_phone": ["home_phone"],
    "work_address": ["work_line1", "work_city", "work_state", "work_postal"],
    "emergency_contact": ["emergency_name", "emergency_phone"],
}


def _texts(*values: str | Column) -> Column:
    return F.array(*[(F.col(v) if isinstance(v, str) else v).cast("string") for v in values])


def _lookup_candidates(src: Sources) -> DataFrame:
    """Rows that the five lookups choose from: person_id, lookup, rank, usable, stored, shown.

    Of a person's rows for a lookup, those of the greatest ``rank`` count, if
    ``usable``.  ``stored`` has the values that must agree, ``shown`` those of
    the roster's columns.  Each source table is read once.
    """
    cp = blank_to_null(src.contact_points.select("person_id", "channel", "preferred_ind", "email_address",
                                                 "address_type", "address_seq", "primary_ind", "area", "number"))
    email = (F.col("channel") == "EMAIL") & (F.col("preferred_ind") == "Y")
    phone = (F.col("channel") == "PHONE") & (F.col("address_type") == "MA")
    contacts = cp.where(email | phone).select(
        "person_id", F.when(email, "email").otherwise("home_phone").alias("lookup"),
        F.when(email, 0).otherwise(F.col("address_seq")).alias("rank"),
        (email | (F.col("primary_ind") == "Y")).alias("usable"),
        F.when(email, _texts("email_address")).otherwise(_texts("area", "number")).alias("stored"),
        F.when(email, _texts("email_address")).otherwise(_texts(concat_present("area", "number"))).alias("shown"))

    pa = blank_to_null(src.postal_addresses.select("person_id", "address_type", "seq", "status", "line1", "line2",
                                                   "city", "state", "postal", "nation"))
    home = F.col("address_type") == "MA"
    address = F.when(home, _texts("line1", "line2", "city", recode_foreign_state("state", "nation"), "postal")).otherwise(
        _texts("line1", "city", "state", "postal"))
    addresses = pa.where(F.col("address_type").isin("MA", "EO")).select(
        "person_id", F.when(home, "home_address").otherwise("work_address").alias("lookup"), F.col("seq").alias("rank"),
        F.col("status").isNull().alias("usable"), address.alias("stored"), address.alias("shown"))

    ec = blank_to_null(src.emergency_contacts.select("person_id", "priority", "last_name", "first_name", "area", "number"))
    emergency = ec.select(
        "person_id", F.lit("emergency_contact").alias("lookup"), F.col("priority").alias("rank"), F.lit(True).alias("usable"),
        _texts("last_name", "first_name", "area", "number").alias("stored"),
        _texts(concat_text("last_name", F.lit(", "), "first_name"), concat_present("area", "number")).alias("shown"))
    return (contacts.unionByName(addresses).unionByName(emergency).withColumn("usable", F.coalesce("usable", F.lit(False)))
            .where(F.col("person_id").isNotNull() & F.col("rank").isNotNull()))


def _wide_lookups(src: Sources) -> DataFrame:
    """One row per public id: per lookup, its number of rows (0, 1, or 2 for several) and the values of its first row.

    Rows are ordered by their roster columns, ascending with NULLs last.  Two
    rows differ exactly when the least and the greatest do, so one aggregation
    per person and one per public id tell all; both combine map-side.
    """
    order = F.struct(F.transform("shown", lambda v: F.struct(v.isNull().alias("missing"), v.alias("value"))).alias("shown"),
                     "stored")
    per_person = (_lookup_candidates(src).withColumn("row", order).groupBy("person_id", "lookup")
                  .agg(F.min(F.struct((-F.col("rank")).alias("rank"), (~F.col("usable")).alias("unusable"), "row")).alias("least"),
                       F.max(F.struct("rank", "usable", "row")).alias("greatest"))
                  .where("greatest.usable").select("person_id", "lookup", "least.row", F.col("greatest.row").alias("last")))
    aggs, columns = [], []
    for name, fields in _LOOKUP_COLUMNS.items():
        hit = F.col("lookup") == name
        aggs += [F.min(F.when(hit, F.col("row"))).alias(f"_{name}"), F.max(F.when(hit, F.col("last"))).alias(f"_last_{name}")]
        several = F.when(F.col(f"_{name}").eqNullSafe(F.col(f"_last_{name}")), 1).otherwise(2)
        columns += [F.when(F.col(f"_{name}").isNull(), 0).otherwise(several).alias(f"_n_{name}"),
                    *[F.col(f"_{name}.shown")[i]["value"].alias(c) for i, c in enumerate(fields)]]
    return _by_public_id(per_person, src).groupBy("public_id").agg(*aggs).select("public_id", *columns)


def staff_extract_table(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM,
                        on_conflict: str = "fail", by_person: bool = False) -> DataFrame:
    """The 22-column staff roster: roster rows extended by the five strict lookups.

    The lookups are gathered into one row per public id (one join to the
    id links, one aggregation), left-joined to the roster once, and a
    guard fails the job if a roster row meets a lookup with more than one
    row.  Public ids outside the roster never reach the guard.  With
    ``on_conflict="first"`` the first of several rows is taken instead.
    ``by_person`` adds ``person_id`` in front.
    """
    if on_conflict not in ("fail", "first"):
        raise ValueError(f"on_conflict must be 'fail' or 'first', not {on_conflict!r}")
    joined = staff_roster_base(src, as_of, term, by_person).join(_wide_lookups(src), "public_id", "left")
    if on_conflict == "fail":
        joined = _without_conflicts(joined)
    return joined.select(*["person_id"] * by_person, *EXTRACT_COLUMNS)


def _without_conflicts(joined: DataFrame) -> DataFrame:
    counts = [f"_n_{name}" for name in _LOOKUP_COLUMNS]
    return guard_unique(joined.fillna(0, counts), counts, CONFLICT_MESSAGE)


def staff_extract_tables(src: Sources, exports: Mapping[str, tuple[str, str]]) -> DataFrame:
    """The staff rosters of several exports at once; column ``export`` names the one that a row belongs to.

    ``exports`` gives each one's cut-off and term.  Its rows are those of
    :func:`staff_extract_table`, conflicts included, yet each source table is
    read as often as for a single roster.
    """
    cuts = {name: ts_lit(as_of) for name, (as_of, _) in exports.items()}
    label = ["export"]

    dated = rows_per_case(_distinct_jobs(src), "export", {name: F.col("effective_ts") <= cut for name, cut in cuts.items()})
    jobs = keep_max(dated, JOB_KEY + label, "effective_ts", then=_allowed_job())
    contracts = blank_to_null(src.job_contracts.select(*JOB_KEY, "contract_type", "end_ts")).where(F.col("contract_type").isin(PRIMARY, SECONDARY))
    contracts = rows_per_case(contracts, "export", {name: still_open("end_ts", cut) for name, cut in cuts.items()})
    orgs = rows_per_case(org_versions(src), "export", {name: valid_at("valid_from", "valid_to", cut) for name, cut in cuts.items()})
    jobs = (jobs.join(contracts.select(*JOB_KEY, "contract_type", "export").distinct(), JOB_KEY + label)
            .join(orgs.select("org_code", "department", "export").distinct(), ["org_code", "export"])
            .select("export", "person_id", "title", "department", "contract_type"))

    # Who counts as registered depends on the term, the latest student record does not.
    registered = rows_per_case(src.registrations.where(F.col("status").isin(*REGISTERED_STATUSES)), "export",
                               {name: F.col("term") >= term for name, (_, term) in exports.items()}).select("person_id", "export").distinct()
    colleges = registered.join(_latest_colleges(blank_to_null(src.student_records.select("person_id", "term_eff", "college"))), "person_id")

    marked = _tiers_marked(_with_person(jobs, src, colleges, label).distinct(), label)
    rosters = marked.where((F.col("contract_type") == PRIMARY) | _is_addition()).select("export", *ROSTER_COLUMNS).distinct()
    return _without_conflicts(rosters.join(_wide_lookups(src), "public_id", "left")).select("export", *EXTRACT_COLUMNS)


def staff_lookup_conflicts(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM) -> DataFrame:
    """Roster public ids for which a strict lookup has two or more rows."""
    ids = staff_roster_base(src, as_of, term).where(F.col("public_id").isNotNull()).select("public_id").distinct()
    top = keep_max(_lookup_candidates(src).distinct(), ["person_id", "lookup"], "rank", then=F.col("usable"))
    rows = _by_public_id(top.select("person_id", "lookup", "stored"), src).distinct()
    counts = rows.groupBy("public_id", "lookup").agg(F.count(F.lit(1)).alias("n_values")).where(F.col("n_values") >= 2)
    return counts.join(ids, "public_id", "left_semi").select("public_id", "lookup", "n_values")


# ---------------------------------------------------------------- feed

# Characters that would break a feed line, and what an escaped feed holds instead; the backslash comes first.
FEED_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\r": "\\r", "\n": "\\n"}


def staff_feed_line(cols: Sequence[str] = EXTRACT_COLUMNS, escape: bool = False) -> Column:
    """Tab-joined values, NULL as empty text, nothing quoted or trimmed; ``escape`` applies ``FEED_ESCAPES``."""
    def text(col: str) -> Column:
        value = F.coalesce(F.col(col), F.lit(""))
        for char, escaped in FEED_ESCAPES.items() if escape else ():
            value = F.replace(value, F.lit(char), F.lit(escaped))
        return value

    return F.concat_ws("\t", *[text(c) for c in cols])


def staff_extract_file(table: DataFrame, escape: bool = False) -> DataFrame:
    """Distinct feed lines of a staff roster table."""
    return table.select(staff_feed_line(escape=escape).alias("line")).distinct()


def write_staff_feed(table: DataFrame, feed_root: str, single_file: bool = False, escape: bool = False) -> str:
    """Write the staff feed (header, distinct lines, CR LF) as a new committed version."""
    return write_feed(staff_extract_file(table, escape), STAFF_FEED_HEADER, feed_root, single_file=single_file)


def staff_extract_run(src: Sources, out_root: str, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM,
                      single_file: bool = False, min_lines: int = 0) -> DataFrame:
    """Whole staff export: publish the roster table and the feed rendered from it, together.

    The strict-lookup guard runs while the table is written, so a conflict
    fails before anything is published, and so does a feed with fewer than
    ``min_lines`` lines.  Returns the distinct lines.
    """
    with Run(src.spark, out_root) as run:
        stored = run.table("staff_roster", staff_extract_table(src, as_of, term))
        run.feed("staff_feed", staff_extract_file(stored), STAFF_FEED_HEADER, single_file, min_lines)
    return staff_extract_file(stored)


def staff_extract_tolerant_run(src: Sources, out_root: str, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM,
                               single_file: bool = False, min_lines: int = 0) -> DataFrame:
    """Whole staff export that no data can stop: of conflicting contact details the first is taken, delimiters are escaped.

    The conflicts go to a side table, published together with roster and feed.  Returns the distinct lines.
    """
    with Run(src.spark, out_root) as run:
        run.table("staff_conflicts", staff_lookup_conflicts(src, as_of, term))
        stored = run.table("staff_roster", staff_extract_table(src, as_of, term, "first"))
        run.feed("staff_feed", staff_extract_file(stored, escape=True), STAFF_FEED_HEADER, single_file, min_lines)
    return staff_extract_file(stored, escape=True)


def read_staff_roster(spark, out_root: str) -> DataFrame:
    return read_table(spark, f"{out_root.rstrip('/')}/staff_roster")


# ---------------------------------------------------------------- reports over the roster

def staff_feed_delta(src: Sources, as_of_1: str = "2026-07-01 00:00:00", term_1: str = "202620",
                     as_of_2: str = DEFAULT_AS_OF, term_2: str = "202630") -> DataFrame:
    """Feed lines added and removed between the exports at two cut-offs (exact text)."""
    rosters = staff_extract_tables(src, {"before": (as_of_1, term_1), "after": (as_of_2, term_2)})
    return changed_lines(rosters.select(staff_feed_line().alias("line"), (F.col("export") == "after").alias("is_after")))


def staff_roster_snapshot_diff(src: Sources, as_of_1: str = "2026-07-01 00:00:00", term_1: str = "202620",
                               as_of_2: str = DEFAULT_AS_OF, term_2: str = "202630") -> DataFrame:
    """Per public id, the feed fields whose values differ between the rosters at two cut-offs, with both value sets."""
    rosters = staff_extract_tables(src, {"before": (as_of_1, term_1), "after": (as_of_2, term_2)})
    return changed_value_sets(rosters.withColumn("is_before", F.col("export") == "before"), "is_before",
                              "public_id", EXTRACT_COLUMNS, "values_before", "values_after")


def staff_contact_gaps(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM) -> DataFrame:
    """Per department: roster rows, and those lacking each kind of contact detail."""
    t = staff_extract_table(src, as_of, term)

    def none_of(*cols: str) -> Column:
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNull()
        return F.count(F.when(cond, 1))

    return t.groupBy("department").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        none_of("email").alias("no_email"),
        none_of("home_line1", "home_line2", "home_city", "home_state", "home_postal").alias("no_home_address"),
        none_of("home_phone").alias("no_home_phone"),
        none_of("work_line1", "work_city", "work_state", "work_postal").alias("no_work_address"),
        none_of("emergency_name").alias("no_emergency"))


def staff_multi_row_people(src: Sources, as_of: str = DEFAULT_AS_OF, term: str = DEFAULT_TERM) -> DataFrame:
    """Public ids with two or more roster rows, with their distinct titles and departments."""
    t = staff_extract_table(src, as_of, term)
    return (t.groupBy("public_id").agg(F.count(F.lit(1)).alias("roster_rows"),
                                       F.countDistinct("title").alias("titles"),
                                       F.countDistinct("department").alias("departments"))
            .where(F.col("roster_rows") >= 2))
