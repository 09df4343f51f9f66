"""Every job as a function of ``(spark, root)``, with its default parameters.

``root`` is the folder holding the source tables (``<root>/<table>.parquet``).
Jobs that publish tables or feeds write under :func:`rosterflow.session.output_root`.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans import addresses, audit, common, exports, history, ledger, masking, people, registrations, staff, staff_refresh, student
from rosterflow.session import output_root
from rosterflow.sources.sinks import publish_table
from rosterflow.sources.tables import Sources


def over_tables(job: Callable[[Sources], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``job`` as a function of the session and the folder that holds its source tables."""
    @wraps(job)
    def run(spark: SparkSession, root: str) -> DataFrame:
        return job(Sources(spark, root))

    return run


# ---------------------------------------------------------------- staff

staff_primary_jobs = over_tables(staff.staff_primary_jobs)
staff_roster_base = over_tables(staff.staff_roster_base)
staff_secondary_additions = over_tables(staff.staff_secondary_additions)
staff_college = over_tables(staff.staff_college)
staff_hr_flag = over_tables(staff.staff_hr_flag)
staff_preferred_email = over_tables(staff.staff_preferred_email)
staff_emergency_contact = over_tables(staff.staff_emergency_contact)
staff_home_phone = over_tables(staff.staff_home_phone)
staff_home_address = over_tables(staff.staff_home_address)
staff_work_address = over_tables(staff.staff_work_address)
staff_lookup_conflicts = over_tables(staff.staff_lookup_conflicts)


def staff_extract_table(spark, root) -> DataFrame:
    """Publish the roster table as a new version and return the stored rows."""
    version = publish_table(staff.staff_extract_table(Sources(spark, root)), output_root(spark, "staff_roster", root))
    return spark.read.parquet(version)


def staff_extract_file(spark, root) -> DataFrame:
    """Write the feed rendered from the roster and return its distinct lines."""
    table = staff_extract_table(spark, root)
    staff.write_staff_feed(table, output_root(spark, "staff_feed", root))
    return staff.staff_extract_file(table)


def staff_extract_run(spark, root) -> DataFrame:
    return staff.staff_extract_run(Sources(spark, root), output_root(spark, "staff_extract_run", root))


staff_feed_delta = over_tables(staff.staff_feed_delta)
staff_contact_gaps = over_tables(staff.staff_contact_gaps)
staff_multi_row_people = over_tables(staff.staff_multi_row_people)
job_snapshot_as_of = over_tables(staff.job_snapshot_as_of)
job_validity_intervals = over_tables(history.job_validity_intervals)
retroactive_job_changes = over_tables(history.retroactive_job_changes)
staff_headcount_by_department = over_tables(history.staff_headcount_by_department)
approx_department_headcount = over_tables(history.approx_department_headcount)
staff_department_moves = over_tables(history.staff_department_moves)
staff_roster_monthly = over_tables(history.staff_roster_monthly)
staff_drop_reasons = over_tables(history.staff_drop_reasons)


# ---------------------------------------------------------------- people, codes, audits

current_names = over_tables(common.current_names)
public_id_crosswalk = over_tables(audit.public_id_crosswalk)
duplicate_net_ids = over_tables(audit.duplicate_net_ids)
org_titles_as_of = over_tables(audit.org_titles_as_of)
org_version_overlaps = over_tables(audit.org_version_overlaps)
source_profile = over_tables(audit.source_profile)
duplicate_row_report = over_tables(audit.duplicate_row_report)
current_term_at = over_tables(student.current_term_at)


# ---------------------------------------------------------------- students

student_current_curriculum = over_tables(student.student_current_curriculum)
student_latest_record = over_tables(student.student_latest_record)
student_required_profile = over_tables(student.student_required_profile)
student_primary_emails = over_tables(student.student_primary_emails)
student_secondary_email = over_tables(student.student_secondary_email)
student_phones = over_tables(student.student_phones)
current_addresses = over_tables(student.current_addresses)


def current_addresses_upsert(spark, root) -> DataFrame:
    return addresses.current_addresses_upsert(Sources(spark, root), output_root(spark, "current_addresses", root))


student_mailing_address = over_tables(student.student_mailing_address)


def student_table_maintain(spark, root) -> DataFrame:
    version = publish_table(student.student_table_maintain(Sources(spark, root)), output_root(spark, "student_roster", root))
    return spark.read.parquet(version)


def student_tables_current_term(spark, root) -> DataFrame:
    version = publish_table(student.student_tables_current_term(Sources(spark, root)),
                            output_root(spark, "student_roster", root))
    return spark.read.parquet(version)


def student_extract_file(spark, root) -> DataFrame:
    table = student_table_maintain(spark, root)
    student.write_student_feed(table, output_root(spark, "student_feed", root))
    return student.student_extract_file(table)


def student_extract_run(spark, root) -> DataFrame:
    return student.student_extract_run(Sources(spark, root), output_root(spark, "student_extract_run", root))


student_headcount_by_program = over_tables(student.student_headcount_by_program)
student_multi_row_people = over_tables(student.student_multi_row_people)
student_drop_reasons = over_tables(student.student_drop_reasons)


# ---------------------------------------------------------------- token ledger

auth_ledger_replay = over_tables(ledger.auth_ledger_replay)
auth_ledger_as_of = over_tables(ledger.auth_ledger_as_of)
auth_pending_counts = over_tables(ledger.auth_pending_counts)


def auth_ledger_retention(spark, root) -> DataFrame:
    """Publish the retained ledger as the new ledger snapshot and return it."""
    version = publish_table(ledger.auth_ledger_retention(Sources(spark, root)), output_root(spark, "token_ledger", root))
    return spark.read.parquet(version)


auth_state_checks = over_tables(ledger.auth_state_checks)
auth_token_assignments = over_tables(ledger.auth_token_assignments)
auth_active_token_reads = over_tables(ledger.auth_active_token_reads)


def auth_call_quarantine(spark, root) -> DataFrame:
    """Write the quarantined calls to a side table and return them."""
    version = publish_table(ledger.auth_call_quarantine(Sources(spark, root)), output_root(spark, "call_quarantine", root))
    return spark.read.parquet(version)


# ---------------------------------------------------------------- streams over the source tables

def _table_pattern(root: str, name: str) -> str:
    # A glob makes the stream source accept a table stored as one file or as a folder of files; this one matches that name alone.
    return f"{root.rstrip('/')}/{name}.parque[t]"


def current_addresses_stream(spark, root) -> DataFrame:
    """Maintain the current-address table from the address table read as a stream."""
    from rosterflow.streaming.addresses import current_addresses_stream as run
    out = output_root(spark, "current_addresses_upkeep", root)
    return run(spark, _table_pattern(root, "postal_addresses"), f"{out}/table", f"{out}/checkpoint")


def auth_ledger_stream(spark, root) -> DataFrame:
    """Maintain the token ledger from the call log read as a stream."""
    from rosterflow.streaming.ledger import auth_ledger_stream as run
    out = output_root(spark, "auth_ledger_upkeep", root)
    return run(spark, _table_pattern(root, "auth_calls"), out, f"{out}/checkpoint")


approx_registrants_by_term = over_tables(registrations.approx_registrants_by_term)
student_feed_delta = over_tables(student.student_feed_delta)
auth_token_lifetimes = over_tables(ledger.auth_token_lifetimes)
contact_point_quality = over_tables(audit.contact_point_quality)


def staff_extract_tolerant_run(spark, root) -> DataFrame:
    return staff.staff_extract_tolerant_run(Sources(spark, root), output_root(spark, "staff_extract_tolerant_run", root))


staff_roster_snapshot_diff = over_tables(staff.staff_roster_snapshot_diff)
staff_student_mismatches = over_tables(student.staff_student_mismatches)
staff_assignment_history = over_tables(history.staff_assignment_history)
person_duplicate_groups = over_tables(audit.person_duplicate_groups)
registration_retention = over_tables(registrations.registration_retention)


def auth_ledger_apply_calls(spark, root) -> DataFrame:
    return ledger.auth_ledger_apply_calls(Sources(spark, root), output_root(spark, "auth_ledger_apply_calls", root))


def nightly_exports_run(spark, root) -> DataFrame:
    return exports.nightly_exports_run(Sources(spark, root), output_root(spark, "nightly_exports_run", root))


def staff_extract_refresh(spark, root) -> DataFrame:
    return staff_refresh.staff_extract_refresh(Sources(spark, root), output_root(spark, "staff_extract_refresh", root))


emergency_notification_list = over_tables(people.emergency_notification_list)
person_lookalikes = over_tables(people.person_lookalikes)
broken_references = over_tables(audit.broken_references)


def person_master_records(spark, root) -> DataFrame:
    return people.person_master_records(Sources(spark, root), output_root(spark, "person_master_records", root))


def masked_source_tables(spark, root) -> DataFrame:
    """The secret is the setting ``spark.rosterflow.maskSecret``; without it, one is made for this run and forgotten."""
    secret = spark.conf.get("spark.rosterflow.maskSecret", None) or secrets.token_hex(32)
    return masking.masked_source_tables(Sources(spark, root), output_root(spark, "masked_source_tables", root), secret)
