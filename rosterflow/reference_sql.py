"""Reference SQL (DuckDB dialect) stating what each query returns, at default parameters.

Each entry is written independently of the Spark plans, mostly with
correlated subqueries where the plans use windows and joins, and the
tests compare the two.  Queries whose answer depends on an order of
calls (the token ledger) are checked against a sequential replay instead.
"""

from __future__ import annotations

from rosterflow.plans.sql_audit import AUDIT_SQL
from rosterflow.plans.sql_staff import STAFF_SQL
from rosterflow.plans.sql_student import STUDENT_SQL

NIGHTLY_EXPORTS_SQL = f"""
SELECT 'staff' AS feed, line FROM ({STAFF_SQL["staff_extract_run"]})
UNION ALL SELECT 'student', line FROM ({STUDENT_SQL["student_extract_run"]})"""

REFERENCE_SQL: dict[str, str] = {**STAFF_SQL, **STUDENT_SQL, **AUDIT_SQL, "nightly_exports_run": NIGHTLY_EXPORTS_SQL}
