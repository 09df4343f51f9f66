"""Reference SQL (DuckDB) for the load check and duplicate report."""

from __future__ import annotations

from rosterflow.sources.schemas import SCHEMAS, SOURCE_TABLES
from pyspark.sql import types as T


def _profile_table(name: str) -> str:
    parts = []
    for f in SCHEMAS[name].fields:
        blanks = (f"count(*) FILTER (WHERE trim(\"{f.name}\", ' ') = '')"
                  if isinstance(f.dataType, T.StringType) else "0")
        parts.append(f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS nulls, {blanks} AS blanks, "
                     f"count(DISTINCT \"{f.name}\") AS n_distinct FROM {name}")
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_table(n) for n in SOURCE_TABLES)


def _dup_table(name: str) -> str:
    cols = ", ".join(f'"{f.name}"' for f in SCHEMAS[name].fields)
    first = SCHEMAS[name].fields[0].name
    keys = (f"(SELECT count(*) FROM (SELECT {first} FROM {name} GROUP BY {first} HAVING count(*) > 1))"
            if first in ("person_id", "call_id") else "0")
    return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) AS distinct_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {name})) "
            f"AS duplicate_rows, {keys} AS keys_repeated")


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(_dup_table(n) for n in SOURCE_TABLES)

APPROX_REGISTRANTS_BY_TERM_SQL = """
SELECT term, CAST(count(DISTINCT person_id) AS DOUBLE) AS registrants_estimate FROM registrations
WHERE term IS NOT NULL AND status IN ('RE', 'RW', 'AU', 'FL') GROUP BY term"""

CONTACT_POINT_QUALITY_SQL = """
SELECT person_id, bad_numbers, padded_emails, upper_case_emails FROM (
  SELECT person_id,
         count(*) FILTER (WHERE channel = 'PHONE' AND number IS NOT NULL
                                AND NOT regexp_full_match(number, '[0-9]{7}')) AS bad_numbers,
         count(*) FILTER (WHERE channel = 'EMAIL' AND email_address <> trim(email_address, ' ')) AS padded_emails,
         count(*) FILTER (WHERE channel = 'EMAIL' AND regexp_matches(email_address, '[A-Z]')) AS upper_case_emails
  FROM contact_points GROUP BY person_id) q
WHERE bad_numbers + padded_emails + upper_case_emails > 0"""



def _broken(table: str, columns: str, match: str) -> str:
    """Values of ``columns`` in ``table`` t for which no target row satisfies ``match``."""
    names = columns.split(",")
    value = " || '/' || ".join(f"CAST({c} AS VARCHAR)" for c in names)
    whole = " AND ".join(f"CAST({c} AS VARCHAR) <> ''" for c in names)
    return (f"SELECT '{table}' AS table_name, '{columns}' AS reference, {value} AS missing_value, count(*) AS n_rows "
            f"FROM {table} t WHERE {whole} AND NOT EXISTS (FROM {match}) GROUP BY ALL")


BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join([
    *[_broken(table, "person_id", "person_names x WHERE x.person_id = t.person_id")
      for table in ("person_details", "job_records", "job_contracts", "student_records", "registrations", "curricula", "contact_points",
                    "postal_addresses", "emergency_contacts")],
    _broken("job_contracts", "person_id,position,suffix",
            "job_records x WHERE x.person_id = t.person_id AND x.position = t.position AND x.suffix = t.suffix"),
    _broken("contact_points", "person_id,address_type,address_seq",
            "postal_addresses x WHERE x.person_id = t.person_id AND x.address_type = t.address_type AND x.seq = t.address_seq"),
    *[_broken(table, column, f"code_values x WHERE x.code_type = '{kind}' AND x.code = t.{column}")
      for table, column, kind in (("job_records", "org_code", "ORG"), ("person_details", "ethnicity_code", "ETHN"),
                                  ("curricula", "program", "PROGRAM"), ("student_records", "term_eff", "TERM"), ("registrations", "term", "TERM"))],
])

AUDIT_SQL: dict[str, str] = {
    "broken_references": BROKEN_REFERENCES_SQL,
    "contact_point_quality": CONTACT_POINT_QUALITY_SQL,
    "approx_registrants_by_term": APPROX_REGISTRANTS_BY_TERM_SQL,
    "source_profile": SOURCE_PROFILE_SQL,
    "duplicate_row_report": DUPLICATE_ROW_REPORT_SQL,
}
