"""Reference SQL (DuckDB) for the student, address and term queries, at their default parameters."""

from __future__ import annotations

TERM = "202630"
AS_OF = "2026-10-01 00:00:00"
NO_ADDRESS = "No LL, MA, or PM address in Banner"


def _curriculum() -> str:
    return """cur AS (
  SELECT person_id, program, seq, status, CAST(activity_ts AS DATE) AS d FROM curricula
  WHERE program IN (SELECT code FROM code_values WHERE code_type = 'PROGRAM' AND code LIKE '%T')),
tgt AS (
  SELECT person_id, max(d) AS td FROM cur
  WHERE status = 'ACTIVE' AND d IS NOT NULL AND seq IS NOT NULL GROUP BY person_id),
tgs AS (
  SELECT c.person_id, t.td, max(c.seq) AS tq FROM cur c JOIN tgt t ON t.person_id = c.person_id AND c.d = t.td
  WHERE c.status = 'ACTIVE' AND c.seq IS NOT NULL GROUP BY c.person_id, t.td),
cc AS (
  SELECT DISTINCT c.person_id, c.program, c.seq, c.d AS activity_day
  FROM cur c JOIN tgs g ON g.person_id = c.person_id AND c.d = g.td AND c.seq = g.tq)"""


def _latest_record(term: str) -> str:
    return f"""lr AS (
  SELECT DISTINCT s.person_id, s.term_eff, s.college, s.expected_grad_date FROM student_records s
  WHERE s.term_eff >= '{term}' AND s.status = 'AS'
    AND s.term_eff = (SELECT max(s2.term_eff) FROM student_records s2
                      WHERE s2.person_id = s.person_id AND s2.term_eff >= '{term}'))"""


def _profile() -> str:
    return """prof AS (
  SELECT DISTINCT n.person_id, n.public_id,
         CASE WHEN d.preferred_first_name IS NULL OR d.preferred_first_name = '' THEN n.first_name
              ELSE d.preferred_first_name END AS first_name,
         n.last_name, d.sex, d.birth_date, e.description AS ethnicity, d.net_id
  FROM person_names n
  JOIN person_details d ON d.person_id = n.person_id
  JOIN code_values e ON e.code_type = 'ETHN' AND e.code = d.ethnicity_code
  WHERE nullif(n.change_ind, '') IS NULL)"""


def _contacts() -> str:
    fmt = ("CASE WHEN area IS NULL THEN 'N/A' ELSE area || '-' || substr(coalesce(number, ''), 1, 3) || '-' "
           "|| substr(coalesce(number, ''), 4, 4) END")
    return f"""pem AS (
  SELECT DISTINCT person_id, lower(email_address) AS email FROM contact_points
  WHERE channel = 'EMAIL' AND status = 'A' AND preferred_ind = 'Y'),
adm AS (
  SELECT person_id, lower(email_address) AS em, activity_ts FROM contact_points
  WHERE channel = 'EMAIL' AND type_code = 'ADMS' AND status = 'A'),
sec AS (
  SELECT a.person_id, min(a.em) AS secondary_email FROM adm a
  WHERE (a.activity_ts IS NULL AND EXISTS (SELECT 1 FROM adm b WHERE b.person_id = a.person_id AND b.activity_ts IS NULL))
     OR (NOT EXISTS (SELECT 1 FROM adm b WHERE b.person_id = a.person_id AND b.activity_ts IS NULL)
         AND a.activity_ts = (SELECT max(b.activity_ts) FROM adm b WHERE b.person_id = a.person_id))
  GROUP BY a.person_id),
tel AS (
  SELECT person_id, type_code, activity_ts, {fmt} AS f FROM contact_points
  WHERE channel = 'PHONE' AND status IS NULL AND type_code IN ('MA', 'CEL')),
telp AS (
  SELECT a.person_id, a.type_code, min(a.f) AS f FROM tel a
  WHERE (a.activity_ts IS NULL AND EXISTS (SELECT 1 FROM tel b WHERE b.person_id = a.person_id
                                             AND b.type_code = a.type_code AND b.activity_ts IS NULL))
     OR (NOT EXISTS (SELECT 1 FROM tel b WHERE b.person_id = a.person_id AND b.type_code = a.type_code
                       AND b.activity_ts IS NULL)
         AND a.activity_ts = (SELECT max(b.activity_ts) FROM tel b WHERE b.person_id = a.person_id
                                AND b.type_code = a.type_code))
  GROUP BY a.person_id, a.type_code),
phones AS (
  SELECT p.person_id,
         (SELECT f FROM telp t WHERE t.person_id = p.person_id AND t.type_code = 'MA') AS phone,
         (SELECT f FROM telp t WHERE t.person_id = p.person_id AND t.type_code = 'CEL') AS cell_phone
  FROM (SELECT DISTINCT person_id FROM telp) p)"""


def _addresses() -> str:
    def pick(col: str) -> str:
        return ", ".join(f"(SELECT nullif({col}, '') FROM ca WHERE ca.person_id = p.person_id AND ca.address_type = '{t}')"
                         for t in ("LL", "MA", "PM"))
    return f"""ca AS (
  SELECT DISTINCT a.person_id, a.address_type, a.seq, a.line1, a.line2, a.city, a.state, a.postal, a.nation
  FROM postal_addresses a
  WHERE nullif(a.status, '') IS NULL
    AND a.seq = (SELECT max(a2.seq) FROM postal_addresses a2 WHERE a2.person_id = a.person_id
                   AND a2.address_type = a.address_type AND nullif(a2.status, '') IS NULL)),
mail AS (
  SELECT p.person_id, coalesce({pick('line1')}, '{NO_ADDRESS}') AS street1,
         coalesce({pick('city')}) AS city, coalesce({pick('state')}) AS state, coalesce({pick('postal')}) AS postal
  FROM (SELECT DISTINCT person_id FROM ca WHERE address_type IN ('LL', 'MA', 'PM')) p)"""


def _roster(term: str) -> str:
    return f"""{_curriculum()},
{_latest_record(term)},
{_profile()},
{_contacts()},
{_addresses()},
roster AS (
  SELECT DISTINCT c.person_id, p.public_id, p.first_name, p.last_name, p.sex, p.birth_date, p.ethnicity, p.net_id,
         e.email, s.secondary_email, coalesce(ph.cell_phone, 'N/A') AS cell_phone, coalesce(ph.phone, 'N/A') AS phone,
         coalesce(CAST(year(r.expected_grad_date) AS VARCHAR), 'TBD') AS grad_year,
         c.program, pr.description AS program_description,
         coalesce(m.street1, '{NO_ADDRESS}') AS street1, m.city, m.state, m.postal
  FROM cc c
  JOIN lr r ON r.person_id = c.person_id
  JOIN prof p ON p.person_id = c.person_id
  JOIN code_values pr ON pr.code_type = 'PROGRAM' AND pr.code = c.program
  LEFT JOIN pem e ON e.person_id = c.person_id
  LEFT JOIN sec s ON s.person_id = c.person_id
  LEFT JOIN phones ph ON ph.person_id = c.person_id
  LEFT JOIN mail m ON m.person_id = c.person_id)"""


def _q(expr: str) -> str:
    return f"'\"' || trim({expr}, ' ') || '\"'"


FEED_LINE = " || ',' || ".join([
    _q("coalesce(public_id, '')"),
    _q("coalesce(replace(first_name, ',', ' '), '')"),
    _q("coalesce(replace(last_name, ',', ' '), '')"),
    _q("coalesce(sex, '')"),
    _q("coalesce(strftime(birth_date, '%Y-%m-%d'), '')"),
    _q("coalesce(ethnicity, '')"),
    _q("coalesce(net_id, '')"),
    _q("coalesce(email, '')"),
    _q("coalesce(secondary_email, 'null')"),
    _q("coalesce(cell_phone, 'null')"),
    _q("coalesce(phone, 'null')"),
    _q("coalesce(grad_year, 'null')"),
    _q("coalesce(program, '')"),
    _q("coalesce(program_description, 'null')"),
    _q("coalesce(street1, '')"),
    _q("'null'"),
    _q("coalesce(city, '')"),
    _q("coalesce(state, '')"),
    _q("coalesce(postal, '')"),
])

ROSTER19 = ("person_id, public_id, first_name, last_name, sex, birth_date, ethnicity, net_id, email, secondary_email, "
            "cell_phone, phone, grad_year, program, program_description, street1, city, state, postal")

STUDENT_TABLE_MAINTAIN_SQL = f"WITH {_roster(TERM)} SELECT {ROSTER19} FROM roster"
STUDENT_EXTRACT_FILE_SQL = (f"WITH {_roster(TERM)} SELECT DISTINCT {FEED_LINE} AS line FROM roster "
                            "WHERE program IS NOT NULL")

STUDENT_FEED_DELTA_SQL = f"""
WITH l1 AS (WITH {_roster("202620")} SELECT DISTINCT {FEED_LINE} AS line FROM roster WHERE program IS NOT NULL),
     l2 AS (WITH {_roster(TERM)} SELECT DISTINCT {FEED_LINE} AS line FROM roster WHERE program IS NOT NULL)
SELECT line, 'added' AS change FROM l2 WHERE line NOT IN (SELECT line FROM l1)
UNION ALL
SELECT line, 'removed' AS change FROM l1 WHERE line NOT IN (SELECT line FROM l2)"""

STUDENT_SQL: dict[str, str] = {
    "student_feed_delta": STUDENT_FEED_DELTA_SQL,
    "student_current_curriculum": f"WITH {_curriculum()} SELECT person_id, program, seq, activity_day FROM cc",
    "student_latest_record": f"WITH {_latest_record(TERM)} SELECT * FROM lr",
    "student_required_profile": f"WITH {_profile()} SELECT * FROM prof",
    "student_primary_emails": f"WITH {_contacts()} SELECT person_id, email FROM pem",
    "student_secondary_email": f"WITH {_contacts()} SELECT person_id, secondary_email FROM sec",
    "student_phones": f"WITH {_contacts()} SELECT person_id, phone, cell_phone FROM phones",
    "current_addresses": f"WITH {_addresses()} SELECT * FROM ca",
    "current_addresses_stream": f"WITH {_addresses()} SELECT * FROM ca",
    "student_mailing_address": f"WITH {_addresses()} SELECT person_id, street1, city, state, postal FROM mail",
    "student_table_maintain": STUDENT_TABLE_MAINTAIN_SQL,
    "student_tables_current_term": STUDENT_TABLE_MAINTAIN_SQL,
    "student_extract_file": STUDENT_EXTRACT_FILE_SQL,
    "student_extract_run": STUDENT_EXTRACT_FILE_SQL,
    "student_headcount_by_program": f"""WITH {_roster(TERM)}
SELECT program, count(DISTINCT person_id) AS students, count(*) AS roster_rows FROM roster GROUP BY program""",
    "student_multi_row_people": f"""WITH {_roster(TERM)}
SELECT person_id, count(*) AS roster_rows, count(DISTINCT program) AS programs_n, count(DISTINCT email) AS emails_n,
       count(DISTINCT grad_year) AS grad_years_n
FROM roster GROUP BY person_id HAVING count(*) >= 2""",
    "student_drop_reasons": f"""WITH {_curriculum()}, {_latest_record(TERM)},
people AS (SELECT DISTINCT person_id FROM cur)
SELECT p.person_id, CASE
  WHEN p.person_id NOT IN (SELECT person_id FROM cc) THEN 'no_active_curriculum'
  WHEN p.person_id NOT IN (SELECT person_id FROM lr) THEN 'no_current_record'
  WHEN NOT EXISTS (SELECT 1 FROM person_names n WHERE n.person_id = p.person_id AND nullif(n.change_ind, '') IS NULL)
       THEN 'no_current_name'
  WHEN NOT EXISTS (SELECT 1 FROM person_details d WHERE d.person_id = p.person_id) THEN 'no_details'
  WHEN NOT EXISTS (SELECT 1 FROM person_details d JOIN code_values e ON e.code_type = 'ETHN'
                     AND e.code = d.ethnicity_code WHERE d.person_id = p.person_id) THEN 'unknown_ethnicity'
  WHEN NOT EXISTS (SELECT 1 FROM cc JOIN code_values pr ON pr.code_type = 'PROGRAM' AND pr.code = cc.program
                     WHERE cc.person_id = p.person_id) THEN 'unknown_program'
  ELSE 'kept' END AS reason
FROM people p""",
    "current_term_at": f"""SELECT code AS term FROM code_values
WHERE code_type = 'TERM' AND valid_from <= TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' < valid_to""",
    "current_addresses_upsert": f"""WITH {_addresses().replace("FROM postal_addresses a", "FROM (SELECT * FROM postal_addresses WHERE activity_ts <= TIMESTAMP '2026-10-01 00:00:00') a").replace("FROM postal_addresses a2", "FROM (SELECT * FROM postal_addresses WHERE activity_ts <= TIMESTAMP '2026-10-01 00:00:00') a2")}
SELECT * FROM ca""",
}
