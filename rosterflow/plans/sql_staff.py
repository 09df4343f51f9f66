"""Reference SQL (DuckDB) for the staff queries, at their default parameters.

Written from the query definitions with correlated subqueries, not from
the Spark plans, so the two can be compared.
"""

from __future__ import annotations

AS_OF = "2026-10-01 00:00:00"
TERM = "202630"


def _names() -> str:
    return """nm AS (
  SELECT person_id, nullif(public_id, '') AS public_id, nullif(last_name, '') AS last_name,
         nullif(first_name, '') AS first_name, nullif(middle_name, '') AS middle_name
  FROM person_names WHERE nullif(change_ind, '') IS NULL),
lk AS (SELECT DISTINCT public_id, person_id FROM nm WHERE public_id IS NOT NULL)"""


def _jobs(as_of: str, types: str) -> str:
    return f"""jr AS (
  SELECT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix, effective_ts,
         nullif(status, '') AS status, nullif(title, '') AS title, nullif(org_code, '') AS org_code,
         nullif(employee_class, '') AS employee_class
  FROM job_records),
snap AS (
  SELECT * FROM jr j
  WHERE j.effective_ts = (SELECT max(j2.effective_ts) FROM jr j2
                          WHERE j2.person_id = j.person_id AND j2.position = j.position AND j2.suffix = j.suffix
                            AND j2.effective_ts <= TIMESTAMP '{as_of}')
    AND j.status IN ('A', 'B') AND j.employee_class IS NOT NULL AND j.employee_class NOT IN ('LR', 'S1', 'S2')),
con AS (
  SELECT DISTINCT person_id, position, suffix, contract_type FROM (
    SELECT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix,
           nullif(contract_type, '') AS contract_type, end_ts FROM job_contracts) c
  WHERE contract_type IN ({types}) AND (end_ts IS NULL OR end_ts > TIMESTAMP '{as_of}')),
org AS (
  SELECT DISTINCT code AS org_code, description AS department FROM code_values
  WHERE code_type = 'ORG' AND valid_from <= TIMESTAMP '{as_of}' AND TIMESTAMP '{as_of}' < valid_to),
jobs AS (
  SELECT s.person_id, s.position, s.suffix, s.title, o.department, c.contract_type
  FROM snap s
  JOIN con c ON c.person_id = s.person_id AND c.position = s.position AND c.suffix = s.suffix
  JOIN org o ON o.org_code = s.org_code)"""


def _college(term: str) -> str:
    return f"""reg AS (
  SELECT DISTINCT person_id FROM registrations
  WHERE term >= '{term}' AND status IN ('AU', 'FL', 'RE', 'RW')),
sr AS (
  SELECT person_id, coalesce(nullif(term_eff, ''), '190010') AS t, nullif(college, '') AS college
  FROM student_records WHERE person_id IN (SELECT person_id FROM reg)),
col AS (
  SELECT s.person_id, min(s.college) AS college FROM sr s
  WHERE s.t = (SELECT max(s2.t) FROM sr s2 WHERE s2.person_id = s.person_id)
  GROUP BY s.person_id)"""


ROSTER9 = "net_id, last_name, first_name, middle_name, title, department, public_id, college, hr_flag"


def _tiers(as_of: str, term: str) -> str:
    return f"""{_names()},
{_jobs(as_of, "'P', 'S'")},
{_college(term)},
tier AS (
  SELECT DISTINCT CASE WHEN nm.person_id IS NOT NULL THEN nullif(pd.net_id, '') END AS net_id,
         nm.last_name, nm.first_name, coalesce(nm.middle_name, ' ') AS middle_name, j.title, j.department,
         nm.public_id, col.college,
         CASE WHEN nm.person_id IS NOT NULL AND pd.employee_status = 'A' THEN 'Y' ELSE 'N' END AS hr_flag,
         j.contract_type
  FROM jobs j
  LEFT JOIN nm ON nm.person_id = j.person_id
  LEFT JOIN person_details pd ON pd.person_id = j.person_id
  LEFT JOIN col ON col.person_id = j.person_id),
prim AS (SELECT DISTINCT {ROSTER9} FROM tier WHERE contract_type = 'P'),
addl AS (
  SELECT DISTINCT {ROSTER9} FROM tier t
  WHERE t.contract_type = 'S'
    AND (t.net_id IS NULL OR t.net_id NOT IN (SELECT p.net_id FROM prim p WHERE p.net_id IS NOT NULL))),
roster AS (SELECT * FROM prim UNION SELECT * FROM addl)"""


def _lookups() -> str:
    return """pe AS (
  SELECT DISTINCT lk.public_id, c.email
  FROM (SELECT person_id, nullif(email_address, '') AS email FROM contact_points
        WHERE channel = 'EMAIL' AND preferred_ind = 'Y') c
  JOIN lk ON lk.person_id = c.person_id),
ec AS (
  SELECT person_id, priority, nullif(last_name, '') AS ln, nullif(first_name, '') AS fn,
         nullif(area, '') AS ar, nullif(number, '') AS nu FROM emergency_contacts),
em AS (
  SELECT public_id, coalesce(ln, '') || ', ' || coalesce(fn, '') AS emergency_name,
         nullif(coalesce(ar, '') || coalesce(nu, ''), '') AS emergency_phone
  FROM (SELECT DISTINCT lk.public_id, x.ln, x.fn, x.ar, x.nu FROM ec x JOIN lk ON lk.person_id = x.person_id
        WHERE x.priority = (SELECT max(e2.priority) FROM ec e2 WHERE e2.person_id = x.person_id)) y),
ph AS (
  SELECT person_id, address_seq, nullif(primary_ind, '') AS pi, nullif(area, '') AS ar, nullif(number, '') AS nu
  FROM contact_points WHERE channel = 'PHONE' AND address_type = 'MA'),
hp AS (
  SELECT public_id, nullif(coalesce(ar, '') || coalesce(nu, ''), '') AS home_phone
  FROM (SELECT DISTINCT lk.public_id, p.ar, p.nu FROM ph p JOIN lk ON lk.person_id = p.person_id
        WHERE p.pi = 'Y'
          AND p.address_seq = (SELECT max(p2.address_seq) FROM ph p2 WHERE p2.person_id = p.person_id)) y),
pa AS (
  SELECT person_id, address_type, seq, nullif(status, '') AS st, nullif(line1, '') AS l1, nullif(line2, '') AS l2,
         nullif(city, '') AS ci, nullif(state, '') AS sta, nullif(postal, '') AS po, nullif(nation, '') AS na
  FROM postal_addresses),
ha AS (
  SELECT DISTINCT lk.public_id, a.l1 AS home_line1, a.l2 AS home_line2, a.ci AS home_city,
         CASE WHEN length(a.sta) > 2 AND coalesce(a.na, 'US') <> 'US' THEN 'FC' ELSE a.sta END AS home_state,
         a.po AS home_postal
  FROM pa a JOIN lk ON lk.person_id = a.person_id
  WHERE a.address_type = 'MA' AND a.st IS NULL
    AND a.seq = (SELECT max(a2.seq) FROM pa a2 WHERE a2.person_id = a.person_id AND a2.address_type = 'MA')),
wa AS (
  SELECT DISTINCT lk.public_id, a.l1 AS work_line1, a.ci AS work_city, a.sta AS work_state, a.po AS work_postal
  FROM pa a JOIN lk ON lk.person_id = a.person_id
  WHERE a.address_type = 'EO' AND a.st IS NULL
    AND a.seq = (SELECT max(a2.seq) FROM pa a2 WHERE a2.person_id = a.person_id AND a2.address_type = 'EO'))"""


EXTRACT22 = ["net_id", "last_name", "first_name", "middle_name", "email", "title", "department", "public_id",
             "home_line1", "home_line2", "home_city", "home_state", "home_postal", "home_phone", "work_line1",
             "work_city", "work_state", "work_postal", "emergency_name", "emergency_phone", "college", "hr_flag"]


def _extract(as_of: str, term: str) -> str:
    return f"""{_tiers(as_of, term)},
{_lookups()},
ext AS (
  SELECT r.net_id, r.last_name, r.first_name, r.middle_name, pe.email, r.title, r.department, r.public_id,
         ha.home_line1, ha.home_line2, ha.home_city, ha.home_state, ha.home_postal, hp.home_phone,
         wa.work_line1, wa.work_city, wa.work_state, wa.work_postal, em.emergency_name, em.emergency_phone,
         r.college, r.hr_flag
  FROM roster r
  LEFT JOIN pe ON pe.public_id = r.public_id
  LEFT JOIN ha ON ha.public_id = r.public_id
  LEFT JOIN hp ON hp.public_id = r.public_id
  LEFT JOIN wa ON wa.public_id = r.public_id
  LEFT JOIN em ON em.public_id = r.public_id)"""


def _line() -> str:
    return "concat_ws(chr(9), " + ", ".join(f"coalesce({c}, '')" for c in EXTRACT22) + ")"


def _eligible(as_of: str) -> str:
    return f"""{_jobs(as_of, "'P', 'S'")},
elig AS (SELECT DISTINCT person_id, position, suffix, department FROM jobs)"""


STAFF_COLLEGE_SQL = f"WITH {_college(TERM)} SELECT person_id, college FROM col"

STAFF_HR_FLAG_SQL = """
SELECT h.person_id,
       CASE WHEN EXISTS (SELECT 1 FROM person_names n WHERE n.person_id = h.person_id AND nullif(n.change_ind, '') IS NULL)
             AND EXISTS (SELECT 1 FROM person_details d WHERE d.person_id = h.person_id AND d.employee_status = 'A')
            THEN 'Y' ELSE 'N' END AS hr_flag
FROM (SELECT DISTINCT person_id FROM job_records) h"""

STAFF_PRIMARY_JOBS_SQL = f"WITH {_tiers(AS_OF, TERM)} SELECT {ROSTER9} FROM prim"
STAFF_SECONDARY_ADDITIONS_SQL = f"WITH {_tiers(AS_OF, TERM)} SELECT {ROSTER9} FROM addl"
STAFF_ROSTER_BASE_SQL = f"WITH {_tiers(AS_OF, TERM)} SELECT {ROSTER9} FROM roster"
STAFF_PREFERRED_EMAIL_SQL = f"WITH {_names()}, {_lookups()} SELECT public_id, email FROM pe"
STAFF_EMERGENCY_CONTACT_SQL = f"WITH {_names()}, {_lookups()} SELECT public_id, emergency_name, emergency_phone FROM em"
STAFF_HOME_PHONE_SQL = f"WITH {_names()}, {_lookups()} SELECT public_id, home_phone FROM hp"
STAFF_HOME_ADDRESS_SQL = (f"WITH {_names()}, {_lookups()} SELECT public_id, home_line1, home_line2, home_city, "
                          "home_state, home_postal FROM ha")
STAFF_WORK_ADDRESS_SQL = (f"WITH {_names()}, {_lookups()} SELECT public_id, work_line1, work_city, work_state, "
                          "work_postal FROM wa")
STAFF_EXTRACT_TABLE_SQL = f"WITH {_extract(AS_OF, TERM)} SELECT * FROM ext"
STAFF_EXTRACT_FILE_SQL = f"WITH {_extract(AS_OF, TERM)} SELECT DISTINCT {_line()} AS line FROM ext"

STAFF_FEED_DELTA_SQL = f"""
WITH l1 AS (WITH {_extract("2026-07-01 00:00:00", "202620")} SELECT DISTINCT {_line()} AS line FROM ext),
     l2 AS (WITH {_extract(AS_OF, TERM)} SELECT DISTINCT {_line()} AS line FROM ext)
SELECT line, 'added' AS change FROM l2 WHERE line NOT IN (SELECT line FROM l1)
UNION ALL
SELECT line, 'removed' AS change FROM l1 WHERE line NOT IN (SELECT line FROM l2)"""

STAFF_LOOKUP_CONFLICTS_SQL = f"""
WITH {_tiers(AS_OF, TERM)}, {_lookups()},
ids AS (SELECT DISTINCT public_id FROM roster WHERE public_id IS NOT NULL),
counts AS (
  SELECT public_id, 'email' AS lookup, count(*) AS n_values FROM pe GROUP BY public_id
  UNION ALL SELECT public_id, 'home_address', count(*) FROM ha GROUP BY public_id
  UNION ALL SELECT public_id, 'home_phone', count(*) FROM hp GROUP BY public_id
  UNION ALL SELECT public_id, 'work_address', count(*) FROM wa GROUP BY public_id
  UNION ALL SELECT public_id, 'emergency_contact', count(*) FROM em GROUP BY public_id)
SELECT public_id, lookup, n_values FROM counts WHERE n_values >= 2 AND public_id IN (SELECT public_id FROM ids)"""

STAFF_CONTACT_GAPS_SQL = f"""
WITH {_extract(AS_OF, TERM)}
SELECT department, count(*) AS roster_rows,
       count(*) FILTER (WHERE email IS NULL) AS no_email,
       count(*) FILTER (WHERE home_line1 IS NULL AND home_line2 IS NULL AND home_city IS NULL AND home_state IS NULL
                              AND home_postal IS NULL) AS no_home_address,
       count(*) FILTER (WHERE home_phone IS NULL) AS no_home_phone,
       count(*) FILTER (WHERE work_line1 IS NULL AND work_city IS NULL AND work_state IS NULL
                              AND work_postal IS NULL) AS no_work_address,
       count(*) FILTER (WHERE emergency_name IS NULL) AS no_emergency
FROM ext GROUP BY department"""

STAFF_MULTI_ROW_PEOPLE_SQL = f"""
WITH {_extract(AS_OF, TERM)}
SELECT public_id, count(*) AS roster_rows, count(DISTINCT title) AS titles, count(DISTINCT department) AS departments
FROM ext GROUP BY public_id HAVING count(*) >= 2"""

JOB_SNAPSHOT_AS_OF_SQL = f"""
SELECT j.* FROM job_records j
WHERE j.effective_ts = (SELECT max(j2.effective_ts) FROM job_records j2
                        WHERE j2.person_id = j.person_id AND j2.position = j.position AND j2.suffix = j.suffix
                          AND j2.effective_ts <= TIMESTAMP '{AS_OF}')"""

JOB_VALIDITY_INTERVALS_SQL = """
SELECT DISTINCT j.person_id, j.position, j.suffix, j.effective_ts AS valid_from,
       (SELECT min(j2.effective_ts) FROM job_records j2
        WHERE j2.person_id = j.person_id AND j2.position = j.position AND j2.suffix = j.suffix
          AND j2.effective_ts > j.effective_ts) AS valid_to,
       j.status, j.title, j.org_code, j.employee_class
FROM job_records j"""

STAFF_HEADCOUNT_BY_DEPARTMENT_SQL = f"""
WITH {_eligible(AS_OF)}
SELECT department, count(DISTINCT person_id) AS headcount, count(DISTINCT (person_id, position, suffix)) AS jobs
FROM elig GROUP BY department"""

STAFF_DEPARTMENT_MOVES_SQL = f"""
WITH a AS (WITH {_eligible("2025-10-01 00:00:00")} SELECT * FROM elig),
     b AS (WITH {_eligible(AS_OF)} SELECT * FROM elig),
     p AS (SELECT person_id FROM a UNION SELECT person_id FROM b),
     s AS (
       SELECT p.person_id,
              coalesce((SELECT list_sort(list(DISTINCT a.department) FILTER (WHERE a.department IS NOT NULL))
                        FROM a WHERE a.person_id = p.person_id), []::VARCHAR[]) AS departments_before,
              coalesce((SELECT list_sort(list(DISTINCT b.department) FILTER (WHERE b.department IS NOT NULL))
                        FROM b WHERE b.person_id = p.person_id), []::VARCHAR[]) AS departments_after
       FROM p)
SELECT person_id, departments_before, departments_after FROM s WHERE departments_before <> departments_after"""

STAFF_ROSTER_MONTHLY_SQL = """
WITH months AS (
  SELECT CAST(m AS TIMESTAMP) AS cut
  FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)),
jr AS (
  SELECT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix, effective_ts,
         nullif(status, '') AS status, nullif(org_code, '') AS org_code, nullif(employee_class, '') AS employee_class
  FROM job_records),
latest AS (
  SELECT m.cut, j.person_id, j.position, j.suffix, max(j.effective_ts) AS eff
  FROM months m JOIN jr j ON j.effective_ts <= m.cut GROUP BY ALL),
snap AS (
  SELECT l.cut, j.* FROM latest l JOIN jr j
    ON j.person_id = l.person_id AND j.position = l.position AND j.suffix = l.suffix AND j.effective_ts = l.eff
  WHERE j.status IN ('A', 'B') AND j.employee_class IS NOT NULL AND j.employee_class NOT IN ('LR', 'S1', 'S2')),
con AS (
  SELECT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix,
         nullif(contract_type, '') AS contract_type, end_ts FROM job_contracts),
elig AS (
  SELECT s.cut, s.person_id, o.description AS department
  FROM snap s JOIN code_values o
    ON o.code_type = 'ORG' AND o.code = s.org_code AND o.valid_from <= s.cut AND s.cut < o.valid_to
  WHERE EXISTS (SELECT 1 FROM con c WHERE c.person_id = s.person_id AND c.position = s.position
                  AND c.suffix = s.suffix AND c.contract_type IN ('P', 'S') AND (c.end_ts IS NULL OR c.end_ts > s.cut)))
SELECT CAST(cut AS DATE) AS month_start, department, count(DISTINCT person_id) AS headcount
FROM elig GROUP BY ALL"""

STAFF_DROP_REASONS_SQL = f"""
WITH jr AS (
  SELECT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix, effective_ts,
         nullif(status, '') AS status, nullif(org_code, '') AS org_code, nullif(employee_class, '') AS employee_class
  FROM job_records),
k AS (SELECT DISTINCT person_id, position, suffix FROM jr),
top AS (
  SELECT j.* FROM jr j
  WHERE j.effective_ts = (SELECT max(j2.effective_ts) FROM jr j2 WHERE j2.person_id = j.person_id
                            AND j2.position = j.position AND j2.suffix = j.suffix
                            AND j2.effective_ts <= TIMESTAMP '{AS_OF}')),
act AS (SELECT * FROM top WHERE status IN ('A', 'B')),
cls AS (SELECT * FROM act WHERE employee_class IS NOT NULL AND employee_class NOT IN ('LR', 'S1', 'S2')),
con AS (
  SELECT DISTINCT person_id, nullif(position, '') AS position, nullif(suffix, '') AS suffix FROM job_contracts
  WHERE nullif(contract_type, '') IN ('P', 'S') AND (end_ts IS NULL OR end_ts > TIMESTAMP '{AS_OF}')),
org AS (
  SELECT DISTINCT c.person_id, c.position, c.suffix FROM cls c JOIN code_values o
    ON o.code_type = 'ORG' AND o.code = c.org_code
   AND o.valid_from <= TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' < o.valid_to)
SELECT k.person_id, k.position, k.suffix,
  CASE
    WHEN NOT EXISTS (SELECT 1 FROM top t WHERE t.person_id = k.person_id AND t.position = k.position
                       AND t.suffix = k.suffix) THEN 'future_only'
    WHEN NOT EXISTS (SELECT 1 FROM act t WHERE t.person_id = k.person_id AND t.position = k.position
                       AND t.suffix = k.suffix) THEN 'inactive'
    WHEN NOT EXISTS (SELECT 1 FROM cls t WHERE t.person_id = k.person_id AND t.position = k.position
                       AND t.suffix = k.suffix) THEN 'excluded_class'
    WHEN NOT EXISTS (SELECT 1 FROM con t WHERE t.person_id = k.person_id AND t.position = k.position
                       AND t.suffix = k.suffix) THEN 'no_open_contract'
    WHEN NOT EXISTS (SELECT 1 FROM org t WHERE t.person_id = k.person_id AND t.position = k.position
                       AND t.suffix = k.suffix) THEN 'no_valid_org'
    ELSE 'kept' END AS reason
FROM k"""

RETROACTIVE_JOB_CHANGES_SQL = """
WITH j AS (SELECT * FROM job_records WHERE effective_ts <= TIMESTAMP '2026-07-01 00:00:00'),
k AS (SELECT DISTINCT person_id, position, suffix FROM j),
s AS (
  SELECT k.*,
    (SELECT max(effective_ts) FROM j x WHERE x.person_id = k.person_id AND x.position = k.position
       AND x.suffix = k.suffix AND x.activity_ts <= TIMESTAMP '2026-07-01 00:00:00') AS effective_before,
    (SELECT max(effective_ts) FROM j x WHERE x.person_id = k.person_id AND x.position = k.position
       AND x.suffix = k.suffix AND x.activity_ts <= TIMESTAMP '2026-10-01 00:00:00') AS effective_after
  FROM k),
c AS (
  SELECT s.*,
    (SELECT count(*) FROM j x WHERE x.person_id = s.person_id AND x.position = s.position AND x.suffix = s.suffix
       AND x.activity_ts <= TIMESTAMP '2026-07-01 00:00:00' AND x.effective_ts = s.effective_before) AS rows_before,
    (SELECT count(*) FROM j x WHERE x.person_id = s.person_id AND x.position = s.position AND x.suffix = s.suffix
       AND x.activity_ts <= TIMESTAMP '2026-10-01 00:00:00' AND x.effective_ts = s.effective_after) AS rows_after
  FROM s)
SELECT person_id, position, suffix, rows_before, rows_after, effective_before, effective_after FROM c
WHERE effective_before IS DISTINCT FROM effective_after OR rows_before <> rows_after"""

CURRENT_NAMES_SQL = """
SELECT DISTINCT person_id, nullif(public_id, '') AS public_id, nullif(last_name, '') AS last_name,
       nullif(first_name, '') AS first_name, nullif(middle_name, '') AS middle_name
FROM person_names WHERE nullif(change_ind, '') IS NULL"""

PUBLIC_ID_CROSSWALK_SQL = """
SELECT DISTINCT a.public_id AS any_public_id, a.person_id, c.public_id AS current_public_id
FROM person_names a JOIN person_names c ON c.person_id = a.person_id AND nullif(c.change_ind, '') IS NULL"""

DUPLICATE_NET_IDS_SQL = """
SELECT net_id, count(DISTINCT person_id) AS n_persons FROM person_details
WHERE net_id IS NOT NULL AND net_id <> '' GROUP BY net_id HAVING count(DISTINCT person_id) >= 2"""

ORG_TITLES_AS_OF_SQL = f"""
SELECT code AS org_code, description AS department FROM code_values
WHERE code_type = 'ORG' AND valid_from <= TIMESTAMP '{AS_OF}' AND TIMESTAMP '{AS_OF}' < valid_to"""

ORG_VERSION_OVERLAPS_SQL = """
WITH o AS (SELECT code, valid_from, valid_to, description FROM code_values
           WHERE code_type = 'ORG' AND valid_from IS NOT NULL AND valid_to IS NOT NULL)
SELECT a.code AS org_code, a.valid_from AS first_from, a.valid_to AS first_to,
       b.valid_from AS second_from, b.valid_to AS second_to
FROM o a JOIN o b ON a.code = b.code
 AND (a.valid_from < b.valid_from
      OR (a.valid_from = b.valid_from AND a.valid_to < b.valid_to)
      OR (a.valid_from = b.valid_from AND a.valid_to = b.valid_to
          AND ((a.description IS NOT NULL AND b.description IS NULL) OR a.description < b.description)))
 AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to"""

APPROX_DEPARTMENT_HEADCOUNT_SQL = f"""
WITH {_eligible(AS_OF)}
SELECT department, CAST(count(DISTINCT person_id) AS DOUBLE) AS headcount_estimate FROM elig GROUP BY department"""

EMERGENCY_NOTIFICATION_LIST_SQL = f"""
WITH {_eligible(AS_OF)},
staff AS (SELECT DISTINCT person_id FROM elig),
students AS (SELECT DISTINCT person_id FROM registrations WHERE term >= '{TERM}' AND status IN ('AU', 'FL', 'RE', 'RW')),
mails AS (SELECT person_id, list_sort(list(DISTINCT trim(lower(email_address), ' '))) AS emails FROM contact_points
          WHERE channel = 'EMAIL' AND status = 'A' AND trim(email_address, ' ') <> '' GROUP BY person_id),
numbers AS (SELECT person_id, regexp_replace(coalesce(area, '') || coalesce(number, ''), '[^0-9]', '', 'g') AS digits FROM contact_points
            WHERE channel = 'PHONE' AND coalesce(status, '') = '' AND type_code <> 'FAX'),
phones AS (SELECT person_id, list_sort(list(DISTINCT digits)) AS phones FROM numbers WHERE length(digits) = 10 GROUP BY person_id),
first_contact AS (SELECT DISTINCT person_id, nullif(last_name, '') AS l, nullif(first_name, '') AS f, coalesce(area, '') || coalesce(number, '') AS p
                  FROM emergency_contacts e
                  WHERE priority = (SELECT max(priority) FROM emergency_contacts x WHERE x.person_id = e.person_id))
SELECT person_id, person_id IN (FROM staff) AS is_staff, person_id IN (FROM students) AS is_student,
       coalesce(emails, []) AS emails, coalesce(phones, []) AS phones,
       CASE WHEN p IS NOT NULL THEN coalesce(l, '') || ', ' || coalesce(f, '') END AS emergency_name, nullif(p, '') AS emergency_phone
FROM (FROM staff UNION FROM students) LEFT JOIN mails USING (person_id) LEFT JOIN phones USING (person_id)
LEFT JOIN first_contact USING (person_id)"""

# The staff roster over the rows known at the cut-off: each table is shadowed by its known rows.
STAFF_EXTRACT_REFRESH_SQL = "WITH " + ", ".join(
    f"{table} AS (SELECT * FROM main.{table} WHERE {entered} IS NULL OR {entered} <= TIMESTAMP '{AS_OF}')"
    for table, entered in (("job_records", "activity_ts"), ("person_names", "activity_ts"), ("student_records", "activity_ts"),
                           ("registrations", "status_ts"), ("contact_points", "activity_ts"), ("postal_addresses", "activity_ts"))
) + f", {_extract(AS_OF, TERM)} SELECT * FROM ext"

STAFF_SQL: dict[str, str] = {
    "staff_college": STAFF_COLLEGE_SQL,
    "staff_hr_flag": STAFF_HR_FLAG_SQL,
    "staff_primary_jobs": STAFF_PRIMARY_JOBS_SQL,
    "staff_secondary_additions": STAFF_SECONDARY_ADDITIONS_SQL,
    "staff_roster_base": STAFF_ROSTER_BASE_SQL,
    "staff_preferred_email": STAFF_PREFERRED_EMAIL_SQL,
    "staff_emergency_contact": STAFF_EMERGENCY_CONTACT_SQL,
    "staff_home_phone": STAFF_HOME_PHONE_SQL,
    "staff_home_address": STAFF_HOME_ADDRESS_SQL,
    "staff_work_address": STAFF_WORK_ADDRESS_SQL,
    "staff_extract_table": STAFF_EXTRACT_TABLE_SQL,
    "staff_extract_file": STAFF_EXTRACT_FILE_SQL,
    "staff_extract_run": STAFF_EXTRACT_FILE_SQL,
    "staff_feed_delta": STAFF_FEED_DELTA_SQL,
    "staff_extract_refresh": STAFF_EXTRACT_REFRESH_SQL,
    "staff_lookup_conflicts": STAFF_LOOKUP_CONFLICTS_SQL,
    "staff_contact_gaps": STAFF_CONTACT_GAPS_SQL,
    "staff_multi_row_people": STAFF_MULTI_ROW_PEOPLE_SQL,
    "job_snapshot_as_of": JOB_SNAPSHOT_AS_OF_SQL,
    "job_validity_intervals": JOB_VALIDITY_INTERVALS_SQL,
    "staff_headcount_by_department": STAFF_HEADCOUNT_BY_DEPARTMENT_SQL,
    "staff_department_moves": STAFF_DEPARTMENT_MOVES_SQL,
    "staff_roster_monthly": STAFF_ROSTER_MONTHLY_SQL,
    "staff_drop_reasons": STAFF_DROP_REASONS_SQL,
    "retroactive_job_changes": RETROACTIVE_JOB_CHANGES_SQL,
    "current_names": CURRENT_NAMES_SQL,
    "public_id_crosswalk": PUBLIC_ID_CROSSWALK_SQL,
    "duplicate_net_ids": DUPLICATE_NET_IDS_SQL,
    "org_titles_as_of": ORG_TITLES_AS_OF_SQL,
    "org_version_overlaps": ORG_VERSION_OVERLAPS_SQL,
    "emergency_notification_list": EMERGENCY_NOTIFICATION_LIST_SQL,
    "approx_department_headcount": APPROX_DEPARTMENT_HEADCOUNT_SQL,
}
