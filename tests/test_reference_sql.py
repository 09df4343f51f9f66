"""Every query with reference SQL returns exactly the same multiset of rows."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql
from conftest import data_dir
from rosterflow import catalog
from rosterflow.reference_sql import REFERENCE_SQL

# Results equal their exact reference only for the small groups; the rest are checked in test_sketch.
APPROXIMATE = {"approx_department_headcount", "approx_registrants_by_term"}
# Jobs built on the strictly enriched staff roster.
CONFLICT_GUARDED = {"staff_extract_table", "staff_extract_file", "staff_extract_run", "staff_feed_delta",
                    "staff_contact_gaps", "staff_multi_row_people", "staff_extract_refresh", "nightly_exports_run"}
# Jobs that resolve the current term themselves.
TERM_RESOLVING = {"current_term_at", "student_tables_current_term", "student_extract_run", "nightly_exports_run"}


@pytest.fixture(scope="module")
def connections():
    return {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - APPROXIMATE))
def test_matches_reference_sql(spark, connections, scale, name):
    root = data_dir(scale)
    con = connections.setdefault(scale, duck(root))
    if name in TERM_RESOLVING and len(con.sql(REFERENCE_SQL["current_term_at"]).fetchall()) != 1:
        # No single term contains the cut-off: the job must fail instead of answering.
        with pytest.raises(Exception):
            getattr(catalog, name)(spark, root).collect()
        return
    if name in CONFLICT_GUARDED and con.sql(REFERENCE_SQL["staff_lookup_conflicts"]).fetchall():
        # A roster public id has two values in a strict lookup: the export must fail.
        with pytest.raises(Exception, match="strict lookup"):
            getattr(catalog, name)(spark, root).collect()
        return
    got = rows_of_spark(getattr(catalog, name)(spark, root))
    want = rows_of_sql(con, REFERENCE_SQL[name])
    assert got == want, diff(got, want)
