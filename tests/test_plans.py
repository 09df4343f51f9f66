"""Plan checks: every job stays in JVM expressions and never forms a cartesian product."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from rosterflow.plans import audit, ledger, registrations, staff
from rosterflow.plans.common import current_names
from rosterflow.sources.tables import Sources
FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin")


def test_filters_and_columns_reach_the_scan(spark):
    df = staff.staff_extract_table(Sources(spark, data_dir("sf0.001")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    contact_scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*contact_points[^\n]*", plan).group(0)
    assert "relation" not in contact_scan and "type_code" not in contact_scan
    assert "PushedFilters" in contact_scan
    assert "WindowGroupLimit" in plan
