"""Approximate distinct counts: within 5 % everywhere, exact for small groups."""

from __future__ import annotations

from compare import duck
from conftest import data_dir
from rosterflow import catalog
from rosterflow.operators.sketch import approx_distinct_by
from rosterflow.reference_sql import REFERENCE_SQL


def test_department_estimate_bounds(spark):
    root = data_dir("sf0.1")
    exact = {r[0]: r[1] for r in duck(root).sql(REFERENCE_SQL["approx_department_headcount"]).fetchall()}
    got = {r.department: r.headcount_estimate for r in catalog.approx_department_headcount(spark, root).collect()}
    assert set(got) == set(exact)
    for dept, n in exact.items():
        assert abs(got[dept] - n) <= 0.05 * n
        if n < 100:
            assert got[dept] == n


def test_large_groups_use_the_sketch(spark):
    # Made-up values: one group far above the exact threshold, one small group.
    df = spark.range(0, 200_000).selectExpr("CASE WHEN id < 7 THEN 'small' ELSE 'large' END AS g", "id % 150000 AS v")
    got = {r.g: r.estimate for r in approx_distinct_by(df, ["g"], "v").collect()}
    assert got["small"] == 7
    assert abs(got["large"] - 150_000) <= 0.05 * 150_000


def test_registrant_estimate_bounds(spark):
    root = data_dir("sf0.1")
    exact = {r[0]: r[1] for r in duck(root).sql(REFERENCE_SQL["approx_registrants_by_term"]).fetchall()}
    got = {r.term: r.registrants_estimate for r in catalog.approx_registrants_by_term(spark, root).collect()}
    assert set(got) == set(exact)
    for term, n in exact.items():
        assert abs(got[term] - n) <= 0.05 * n
