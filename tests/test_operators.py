"""Unit tests of the general operators on small made-up frames."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.functions import columns as C
from rosterflow.operators import combine, filters, scan, temporal


def test_guard_unique_fails_on_several(spark):
    found = spark.createDataFrame([(1, 1), (2, 2), (3, 0)], "id long, n int")
    with pytest.raises(Exception, match="several"):
        combine.guard_unique(found, ["n"], "several values").count()
    assert sorted(r.id for r in combine.guard_unique(found.where("id <> 2"), ["n"], "several values").collect()) == [1, 3]


def test_flag_exists_does_not_fan_out(spark):
    left = spark.createDataFrame([(1,), (2,)], "id long")
    right = spark.createDataFrame([(1,), (1,), (1,)], "id long")
    got = sorted((r.id, r.f) for r in combine.flag_exists(left, right, "id", "f").collect())
    assert got == [(1, "Y"), (2, "N")]


def test_filters(spark):
    df = spark.createDataFrame([("LR",), (None,), ("TF",), ("",)], "c string")
    assert sorted(r.c for r in df.where(filters.not_among("c", ["LR"])).collect()) == ["", "TF"]
    marks = spark.createDataFrame([(None,), ("",), ("N",)], "m string")
    assert filters.current_rows(marks, "m").count() == 2
    codes = spark.createDataFrame([("TF",)], "code string")
    assert [r.c for r in filters.keep_codes(df, "c", codes).collect()] == ["TF"]


def test_keep_max_keeps_ties_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (1, None, "d"), (2, None, "e")],
                               "k long, o long, v string")
    got = sorted(r.v for r in temporal.keep_max(df, "k", "o").collect())
    assert got == ["a", "b"]


def test_latest_composite_returns_ineligible_rows_at_target(spark):
    day = dt.date(2026, 1, 1)
    df = spark.createDataFrame([(1, day, 10, True), (1, day, 10, False), (1, day, 9, True), (1, None, 99, True)],
                               "k long, d date, s int, ok boolean")
    got = sorted((r.s, r.ok) for r in temporal.latest_composite(df, "k", ["d", "s"], F.col("ok")).collect())
    assert got == [(10, False), (10, True)]


def test_validity_intervals_share_bounds_for_ties(spark):
    t = [dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)]
    df = spark.createDataFrame([(1, t[0], "a"), (1, t[0], "b"), (1, t[1], "c"), (1, t[2], "d")],
                               "k long, e timestamp_ntz, v string")
    got = sorted((r.v, r.valid_to) for r in temporal.validity_intervals(df, "k", "e").collect())
    assert got == [("a", t[1]), ("b", t[1]), ("c", t[2]), ("d", None)]


def test_column_functions(spark):
    df = spark.createDataFrame([("NSW", "AU", "", "2026-01-02 03:04:05")], "s string, n string, e string, t string")
    r = df.select(C.recode_foreign_state("s", "n").alias("st"), C.default_if_missing("e", "x").alias("d"),
                  C.concat_present(F.lit(None), F.lit(None)).alias("c"),
                  C.year_label(F.lit(None).cast("date")).alias("y"),
                  C.shift_seconds(F.col("t").cast("timestamp_ntz"), 85_536).alias("x")).collect()[0]
    assert (r.st, r.d, r.c, r.y) == ("FC", "x", None, "TBD")
    assert r.x == dt.datetime(2026, 1, 3, 2, 49, 41)


def test_validity_and_term_filters(spark):
    t = dt.datetime(2026, 7, 1)
    jobs = spark.createDataFrame([(1, "O1", "202630"), (2, "O2", "202610"), (3, None, None)],
                                 "id long, org string, term string")
    orgs = spark.createDataFrame([("O1", "One", dt.datetime(2020, 1, 1), t), ("O1", "One new", t, dt.datetime(2099, 1, 1)),
                                  ("O2", "Two", dt.datetime(2020, 1, 1), None)],
                                 "code string, name string, vf timestamp_ntz, vt timestamp_ntz")
    as_of = F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")
    assert [r.name for r in orgs.where(filters.valid_at("vf", "vt", as_of)).collect()] == ["One new"]
    assert [r.id for r in filters.from_term(jobs, "term", "202620").collect()] == [1]


def test_latest_from_floor(spark):
    df = spark.createDataFrame([(1, "202610"), (1, "202710"), (2, "202510")], "k long, t string")
    assert [(r.k, r.t) for r in temporal.latest_from(df, "k", "t", "202630").collect()] == [(1, "202710")]


def test_greatest_value_in_force_at_every_scale(spark):
    """Spans from microseconds to a day, many sharing a time, against a search over all pairs."""
    draw, start = random.Random(11), dt.datetime(2026, 5, 1, 23, 30)
    spans, points = [], [(start + dt.timedelta(microseconds=draw.choice([draw.randrange(9 * 10 ** 10), draw.randrange(9)])), 1000 + i) for i in range(400)]
    for i in range(300):
        begin = draw.choice(points)[0] - dt.timedelta(microseconds=draw.choice([0, 1, 900, 10 ** 6, 10 ** 9]))
        end = begin + dt.timedelta(microseconds=draw.choice([0, 1, 50, 5_000, 3 * 10 ** 6, 5 * 10 ** 8, 8 * 10 ** 10]))
        spans.append(((begin, draw.randrange(2000)), (end, draw.randrange(2000)), (draw.randrange(50), f"t{i}")))
    position = "struct<ts: timestamp_ntz, id: long>"
    got = scan.greatest_in_force(spark.createDataFrame([(p,) for p in points], f"at {position}"),
                                 spark.createDataFrame(spans, f"from {position}, to {position}, value struct<a: int, b: string>"))
    want = {p: max((v for a, b, v in spans if a < p < b), default=None) for p in points}
    assert {tuple(r["at"]): r.greatest and tuple(r.greatest) for r in got.collect()} == want
