"""Streaming upkeep converges to the batch answer across a stop and restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rosterflow.plans import ledger as L
from rosterflow.plans import student as S
from rosterflow.sources.buckets import BucketedTable
from rosterflow.sources.tables import Sources
from rosterflow.streaming.addresses import address_table, current_addresses_stream
from rosterflow.streaming.ledger import auth_ledger_stream


def _stage(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` files in a shuffled arrival order (a test input of its own)."""
    shuffled = df.withColumn("_r", (df[df.columns[0]] * 7919 + seed) % parts)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"batch{i:03d}")
        shuffled.where(shuffled["_r"] == i).drop("_r").write.parquet(path)
        out.append(path)
    return out


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_current_addresses_stream_restart(spark, scratch_dir):
    src = Sources(spark, data_dir("odd"))
    rows = src.postal_addresses
    # Replay the table twice so every row also arrives as a late duplicate.
    staged = _stage(rows.unionByName(rows), os.path.join(scratch_dir, "staged"), 6, seed=3)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")
    for p in staged[:3]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    current_addresses_stream(spark, inbox + "/*", table, ck, max_files_per_trigger=1)
    for p in staged[3:]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    final = current_addresses_stream(spark, inbox + "/*", table, ck, max_files_per_trigger=1)
    assert _rows(final) == _rows(S.current_addresses(src))
    # two runs of three micro-batches each
    assert 0 < len(address_table(spark, table).updates()) <= 6


def test_ledger_stream_restart(spark, scratch_dir):
    src = Sources(spark, data_dir("odd"))
    calls = src.auth_calls
    # Every call is delivered twice, in shuffled files.
    staged = _stage(calls.unionByName(calls), os.path.join(scratch_dir, "staged"), 5, seed=11)
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for p in staged[:2]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    auth_ledger_stream(spark, inbox + "/*", out, ck, max_files_per_trigger=1)
    for p in staged[2:]:
        os.rename(p, os.path.join(inbox, os.path.basename(p)))
    final = auth_ledger_stream(spark, inbox + "/*", out, ck, max_files_per_trigger=1)
    assert _rows(final) == _rows(L.auth_ledger_replay(src))


def test_bucketed_table_rewrites_only_what_an_update_touches(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    rows = spark.range(1000).withColumn("value", F.lit(0))

    def table(**options):
        return BucketedTable(spark, root, rows.schema, ["id"], buckets=16, **options)

    first = table()
    first.replace(range(16), rows, "000", {"note": "first"})
    second = table(keep=2)
    changed = spark.createDataFrame([(7, 1), (2000, 1)], rows.schema)
    touched = second.touched(changed)
    assert 1 <= len(touched) <= 2 and second.read(touched).count() < 200
    for number in range(1, 6):
        kept = second.read(touched).join(changed, "id", "left_anti")
        second.replace(touched, kept.unionByName(changed.withColumn("value", F.lit(number))), f"{number:03d}")
    second.replace(touched, rows.limit(0), "005")  # a repeated batch changes nothing
    assert {r.id: r.value for r in table().read().collect()} == {i: 0 for i in range(1000)} | {7: 5, 2000: 5}
    # the first update belongs to another run and stays; of the second's, two stay, with the touched buckets alone
    assert [name[:3] for name in table().updates()] == ["000", "004", "005"]
    for name in second.updates()[1:]:
        assert {f for f in os.listdir(os.path.join(root, name)) if f.startswith("bucket=")} == {f"bucket={b}" for b in touched}
    assert sum(not f.startswith("_") for f in os.listdir(root)) == 3
    with pytest.raises(ValueError, match="16 buckets"):
        BucketedTable(spark, root, rows.schema, ["id"], buckets=8).read()


def test_bucketed_table_survives_a_stopped_update_and_emptied_buckets(spark, scratch_dir):
    rows = spark.range(100)
    table = BucketedTable(spark, os.path.join(scratch_dir, "table"), rows.schema, ["id"], buckets=4)
    assert table.read().count() == 0
    table.replace(range(4), rows, "0")
    with pytest.raises(Exception, match="stopped on purpose"):
        table.replace([1], rows.where(F.when(F.col("id") >= 0, F.raise_error(F.lit("stopped on purpose")).cast("boolean"))), "1")
    assert table.read().count() == 100
    gone = table.read([1]).count()
    table.replace([1], rows.limit(0), "1")
    assert table.read().count() == 100 - gone and table.read([1]).count() == 0
