"""Source scans reject files whose columns or types differ from the fixed schemas."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from conftest import data_dir
from rosterflow.session import shared_dir
from rosterflow.sources.schemas import SOURCE_TABLES
from rosterflow.sources.tables import SchemaMismatch, Sources, check_every_part, scan_table


def test_schema_mismatch_fails(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "person_id string, net_id string")
    bad.write.parquet(os.path.join(scratch_dir, "person_details.parquet"))
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch_dir, "person_details")


def test_fixed_schema_scan_reads_tables(spark):
    src = Sources(spark, data_dir("sf0.001"))
    assert src.person_details.columns[0] == "person_id"
    assert src.auth_calls.schema["call_ts"].dataType.typeName() == "timestamp_ntz"


def test_only_a_single_machine_may_lack_a_shared_folder():
    settings = {"spark.sql.warehouse.dir": "/warehouse/"}
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(conf=SimpleNamespace(get=settings.get), sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
    context.master = "local[8]"
    assert shared_dir(session) == "/warehouse"


def _with_second_part(spark, folder, change):
    table = spark.read.parquet(data_dir("sf0.001") + "/person_details.parquet")
    table.write.parquet(f"{folder}/person_details.parquet")
    change(table).write.mode("append").parquet(f"{folder}/person_details.parquet")


@pytest.mark.parametrize("change", [lambda t: t.withColumn("person_id", t.person_id.cast("int")), lambda t: t.withColumn("more", t.sex)])
def test_every_part_file_has_the_schema(spark, scratch_dir, change):
    _with_second_part(spark, scratch_dir, change)
    with pytest.raises(SchemaMismatch):
        scan_table(spark, scratch_dir, "person_details")


@pytest.mark.parametrize("column", ["person_id", "sex", "birth_date", "employee_status"])
def test_a_part_without_a_column_is_found(spark, scratch_dir, column):
    _with_second_part(spark, scratch_dir, lambda table: table.drop(column))
    with pytest.raises(SchemaMismatch, match="person_details"):
        check_every_part(spark, scratch_dir, ["person_details"])
    check_every_part(spark, data_dir("sf0.001"), SOURCE_TABLES)
    check_every_part(spark, data_dir("odd"), SOURCE_TABLES)
