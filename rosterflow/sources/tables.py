"""Validated scans of the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.sources.schemas import SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source file does not carry the documented columns and types."""


def check_schema(name: str, found: T.StructType, wanted: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``found`` has exactly ``wanted``'s columns and types."""
    got = [(f.name, f.dataType) for f in found.fields]
    exp = [(f.name, f.dataType) for f in wanted.fields]
    if [n for n, _ in got] != [n for n, _ in exp]:
        raise SchemaMismatch(f"{name}: columns {[n for n, _ in got]} differ from {[n for n, _ in exp]}")
    bad = [n for (n, g), (_, w) in zip(got, exp) if g != w]
    if bad:
        raise SchemaMismatch(f"{name}: unexpected types for {bad}")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``name`` under ``root`` with its fixed schema.

    The schemas of all part files are merged first (Spark reads their footers
    in a distributed job, no data), so one part with another type or a further
    column is found.  The data is then read with the fixed schema, so column
    pruning and filter pushdown reach the Parquet scan.
    """
    wanted = schema or SCHEMAS[name]
    try:
        df = spark.read.option("mergeSchema", True).parquet(table_path(root, name))
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE_SCHEMAS" not in str(exc):
            raise
        raise SchemaMismatch(f"{name}: part files differ in their types") from exc
    check_schema(name, df.schema, wanted)
    return df


# A value per type that no record holds, as SQL text: the last character, and the least number and time.
_ABSENT = {T.StringType(): "'\U0010ffff'", T.LongType(): "-9223372036854775807L", T.IntegerType(): "-2147483647", T.DoubleType(): "-1.7E308D",
           T.TimestampNTZType(): "TIMESTAMP_NTZ '0001-01-01 00:00:00'", T.DateType(): "DATE '0001-01-01'"}


def check_every_part(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatch` if any part file of the tables lacks a documented column.

    A merged schema does not tell, and a scan reads such a column as NULL.
    So the columns are given a default for parts written before they existed,
    and rows that hold it are looked for.  Parts that have their columns are skipped by
    their statistics, so one small distributed job serves all tables.
    """
    found = None
    for name in names:
        schema = T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": _ABSENT[f.dataType]}) for f in SCHEMAS[name]])
        absent = F.expr(" OR ".join(f"{f.name} = {_ABSENT[f.dataType]}" for f in SCHEMAS[name]))
        lacking = spark.read.schema(schema).parquet(table_path(root, name)).where(absent).select(F.lit(name).alias("name"))
        found = lacking if found is None else found.unionByName(lacking)
    if found is not None and (bad := sorted(r.name for r in found.distinct().collect())):
        raise SchemaMismatch(f"part files of {', '.join(bad)} lack a documented column")


def blank_to_null(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn empty strings into NULL in the given (default: all string) columns.

    The source system treats an empty string as a missing value; Spark does
    not, so jobs that follow that rule normalise their inputs with this.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = string_cols if cols is None else set(cols) & string_cols
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns])


class Sources:
    """Lazy access to the source tables under one root folder.

    ``src.job_records`` scans ``<root>/job_records.parquet`` under its fixed
    schema.  Tables are scanned on first use and cached on the instance (the
    DataFrame, not the data), so one job builds one plan per table.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def check_every_part(self) -> None:
        """Fail if a part file of any table under the root lacks a column; given frames are not looked at."""
        check_every_part(self.spark, self.root, SOURCE_TABLES if self.root else ())

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Sources":
        return cls(spark, root="", overrides=frames)
