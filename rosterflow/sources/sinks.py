"""Sinks: versioned table snapshots and delimited feed files.

Nothing is updated in place.  Each write goes to a fresh version folder
under the target root and becomes visible only when a commit marker is
written after Spark's job commit succeeded.  Readers pick the newest
committed version, so a failed or interrupted run leaves the previous
table or feed as the current one, and a rerun simply publishes a new
version with the same content.  This works the same on HDFS, object
stores and local disks because it needs no rename.

A job with several outputs writes them as one :class:`Run`: a single marker
makes all of them current, so none is ever newer than the others.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"
VERSION_PREFIX = "v="
# Beside the outputs of runs: what is known of each run, and the markers of those that are complete.
RUN_FACTS, RUN_MARKERS = "_facts", "_runs"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    fs, path = _fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def create_marker(spark: SparkSession, path: str) -> None:
    fs, marker = _fs(spark, path)
    fs.create(marker, True).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def write_json(spark: SparkSession, path: str, value: dict) -> None:
    fs, file = _fs(spark, path)
    out = fs.create(file, True)
    out.writeBytes(json.dumps(value))
    out.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, file = _fs(spark, path)
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _new_version_name() -> str:
    return f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _mark_committed(spark: SparkSession, version_path: str) -> None:
    create_marker(spark, f"{version_path}/{COMMIT_MARKER}")


def _versions(spark: SparkSession, root: str) -> list[str]:
    """All version folders under ``root``, newest first, committed or not."""
    fs, jpath = _fs(spark, root)
    found = [st.getPath() for st in fs.listStatus(jpath) if st.isDirectory()] if fs.exists(jpath) else []
    return [p.toString() for p in sorted(found, key=lambda p: p.getName(), reverse=True) if p.getName().startswith(VERSION_PREFIX)]


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders under ``root``, oldest first."""
    return [v for v in reversed(_versions(spark, root)) if is_committed(spark, v)]


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root``."""
    return next((v for v in _versions(spark, root) if is_committed(spark, v)), None)


def is_committed(spark: SparkSession, version: str) -> bool:
    """Whether a version has a marker of its own, or the run that it belongs to has one."""
    fs, jpath = _fs(spark, version)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return bool(fs.exists(path(jpath, COMMIT_MARKER))
                or fs.exists(path(jpath.getParent().getParent(), f"{RUN_MARKERS}/{jpath.getName()}")))


def publish_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new Parquet snapshot under ``root`` and make it current.

    Returns the version folder.  If the write fails (for example because a
    guard expression raised), no marker is written and the previous
    snapshot stays current.
    """
    version = f"{root.rstrip('/')}/{_new_version_name()}"
    df.write.mode("errorifexists").parquet(version)
    _mark_committed(df.sparkSession, version)
    return version


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """Read the current committed snapshot under ``root``."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(version)


def _write_lines(lines: DataFrame, header: str, version: str, single_file: bool, line_sep: str) -> None:
    head = lines.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("_k"), F.lit(header).alias("value"))
    both = head.unionByName(lines.select(F.lit(1).alias("_k"), F.col("line").alias("value")))
    if single_file:
        both = both.repartition(1).sortWithinPartitions("_k")
    both.select("value").write.mode("errorifexists").option("lineSep", line_sep).text(version)


def write_feed(lines: DataFrame, header: str, root: str, single_file: bool = False, line_sep: str = "\r\n") -> str:
    """Write a text feed: the header line, then every row of ``lines`` (its column ``line``).

    Every line, header included, ends with ``line_sep`` (CR LF by default).
    Values are written as they are: no quoting or escaping.  By default the
    feed is a folder of part files whose name order puts the header first
    (the header is partition 0 of a union, so the line partitions keep
    their parallelism).  ``single_file=True`` moves the rendered lines to one
    task and sorts the header in front, for consumers that need one file.
    Returns the committed version folder.
    """
    spark = lines.sparkSession
    version = f"{root.rstrip('/')}/{_new_version_name()}"
    _write_lines(lines, header, version, single_file, line_sep)
    _mark_committed(spark, version)
    return version


class TooFewRows(RuntimeError):
    """An output has fewer rows than its run demands."""


class Run:
    """The outputs of one job run, published together or not at all.

    ``with Run(spark, root) as run:`` writes tables and feeds to
    ``<root>/<output>/v=...``.  They become current when the block ends, all by one
    marker.  If it fails or the process dies, earlier outputs stay current.
    ``labels`` say what the run holds, so that :func:`find_run` finds it again.
    Row counts are gathered while the outputs are written and stored with the run.
    """

    def __init__(self, spark: SparkSession, root: str, labels: dict[str, str] | None = None):
        self.spark, self.root, self.name = spark, root.rstrip("/"), _new_version_name()
        self.facts: dict[str, dict] = {"labels": labels or {}, "outputs": {}}

    def path(self, output: str) -> str:
        return f"{self.root}/{output}/{self.name}"

    def _observed(self, output: str, df: DataFrame, write, least: int, **counts) -> None:
        """Write ``df`` and keep its counts; too few rows fail the run."""
        seen = Observation()
        write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[count.alias(name) for name, count in counts.items()]))
        found = seen.get
        self.facts["outputs"][output] = {"rows": found.get("rows", 0), **{name: found.get(name, 0) for name in counts}}
        if self.facts["outputs"][output]["rows"] < least:
            raise TooFewRows(f"{output}: fewer than {least} rows")

    def table(self, output: str, df: DataFrame, least: int = 0) -> DataFrame:
        """Write a table, with the number of NULLs in each column among its counts, and return the stored rows."""
        missing = {f"missing {c}": F.count_if(F.col(c).isNull()) for c in df.columns}
        self._observed(output, df, lambda rows: rows.write.mode("errorifexists").parquet(self.path(output)), least, **missing)
        return self.spark.read.schema(df.schema).parquet(self.path(output))

    def feed(self, output: str, lines: DataFrame, header: str, single_file: bool = False, least: int = 0, line_sep: str = "\r\n") -> None:
        """Write a text feed as :func:`write_feed` does; ``least`` counts its lines without the header."""
        self._observed(output, lines, lambda rows: _write_lines(rows, header, self.path(output), single_file, line_sep), least)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, failure, *_) -> None:
        if failure is None:
            write_json(self.spark, f"{self.root}/{RUN_FACTS}/{self.name}", self.facts)
            create_marker(self.spark, f"{self.root}/{RUN_MARKERS}/{self.name}")


def run_facts(spark: SparkSession, root: str, name: str) -> dict:
    """Labels and row counts of a run."""
    return read_json(spark, f"{root.rstrip('/')}/{RUN_FACTS}/{name}")


def find_run(spark: SparkSession, root: str, labels: dict[str, str] | None = None) -> str | None:
    """Name of the newest complete run under ``root`` (with these ``labels``, if given)."""
    names = sorted(list_names(spark, f"{root.rstrip('/')}/{RUN_MARKERS}"), reverse=True)
    return next((name for name in names if labels is None or run_facts(spark, root, name)["labels"] == labels), None)


def read_output(spark: SparkSession, root: str, output: str, name: str) -> DataFrame:
    """A table of the run ``name``; several tables read by one name belong together."""
    return spark.read.parquet(f"{root.rstrip('/')}/{output}/{name}")


def stored_start(spark: SparkSession, root: str, labels: dict[str, str], build) -> tuple[str, str]:
    """Where the outputs labelled ``labels`` are stored (root and run name), for a job that carries them on.

    The job's own earlier runs are looked through first.  If none has these
    labels, ``build(run)`` writes them once, to a folder beside the published
    outputs, so a start never takes the place of what is current.
    """
    start = f"{root.rstrip('/')}/start"
    for place in (root.rstrip("/"), start):
        if name := find_run(spark, place, labels):
            return place, name
    with Run(spark, start, labels) as run:
        build(run)
    return start, run.name
