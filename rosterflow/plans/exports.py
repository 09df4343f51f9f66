"""The nightly run: both exports for one cut-off and one term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.plans.common import DEFAULT_AS_OF
from rosterflow.plans.staff import STAFF_FEED_HEADER, staff_extract_file, staff_extract_table
from rosterflow.plans.student import STUDENT_FEED_HEADER, resolve_term, student_extract_file, student_table_maintain
from rosterflow.sources.sinks import Run
from rosterflow.sources.tables import Sources


def nightly_exports_run(src: Sources, out_root: str, as_of: str = DEFAULT_AS_OF, term: str | None = None, programs=None,
                        min_lines: int = 0, birth_format: str = "yyyy-MM-dd", double_quotes: bool = False, text_order: bool = False,
                        single_file: bool = False) -> DataFrame:
    """Write both roster tables and both feeds and publish all four together or not at all.

    The term is resolved once and serves both exports.  A contact conflict on
    the staff roster, a cut-off without a single term, or a feed of fewer than
    ``min_lines`` lines fails the run, and all earlier outputs stay current.  Returns
    the distinct lines as ``feed`` and ``line``.
    """
    term = resolve_term(src, term, as_of)
    with Run(src.spark, out_root, {"as_of": as_of, "term": term}) as run:
        staff = staff_extract_file(run.table("staff_roster", staff_extract_table(src, as_of, term)))
        run.feed("staff_feed", staff, STAFF_FEED_HEADER, single_file, min_lines)
        students = run.table("student_roster", student_table_maintain(src, term, programs, text_order))
        students = student_extract_file(students, birth_format, double_quotes)
        run.feed("student_feed", students, STUDENT_FEED_HEADER, single_file, min_lines)
    return staff.select(F.lit("staff").alias("feed"), "line").unionByName(students.select(F.lit("student").alias("feed"), "line"))
