"""Command line: run the exports or any catalogued job.

    python -m rosterflow staff  --root <tables> --out <folder> [--as-of ...] [--term ...]
    python -m rosterflow students --root <tables> --out <folder> [--term ...] [--as-of ...]
    python -m rosterflow nightly --root <tables> --out <folder> [--as-of ...] [--term ...] [--min-lines ...]
    python -m rosterflow job <name> --root <tables> --out <parquet folder>

``--master`` selects the cluster (default: the one configured for spark-submit).
"""

from __future__ import annotations

import argparse

from rosterflow import catalog
from rosterflow.plans import exports, staff, student
from rosterflow.plans.common import DEFAULT_AS_OF, DEFAULT_TERM
from rosterflow.session import build_session
from rosterflow.sources.sinks import publish_table
from rosterflow.sources.tables import Sources


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="rosterflow")
    p.add_argument("--master", default=None)
    p.add_argument("--cluster", action="store_true", help="apply the sizing for large inputs")
    sub = p.add_subparsers(dest="cmd", required=True)
    s = sub.add_parser("staff", help="staff roster table and tab-separated feed")
    s.add_argument("--root", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--as-of", default=DEFAULT_AS_OF)
    s.add_argument("--term", default=DEFAULT_TERM)
    s.add_argument("--single-file", action="store_true")
    s.add_argument("--tolerant", action="store_true",
                   help="take the first of conflicting contact details and escape delimiters, instead of failing")
    for command, text in (("students", "student roster table and quoted feed"), ("nightly", "both exports, published together or not at all")):
        t = sub.add_parser(command, help=text)
        t.add_argument("--root", required=True)
        t.add_argument("--out", required=True)
        t.add_argument("--term", default=None, help="default: the term current at --as-of")
        t.add_argument("--as-of", default=DEFAULT_AS_OF)
        t.add_argument("--single-file", action="store_true")
        t.add_argument("--programs", nargs="+", default=None, metavar="CODE", help="default: every programme code ending in T")
        t.add_argument("--birth-format", default="yyyy-MM-dd", help="form of the birth date in the student feed")
        t.add_argument("--double-quotes", action="store_true", help="write a double quote inside a student's value twice")
        t.add_argument("--text-order", action="store_true", help="rank curricula by day and sequence joined as text")
        t.add_argument("--min-lines", type=int, default=0, help="fail and publish nothing if a feed has fewer lines")
    j = sub.add_parser("job", help="run a catalogued job and publish its result as Parquet")
    j.add_argument("name")
    j.add_argument("--root", required=True)
    j.add_argument("--out", required=True)
    args = p.parse_args(argv)

    spark = build_session(args.master, cluster=args.cluster)
    if args.cmd == "staff":
        run = staff.staff_extract_tolerant_run if args.tolerant else staff.staff_extract_run
        run(Sources(spark, args.root), args.out, args.as_of, args.term, args.single_file)
    elif args.cmd == "students":
        student.student_extract_run(Sources(spark, args.root), args.out, args.term, args.as_of, args.programs, args.single_file,
                                    args.birth_format, args.double_quotes, args.text_order, args.min_lines)
    elif args.cmd == "nightly":
        exports.nightly_exports_run(Sources(spark, args.root), args.out, args.as_of, args.term, args.programs, args.min_lines,
                                    args.birth_format, args.double_quotes, args.text_order, args.single_file)
    else:
        fn = getattr(catalog, args.name, None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown job {args.name}")
        publish_table(fn(spark, args.root), args.out)


if __name__ == "__main__":
    main()
