"""Command line: ``python -m payspan <command> --tables DIR ...``.

Commands:

* ``report``   the yearly wage report for ``--year`` and ``--department``
  labels, written as a CSV folder with a header to ``--out``;
* ``backfill`` the report for several ``--years`` into one parquet folder
  partitioned by ReportYear;
* ``upsert``   rerun ``--years`` against a stored report at ``--out``;
* ``load``     typed tables and a quarantine of bad rows under ``--out``.

The Spark session comes from ``spark-submit`` (or a local session when run
with plain ``python``); its settings are left as the cluster configured them.
"""

from __future__ import annotations

import argparse
import sys

from payspan.config import DEFAULT_DEPARTMENTS, DEFAULT_REPORT_YEAR, DEFAULT_REPORT_YEARS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payspan", description="Calendar-year payroll reporting on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    def add(name, help_text):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet for the payroll tables")
        p.add_argument("--out", required=True, help="output folder")
        return p

    report = add("report", "write the yearly wage report as CSV")
    report.add_argument("--year", type=int, default=DEFAULT_REPORT_YEAR)
    report.add_argument("--department", action="append", dest="departments",
                        help="report label, repeatable (default: the three ranger departments)")
    for name, help_text in (("backfill", "write several years partitioned by year"),
                            ("upsert", "replace the given years in a stored report")):
        p = add(name, help_text)
        p.add_argument("--years", type=int, nargs="+", default=list(DEFAULT_REPORT_YEARS))
        p.add_argument("--department", action="append", dest="departments")
    add("load", "load typed tables and quarantine bad rows")
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    from payspan.plans import jobs

    spark = SparkSession.builder.appName(f"payspan-{args.command}").getOrCreate()
    departments = tuple(args.departments) if getattr(args, "departments", None) else DEFAULT_DEPARTMENTS
    if args.command == "report":
        jobs.export_annual_wage_report(spark, args.tables, args.out, args.year, departments)
    elif args.command == "backfill":
        jobs.export_multi_year_wage_report(spark, args.tables, args.out, args.years, departments)
    elif args.command == "upsert":
        jobs.wage_report_upsert(spark, args.tables, args.years, args.out, departments).count()
    elif args.command == "load":
        jobs.payroll_tables_load(spark, args.tables, args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
