"""Command line: list the jobs, run one into a Parquet folder, or build the warehouse.

    python -m voltaframe list
    python -m voltaframe run monthly_generation_summary --tables DIR --out OUT [--master local[8]]
    python -m voltaframe build --tables DIR --root ROOT
"""

from __future__ import annotations

import argparse
import inspect
import sys

from voltaframe import jobs
from voltaframe.sources.landing import TableStore


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="voltaframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job and write its rows as Parquet")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder of input tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    build = sub.add_parser("build", help="build every model into a landed store")
    build.add_argument("--tables", required=True)
    build.add_argument("--root", required=True)
    for p in (run, build):
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    from voltaframe.session import build_session
    spark = build_session(args.master)
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job!r}")
        getattr(jobs, args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    else:
        jobs.build_warehouse(spark, args.tables, args.root).show(truncate=False)
        result = TableStore(spark, args.root).read("declared_tests")
    # a job that reports checks fails the run once its report is written
    return int("status" in result.columns and not result.where("status in ('error', 'fail')").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
