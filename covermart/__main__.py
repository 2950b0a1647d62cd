"""Run one report over a folder of mart tables.

    python -m covermart <report> <root> [--out PATH] [--format csv|parquet|json] [--one-file] [--master URL]

Without ``--out`` the report's row count is printed; with it the rows are
written (CSV as a folder of parts, or with ``--one-file`` as one file). ``python -m covermart --list`` lists the
reports.
"""

from __future__ import annotations

import argparse
import inspect

from covermart import jobs
from covermart.session import build_session
from covermart.sinks.csv import write_report


def _reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m covermart", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the rows here")
    parser.add_argument("--format", default="csv")
    parser.add_argument("--one-file", action="store_true", help="write CSV as a single file")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    reports = _reports()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.root:
        parser.error(f"unknown report {args.report!r} or missing root")
    spark = build_session(args.master) if args.master else build_session()
    df = reports[args.report](spark, args.root)
    if args.out:
        count = write_report(df, args.out, args.format, args.one_file)
        print(f"{args.report}: written to {args.out}" + (f" ({count} rows)" if count is not None else ""))
    else:
        print(f"{args.report}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
