"""Command line: run one job over a folder of raw tables.

    spark-submit --py-files regimekit.zip -m regimekit monthly_refresh \\
        --root s3://bucket/landing --as-of 2026-12-15 --run-ts 2026-12-15T06:00:00Z

Any job of ``regimekit.jobs`` taking ``(spark, root)`` can be named. Stored
tables go under ``--warehouse`` (default: a folder under the cluster's
``spark.checkpoint.dir``). The job's rows are not collected; only their count
is printed, so the command is safe on any input size.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regimekit import jobs
from regimekit.session import build_session


def job_names() -> list[str]:
    """Jobs of ``regimekit.jobs`` that take ``(spark, root)``."""
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    """Run the named job and print its row count."""
    parser = argparse.ArgumentParser(prog="regimekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", help="run date, YYYY-MM-DD")
    parser.add_argument("--run-ts", help="run timestamp, ISO 8601 in UTC")
    parser.add_argument("--warehouse", help="folder of stored tables")
    args = parser.parse_args(argv)

    conf = {}
    if args.as_of:
        conf["spark.regimekit.asOf"] = args.as_of
    if args.run_ts:
        conf["spark.regimekit.runTs"] = args.run_ts
    if args.warehouse:
        conf["spark.regimekit.warehouse"] = args.warehouse
    spark = build_session(app_name=f"regimekit-{args.job}", **conf)
    result = getattr(jobs, args.job)(spark, args.root)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
