"""Run a quarry job from the command line.

    python -m quarry list
    python -m quarry run deadliest_known_groups /data/tables --show 20
    python -m quarry run live_incidents /data/tables --output /lake/live --format parquet

Under spark-submit, pass this file as the application.  The session comes
from the environment (``spark-submit`` options or ``SparkSession`` defaults);
quarry sets none of its options.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the job's Parquet tables")
    run.add_argument("--show", type=int, default=None, help="print this many rows")
    run.add_argument("--output", default=None, help="write the result to this folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    from quarry.jobs import JOBS

    if args.command == "list":
        for name, fn in JOBS.items():
            first = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {first}")
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    if args.show is not None or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
