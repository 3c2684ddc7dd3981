"""Command line: build the marts, run the end-to-end refresh, or run one job and save its result.

    python -m dugout build   --tables DIR --out DIR
    python -m dugout refresh --sources DIR --out DIR
    python -m dugout job NAME --tables DIR --out DIR

``--tables`` holds ``<table>.parquet`` for the seven raw tables and ``--sources``
holds one header CSV file per table. Results are written under ``--out`` as
Parquet; the session is whatever ``spark-submit`` or the environment provides.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dugout.plans import build, jobs
from dugout.plans.models import Models


def _runnable_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dugout", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)
    b = commands.add_parser("build", help="build and publish the five marts from raw Parquet tables")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    r = commands.add_parser("refresh", help="load CSV sources, build the marts, run the checks")
    r.add_argument("--sources", required=True)
    r.add_argument("--out", required=True)
    j = commands.add_parser("job", help="run one job over raw Parquet tables and save its result")
    j.add_argument("name", choices=sorted(_runnable_jobs()))
    j.add_argument("--tables", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"dugout-{args.command}").getOrCreate()
    if args.command == "build":
        report, _ = build.build_marts(Models.from_folder(spark, args.tables), args.out)
    elif args.command == "refresh":
        report = build.warehouse_refresh(spark, args.sources, args.out)
    else:
        result = _runnable_jobs()[args.name](spark, args.tables)
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.name}")
        report = spark.read.parquet(f"{args.out.rstrip('/')}/{args.name}")
    report.show(60, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
