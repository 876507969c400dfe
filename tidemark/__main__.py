"""Run one job from the command line.

    python -m tidemark <job> <tables_dir> [--output DIR] [--show N] [--save PATH]

``<job>`` is a job name such as ``ingest_landing_directory`` (full landing refresh),
``daily_refresh`` or ``monthly_sales``; ``python -m tidemark --list`` prints them all. ``ingest_folder <folder>``
reads a real folder of CSV and JSON files instead of a landing log, and can publish to a database. The job's
result is shown (``--show``) or written as Parquet (``--save``); without either its rows are
counted. Session settings come from the usual ``spark-submit``/``--conf`` mechanisms.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import partial

from pyspark.sql import SparkSession

from tidemark.plans import (
    customers,
    dimensions,
    exports,
    fulfilment,
    ingest,
    inventory,
    models,
    orders,
    patterns,
    planning,
    quality,
    reach,
    refresh,
    revenue,
    sales,
    valuation,
    warehouse,
)
from tidemark.streaming import alarms
from tidemark.streaming import jobs as streams

JOB_MODULES = [orders, sales, customers, inventory, ingest, dimensions, exports, quality, models, refresh,
               revenue, fulfilment, warehouse, planning, patterns, reach, valuation, streams, alarms]


def available_jobs() -> dict:
    """Every public job of the package: functions of ``(spark, tables_dir)``."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="root folder for exports and stream targets")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--save", help="write the result as Parquet to this path")
    parser.add_argument("--jdbc-url", help="database for the staging tables of ingest_folder")
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="driver, user, password and the like")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    properties = dict(given.split("=", 1) for given in args.jdbc_property)
    jobs = available_jobs() | {"ingest_folder": partial(ingest.ingest_folder, jdbc_url=args.jdbc_url, jdbc_properties=properties)}
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    builder = SparkSession.builder.appName(f"tidemark-{args.job}")
    if args.output:
        builder = builder.config("spark.tidemark.outputDir", args.output)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
