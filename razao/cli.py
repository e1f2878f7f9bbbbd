"""Command-line entry point: run one job and write its result.

    python -m razao warehouse_refresh /data/erp --root /lake/warehouse
    python -m razao warehouse_refresh jdbc:postgresql://erp/db --connection erp.json --root /lake/warehouse
    python -m razao trial_balance /data/erp --output /lake/reports/trial_balance

Under spark-submit, submit a script that calls ``razao.cli.main()`` and ship
the package with ``--py-files``.

The Spark session comes from the environment (spark-submit or
``SparkSession.builder``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from razao import jobs


def available_jobs() -> dict:
    """Public job functions of ``razao.jobs`` taking (spark, folder, ...)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="razao", description="Run one warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding the landed tables as <name>.parquet; for the refresh also a database URL")
    parser.add_argument("--connection", help="JSON file with the database's connection settings, such as user and password")
    parser.add_argument("--root", help="warehouse root for jobs that land or publish tables")
    parser.add_argument("--output", help="write the result here as Parquet (default: show it)")
    parser.add_argument("--strict", action="store_true", help="fail the refresh on any key violation")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"razao-{args.job}").getOrCreate()
    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.root and "root" in params:
        kwargs["root"] = args.root
    if args.strict and "strict" in params:
        kwargs["strict"] = True
    if args.connection and "connection" in params:
        with open(args.connection) as settings:
            kwargs["connection"] = json.load(settings)
    result = fn(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
