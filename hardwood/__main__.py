"""Command line: run one job over a landing location.

    python -m hardwood build_all_marts s3a://landing/nba
    python -m hardwood coach_leaderboard s3a://landing/nba --show 20
    python -m hardwood draft_value_by_college s3a://landing/nba --output s3a://reports/college

Build jobs store their marts in the warehouse (``--warehouse`` or the
default under ``spark.checkpoint.dir``); other jobs print rows or write
Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from hardwood import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name == "warehouse_for":
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "location"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="hardwood", description="Run a basketball-warehouse job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("location", help="folder with one Parquet dataset per raw source")
    parser.add_argument("--warehouse", help="folder for stored marts (build jobs)")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"hardwood-{args.job}").getOrCreate()
    fn = registry[args.job]
    kwargs = {}
    if args.warehouse and "warehouse" in inspect.signature(fn).parameters:
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.location, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
