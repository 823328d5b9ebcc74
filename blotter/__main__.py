"""Command line: run the scheduled incident job, or any job, over a folder of tables.

    python -m blotter run --tables DIR [--no-tune]
    python -m blotter job NAME --tables DIR --out PATH [--format parquet|csv]
    python -m blotter list

Session settings (master, ``spark.checkpoint.dir``, time zone) come from
``spark-submit`` / ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from blotter.plans import (
    dashboards,
    evaluation,
    feed_quality,
    incident_run,
    ingest,
    modeling,
    reports,
    runs,
    storage,
    streams,
)

MODULES = [ingest, reports, storage, modeling, evaluation, runs, dashboards, feed_quality, streams, incident_run]


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="the scheduled end-to-end job; prints its audit rows")
    run.add_argument("--tables", required=True, help="folder with one Parquet file or folder per table")
    run.add_argument("--no-tune", action="store_true", help="fit default settings instead of grid search")
    run.add_argument("--source", action="append", help="incident feed to read; repeat for fallbacks, first readable wins")
    run.add_argument("--source-format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--sample-fraction", type=float, default=0.05, help="share of incidents that models are fitted on")
    job = sub.add_parser("job", help="one job; writes its result")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("blotter").getOrCreate()
    if args.command == "run":
        from blotter.config import work_path

        table = work_path(spark, "audit", "runs")
        run_id = incident_run.run_incident_job(
            spark, args.tables, args.source, audit_table=table, tune=not args.no_tune, fmt=args.source_format,
            sample_fraction=args.sample_fraction,
        )
        incident_run.read_run(spark, table, run_id).show(truncate=False)
        return 0
    available = jobs()
    if args.name not in available:
        parser.error(f"unknown job {args.name!r}; see `python -m blotter list`")
    result = available[args.name](spark, args.tables)
    writer = result.write.mode("overwrite")
    (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
