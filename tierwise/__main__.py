"""Command line: run the monthly job, a backfill, or any single job.

    python -m tierwise run --tables DIR --store DIR --month 202505
    python -m tierwise backfill --tables DIR --store DIR --months 202501 202502
    python -m tierwise job tier_counts --tables DIR --out DIR
    python -m tierwise job tier_counts --tables DIR --stored DIR --out DIR

``--tables`` holds the raw tables (``{name}.parquet`` files, or folders with
``--suffix ''``). ``job`` writes the job's rows to ``--out`` as parquet; with ``--stored``
a tier report reads what earlier runs stored in that folder instead of the raw tables.
"""

from __future__ import annotations

import argparse
import importlib

from tierwise.session import build_session

JOB_MODULES = ("audience", "campaign", "sizing", "tiers", "ingest", "planning", "stored", "streams")


def find_job(name: str):
    for module in JOB_MODULES:
        jobs = importlib.import_module(f"tierwise.jobs.{module}")
        fn = getattr(jobs, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierwise")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="monthly audience, back-test, sizing and tiering")
    backfill = sub.add_parser("backfill", help="rebuild and store the audience of several months")
    job = sub.add_parser("job", help="run one job and store its rows")
    for p in (run, backfill, job):
        p.add_argument("--tables", required=True)
        p.add_argument("--suffix", default=".parquet")
    for p in (run, backfill):
        p.add_argument("--store", required=True)
    run.add_argument("--month", required=True)
    run.add_argument("--traffic-month", default=None)
    backfill.add_argument("--months", nargs="+", required=True)
    job.add_argument("name")
    job.add_argument("--out", required=True)
    job.add_argument("--stored", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    from tierwise.plans.monthly import backfill_audience, monthly_segmentation_run
    from tierwise.sources.datasets import StageStore
    from tierwise.sources.tables import TableSet

    tables = TableSet(spark, args.tables, suffix=args.suffix)
    if args.command == "run":
        tiers = monthly_segmentation_run(tables, args.month, StageStore(args.store), args.traffic_month)
        print(f"stored tiers of {args.month}: {tiers.count()} rows")
    elif args.command == "backfill":
        rows = backfill_audience(tables, args.months, StageStore(args.store))
        print(f"stored audience of {len(args.months)} months: {rows.count()} rows")
    else:
        stored = {"stored": StageStore(args.stored)} if args.stored else {}
        find_job(args.name)(spark, args.tables, **stored).write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")


if __name__ == "__main__":
    main()
