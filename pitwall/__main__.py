"""Command line: run the full refresh, or any job by name, with spark-submit or python -m.

    python -m pitwall refresh --raw-root RAW --processed-root PROC --presentation-root PRES
    python -m pitwall race-day --delivery 2026-05-03 --raw-root DAY --processed-root PROC --presentation-root PRES
    python -m pitwall run lap_time_stats --source-dir DELIVERIES --output OUT
    python -m pitwall list
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pitwall.session import build_session

_MODULES = ("ingest", "reports", "catalog", "refresh", "laps", "pits", "qualifying", "careers",
            "quality", "approx", "graphs", "learning", "incremental", "racecraft", "documents", "ratings",
            "events", "survival", "pace", "spans", "baskets", "vectors")


def available_jobs() -> dict:
    """Every job that takes (spark, source_dir), found by name in the plan and stream modules."""
    jobs = {}
    for mod_name in _MODULES:
        module = importlib.import_module(f"pitwall.plans.{mod_name}")
        for name, obj in vars(module).items():
            if name.startswith("_") or not callable(obj):
                continue
            if hasattr(obj, "job"):
                jobs[name] = obj.job
            elif name.endswith("_job"):
                jobs[name[: -len("_job")]] = obj
            elif mod_name == "ingest" and name.startswith("ingest_") and name != "ingest_all":
                jobs[name] = obj
    for mod_name in ("jobs", "sessions"):
        for name, obj in vars(importlib.import_module(f"pitwall.streaming.{mod_name}")).items():
            if name.startswith("stream_") and callable(obj):
                jobs[name] = obj
    jobs["incremental_results_upsert"] = importlib.import_module(
        "pitwall.plans.incremental").incremental_results_upsert
    jobs["validate_and_quarantine_results"] = importlib.import_module(
        "pitwall.plans.quality").validate_and_quarantine_results
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="raw zone -> processed zone -> presentation outputs")
    day = sub.add_parser("race-day", help="add one race day's files to what a refresh has stored")
    day.add_argument("--delivery", required=True, help="name of the delivery, such as its date; loaded once")
    for command in (ref, day):
        command.add_argument("--raw-root", required=True)
        command.add_argument("--processed-root", required=True)
        command.add_argument("--presentation-root", required=True)
        command.add_argument("--raw-format", choices=["parquet"], default=None)
        command.add_argument("--as-of", default=None, help="load time stamp, ISO text (default: now)")
    run = sub.add_parser("run", help="run one job over a folder of deliveries")
    run.add_argument("job")
    run.add_argument("--source-dir", required=True)
    run.add_argument("--output", required=True, help="Parquet folder for the job's rows")
    sub.add_parser("list", help="list the jobs that 'run' accepts")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("pitwall").getOrCreate()
    if args.command == "refresh":
        from pitwall.plans.refresh import full_refresh
        counts = full_refresh(spark, args.raw_root, args.processed_root, args.presentation_root,
                              args.as_of, raw_format=args.raw_format)
        counts.orderBy("dataset").show(truncate=False)
        return 0
    if args.command == "race-day":
        from pitwall.plans.weekend import load_race_day
        load_race_day(spark, args.raw_root, args.processed_root, args.presentation_root, args.delivery,
                      args.as_of, args.raw_format).show(truncate=False)
        return 0
    jobs = available_jobs()
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'pitwall list'")
    jobs[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
