"""Command line: run a job and store its result, or run the loaders.

    python -m trackflow jobs
    python -m trackflow run activities /data/gps /out/activities
    python -m trackflow build-marts /data/gps/raw_points.parquet /warehouse/gps
    python -m trackflow ingest /data/gps/track_files.parquet /tables/raw_points /tables/quarantine
    python -m trackflow stream /landing /tables/gps /checkpoints/gps --plain-files --rollup

The data folder of ``run`` holds raw_points.parquet, track_files.parquet and
mode_labels.parquet. Spark settings come from spark-submit or the defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trackflow.config import configure
from trackflow.jobs import analytics, landing, marts, recordings, stores, streams
from trackflow.plans.ingest import ingest_track_files, ingest_track_folder
from trackflow.plans.marts import build_marts
from trackflow.sources.tables import read_raw_points, read_track_files
from trackflow.streaming.ingest import start_track_stream

JOB_MODULES = [marts, landing, analytics, recordings, stores, streams]


def available_jobs() -> dict:
    """Public job functions of (spark, data_dir) by name."""
    found = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen command; returns the exit code."""
    parser = argparse.ArgumentParser(prog="trackflow", description="GPS trajectory analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs that run accepts")
    run = sub.add_parser("run", help="run a job over a data folder and store its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    build = sub.add_parser("build-marts", help="rebuild the stored marts from a raw point table")
    build.add_argument("raw")
    build.add_argument("target")
    ingest = sub.add_parser("ingest", help="append landing track files to the raw table")
    ingest.add_argument("landing")
    ingest.add_argument("raw_table")
    ingest.add_argument("quarantine")
    ingest.add_argument("--plain-files", action="store_true", help="landing is a folder of .plt files")
    stream = sub.add_parser("stream", help="load track files continuously as they arrive")
    stream.add_argument("landing")
    stream.add_argument("sink")
    stream.add_argument("checkpoint")
    stream.add_argument("--plain-files", action="store_true")
    stream.add_argument("--rollup", action="store_true", help="also maintain the activity table")
    stream.add_argument("--once", action="store_true", help="process what is present, then stop")
    stream.add_argument("--every", default="1 minute", help="trigger interval when not --once")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(available_jobs())))
        return 0

    spark = configure(SparkSession.builder.appName(f"trackflow {args.command}").getOrCreate())
    if args.command == "run":
        jobs = available_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see 'python -m trackflow jobs'")
        jobs[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    elif args.command == "build-marts":
        build_marts(spark, read_raw_points(spark, args.raw), args.target).show()
    elif args.command == "ingest":
        if args.plain_files:
            ingest_track_folder(spark, args.landing, args.raw_table, args.quarantine)
        else:
            ingest_track_files(spark, read_track_files(spark, args.landing), args.raw_table, args.quarantine)
    elif args.command == "stream":
        query = start_track_stream(
            spark,
            args.landing,
            args.sink,
            args.checkpoint,
            rollup=args.rollup,
            plain_files=args.plain_files,
            available_now=args.once,
            processing_time=None if args.once else args.every,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
