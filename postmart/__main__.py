"""Command line: run the refresh, a report, or an incremental ingest.

    python -m postmart refresh TABLES WAREHOUSE [--as-of 2026-07-01T00:00:00] [--fail-on-check-error]
    python -m postmart report NAME TABLES OUTPUT [--format parquet|json] [--channel NAME]
    python -m postmart ingest-lake LAKE_ROOT TABLE QUARANTINE CHECKPOINT [--once]
    python -m postmart ingest-exports EXPORT_ROOT CHANNEL TABLE QUARANTINE CHECKPOINT [--once]

Spark settings (master, memory, ``spark.checkpoint.dir``) come from the usual
``spark-submit`` options or ``SPARK_*`` environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from postmart.plans import approx, detections, loads, marts, media, posts, quality, refresh, reports, snapshots, staging
from postmart.session import build_session
from postmart.sources.files import stream_text_files
from postmart.streaming import ingest

REPORT_MODULES = [staging, marts, reports, quality, loads, snapshots, posts, approx, detections, media]


def _report_jobs() -> dict:
    jobs = {}
    for module in REPORT_MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                jobs[attr.removeprefix("run_")] = getattr(module, attr)
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postmart")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("refresh", help="rebuild and publish all staging views and marts")
    p.add_argument("tables")
    p.add_argument("warehouse")
    p.add_argument("--as-of", type=dt.datetime.fromisoformat)
    p.add_argument("--fail-on-check-error", action="store_true",
                   help="do not publish the new marts when a declared check fails")

    p = sub.add_parser("report", help="run one report or model and write its rows")
    p.add_argument("name", choices=sorted(_report_jobs()))
    p.add_argument("tables")
    p.add_argument("output")
    p.add_argument("--format", choices=["parquet", "json"], default="parquet")
    p.add_argument("--channel", help="channel for channel_daily_metrics (exact name)")

    p = sub.add_parser("ingest-lake", help="append new lake snapshot files to the landing table")
    p.add_argument("lake_root")
    p.add_argument("table")
    p.add_argument("quarantine")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")

    p = sub.add_parser("ingest-exports", help="append new chat export files to the landing table")
    p.add_argument("export_root")
    p.add_argument("channel", help="channel name stamped on every row")
    p.add_argument("table")
    p.add_argument("quarantine")
    p.add_argument("checkpoint")
    p.add_argument("--once", action="store_true", help="process what is there, then stop")

    args = parser.parse_args(argv)
    spark = build_session(f"postmart-{args.command}")

    if args.command == "refresh":
        counts = refresh.refresh_warehouse(
            spark, args.tables, args.warehouse, args.as_of, fail_on_check_error=args.fail_on_check_error
        )
        counts.show(truncate=False)
    elif args.command == "report":
        job = _report_jobs()[args.name]
        if args.channel is not None and args.name == "channel_daily_metrics":
            df = job(spark, args.tables, args.channel)
        else:
            df = job(spark, args.tables)
        df.write.mode("overwrite").format(args.format).save(args.output)
    else:
        trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
        if args.command == "ingest-lake":
            files = stream_text_files(spark, args.lake_root, glob="*.json")
            query = ingest.start_lake_ingest(files, args.table, args.quarantine, args.checkpoint, trigger)
        else:
            files = stream_text_files(spark, args.export_root, glob="*.json").withColumn(
                "channel_name", F.lit(args.channel)
            )
            query = ingest.start_export_ingest(files, args.table, args.quarantine, args.checkpoint, trigger)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
