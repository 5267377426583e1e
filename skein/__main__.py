"""Command line: run one job over a data set folder, or ingest the raw tables.

    python -m skein list
    python -m skein run JOB DATA_DIR [--out PATH] [--format parquet]
    python -m skein ingest DATA_DIR OUT_DIR
    python -m skein trending LANDING_DIR OUT_DIR CHECKPOINT_DIR [--clock event|arrival] [--phrase P ...] [--deduplicate]
    python -m skein ingest-stream LANDING_DIR OUT_DIR CHECKPOINT_DIR

The two continuous jobs read the feed files the collector lands in
LANDING_DIR and run until stopped; restarted with the same checkpoint
folder they resume where they stopped.

With no ``--out`` a job prints its first rows.  The Spark master and
settings come from the usual ``spark-submit`` configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from skein.plans.ingest import ingest_all
from skein.plans.registry import all_jobs
from skein.sources.sinks import write_report
from skein.streaming.feed import read_feed_stream, start_message_ingest, start_trending


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skein")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet")
    ing = sub.add_parser("ingest")
    ing.add_argument("data_dir")
    ing.add_argument("out_dir")
    for name in ("trending", "ingest-stream"):
        stream = sub.add_parser(name)
        stream.add_argument("landing_dir")
        stream.add_argument("out_dir")
        stream.add_argument("checkpoint_dir")
        if name == "trending":
            stream.add_argument("--clock", choices=("event", "arrival"), default="event")
            stream.add_argument("--phrase", action="append", dest="phrases")
            stream.add_argument("--deduplicate", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(all_jobs())))
        return
    spark = SparkSession.builder.appName(f"skein-{args.command}").getOrCreate()
    if args.command == "run":
        write_report(all_jobs()[args.job](spark, args.data_dir), args.out, args.format)
    elif args.command == "ingest":
        for name, path in ingest_all(spark, args.data_dir, args.out_dir).items():
            print(f"{name}\t{path}")
    elif args.command == "trending":
        feed = read_feed_stream(spark, args.landing_dir)
        start_trending(
            feed, f"{args.out_dir}/counts", f"{args.out_dir}/top", args.checkpoint_dir,
            clock=args.clock, phrases=args.phrases, deduplicate=args.deduplicate,
        ).awaitTermination()
    else:
        feed = read_feed_stream(spark, args.landing_dir)
        start_message_ingest(
            feed, f"{args.out_dir}/messages", f"{args.out_dir}/quarantine", args.checkpoint_dir
        ).awaitTermination()


if __name__ == "__main__":
    main()
