"""Command line for the four programs: ``python -m cartlens {producer,detector,scorer,dashboard}``.

Run it with ``spark-submit`` on a cluster, or with ``python -m`` for a local
session. Stream programs run until stopped.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from cartlens.plans import live


def _topic_args(p: argparse.ArgumentParser) -> None:
    where = p.add_mutually_exclusive_group(required=True)
    where.add_argument("--servers", help="Kafka bootstrap servers")
    where.add_argument("--topic-folder", help="folder of topic files instead of Kafka")
    p.add_argument("--topic", default="clickstream")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cartlens")
    sub = parser.add_subparsers(dest="program", required=True)

    p = sub.add_parser("producer", help="publish the event log to the topic")
    p.add_argument("--log", required=True, help="CSV event log with a header")
    p.add_argument("--limit", type=int, default=1_000_000, help="lines to send; 0 sends all")
    _topic_args(p)

    for name in ("detector", "scorer"):
        p = sub.add_parser(name, help=f"run the {name} stream")
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument(
            "--available-now",
            action="store_true",
            help="process what has arrived, close what the watermark allows, then stop",
        )
        p.add_argument(
            "--batch-limit",
            type=int,
            help="most messages (with --topic-folder: files) a micro-batch takes, to work off a backlog",
        )
        _topic_args(p)

    p = sub.add_parser("dashboard", help="print the dashboard's tables")
    p.add_argument("--exports", required=True, help="the scorer's export folder")
    p.add_argument("--every", type=float, help="print again after this many seconds, until stopped")
    p.add_argument("--tables", help="keep the tables current in this folder as files arrive, until stopped")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"cartlens-{args.program}").getOrCreate()
    if args.program == "producer":
        sent = live.producer(
            spark,
            args.log,
            bootstrap_servers=args.servers,
            topic_folder=args.topic_folder,
            topic=args.topic,
            limit=args.limit or None,
        )
        print(f"sent {sent} messages")
    elif args.program in ("detector", "scorer"):
        start = live.detector if args.program == "detector" else live.scorer
        query = start(
            spark,
            args.output,
            args.checkpoint,
            bootstrap_servers=args.servers,
            topic_folder=args.topic_folder,
            topic=args.topic,
            batch_limit=args.batch_limit,
            available_now=args.available_now,
        )
        query.awaitTermination()
    elif args.tables:
        live.live_dashboard(spark, args.exports, args.tables).awaitTermination()
    else:
        while True:
            for name, table in live.dashboard(spark, args.exports).items():
                print(f"== {name}")
                table.show(20, truncate=False)
            if not args.every:
                break
            time.sleep(args.every)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
