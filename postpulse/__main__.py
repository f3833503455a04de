"""Command-line runner.

    python -m postpulse list
    python -m postpulse run <job> <tables folder> <output folder> [--format parquet|csv|json]
    python -m postpulse stream --servers HOST:PORT --checkpoints FOLDER [--topic posts.raw]
    python -m postpulse export --servers HOST:PORT --checkpoints FOLDER --output FOLDER
    python -m postpulse publish --servers HOST:PORT --checkpoints FOLDER --to TOPIC
    python -m postpulse live <query> --servers HOST:PORT --checkpoints FOLDER --output FOLDER

``run`` executes one batch job over a folder of tables and writes its result;
``stream`` starts the six-query live application on the bus topic and runs
until one query stops; ``export`` starts the strict export job from the
topic's latest offset; ``publish`` writes the hourly metrics to another topic as
they change; ``live`` writes a stream that remembers earlier messages to a table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from postpulse import jobs
from postpulse.sources.bus import read_bus_stream, replay_options, tail_options
from postpulse.streaming.app import (
    LIVE_QUERIES,
    run_until_any_stops,
    start_export_job,
    start_feature_app,
    start_live_query,
    start_publish_job,
    use_rocksdb_state_store,
)


def batch_jobs() -> dict:
    """Public job functions of ``postpulse.jobs`` taking (spark, folder)."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    for name in ("stream", "export", "publish", "live"):
        p = sub.add_parser(name)
        p.add_argument("--servers", required=True)
        p.add_argument("--topic", default="posts.raw")
        p.add_argument("--checkpoints", required=True)
        if name in ("export", "live"):
            p.add_argument("--output", required=True)
        if name == "publish":
            p.add_argument("--to", required=True)
        if name == "live":
            p.add_argument("query", choices=sorted(LIVE_QUERIES))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(batch_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = SparkSession.builder.appName(f"postpulse-{args.command}").getOrCreate()
    if args.command == "run":
        job = batch_jobs().get(args.job)
        if job is None:
            parser.error(f"unknown job {args.job!r}; see `python -m postpulse list`")
        writer = job(spark, args.tables).write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
        return 0

    use_rocksdb_state_store(spark)
    source = tail_options if args.command == "export" else replay_options
    messages = read_bus_stream(spark, source(args.servers, args.topic))
    if args.command == "stream":
        queries = start_feature_app(messages, args.checkpoints)
    elif args.command == "export":
        queries = start_export_job(messages, args.output, args.checkpoints)
    elif args.command == "publish":
        queries = [start_publish_job(messages, args.servers, args.to, args.checkpoints)]
    else:
        queries = [start_live_query(messages, args.query, args.output, args.checkpoints)]
    run_until_any_stops(spark, queries)
    return 0


if __name__ == "__main__":
    sys.exit(main())
