"""Run a job from the command line.

    python -m dabba list
    python -m dabba run JOB --input DIR --output DIR [--format parquet] [--master local[*]] [--state DIR]
                            [--kafka [TOPICS]] [--until-stopped]

``--input`` holds the tables as ``<name>.parquet``; the result is written to
``--output``. Jobs that write tables or checkpoints of their own use the
folder named by ``spark.checkpoint.dir``, or ``--state`` to go on from there next time.

``--kafka`` reads topic records from Kafka rather than from the table, and lets
``run_order_events`` send them there; the connection comes from the environment
(``KAFKA_BOOTSTRAP_SERVERS``, ``KAFKA_API_KEY``, ``KAFKA_API_SECRET``). With
``--until-stopped`` a streaming job runs on until it is interrupted or terminated, ends
the batch it is in, and then writes its result.
"""

from __future__ import annotations

import argparse
import signal
import sys

from dabba.jobs import JOBS
from dabba.sources.tables import ALL_TOPICS, KAFKA_TOPICS
from dabba.streaming.runner import STOP, UNTIL_STOPPED


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dabba", description="Food-delivery order events on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder holding the input tables")
    run.add_argument("--output", required=True, help="folder to write the result to")
    run.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    run.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    run.add_argument("--state", default=None, help="folder in which the job keeps its table and checkpoint from run to run")
    run.add_argument("--kafka", nargs="?", const=ALL_TOPICS, help="read topic records from these Kafka topics, separated by commas")
    run.add_argument("--until-stopped", action="store_true", help="keep a streaming job running until it is interrupted")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    from dabba.session import STATE_DIR, build_session

    spark = build_session(app_name=f"dabba-{args.job}", master=args.master)
    if args.state:
        spark.conf.set(STATE_DIR, args.state)
    if args.kafka:
        spark.conf.set(KAFKA_TOPICS, args.kafka)
    if args.until_stopped:
        spark.conf.set(UNTIL_STOPPED, "true")
        for ending in (signal.SIGINT, signal.SIGTERM):
            signal.signal(ending, lambda *_: STOP.set())
    JOBS[args.job](spark, args.input).write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
