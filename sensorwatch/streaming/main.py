"""Command-line entry point of the detection job, for ``spark-submit``.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version> \\
        -m sensorwatch.streaming.main --servers broker:9092 --output /shared/output \\
        --checkpoints /shared/checkpoints

Reads the topic (or, with ``--folder``, a folder of stored message records), writes all readings
and anomalies to CSV folders and prints a console feed, until stopped. Ctrl+C stops every output.
"""

from __future__ import annotations

import argparse
import os

from sensorwatch import schema as S
from sensorwatch.session import build_session
from sensorwatch.sources.messages import DEFAULT_SERVERS, DEFAULT_TOPIC, read_message_folder, read_topic
from sensorwatch.streaming.jobs import run_detection


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Threshold anomaly detection on sensor readings")
    p.add_argument("--servers", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS", DEFAULT_SERVERS))
    p.add_argument("--topic", default=DEFAULT_TOPIC)
    p.add_argument("--starting", default="latest", help="latest, earliest or a JSON offset map")
    p.add_argument("--max-per-trigger", type=int, default=S.MAX_PER_TRIGGER,
                   help="records per trigger; 0 removes the cap")
    p.add_argument("--fail-on-data-loss", action="store_true")
    p.add_argument("--folder", help="replay stored message records from this folder instead of the topic")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--trigger", default=S.TRIGGER, help="interval, or available-now to drain and stop")
    p.add_argument("--low", type=float, default=S.LOW_THRESHOLD)
    p.add_argument("--high", type=float, default=S.HIGH_THRESHOLD)
    p.add_argument("--no-console", action="store_true")
    p.add_argument("--console-rows", type=int, default=20)
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session("sensorwatch-detection")
    if args.folder:
        messages = read_message_folder(spark, args.folder)
    else:
        messages = read_topic(spark, servers=args.servers, topic=args.topic, starting=args.starting,
                              max_per_trigger=args.max_per_trigger or None,
                              fail_on_data_loss=args.fail_on_data_loss)
    run_detection(messages, args.output, args.checkpoints, trigger=args.trigger, low=args.low,
                  high=args.high, console=not args.no_console, num_rows=args.console_rows)


if __name__ == "__main__":
    main()
