"""Streaming job behaviour: many micro-batches, restarts, replays, failures, late data, and the
date-partitioned archive."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.operators.detection import detect
from sensorwatch.plans import detection, history

from sensorwatch.sources import tables
from sensorwatch.sources.messages import read_message_folder
from sensorwatch.streaming import jobs, sinks
from sensorwatch.streaming.keyed import read_keyed
from sensorwatch.streaming.snapshots import snapshot_versions
from tests.conftest import rows_of

NOW = sinks.AVAILABLE_NOW


def _split_dump(spark, tables_dir, parts, folder):
    """Write the dump as ``parts`` files, in offset order, so a capped stream takes several batches."""
    msgs = tables.messages(spark, tables_dir)
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("offset", "partition"))
    staged = msgs.withColumn("_b", bucket)
    for b in range(1, parts + 1):
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_city_status_over_many_batches_and_replay(spark, sf0001):
    root = tempfile.mkdtemp(prefix="status-")
    inbox, table, chk = (os.path.join(root, p) for p in ("inbox", "table", "chk"))
    _split_dump(spark, sf0001, 4, inbox)
    labelled = detect(read_message_folder(spark, inbox, max_files_per_trigger=1), keep=("partition", "offset"))
    jobs.run_all([jobs.start_city_status(labelled, table, chk, trigger=NOW)])
    # Four batches or more have run, and files of the last two at most are left.
    lists = snapshot_versions(spark, os.path.join(table, "list"))
    assert max(lists) >= 3 and len(lists) <= 2 and len(snapshot_versions(spark, os.path.join(table, "data"))) <= 2
    want = history.latest_reading_per_city(spark, sf0001)
    got = read_keyed(spark, table).select(*want.columns)
    assert rows_of(got) == rows_of(want)
    # A restart with nothing new changes nothing.
    labelled = detect(read_message_folder(spark, inbox, max_files_per_trigger=1), keep=("partition", "offset"))
    jobs.run_all([jobs.start_city_status(labelled, table, chk, trigger=NOW)])
    assert rows_of(read_keyed(spark, table).select(*want.columns)) == rows_of(want)


def test_daily_stats_do_not_count_redelivered_records(spark, sf0001):
    root = tempfile.mkdtemp(prefix="daily-")
    inbox, table, chk = (os.path.join(root, p) for p in ("inbox", "table", "chk"))
    _split_dump(spark, sf0001, 3, inbox)
    # The first part is delivered again later.
    first = spark.read.parquet(inbox).orderBy("offset").limit(200)
    first.write.mode("append").parquet(inbox)
    labelled = detect(read_message_folder(spark, inbox, max_files_per_trigger=1), keep=("partition", "offset"))
    jobs.run_all([jobs.start_daily_stats(labelled, table, chk, trigger=NOW)])
    got = read_keyed(spark, table)
    from sensorwatch.plans.common import labelled_distinct
    rows = labelled_distinct(spark, sf0001).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    want = rows.groupBy("city", F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if("is_anomaly").alias("n_anomalies"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    # What was merged is remembered as unbroken ranges of offsets.
    seen = spark.read.parquet(os.path.join(table, "seen", f"v={max(snapshot_versions(spark, os.path.join(table, 'seen')))}"))
    offsets = {}
    for r in tables.messages(spark, sf0001).select("partition", "offset").distinct().collect():
        offsets.setdefault(r["partition"], set()).add(r["offset"])
    runs = sum(o - 1 not in own for own in offsets.values() for o in own)
    assert seen.count() == runs


def test_delays_come_from_the_outputs_themselves(spark, sf0001):
    from sensorwatch.plans.streams import processing_latency
    from sensorwatch.plans.common import labelled
    got = {r["output"]: r for r in processing_latency(spark, sf0001).groupBy("output").agg(
        F.sum("n_records").alias("n"), F.min("avg_latency_seconds").alias("least"), F.max("max_latency_seconds").alias("most")).collect()}
    rows = labelled(spark, sf0001)
    oldest = rows.agg(F.min("kafka_timestamp")).first()[0]
    assert {o: r["n"] for o, r in got.items()} == {"all_readings": rows.count(), "anomalies": rows.where("is_anomaly").count()}
    age = (dt.datetime.now() - oldest).total_seconds()
    assert abs(got["all_readings"]["most"] - age) < 200_000 and 0 < got["anomalies"]["least"] <= got["anomalies"]["most"]


def test_failed_output_stops_the_others(spark, sf0001):
    root = tempfile.mkdtemp(prefix="fail-")
    labelled = detect(read_message_folder(spark, sf0001, glob="sensor_messages.parquet"))
    good = sinks.write_readings(labelled, os.path.join(root, "ok"), os.path.join(root, "ok-chk"), trigger="1 second")

    def boom(batch, batch_id):
        raise RuntimeError("sink down")

    bad = labelled.writeStream.foreachBatch(boom).option("checkpointLocation", os.path.join(root, "bad-chk")).start()
    with pytest.raises(Exception):
        jobs.run_all([good, bad])
    assert not good.isActive and not bad.isActive


def _late_step(spark, inbox, times):
    rows = [(None, 0, i, dt.datetime(2024, 1, 1), 0, None,
             (f'{{"batch_id": 1, "city": "c", "temperature": 1.0, "timestamp": "{t}"}}').encode())
            for i, t in enumerate(times)]
    spark.createDataFrame(rows, S.MESSAGE).coalesce(1).write.mode("append").parquet(inbox)


def test_late_data_sequence(spark):
    root = tempfile.mkdtemp(prefix="late-")
    inbox, out, chk = (os.path.join(root, p) for p in ("inbox", "out", "chk"))
    steps = [
        (["2024-01-01T00:00:05", "2024-01-01T00:00:29.999999", "2024-01-01T00:00:30"], {}),
        (["2024-01-01T00:01:45"], {"00:00:00": 2}),
        (["2024-01-01T00:00:10", "2024-01-01T00:00:40"], {}),
        (["2024-01-01T00:10:00"], {"00:00:30": 2, "00:01:30": 1}),
        ([], {}),
    ]
    seen = {}
    for times, new in steps:
        if times:
            _late_step(spark, inbox, times)
        labelled = detect(read_message_folder(spark, inbox))
        jobs.run_all([jobs.start_window_stats(labelled, out, chk, trigger=NOW)])
        now = {r["window_start"].strftime("%H:%M:%S"): r["n_readings"]
               for r in spark.read.schema(S.WINDOW_STATS).parquet(out).collect()}
        added = {k: v for k, v in now.items() if k not in seen}
        assert added == new
        seen = now


def test_partitioned_archive_rewrites_only_given_dates(spark, sf0001):
    root = tempfile.mkdtemp(prefix="archive-")
    full = detection.daily_partitioned_archive(spark, sf0001, out_dir=root)
    before = rows_of(full)
    assert full.count() == spark.read.parquet(f"{sf0001}/sensor_messages.parquet").count()
    day = full.where(F.col("event_date").isNotNull()).select("event_date").first()[0]
    again = detection.daily_partitioned_archive(spark, sf0001, out_dir=root, dates=[day])
    assert rows_of(again) == before


def test_offset_gaps_across_blocks(spark, tmp_path):
    from sensorwatch.plans.topic_health import offset_gaps
    # Made-up offsets: gaps inside a block, across block edges, and a repeated record.
    present = {0: [0, 1, 2, 5, 6, 9, 10, 11, 19, 20, 20, 31], 1: [3, 4, 5], 2: [7]}
    rows = [("t", p, o, dt.datetime(2025, 3, 1), 0, None, b"{}") for p, offs in present.items() for o in offs]
    folder = tmp_path / "tables"
    spark.createDataFrame(rows, S.MESSAGE).write.parquet(str(folder / "sensor_messages.parquet"))
    got = {tuple(r) for r in offset_gaps(spark, str(folder), block=4).collect()}
    want = set()
    for p, offs in present.items():
        s = sorted(set(offs))
        for a, b in zip(s, s[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    assert got == want


def test_window_median_rank_error(spark, sf0001):
    from sensorwatch.functions.readings import is_finite
    from sensorwatch.plans.common import labelled
    from sensorwatch.plans.streams import approx_window_median_stream
    got = approx_window_median_stream(spark, sf0001).collect()
    rows = labelled(spark, sf0001, keep=[]).where(F.col("timestamp").isNotNull() & is_finite("temperature"))
    latest = rows.agg(F.max("timestamp")).first()[0]
    closed_until = latest.replace(microsecond=latest.microsecond // 1000 * 1000) - dt.timedelta(minutes=1)
    groups = {}
    for r in rows.select(F.window("timestamp", "1 hour").start.alias("w"), "city", "temperature").collect():
        groups.setdefault((r["w"], r["city"]), []).append(r["temperature"])
    want_keys = {k for k in groups if k[0] + dt.timedelta(hours=1) <= closed_until}
    assert {(r["window_start"], r["city"]) for r in got} == want_keys
    for r in got:
        vals = sorted(groups[(r["window_start"], r["city"])])
        n = len(vals)
        assert r["n_readings"] == n
        target = (n + 1) // 2
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["median_approx"]]
        assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_command_line_drains_a_folder(spark, sf0001, tmp_path):
    from sensorwatch.streaming.main import parse_args
    from sensorwatch.sources.messages import topic_options
    args = parse_args(["--output", str(tmp_path / "out"), "--checkpoints", str(tmp_path / "chk"),
                       "--folder", sf0001, "--trigger", NOW])
    assert args.max_per_trigger == 1000 and args.starting == "latest"
    opts = topic_options(servers="b:9092", max_per_trigger=1000, request_timeout_ms="60000")
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["failOnDataLoss"] == "false"
    assert opts["startingOffsets"] == "latest" and opts["kafka.request.timeout.ms"] == "60000"
    messages = read_message_folder(spark, args.folder, glob="sensor_messages.parquet")
    jobs.run_detection(messages, args.output, args.checkpoints, trigger=NOW, console=False)
    back = sinks.read_csv_output(spark, jobs.output_paths(args.output, args.checkpoints)["all_readings"][0],
                                 S.ALL_READINGS)
    assert back.count() == spark.read.parquet(f"{sf0001}/sensor_messages.parquet").count()
