"""Outputs that are sent, merged, repaired or combined: restarts, broken runs and exact results."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sensorwatch import schema as S
from sensorwatch.operators.detection import detect, label
from sensorwatch.operators.windows import window_stats
from sensorwatch.plans import streams
from sensorwatch.plans.clean import clean_readings
from sensorwatch.plans.crosscheck import nearby_counts
from sensorwatch.sources import tables
from sensorwatch.sources.messages import read_message_folder
from sensorwatch.streaming import jobs, sinks
from sensorwatch.streaming.merging import current_files, merge_output, merged_files, read_merged_output
from sensorwatch.streaming.publishing import producer_options, start_publishing
from sensorwatch.streaming.repair import read_window_stats, repair_windows
from sensorwatch.streaming.snapshots import snapshot_versions
from tests.conftest import rows_of

NOW = sinks.AVAILABLE_NOW


def _parts(df, n, folder):
    df.repartitionByRange(n, "offset", "partition").write.mode("append").parquet(folder)


def test_merged_output_survives_restarts_and_broken_merges(spark, sf0001):
    root = tempfile.mkdtemp(prefix="merge-")
    inbox, out, chk = (os.path.join(root, p) for p in ("inbox", "out", "chk"))
    messages = tables.messages(spark, sf0001)
    middle = messages.agg(F.expr("percentile(offset, 0.5)")).first()[0]

    def detect_all():
        jobs.run_detection(read_message_folder(spark, inbox, max_files_per_trigger=1), out, chk, trigger=NOW, console=False)

    _parts(messages.where(F.col("offset") <= middle), 6, inbox)
    detect_all()
    readings, anomalies = (jobs.output_paths(out, chk)[name][0] for name in ("all_readings", "anomalies"))
    before = rows_of(sinks.read_csv_output(spark, readings, S.ALL_READINGS))
    assert merge_output(spark, readings, S.ALL_READINGS) >= 6
    assert merge_output(spark, anomalies, S.ANOMALIES) >= 6
    folders, small = current_files(spark, readings)
    assert small == [] and len(spark.read.text(folders[0]).inputFiles()) == 1
    assert rows_of(read_merged_output(spark, readings, S.ALL_READINGS)) == before
    assert merge_output(spark, readings, S.ALL_READINGS) == 0

    # The job goes on with its old checkpoints; only new records are added.
    _parts(messages.where(F.col("offset") > middle), 3, inbox)
    detect_all()
    whole = rows_of(read_merged_output(spark, readings, S.ALL_READINGS))
    assert sum(whole.values()) == messages.count() and not before - whole

    # A merge that broke off leaves its list and rows without a success mark.
    taken = merged_files(spark, readings)
    broken = os.path.join(readings, "_merged", "rows", "v=1")
    spark.createDataFrame([("x",)], "name string").write.parquet(os.path.join(readings, "_merged", "files", "v=1"))
    sinks.read_csv_output(spark, readings, S.ALL_READINGS).limit(5).write.options(**sinks.CSV_OPTIONS).csv(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert merged_files(spark, readings) == taken
    assert rows_of(read_merged_output(spark, readings, S.ALL_READINGS)) == whole
    assert merge_output(spark, readings, S.ALL_READINGS) >= 3
    assert rows_of(read_merged_output(spark, readings, S.ALL_READINGS)) == whole

    hot = read_merged_output(spark, readings, S.ALL_READINGS).where("is_anomaly").drop("is_anomaly", "processing_time")
    assert rows_of(read_merged_output(spark, anomalies, S.ANOMALIES).drop("processing_time")) == rows_of(hot)


def test_publishing_goes_on_after_the_last_reading_sent(spark, sf0001):
    root = tempfile.mkdtemp(prefix="publish-")
    landing, folder, chk = (os.path.join(root, p) for p in ("landing", "messages", "chk"))
    landed = tables.landed(spark, sf0001)

    def send():
        readings = spark.readStream.schema(S.LANDED).parquet(landing)
        jobs.run_all([start_publishing(readings, chk, folder=folder, trigger=NOW)])
        return spark.read.parquet(folder).count()

    landed.where("line_no % 2 = 0").write.parquet(landing)
    first = send()
    assert first == landed.where("line_no % 2 = 0").count() and send() == first
    landed.where("line_no % 2 = 1").write.mode("append").parquet(landing)
    assert send() == landed.count()


def test_producer_defaults():
    options = producer_options("broker:9092", compression_type="lz4")
    assert options["kafka.retries"] == "5" and options["kafka.retry.backoff.ms"] == "1000"
    assert options["kafka.request.timeout.ms"] == "60000" and options["kafka.compression.type"] == "lz4"
    assert int(options["kafka.delivery.timeout.ms"]) >= 6 * 60_000 + 5 * 1000
    assert producer_options("b:1", retries=2)["kafka.retries"] == "2"


def test_repaired_windows_equal_the_whole_statistics(spark):
    # Readings made up for this test; every fifth one came too late.
    start = dt.datetime(2025, 3, 1)
    rows = [(i, random.Random(i).choice(["a", "b", None]), float(i % 90 - 40) if i % 7 else None,
             start + dt.timedelta(seconds=11 * (i // 2)), i % 5 == 0) for i in range(400)]
    readings = label(spark.createDataFrame(rows, "id long, city string, temperature double, timestamp timestamp, late boolean"))
    table = os.path.join(tempfile.mkdtemp(prefix="windows-"), "table")
    window_stats(readings.where("not late")).write.parquet(table)
    late = readings.where("late").withColumn("window_start", F.window("timestamp", "30 seconds").start)
    want = window_stats(readings)

    some = repair_windows(readings, late.where("id < 100"), table)
    assert some.agg(F.sum("n_late")).first()[0] == 20
    report = repair_windows(readings, late, table)
    assert rows_of(read_window_stats(spark, table)) == rows_of(want)
    assert report.agg(F.sum("n_late")).first()[0] == 80
    assert rows_of(report.drop("n_late").exceptAll(want)) == {}
    repairs = snapshot_versions(spark, os.path.join(table, "_repaired"))
    repair_windows(readings, late, table)
    assert snapshot_versions(spark, os.path.join(table, "_repaired")) == repairs


def test_nearby_counts_equal_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    kinds = [S.HIGH_TEMP, S.LOW_TEMP, S.NORMAL]

    def made(n, among):
        # Whole minutes, so that many differences equal the span.
        return [(i, rng.choice("ab"), start + dt.timedelta(minutes=rng.randint(0, 90), microseconds=rng.choice([0, 0, 1])),
                 rng.choice(among)) for i in range(n)]

    schema = "id long, city string, timestamp timestamp, anomaly_type string"
    probes, readings = made(150, kinds[:2]), made(300, kinds)
    probes.append((999, "c", start, S.HIGH_TEMP))
    got = nearby_counts(spark.createDataFrame(probes, schema), spark.createDataFrame(readings, schema), ["id"], 300)
    want = {}
    for i, city, time, kind in probes:
        near = [r for r in readings if r[1] == city and abs(r[2] - time) <= dt.timedelta(seconds=300)]
        want[i] = (len(near), sum(r[3] == kind for r in near))
    assert {r["id"]: (r["n_nearby"], r["n_agreeing"]) for r in got.collect()} == want


def test_clean_table_is_the_same_after_reading_twice(spark, sf0001):
    root = tempfile.mkdtemp(prefix="clean-")
    once = clean_readings(spark, sf0001, os.path.join(root, "once"))
    doubled = os.path.join(root, "tables")
    for name in ("sensor_messages", "sensor_readings"):
        table = tables.read_table(spark, sf0001, name)
        table.union(table).write.parquet(tables.table_path(doubled, name))
    twice = clean_readings(spark, doubled, os.path.join(root, "twice"))
    assert rows_of(twice) == rows_of(once)
    bad = spark.read.parquet(os.path.join(root, "once", "bad_lines"))
    assert bad.where("reason is null").isEmpty() and not bad.isEmpty()
    assert not spark.read.parquet(os.path.join(root, "once", "bad_messages")).isEmpty()


def test_output_that_cannot_start_stops_the_others(spark, sf0001, monkeypatch):
    started = []
    real = sinks.write_readings
    monkeypatch.setattr(sinks, "write_readings", lambda *args, **kw: started.append(real(*args, **kw)) or started[-1])

    def refuse(*args, **kw):
        raise RuntimeError("no such output")

    monkeypatch.setattr(sinks, "write_anomalies", refuse)
    root = tempfile.mkdtemp(prefix="refused-")
    stream = read_message_folder(spark, sf0001, glob="sensor_messages.parquet")
    with pytest.raises(RuntimeError, match="no such output"):
        jobs.start_detection(stream, os.path.join(root, "out"), os.path.join(root, "chk"), console=False)
    assert len(started) == 1 and not started[0].isActive


def test_monitor_prints_its_rows_and_no_more(spark, sf0001, capsys):
    rows = detect(read_message_folder(spark, sf0001, glob="sensor_messages.parquet"))
    jobs.run_all([sinks.monitor(rows, trigger=NOW, num_rows=3)])
    shown = capsys.readouterr().out
    assert "Batch: 0" in shown and "only showing top 3 rows" in shown


def test_readings_are_written_in_files_of_bounded_size(spark, sf0001, monkeypatch):
    monkeypatch.setitem(sinks.WRITE_OPTIONS, "maxRecordsPerFile", "1000")
    got = streams.detection_backfill(spark, sf0001)
    assert len(got.inputFiles()) >= got.count() / 1000 > 1


def test_a_merge_copies_values_as_they_were_written(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "out")
    rows = [("21.50", "two\nlines"), ("-0.10", ""), (None, None), ("7", 'a "name"')]
    spark.createDataFrame(rows, "temperature string, city string").repartition(3).write.options(**sinks.CSV_OPTIONS).csv(path)
    typed = StructType([StructField("temperature", DoubleType()), StructField("city", StringType())])
    assert merge_output(spark, path, typed) >= 1
    texts = StructType([StructField(name, StringType()) for name in typed.names])
    assert {tuple(row) for row in read_merged_output(spark, path, texts).collect()} == set(rows)
    assert {row.temperature for row in read_merged_output(spark, path, typed).collect()} == {21.5, -0.1, None, 7.0}
