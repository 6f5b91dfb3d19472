"""Streams over tables stored as one file and as part files; late readings in the live dedupe."""

from __future__ import annotations

import os

import pytest

from sensorwatch.operators.detection import detect
from sensorwatch.operators.messages import encode_readings
from sensorwatch.plans import streams
from sensorwatch.session import run_folder
from sensorwatch.sources.messages import read_message_folder
from sensorwatch.streaming import jobs, sinks
from tests.conftest import rows_of

STREAMS = ["detection_backfill", "anomalies_csv", "console_monitor", "window_stats_stream", "running_anomaly_totals",
           "city_status_upsert", "daily_city_stats_merge", "publish_anomaly_alerts", "ingest_messages"]


@pytest.fixture(scope="module")
def in_parts(spark, sf0001) -> str:
    folder = run_folder(spark, "in-parts")
    spark.read.parquet(f"{sf0001}/sensor_messages.parquet").repartition(5).write.parquet(f"{folder}/sensor_messages.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_part_files_give_the_same_rows(spark, sf0001, in_parts, name):
    one, parts = (getattr(streams, name)(spark, folder).drop("processing_time") for folder in (sf0001, in_parts))
    assert one.count() > 0
    assert rows_of(one) == rows_of(parts)


def test_dedupe_keeps_late_readings_and_drops_copies(spark):
    root = run_folder(spark, "dedupe")
    inbox, out, checkpoint = (os.path.join(root, p) for p in ("inbox", "output", "checkpoint"))
    # Made-up readings: (record time, city, event time). The last is late by hours, not a copy.
    batches = [[("10:00:00", "A", "10:00:00"), ("10:00:01", "A", "10:00:00")], [("12:00:00", "B", "12:00:00")],
               [("12:00:10", "C", "12:00:10")], [("12:00:20", "D", "09:00:00"), ("12:00:21", "D", "09:00:00")]]
    for i, batch in enumerate(batches):
        rows = spark.createDataFrame([("1", city, 20.0, f"2025-03-01T{event}", f"2025-03-01 {at}", i * 10 + k)
                                      for k, (at, city, event) in enumerate(batch)],
                                     "batch_id string, city string, temperature double, timestamp string, at string, offset long")
        sent = encode_readings(rows.withColumnRenamed("at", "record_time"), extra=("record_time", "offset"))
        sent.selectExpr("'t' AS topic", "0 AS partition", "get_json_object(string(value), '$.offset')::long AS offset",
                        "get_json_object(string(value), '$.record_time')::timestamp AS timestamp", "0 AS timestamp_type", "key", "value"
                        ).write.mode("append").parquet(inbox)
        jobs.run_all([jobs.start_dedupe(detect(read_message_folder(spark, inbox)), out, checkpoint, trigger=sinks.AVAILABLE_NOW)])
    assert sorted(r.city for r in spark.read.parquet(out).collect()) == ["A", "B", "C", "D"]


def test_packed_station_files_read_like_plain_ones(spark, tmp_path):
    # Station files made up for this test.
    line = '{"batch_id": "1", "city": "A", "temperature": %d.5, "timestamp": "2025-03-01T00:00:00"}'
    files = {"d1/north/a.jsonl": f"{line % 1}\n\n{line % 2}\n", "d2/north/a.jsonl": f"\n{line % 50}\n"}
    for name, text in files.items():
        (tmp_path / "plain" / name).parent.mkdir(parents=True)
        (tmp_path / "plain" / name).write_text(text)
    spark.createDataFrame(list(files.items()), "path string, value string").write.parquet(str(tmp_path / "packed"))
    plain = streams.landing_stream(spark, str(tmp_path / "plain"), skip_dirs=1)
    packed = streams.landing_stream(spark, str(tmp_path / "packed"), skip_dirs=1, packed=True)
    assert rows_of(packed) == rows_of(plain)
    assert sorted((r["source_file"], r["line_no"], r["temperature"]) for r in packed.collect()) == [
        ("north/a.jsonl", 1, 1.5), ("north/a.jsonl", 2, 50.5), ("north/a.jsonl", 3, 2.5)]
