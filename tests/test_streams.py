"""Streaming jobs drained over the stored topic give the rows their reference SQL states, and the
CSV outputs hold exactly the labelled readings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.detection import label
from sensorwatch.plans import streams
from sensorwatch.plans.common import labelled
from tests.conftest import assert_same_rows, data_root, rows_of

CASES = {
    "window_stats_stream": (streams.window_stats_stream, streams.CLOSED_WINDOW_STATS_SQL),
    "hourly_window_stats_stream": (streams.hourly_window_stats_stream, streams.CLOSED_HOURLY_STATS_SQL),
    "running_anomaly_totals": (streams.running_anomaly_totals, streams.RUNNING_TOTALS_SQL),
    "city_status_upsert": (streams.city_status_upsert, streams.CITY_STATUS_SQL),
    "daily_city_stats_merge": (streams.daily_city_stats_merge, streams.DAILY_STATS_SQL),
    "ingest_messages": (streams.ingest_messages, streams.RAW_RECORDS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _expected_csv_rows(spark, tables_dir, anomalies_only=False):
    rows = labelled(spark, tables_dir, keep=[])
    if anomalies_only:
        rows = rows.where("is_anomaly")
    trim = r"^[ \t]+|[ \t]+$"
    rows = rows.withColumn("city", F.regexp_replace("city", trim, "")).withColumn(
        "batch_id", F.regexp_replace("batch_id", trim, ""))
    cols = ["batch_id", "city", "temperature", "timestamp", "anomaly_type", "anomaly_details"]
    if not anomalies_only:
        cols.insert(5, "is_anomaly")
    return rows.select(*cols), cols


def _comparable(df, cols):
    return df.select(*cols)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fan_out_outputs_hold_every_record(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    got = streams.detect_and_fan_out(spark, tables_dir, console=False)
    assert got.where(F.col("processing_time").isNull()).count() == 0
    want, cols = _expected_csv_rows(spark, tables_dir)
    assert rows_of(_comparable(got, cols)) == rows_of(_comparable(want, cols))


def test_anomaly_csv_is_the_anomalous_subset(spark, sf0001):
    got = streams.anomalies_csv(spark, sf0001)
    want, cols = _expected_csv_rows(spark, sf0001, anomalies_only=True)
    assert rows_of(_comparable(got, cols)) == rows_of(_comparable(want, cols))
    assert got.where(F.col("anomaly_type") == "NORMAL").count() == 0
