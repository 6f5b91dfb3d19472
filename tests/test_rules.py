"""Edge cases of decoding, event time and verdicts on small rows built here, checked against a
plain Python model of the rules."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorwatch.operators.detection import label
from sensorwatch.operators.messages import decode_readings, encode_readings, with_event_time

LABELS = [
    (20.0, "NORMAL", False, "Normal reading"),
    (40.0, "NORMAL", False, "Normal reading"),
    (-30.0, "NORMAL", False, "Normal reading"),
    (40.1, "HIGH_TEMP", True, "Very hot: 40.1°C"),
    (-30.1, "LOW_TEMP", True, "Very cold: -30.1°C"),
    (40.04, "HIGH_TEMP", True, "Very hot: 40.0°C"),
    (-30.04, "LOW_TEMP", True, "Very cold: -30.0°C"),
    (45.25, "HIGH_TEMP", True, "Very hot: 45.3°C"),
    (-35.25, "LOW_TEMP", True, "Very cold: -35.3°C"),
    (None, "NORMAL", False, "Normal reading"),
    (float("nan"), "HIGH_TEMP", True, "Very hot: NaN°C"),
    (float("inf"), "HIGH_TEMP", True, "Very hot: Infinity°C"),
    (float("-inf"), "LOW_TEMP", True, "Very cold: -Infinity°C"),
]


def test_labels(spark):
    df = spark.createDataFrame([(t,) for t, *_ in LABELS], "temperature double")
    got = [tuple(r) for r in label(df).collect()]
    for (t, kind, flag, text), row in zip(LABELS, got):
        assert row[1:] == (kind, flag, text), (t, row)


def _messages(spark, payloads):
    return spark.createDataFrame([(p, None) for p in payloads], "value binary, timestamp timestamp")


def test_decoding(spark):
    # Made-up payloads covering each malformed form a producer can send.
    payloads = [
        b'{"batch_id": 7, "city": "Krak\\u00f3w", "temperature": 41, "timestamp": "2024-01-01T00:00:05"}',
        b'{"batch_id": "7", "city": " padded\\t", "temperature": "41.5", "timestamp": "x"}',
        b'{"batch_id": 1, "city": "a", "temperature": NaN}',
        b'{"Temperature": 3.5, "city": "b", "diag": "long text", "fw": 2}',
        "{\"city\": \"Łódź\", \"temperature\": -31}".encode("utf-8"),
        b'{"city": "\xff\xfe", "temperature": 50}',
        b'[1, 2]', b'null', b'{}', b'', b'junk', b'{"city": "trunc', b'<html></html>', None,
    ]
    rows = decode_readings(_messages(spark, payloads)).collect()
    assert len(rows) == len(payloads)
    assert tuple(rows[0])[:4] == ("7", "Kraków", 41.0, "2024-01-01T00:00:05")
    assert tuple(rows[1])[:4] == ("7", " padded\t", None, "x")
    assert math.isnan(rows[2]["temperature"])
    assert rows[3]["temperature"] is None and rows[3]["city"] == "b"
    assert tuple(rows[4])[1:3] == ("Łódź", -31.0)
    for r in rows[5:]:
        assert tuple(r)[:4] == (None, None, None, None)


EVENT_TIMES = [
    ("2024-01-01T00:00:05.123456", "2024-01-01 00:00:05.123456"),
    ("2024-01-01T00:00:05", "2024-01-01 00:00:05"),
    ("2024-01-01T02:00:05+02:00", "2024-01-01 00:00:05"),
    ("2024-01-01T00:00:05.5Z", "2024-01-01 00:00:05.500000"),
    ("2024-01-01", "2024-01-01 00:00:00"),
    ("2024-02-30T00:00:00", None), ("2024-13-01T00:00:00", None), ("03/04/2025 10:15", None),
    ("junk", None), ("", None), (None, None), ("2024-01-01 00:00:05", None),
]


def test_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in EVENT_TIMES], "timestamp string")
    got = with_event_time(df).select(F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t"),
                                     F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("s")).collect()
    for (text, want), row in zip(EVENT_TIMES, got):
        if want is None:
            assert row["t"] is None, text
        else:
            assert row["t"].startswith(want) or row["s"] == want, (text, row)


readings = st.tuples(
    st.one_of(st.none(), st.text(max_size=6), st.integers(0, 10**6).map(str)),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)),
    st.one_of(st.none(), st.datetimes(min_value=__import__("datetime").datetime(1971, 1, 1),
                                      max_value=__import__("datetime").datetime(2100, 1, 1))),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(readings, min_size=1, max_size=20))
def test_encode_then_decode_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "batch_id string, city string, temperature double, timestamp timestamp")
    messages = encode_readings(df).withColumn("timestamp", F.current_timestamp())
    back = with_event_time(decode_readings(messages)).select("batch_id", "city", "temperature", "timestamp")
    for want, got in zip(df.collect(), back.collect()):
        assert want["batch_id"] == got["batch_id"] and want["city"] == got["city"]
        a, b = want["temperature"], got["temperature"]
        assert (a is None and b is None) or (a is not None and b is not None and (
            (math.isnan(a) and math.isnan(b)) or a == b))
        assert want["timestamp"] == got["timestamp"]


def test_encoded_values_are_json(spark):
    df = spark.createDataFrame([("1", "a", float("nan"), "t"), (None, None, float("-inf"), None)],
                               "batch_id string, city string, temperature double, timestamp string")
    values = [json.loads(r["value"].decode("utf-8")) for r in encode_readings(df).collect()]
    assert values[0]["city"] == "a" and math.isnan(values[0]["temperature"])
    assert values[1]["temperature"] == float("-inf")
