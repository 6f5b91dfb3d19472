"""Threshold verdicts: classification, flag, description, anomaly filter, and the whole chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions import readings as R
from sensorwatch.operators.messages import decode_readings, with_event_time, with_processing_time


def classify(df: DataFrame, value: str = "temperature", low=S.LOW_THRESHOLD,
             high=S.HIGH_THRESHOLD) -> DataFrame:
    """Add ``anomaly_type``: HIGH_TEMP above ``high``, LOW_TEMP below ``low``, else NORMAL."""
    return df.withColumn("anomaly_type", R.classify(value, low, high))


def flag(df: DataFrame) -> DataFrame:
    """Add ``is_anomaly``: true exactly when the verdict is not NORMAL."""
    return df.withColumn("is_anomaly", R.is_anomaly("anomaly_type"))


def describe(df: DataFrame, value: str = "temperature", unit=S.UNIT) -> DataFrame:
    """Add ``anomaly_details``, the verdict as text with the value rounded to one decimal."""
    return df.withColumn("anomaly_details", R.describe("anomaly_type", value, unit))


def only_anomalies(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_anomaly"))


def label(df: DataFrame, value: str = "temperature", low=S.LOW_THRESHOLD, high=S.HIGH_THRESHOLD,
          unit=S.UNIT) -> DataFrame:
    """Classification, flag and description in one step."""
    return describe(flag(classify(df, value, low, high)), value, unit)


def detect(messages: DataFrame, low=S.LOW_THRESHOLD, high=S.HIGH_THRESHOLD, at=None,
           keep=()) -> DataFrame:
    """Message records to labelled readings: decode, parse event time, stamp, label.

    Columns: batch_id, city, temperature, timestamp, kafka_timestamp, processing_time,
    anomaly_type, is_anomaly, anomaly_details, then any ``keep`` record columns.
    """
    readings = with_processing_time(with_event_time(decode_readings(messages, keep=keep)), at)
    out = label(readings, low=low, high=high)
    order = ["batch_id", "city", "temperature", "timestamp", "kafka_timestamp", "processing_time",
             "anomaly_type", "is_anomaly", "anomaly_details", *keep]
    return out.select(*order)
