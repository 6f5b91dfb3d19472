"""Published readings decode back to the landed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorwatch.operators.messages import decode_readings
from sensorwatch.plans.detection import publish_readings
from sensorwatch.sources.tables import landed
from tests.conftest import rows_of


def test_published_readings_decode_back(spark, sf0001):
    msgs = publish_readings(spark, sf0001).withColumn("timestamp", F.current_timestamp())
    back = decode_readings(msgs).select("batch_id", "city", "temperature", "timestamp")
    want = landed(spark, sf0001).select("batch_id", "city", "temperature", "timestamp")
    assert rows_of(back) == rows_of(want)
