"""Which payloads decode, and to what; the payloads are made up for the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions import readings as R
from sensorwatch.functions.readings import payload, strict_payload
from sensorwatch.sources.tables import messages as messages_of
from tests.conftest import rows_of

NOTHING = (None, None, None, None)
CASES = {
    '{"batch_id":1,"city":"A","temperature":41.5,"timestamp":"t","fw":{"v":[1]}}': ("1", "A", 41.5, "t"),
    '{"batch_id":"7","city":5,"temperature":"41.5","timestamp":3}': ("7", None, None, None),
    '{"batch_id":1.5,"city":"\\u017b ","Temperature":3}': (None, "\u017b ", None, None),
    '{"temperature":-Infinity}': (None, None, -math.inf, None),
    '{"temperature":"NaN","batch_id":true}': NOTHING,
    '{"batch_id":1} junk': NOTHING,
    '{"batch_id":1}] junk': NOTHING,
    '{"batch_id":1},{"batch_id":2}': NOTHING,
    "{'batch_id':1}": NOTHING,
    '[{"batch_id":1}]': NOTHING,
    '{"batch_id":1': NOTHING,
    "null": NOTHING,
    "": NOTHING,
}


def test_payload_clauses(spark):
    rows = spark.createDataFrame([(text,) for text in CASES], "text string").select(
        "text", F.inline(F.array(R.payload(F.col("text").cast("binary"))))).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == CASES


def test_bare_nan_is_a_number(spark):
    got = spark.sql("SELECT cast('{\"temperature\":NaN}' AS binary) AS value").select(R.payload("value").temperature).first()[0]
    assert math.isnan(got)


@pytest.mark.parametrize("text", ["2025-03-01T10:00:00\n", "2025-02-30T10:00:00", "junk", ""])
def test_bad_event_times_are_null(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(R.event_time("t")).first()[0] is None


def test_usual_payloads_decode_as_strictly_checked_ones(spark, sf0001):
    # Payloads made up for this test: near the usual form, but each with something to check.
    made = ['{"batch_id": 7, "city": "a\\\\u0142\\\\n", "temperature": -0.5, "timestamp": "x"}',
            '{"batch_id": "07", "city": "", "temperature": 0, "timestamp": ""}',
            '{"batch_id": 07, "city": "a", "temperature": 1.0, "timestamp": "x"}',
            '{"batch_id": 7, "city": "\\\\ud83d\\\\ude00", "temperature": 1.0, "timestamp": "x"}',
            '{"batch_id": 7, "city": "a", "temperature": 1.0, "timestamp": "x"} x',
            '{"batch_id": 7, "city": "a", "temperature": "1.0", "timestamp": "x"}',
            '{"batch_id":7,"city":"' + "\\\\u0142" * 20_000 + '","temperature":1e3,"timestamp":"x"}']
    texts = spark.createDataFrame([(t.replace("\\\\", "\\"),) for t in made], "value string").select(F.col("value").cast("binary"))
    for messages in (texts, messages_of(spark, sf0001).select("value")):
        usual = messages.select(F.inline(F.array(payload("value"))))
        strict = messages.select(F.inline(F.array(strict_payload(F.col("value").cast("string")))))
        assert rows_of(usual) == rows_of(strict)
