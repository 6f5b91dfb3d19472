"""Payloads in other forms than agreed: the report on fields, repairs, and the topic keyed by city."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.cities import fold_city_text
from sensorwatch.functions.readings import payload
from sensorwatch.functions.fields import allow_repeated_names, repaired_payload
from sensorwatch.plans.payloads import record_shapes, rescue_bad_messages
from sensorwatch.plans.rekeying import rekey_topic
from sensorwatch.sources import tables
from tests.conftest import data_root, rows_of

TIME = '"timestamp": "2025-03-01T10:00:00"'


# Payloads made up for the test, each with the reading expected after repairs.
@pytest.mark.parametrize("text, expected", [
    (f' [ {{"batch_id": 1, "city": "Lwów", "temperature": 4, {TIME}}} ]\n', ("1", "Lwów", 4.0)),
    (f'{{"batch_id": 1, "CITY": "A", "City": "B", "temperature": " 4.5e1\\t", {TIME}}}', ("1", "A", 45.0)),
    (f'[{{"BATCH_ID": 1, "city": "A", "Temperature": "-0.5", {TIME}}}]', ("1", "A", -0.5)),
    (f'{{"city": null, "City": "B", "temperature": "04", "Temperature": 5, {TIME}}}', (None, None, None)),
    (f'{{"city": "A", "city": "B", "temperature": "NaN", "x": {{"y": 1, "y": 2}}, {TIME}}}', (None, "B", None)),
    ('[{"city": "A"}, {"city": "B"}]', None),
    ('[{"city": "A"}] x', None),
    ('[[{"city": "A"}]]', None),
    ('[]', None),
    ('"city"', None),
    ('', None),
    (None, None),
])
def test_repairs(spark, text, expected):
    allow_repeated_names(spark)
    rows = spark.createDataFrame([(text,)], "text string").select(repaired_payload(F.encode("text", "UTF-8")).alias("r"))
    read = rows.first()["r"]
    assert (read and tuple(read)[:3]) == expected


def test_invalid_text_is_not_repaired(spark):
    # Bytes that are not UTF-8, made up for the test.
    rows = spark.createDataFrame([(bytearray(b'[{"city": "\xff"}]'),)], "value binary")
    assert rows.select(repaired_payload(F.col("value")).alias("r")).first()["r"] is None


def test_records_without_faults_stay_as_they_are(spark):
    allow_repeated_names(spark)
    both = tables.messages(spark, os.path.join(data_root(), "odd")).select(
        payload().alias("a"), repaired_payload(F.col("value")).alias("b"))
    whole = both.where("a.city is not null and a.temperature is not null and a.timestamp is not null and a.batch_id is not null")
    assert whole.where(~F.col("a").eqNullSafe(F.col("b"))).isEmpty() and not whole.isEmpty()


def test_rescue_adds_each_reading_once(spark):
    out = tempfile.mkdtemp(prefix="rescue-")
    odd = os.path.join(data_root(), "odd")
    result = rescue_bad_messages(spark, odd, out)

    def held():
        return [rows_of(spark.read.parquet(os.path.join(out, name))) for name in ("readings", "anomalies", "quarantine")]

    first = held()
    readings, anomalies, quarantine = map(len, first)
    assert readings == result.where("reason is null").select("partition", "offset").distinct().count() > 0
    assert 0 < anomalies == result.where("anomaly_type <> 'NORMAL'").select("partition", "offset").distinct().count()
    assert quarantine == result.where("reason is not null").select("partition", "offset").distinct().count()
    assert result.where("reason is not null and coalesce(city, batch_id, anomaly_type) is not null").isEmpty()
    rescue_bad_messages(spark, odd, out)
    assert held() == first


def test_topic_keyed_by_city(spark):
    odd = os.path.join(data_root(), "odd")
    rows = rekey_topic(spark, odd).collect()
    sent = {(r["partition"], r["offset"]): r for r in tables.messages(spark, odd).withColumn("city", payload()["city"]).collect()}
    assert len(rows) == len(sent)
    offsets, by_key = defaultdict(list), defaultdict(list)
    for row in rows:
        record = sent[row["source_partition"], row["source_offset"]]
        assert (row["value"], row["timestamp"]) == (record["value"], record["timestamp"])
        city = fold_city_text(record["city"])
        assert row["key"] == (city.encode() if city else None)
        offsets[row["partition"]].append(row["offset"])
        if row["key"]:
            by_key[bytes(row["key"])].append(row)
    assert set(offsets) == {0, 1, 2}
    assert all(sorted(taken) == list(range(len(taken))) for taken in offsets.values())
    for same in by_key.values():
        assert len({row["partition"] for row in same}) == 1
        same.sort(key=lambda row: row["offset"])
        order = [(row["timestamp"], row["source_partition"], row["source_offset"]) for row in same]
        assert order == sorted(order)


def test_record_shapes_are_plain_texts(spark):
    # Records made up for this test.
    rows = spark.sql("""SELECT 't' AS topic, 0 AS partition, 1L AS offset, timestamp'2025-03-01' AS timestamp,
        encode('{"a b": 1, "city": null}', 'UTF-8') AS value FROM range(2)""")
    assert [r["shape"] for r in record_shapes(rows).collect()] == [["null city", "number a b"]]
