"""Quarantined rows land in a folder of their own, and all others go on to labelling."""

from __future__ import annotations

import pytest

from sensorwatch.plans import detection
from sensorwatch.sources import tables


@pytest.mark.parametrize("query, split, source", [
    (detection.quarantine_bad_messages, detection.split_messages, tables.messages),
    (detection.validate_landed_readings, detection.split_landed, tables.landed)])
def test_bad_rows_are_written_apart(spark, sf0001, tmp_path, query, split, source):
    returned = query(spark, sf0001, str(tmp_path / "query"))
    stored = spark.read.parquet(str(tmp_path / "query" / "quarantine"))
    assert stored.count() > 0 and returned.exceptAll(stored).isEmpty() and stored.exceptAll(returned).isEmpty()

    bad, valid = split(spark, sf0001, str(tmp_path / "split"))
    assert bad.exceptAll(stored).isEmpty() and stored.exceptAll(bad).isEmpty()
    assert bad.count() + valid.count() == source(spark, sf0001).count()
    assert valid.where("timestamp is null or anomaly_type is null").isEmpty()
