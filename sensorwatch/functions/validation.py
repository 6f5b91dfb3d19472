"""Reasons a reading is unfit for detection. The first reason that applies wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorwatch.functions.readings import is_finite, strip_edges

OK = "ok"


def message_reason(batch_id: str = "batch_id", city: str = "city", temperature: str = "temperature",
                   raw_time: str = "timestamp_text", event_time: str = "timestamp") -> Column:
    """Reason for a decoded message: unparseable, missing_city, missing_temperature,
    bad_temperature, bad_timestamp, or null when the reading is valid."""
    b, c, t, raw, ts = (F.col(x) for x in (batch_id, city, temperature, raw_time, event_time))
    all_null = b.isNull() & c.isNull() & t.isNull() & raw.isNull()
    return (
        F.when(all_null, F.lit("unparseable"))
        .when(c.isNull() | (strip_edges(c) == F.lit("")), F.lit("missing_city"))
        .when(t.isNull(), F.lit("missing_temperature"))
        .when(~is_finite(t), F.lit("bad_temperature"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )


def landed_reason(batch_id: str = "batch_id", city: str = "city", temperature: str = "temperature",
                  event_time: str = "event_time") -> Column:
    """Reason for a landed line: missing_city, missing_temperature, bad_temperature,
    bad_timestamp, bad_batch_id, or null when the line is valid."""
    b, c, t, ts = (F.col(x) for x in (batch_id, city, temperature, event_time))
    return (
        F.when(c.isNull() | (strip_edges(c) == F.lit("")), F.lit("missing_city"))
        .when(t.isNull(), F.lit("missing_temperature"))
        .when(~is_finite(t), F.lit("bad_temperature"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(b.isNull() | ~b.rlike(r"^[0-9]+\z"), F.lit("bad_batch_id"))
    )
