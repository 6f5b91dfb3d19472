"""Decoding message records into readings, and encoding readings back into messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorwatch.functions import readings as R

READING_FIELDS = ["batch_id", "city", "temperature", "timestamp"]


def decode_readings(messages: DataFrame, value: str = "value", record_time: str = "timestamp",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One reading row per message record; no record is ever dropped.

    Returns batch_id, city, temperature, timestamp (event time, still text) and kafka_timestamp (the
    record time), followed by any ``keep`` columns of the record (such as partition and offset).
    """
    # The payload is parsed once per record inside a generator: filters on the decoded fields
    # then stay above it instead of being pushed down with a second copy of the parse, and the
    # parse is not split into one pass per field.
    parsed = F.inline(F.array(R.payload(value)))
    extra = [F.col(record_time).alias("kafka_timestamp")] + [F.col(k) for k in keep]
    return messages.select(parsed, *extra)


def with_event_time(df: DataFrame, column: str = "timestamp", keep_text_as: str | None = None) -> DataFrame:
    """Replace ISO event-time text by a timestamp; text that is not an ISO time becomes null."""
    if keep_text_as:
        df = df.withColumn(keep_text_as, F.col(column))
    return df.withColumn(column, R.event_time(F.col(column)))


def with_processing_time(df: DataFrame, at=None, column: str = "processing_time") -> DataFrame:
    """Add the time the (micro-)batch ran. ``at`` pins the clock, e.g. in tests."""
    clock = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, clock)


def _json_value(fields: Sequence[Column | str], number_fields: Sequence[str] = ("temperature",)) -> Column:
    """Compact JSON object of ``fields`` with non-finite numbers written bare (NaN, Infinity)."""
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    for name in number_fields:
        text = F.regexp_replace(text, f'"{name}":"(NaN|Infinity|-Infinity)"', f'"{name}":$1')
    return text


def encode_readings(df: DataFrame, key: str | Column | None = None,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Messages in the wire format the detector reads: ``key`` and ``value`` as bytes.

    A timestamp-typed event time is written as six-digit ISO local text in the session zone; a text
    event time is written unchanged. ``extra`` adds further fields after the four reading fields.
    """
    ts_type = dict(df.dtypes).get("timestamp")
    ts = R.iso_micros("timestamp") if ts_type == "timestamp" else F.col("timestamp")
    fields = [F.col("batch_id"), F.col("city"), F.col("temperature"), ts.alias("timestamp")]
    fields.extend(F.col(e) for e in extra)
    key_col = F.lit(None).cast("binary") if key is None else F.encode(F.col(key) if isinstance(key, str) else key, "UTF-8")
    return df.select(key_col.alias("key"), F.encode(_json_value(fields), "UTF-8").alias("value"))
