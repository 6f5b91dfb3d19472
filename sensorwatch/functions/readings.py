"""Expressions for decoding, timing and judging one reading. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorwatch import schema as S

# ISO-8601 date, optionally followed by T, a time with up to six fraction digits, and Z or a
# numeric offset. Anything else (other layouts, junk) is not an event time.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"

# Six-digit ISO local time, as the producer writes event times.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Leading or trailing white space: spaces, tabs and line breaks.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The payload goes in front of a closing mark in an array: text after the object, a second object or
# an object that is cut short then leaves no array of exactly these two.
_CLOSED = "array<struct<batch_id variant, city variant, temperature variant, timestamp variant, _end boolean>>"


# The form that producers normally send: the four fields in order, plain numbers, no null. Text may hold
# escapes other than surrogates. The possessive loops never go back, so long texts need no stack.
_TEXT = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]{0,14})"
USUAL_PAYLOAD = (r'^\{"batch_id": ?(?:' + _INTEGER + "|" + _TEXT + r'), ?"city": ?' + _TEXT +
                 r', ?"temperature": ?' + _INTEGER + r'(?:\.[0-9]{1,9})?, ?"timestamp": ?' + _TEXT + r"\}\z")


def payload(value: str | Column = "value") -> Column:
    """Parse a message value (bytes) into the four-field reading struct.

    The payload must be one JSON object in valid UTF-8, else the struct is null. A field is null
    when it is missing or of another type: ``batch_id`` is text or an integer, ``temperature`` a
    number (bare NaN and infinities included), ``city`` and ``timestamp`` are text.

    A payload in the usual form has nothing left to check, so a plain parse reads it; all others take
    the strict way, which costs three times as much.
    """
    text = _c(value).cast("string")
    plain = F.from_json(text, "batch_id string, city string, temperature double, timestamp string")
    return F.when(F.is_valid_utf8(text) & text.rlike(USUAL_PAYLOAD), plain).otherwise(strict_payload(text))


def typed_value(field: Column, kinds: str, as_type: str) -> Column:
    """A JSON value as ``as_type`` if its own type matches the pattern ``kinds``, else null."""
    return F.when(F.schema_of_variant(field).rlike(kinds), F.try_variant_get(field, "$", as_type))


def reading_of(field: Callable[[str], Column]) -> Column:
    """The reading struct made of the JSON values that ``field`` gives by name."""
    return F.struct(
        typed_value(field("batch_id"), r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$", "string").alias("batch_id"),
        typed_value(field("city"), "^STRING$", "string").alias("city"),
        typed_value(field("temperature"), "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$", "double").alias("temperature"),
        typed_value(field("timestamp"), "^STRING$", "string").alias("timestamp"))


def strict_payload(text: Column) -> Column:
    """Parse a payload of any form, checking its end and the type of every field."""
    closed = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(',{"_end":true}]')))
    parsed = F.from_json(closed, _CLOSED, {"allowSingleQuotes": "false"})

    def reading(items: Column) -> Column:
        return F.when((F.size(items) == 2) & items[1]["_end"], reading_of(lambda name: items[0][name]))

    # Binding the parsed array to a lambda's variable keeps it from being parsed once per field.
    return F.transform(F.array(parsed), reading)[0]


def event_time(text: str | Column) -> Column:
    """ISO event-time text to a timestamp in the session time zone; bad text gives null."""
    t = _c(text)
    return F.when(t.rlike(ISO_EVENT_TIME), F.try_to_timestamp(t))


def classify(value: str | Column = "temperature", low: float = S.LOW_THRESHOLD,
             high: float = S.HIGH_THRESHOLD) -> Column:
    """HIGH_TEMP strictly above ``high``, else LOW_TEMP strictly below ``low``, else NORMAL.

    Null is NORMAL; NaN ranks above every number in Spark, so it is HIGH_TEMP.
    """
    v = _c(value)
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    return (
        F.when(v > high_c, F.lit(S.HIGH_TEMP))
        .when(v < low_c, F.lit(S.LOW_TEMP))
        .otherwise(F.lit(S.NORMAL))
    )


def is_anomaly(label: str | Column = "anomaly_type") -> Column:
    return F.coalesce(_c(label) != F.lit(S.NORMAL), F.lit(False))


def one_decimal_text(value: str | Column) -> Column:
    """The value rounded to one decimal (ties away from zero) as its shortest decimal text."""
    r = F.round(_c(value), 1)
    return F.when(F.abs(r) >= F.lit(1e7), F.format_string("%.1f", r)).otherwise(r.cast("string"))


def describe(label: str | Column = "anomaly_type", value: str | Column = "temperature",
             unit: str | Column = S.UNIT) -> Column:
    """'Very hot: <t><unit>', 'Very cold: <t><unit>' or 'Normal reading'."""
    unit_c = unit if isinstance(unit, Column) else F.lit(unit)
    t = one_decimal_text(value)
    lab = _c(label)
    return (
        F.when(lab == F.lit(S.HIGH_TEMP), F.concat(F.lit("Very hot: "), t, unit_c))
        .when(lab == F.lit(S.LOW_TEMP), F.concat(F.lit("Very cold: "), t, unit_c))
        .otherwise(F.lit("Normal reading"))
    )


def strip_edges(text: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(_c(text), EDGE_SPACE, "")


def is_finite(value: str | Column) -> Column:
    v = _c(value)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in seconds, with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def iso_micros(ts: str | Column) -> Column:
    return F.date_format(_c(ts), ISO_MICROS)
