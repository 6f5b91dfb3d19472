"""Payloads seen as whatever fields they hold, and repairs of those that the fixed schema can't read."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.readings import reading_of, strip_edges, typed_value

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# An array, with what stands between its brackets.
_BRACKETS = r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z"


def allow_repeated_names(spark: SparkSession) -> None:
    """Let a JSON object repeat a name anywhere inside; otherwise Spark gives up on the whole payload."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def payload_fields(text: Column) -> Column:
    """All fields of a payload in their order, as an array of (key, value) with JSON values.

    Null unless the text is one JSON object in valid UTF-8. A repeated name appears as often as it is sent.
    """
    # A mark after the payload shows whether exactly one value stands before it.
    closed = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(',{"_end":true}]')))
    parsed = F.from_json(closed, "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    return F.transform(F.array(parsed), lambda items: F.when(F.size(items) == 2, F.map_entries(items[0])))[0]


def json_type(value: Column) -> Column:
    """string, number, boolean, null, object or array."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
            .when(kind == "VOID", "null").otherwise("number"))


def repaired_payload(value: Column) -> Column:
    """Parse a message value (bytes) like ``payload``, after undoing the faults that can be undone.

    - An array holding one object, and nothing else, counts as that object.
    - A field missing under its exact name is the first whose name differs only in case.
    - A temperature sent as text counts if, without surrounding white space, it is a JSON number.
    """
    text = value.cast("string")
    unwrapped = F.when(F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\["), F.regexp_extract(text, _BRACKETS, 1)).otherwise(text)

    def reading(fields: Column) -> Column:
        def field(name: str) -> Column:
            exact = F.filter(fields, lambda f: f["key"] == name)
            close = F.filter(fields, lambda f: F.lower(f["key"]) == name)
            return F.coalesce(F.try_element_at(exact, F.lit(-1))["value"], F.try_element_at(close, F.lit(1))["value"])

        number = strip_edges(typed_value(field("temperature"), "^STRING$", "string"))
        read = reading_of(field)
        return F.when(fields.isNotNull(), read.withField(
            "temperature", F.coalesce(read["temperature"], F.when(number.rlike(JSON_NUMBER), number.try_cast("double")))))

    return F.transform(F.array(payload_fields(unwrapped)), reading)[0]
