"""Payloads that differ from the agreed format: what producers really send, and what can be rescued."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.fields import allow_repeated_names, json_type, payload_fields, repaired_payload
from sensorwatch.functions.validation import message_reason
from sensorwatch.operators.detection import label
from sensorwatch.operators.messages import READING_FIELDS, with_event_time
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, materialise, utc
from sensorwatch.plans.detection import quarantine_bad_messages
from sensorwatch.session import run_folder
from sensorwatch.sources import tables
from sensorwatch.streaming.snapshots import file_system


def record_shapes(messages: DataFrame) -> DataFrame:
    """One row per distinct record, with its ``shape``: the JSON type, a space and the name of each field.

    Plain texts take much less memory than structs in the search for copies, which holds every record.
    """
    kinds = F.transform(payload_fields(F.col("value").cast("string")),
                        lambda f: F.concat(json_type(f["value"]), F.lit(" "), f["key"]))
    return messages.select("topic", "partition", "offset", "timestamp",
                           F.array_sort(F.array_distinct(kinds)).alias("shape")).distinct()


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field name and JSON type that producers send, how many records hold it, and since when.

    A record read twice counts once. Records that are not one JSON object are left out.
    """
    utc(spark)
    allow_repeated_names(spark)
    # Most records have the same few shapes: copies go first, then whole shapes are counted.
    shapes = record_shapes(tables.messages(spark, tables_dir)).groupBy("shape").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    fields = shapes.select(F.explode("shape").alias("kind"), "n", "first", "last").select(
        F.expr("substring(kind, locate(' ', kind) + 1)").alias("field"), F.substring_index("kind", " ", 1).alias("json_type"),
        "n", "first", "last")
    return (fields.groupBy("field", "json_type")
            .agg(F.sum("n").alias("n_records"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .select("field", "json_type", F.col("field").isin(READING_FIELDS).alias("in_schema"),
                    "n_records", "first_seen", "last_seen"))


def repaired(quarantined: DataFrame) -> DataFrame:
    """Quarantined records decoded again after repairs, with ``old_reason`` and the ``reason`` now.

    The reading's columns are filled, and labelled, only where it has become valid.
    """
    allow_repeated_names(quarantined.sparkSession)
    decoded = quarantined.select("partition", "offset", "kafka_timestamp", "value", F.col("reason").alias("old_reason"),
                                 F.inline(F.array(repaired_payload(F.col("value")))))
    checked = with_event_time(decoded, keep_text_as="timestamp_text").withColumn("reason", message_reason())
    fields = [*READING_FIELDS, "anomaly_type", "is_anomaly", "anomaly_details"]
    valid = {name: F.when(F.col("reason").isNull(), F.col(name)) for name in fields}
    return label(checked).drop("timestamp_text").withColumns(valid)


def add_records(rows: DataFrame, folder: str) -> None:
    """Append records to a Parquet folder, each partition and offset once, leaving out those it holds."""
    spark, record = rows.sparkSession, ["partition", "offset"]
    new = rows.dropDuplicates(record)
    files, path = file_system(spark, folder)
    if files.exists(path):
        new = new.join(spark.read.schema(rows.schema).parquet(folder).select(*record), record, "left_anti")
    new.write.mode("append").parquet(folder)


def rescue_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take quarantined messages through detection again, after undoing the faults that can be undone.

    Adds rescued readings to ``readings`` under ``out_dir`` (a fresh folder unless given), anomalous ones
    also to ``anomalies``, and the other records to ``quarantine`` with the reason they have now. A second run,
    also after one that broke off, adds only what is missing. Returns every quarantined record.
    """
    utc(spark)
    out_dir = out_dir or run_folder(spark, "rescued")
    rows = materialise(spark, repaired(quarantine_bad_messages(spark, tables_dir)), "repaired-messages")
    readings = rows.where(F.col("reason").isNull()).drop("old_reason", "reason", "value")
    add_records(readings, os.path.join(out_dir, "readings"))
    add_records(readings.where("is_anomaly"), os.path.join(out_dir, "anomalies"))
    add_records(rows.where(F.col("reason").isNotNull()).select("partition", "offset", "kafka_timestamp", "reason", "value"),
                os.path.join(out_dir, "quarantine"))
    return rows.select("partition", "offset", "old_reason", "reason", *READING_FIELDS, "anomaly_type")


# Reference SQL (DuckDB) for the field report ----------------------------------------------------

PAYLOAD_FIELDS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
fields AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS seen, e.key AS field,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
    FROM msg_json, json_each(_j) e WHERE _j IS NOT NULL
)
SELECT field, json_type, field IN ('batch_id', 'city', 'temperature', 'timestamp') AS in_schema,
    count(*) AS n_records, min(seen) AS first_seen, max(seen) AS last_seen
FROM fields GROUP BY ALL"""
