"""The clean table of readings that reports start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.functions.cities import fold_city
from sensorwatch.operators.detection import label
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, LANDED_TIMED_SQL, ONE_DECIMAL_SQL, materialise
from sensorwatch.plans.detection import checked_lines, checked_messages
from sensorwatch.session import run_folder

READING = ["city", "timestamp", "temperature", "batch_id"]


def clean_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topic and station files in one table with one row per reading.

    A reading is its city (folded), instant, temperature and batch_id, whichever way it came.
    ``n_messages`` and ``n_lines`` count the different records and file lines that carried it, so
    reading an offset or loading a file again changes nothing. Writes three folders under ``out_dir``
    (a fresh one unless given): ``readings``, which is returned read back, and ``bad_messages`` and
    ``bad_lines``, each row with its reason. Every payload is decoded once.
    """
    out_dir = out_dir or run_folder(spark, "clean")
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    messages = checked_messages(spark, tables_dir)
    messages = materialise(spark, messages.withColumn("value", F.when(bad, F.col("value"))), "checked-messages")
    lines = checked_lines(spark, tables_dir)
    messages.where(bad).select("partition", "offset", "kafka_timestamp", "reason", "value").write.parquet(
        os.path.join(out_dir, "bad_messages"))
    lines.where(bad).drop("event_time").write.parquet(os.path.join(out_dir, "bad_lines"))

    both = messages.where(good).select(
        *READING, F.struct("partition", "offset").alias("record"), F.lit(None).cast("struct<source_file:string,line_no:int>").alias("line")
    ).unionByName(lines.where(good).withColumn("timestamp", F.col("event_time")).select(
        *READING, F.lit(None).cast("struct<partition:int,offset:bigint>").alias("record"), F.struct("source_file", "line_no").alias("line")))
    # Copies of a record or line go first; a reading sent very often is then counted task by task.
    distinct = both.withColumn("city", fold_city(F.col("city"))).distinct()
    readings = distinct.groupBy(*READING).agg(F.count("record").alias("n_messages"), F.count("line").alias("n_lines"))
    path = os.path.join(out_dir, "readings")
    label(readings).select(*READING, "anomaly_type", "is_anomaly", "anomaly_details", "n_messages", "n_lines").write.parquet(path)
    return spark.read.parquet(path)


FOLDED_CITY_SQL = r"""lower(regexp_replace(nfc_normalize(city), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))"""

_VALID = r"""(regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') <> '' AND isfinite(temperature)
    AND event_time IS NOT NULL)"""

CLEAN_READINGS_SQL = f"""WITH {DECODED_MESSAGES_SQL}, {LANDED_TIMED_SQL},
good AS (
    SELECT {FOLDED_CITY_SQL} AS city, event_time, temperature, batch_id, anomaly_type, is_anomaly,
        "partition" || ':' || "offset" AS record, NULL AS line
    FROM (SELECT *, {_VALID} AS valid FROM labelled) WHERE valid
    UNION ALL
    SELECT {FOLDED_CITY_SQL}, event_time, temperature, batch_id, anomaly_type, is_anomaly, NULL, source_file || ':' || line_no
    FROM (SELECT *, {_VALID} AS valid FROM landed) WHERE valid AND regexp_full_match(batch_id, '[0-9]+'))
SELECT city, event_time AS "timestamp", temperature, batch_id, anomaly_type, is_anomaly,
    CASE anomaly_type WHEN 'HIGH_TEMP' THEN 'Very hot: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        WHEN 'LOW_TEMP' THEN 'Very cold: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        ELSE 'Normal reading' END AS anomaly_details,
    count(DISTINCT record) AS n_messages, count(DISTINCT line) AS n_lines
FROM good GROUP BY ALL"""
