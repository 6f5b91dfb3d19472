"""Batch detection jobs: decoding steps, verdicts, validation and archive labelling."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.readings import event_time
from sensorwatch.functions.validation import OK, landed_reason, message_reason
from sensorwatch.operators import detection as D
from sensorwatch.operators.messages import (
    decode_readings, encode_readings, with_event_time, with_processing_time,
)
from sensorwatch.plans.common import (
    DECODED_MESSAGES_SQL, LANDED_TIMED_SQL, ONE_DECIMAL_SQL, landed_timed, utc,
)
from sensorwatch.session import run_folder
from sensorwatch.sources import tables
from sensorwatch.streaming.publishing import publish

DECODED = ["batch_id", "city", "temperature", "timestamp", "kafka_timestamp"]
LANDED_LABELLED = ["source_file", "line_no", "batch_id", "city", "temperature", "timestamp",
                   "anomaly_type", "is_anomaly", "anomaly_details"]


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message record as a flat reading; malformed payloads give null fields, never errors."""
    return decode_readings(tables.messages(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings with the event time as a UTC timestamp; bad text becomes null."""
    utc(spark)
    return with_event_time(decode_messages(spark, tables_dir))


def stamp_processing_time(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Decoded, timed readings stamped with the time the batch ran (or the pinned ``at``)."""
    return with_processing_time(parse_event_time(spark, tables_dir), at)


def classify_thresholds(spark: SparkSession, tables_dir: str, low: float = S.LOW_THRESHOLD,
                        high: float = S.HIGH_THRESHOLD) -> DataFrame:
    """Landed readings with their verdict against the ``low``/``high`` thresholds."""
    return D.classify(tables.landed(spark, tables_dir), low=low, high=high)


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.flag(classify_thresholds(spark, tables_dir))


def describe_anomalies(spark: SparkSession, tables_dir: str, unit: str = S.UNIT) -> DataFrame:
    return D.describe(classify_thresholds(spark, tables_dir), unit=unit)


def label_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with parsed event time, verdict, flag and description."""
    utc(spark)
    return D.label(landed_timed(spark, tables_dir)).select(*LANDED_LABELLED)


def anomalies_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.only_anomalies(label_landed(spark, tables_dir))


def write_labelled(labelled: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write labelled rows and anomalies (without the flag) to two Parquet folders."""
    readings_dir, anomalies_dir = os.path.join(out_dir, "readings"), os.path.join(out_dir, "anomalies")
    labelled.write.mode("overwrite").parquet(readings_dir)
    D.only_anomalies(labelled).drop("is_anomaly").write.mode("overwrite").parquet(anomalies_dir)
    return readings_dir, anomalies_dir


def archive_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label the landed archive as a batch job, writing readings and anomalies to separate folders.

    Returns the labelled readings read back from the output.
    """
    out_dir = out_dir or run_folder(spark, "archive")
    labelled = label_landed(spark, tables_dir)
    readings_dir, _ = write_labelled(labelled, out_dir)
    return spark.read.parquet(readings_dir).select(*LANDED_LABELLED)


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded, timed readings re-encoded as keyless JSON messages (six-digit ISO event times)."""
    return encode_readings(parse_event_time(spark, tables_dir))


def publish_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Landed readings as keyless JSON messages in the wire format, event-time text unchanged,
    written to a message folder (a fresh one unless given); returns the folder's messages."""
    folder = folder or run_folder(spark, "published")
    publish(encode_readings(tables.landed(spark, tables_dir)), folder)
    return spark.read.parquet(folder).select("key", "value")


def checked_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with their payload and the reason that makes them unfit, null if none does."""
    utc(spark)
    decoded = decode_readings(tables.messages(spark, tables_dir), keep=["partition", "offset", "value"])
    timed = decoded.withColumn("timestamp_text", F.col("timestamp")).withColumn(
        "timestamp", event_time(F.col("timestamp")))
    return timed.withColumn("reason", message_reason())


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records unfit for detection, each with the first reason that applies, written to the
    ``quarantine`` folder of ``out_dir`` (a fresh one unless given) and read back."""
    return split_messages(spark, tables_dir, out_dir or run_folder(spark, "bad-messages"))[0]


def split_messages(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write quarantined records to a new folder of their own; return (quarantined, valid labelled readings)."""
    checked = checked_messages(spark, tables_dir)
    bad_dir = os.path.join(out_dir, "quarantine")
    checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "kafka_timestamp", "reason", "value").write.parquet(bad_dir)
    good = D.label(checked.where(F.col("reason").isNull()).drop("reason", "timestamp_text", "value"))
    return spark.read.parquet(bad_dir), good


def decode_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic partition and validation outcome ('ok' when valid)."""
    checked = checked_messages(spark, tables_dir)
    return (checked.groupBy("partition", F.coalesce("reason", F.lit(OK)).alias("reason"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with ``event_time`` and the reason that makes them unfit, null if none does."""
    utc(spark)
    landed = tables.landed(spark, tables_dir)
    return landed.withColumn("event_time", event_time(F.col("timestamp"))).withColumn("reason", landed_reason())


def validate_landed_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines unfit for detection, each with the first reason that applies, written to the
    ``quarantine`` folder of ``out_dir`` (a fresh one unless given) and read back."""
    return split_landed(spark, tables_dir, out_dir or run_folder(spark, "bad-lines"))[0]


def split_landed(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write quarantined lines to a new folder of their own; return (quarantined, valid labelled lines)."""
    checked = checked_lines(spark, tables_dir)
    bad_dir = os.path.join(out_dir, "quarantine")
    checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "reason", "batch_id", "city", "temperature", "timestamp",
    ).write.parquet(bad_dir)
    valid = checked.where(F.col("reason").isNull()).withColumn("timestamp", F.col("event_time"))
    return spark.read.parquet(bad_dir), D.label(valid).select(*LANDED_LABELLED)


def unified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from the topic and from landed files in one labelled table, marked by source."""
    utc(spark)
    cols = ["source", "origin", "batch_id", "city", "temperature", "timestamp"]
    msgs = decode_readings(tables.messages(spark, tables_dir), keep=["partition", "offset"]).select(
        F.lit("message").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("origin"),
        "batch_id", "city", "temperature", "timestamp")
    files = tables.landed(spark, tables_dir).select(
        F.lit("file").alias("source"),
        F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string")).alias("origin"),
        "batch_id", "city", "temperature", "timestamp")
    both = with_event_time(msgs.select(*cols).unionByName(files.select(*cols)))
    return D.flag(D.classify(both))


def replay_offset_range(spark: SparkSession, tables_dir: str,
                        ranges: dict[int, tuple[int, int]] | None = None) -> DataFrame:
    """Detection over chosen offsets: ``ranges`` maps partition -> (start inclusive, end exclusive).

    Unnamed partitions are skipped. Without ``ranges`` every stored offset of every partition is
    replayed. The range predicate reaches the Parquet scan, so only matching row groups are read.
    """
    utc(spark)
    msgs = tables.messages(spark, tables_dir)
    if ranges is not None:
        cond = F.lit(False)
        for p, (start, end) in ranges.items():
            cond = cond | ((F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < end))
        msgs = msgs.where(cond)
    labelled = D.label(with_event_time(decode_readings(msgs, keep=["partition", "offset"])))
    return labelled.select("partition", "offset", "kafka_timestamp", "batch_id", "city", "temperature",
                           "timestamp", "anomaly_type", "is_anomaly", "anomaly_details")


def sample_readings(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of labelled readings.

    Each record is kept when a hash of (seed, partition, offset) falls below ``fraction``, so the
    sample does not depend on how the table is split into tasks.
    """
    utc(spark)
    labelled = D.label(with_event_time(decode_readings(tables.messages(spark, tables_dir),
                                                       keep=["partition", "offset"])))
    u = F.pmod(F.xxhash64(F.lit(seed), "partition", "offset"), F.lit(2 ** 53)) / F.lit(float(2 ** 53))
    return labelled.where(u < F.lit(fraction)).select(
        "partition", "offset", "batch_id", "city", "temperature", "timestamp", "anomaly_type", "is_anomaly")


def daily_partitioned_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              dates=None) -> DataFrame:
    """Write labelled readings to an archive partitioned by event date and read it back.

    Only the dates being written are replaced (dynamic partition overwrite), so re-running a day
    leaves the others untouched and a second run gives the same archive. ``dates`` limits the run
    to those event dates. Rows are range-partitioned by (date, record time), so a busy date is
    written by several tasks while each task still writes few files.
    """
    utc(spark)
    out_dir = out_dir or run_folder(spark, "archive-by-date")
    labelled = D.label(with_event_time(decode_readings(tables.messages(spark, tables_dir))))
    rows = labelled.withColumn("event_date", F.to_date("timestamp"))
    if dates is not None:
        rows = rows.where(F.col("event_date").isin(list(dates)))
    (rows.select("event_date", "batch_id", "city", "temperature", "timestamp", "kafka_timestamp",
                 "anomaly_type", "is_anomaly", "anomaly_details")
     .repartitionByRange("event_date", "kafka_timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(out_dir))
    back = spark.read.parquet(out_dir)
    return back.select(F.col("event_date").cast("date"), "batch_id", "city", "temperature", "timestamp",
                       "kafka_timestamp", "anomaly_type", "is_anomaly", "anomaly_details")


# Reference SQL (DuckDB) for the jobs above ------------------------------------------------------

DECODED_READINGS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT batch_id, city, temperature, ts_text AS "timestamp", kafka_timestamp FROM decoded"""

TIMED_READINGS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT batch_id, city, temperature, event_time AS "timestamp", kafka_timestamp FROM timed"""

LANDED_VERDICTS_SQL = """SELECT source_file, line_no, batch_id, city, temperature, "timestamp",
    CASE WHEN temperature > 40 THEN 'HIGH_TEMP' WHEN temperature < -30 THEN 'LOW_TEMP' ELSE 'NORMAL' END
        AS anomaly_type
FROM sensor_readings"""

LANDED_FLAGS_SQL = f"""SELECT *, anomaly_type <> 'NORMAL' AS is_anomaly FROM ({LANDED_VERDICTS_SQL})"""

LANDED_DESCRIPTIONS_SQL = f"""SELECT *,
    CASE anomaly_type WHEN 'HIGH_TEMP' THEN 'Very hot: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        WHEN 'LOW_TEMP' THEN 'Very cold: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        ELSE 'Normal reading' END AS anomaly_details
FROM ({LANDED_VERDICTS_SQL})"""

LANDED_LABELLED_SQL = f"""WITH {LANDED_TIMED_SQL}
SELECT source_file, line_no, batch_id, city, temperature, event_time AS "timestamp", anomaly_type,
    is_anomaly,
    CASE anomaly_type WHEN 'HIGH_TEMP' THEN 'Very hot: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        WHEN 'LOW_TEMP' THEN 'Very cold: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        ELSE 'Normal reading' END AS anomaly_details
FROM landed"""

LANDED_ANOMALIES_SQL = f"""SELECT * FROM ({LANDED_LABELLED_SQL}) WHERE is_anomaly"""

_MESSAGE_REASON = r"""CASE
    WHEN batch_id IS NULL AND city IS NULL AND temperature IS NULL AND ts_text IS NULL THEN 'unparseable'
    WHEN city IS NULL OR regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = ''
        THEN 'missing_city'
    WHEN temperature IS NULL THEN 'missing_temperature'
    WHEN isnan(temperature) OR isinf(temperature) THEN 'bad_temperature'
    WHEN event_time IS NULL THEN 'bad_timestamp' END"""

QUARANTINED_MESSAGES_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT "partition", "offset", kafka_timestamp, reason, value
FROM (SELECT *, {_MESSAGE_REASON} AS reason FROM timed) WHERE reason IS NOT NULL"""

DECODE_OUTCOMES_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT "partition", coalesce({_MESSAGE_REASON}, 'ok') AS reason, count(*) AS n_records
FROM timed GROUP BY ALL"""

QUARANTINED_LINES_SQL = r"""SELECT source_file, line_no, reason, batch_id, city, temperature, "timestamp" FROM (
    SELECT *, CASE
        WHEN city IS NULL OR regexp_replace(city, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') = ''
            THEN 'missing_city'
        WHEN temperature IS NULL THEN 'missing_temperature'
        WHEN isnan(temperature) OR isinf(temperature) THEN 'bad_temperature'
        WHEN NOT coalesce(regexp_full_match("timestamp",
                 '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?'), false)
             OR TRY_CAST("timestamp" AS TIMESTAMPTZ) IS NULL THEN 'bad_timestamp'
        WHEN batch_id IS NULL OR NOT regexp_full_match(batch_id, '[0-9]+') THEN 'bad_batch_id' END AS reason
    FROM sensor_readings) WHERE reason IS NOT NULL"""

UNIFIED_READINGS_SQL = f"""WITH {DECODED_MESSAGES_SQL}, {LANDED_TIMED_SQL}
SELECT 'message' AS source, CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS origin,
    batch_id, city, temperature, event_time AS "timestamp", anomaly_type, is_anomaly FROM labelled
UNION ALL
SELECT 'file', source_file || ':' || CAST(line_no AS VARCHAR), batch_id, city, temperature, event_time,
    anomaly_type, is_anomaly FROM landed"""

REPLAYED_RECORDS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT "partition", "offset", kafka_timestamp, batch_id, city, temperature, event_time AS "timestamp",
    anomaly_type, is_anomaly,
    CASE anomaly_type WHEN 'HIGH_TEMP' THEN 'Very hot: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        WHEN 'LOW_TEMP' THEN 'Very cold: ' || {ONE_DECIMAL_SQL.format(t='temperature')} || '°C'
        ELSE 'Normal reading' END AS anomaly_details
FROM labelled"""
