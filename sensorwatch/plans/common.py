"""Inputs shared by the jobs: decoded and labelled messages, parsed landed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.operators.detection import label
from sensorwatch.operators.messages import decode_readings, with_event_time
from sensorwatch.sources import tables

RECORD = ["partition", "offset"]


def decoded(spark: SparkSession, tables_dir: str, keep=RECORD) -> DataFrame:
    """Messages decoded to readings; event time still text."""
    return decode_readings(tables.messages(spark, tables_dir), keep=keep)


def timed(spark: SparkSession, tables_dir: str, keep=RECORD) -> DataFrame:
    """Decoded messages with the event time parsed."""
    return with_event_time(decoded(spark, tables_dir, keep))


def labelled(spark: SparkSession, tables_dir: str, keep=RECORD) -> DataFrame:
    """Decoded, timed and labelled with the default thresholds (no processing time)."""
    return label(timed(spark, tables_dir, keep))


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per topic, partition and offset; copies of a record are identical rows."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def decoded_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings, one per distinct record. Decoding comes first, so the shuffle that
    removes copies moves the small decoded fields rather than the raw payloads. Copies of a
    record are identical rows, so a whole-row ``distinct`` (a hash aggregate, no sort) removes
    them."""
    rows = decode_readings(tables.messages(spark, tables_dir), keep=["topic", *RECORD])
    return rows.distinct().drop("topic")


def labelled_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled readings, one per distinct record."""
    return label(with_event_time(decoded_distinct(spark, tables_dir)))


def landed_timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings with the event time parsed."""
    return with_event_time(tables.landed(spark, tables_dir))


def utc_date(col: str = "timestamp"):
    return F.to_date(F.col(col))


def utc(spark: SparkSession) -> None:
    """Event times carry no offset and are UTC by convention; the jobs read and bucket them in a
    UTC session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Reference SQL (DuckDB) -------------------------------------------------------------------------
# The CTEs below restate the decoding, event-time and verdict rules in DuckDB SQL over the tables
# registered as views; the per-query reference SQL beside each job builds on them.

DECODED_MESSAGES_SQL = r"""
msg_text AS (
    SELECT *, TRY(decode(value)) AS _txt FROM sensor_messages
),
msg_json AS (
    SELECT *, CASE WHEN TRY(json_type(_txt)) = 'OBJECT' THEN TRY(CAST(_txt AS JSON)) END AS _j
    FROM msg_text
),
decoded AS (
    SELECT
        topic, "partition", "offset", value,
        CASE WHEN TRY(json_type(_j, '$.batch_id')) IN ('VARCHAR', 'UBIGINT', 'BIGINT')
             THEN _j ->> '$.batch_id' END AS batch_id,
        CASE WHEN TRY(json_type(_j, '$.city')) = 'VARCHAR' THEN _j ->> '$.city' END AS city,
        CASE WHEN TRY(json_type(_j, '$.temperature')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
             THEN CAST(_j ->> '$.temperature' AS DOUBLE) END AS temperature,
        CASE WHEN TRY(json_type(_j, '$.timestamp')) = 'VARCHAR' THEN _j ->> '$.timestamp' END AS ts_text,
        "timestamp" AT TIME ZONE 'UTC' AS kafka_timestamp
    FROM msg_json
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text,
                 '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time
    FROM decoded
),
labelled AS (
    SELECT *,
        CASE WHEN temperature > 40 THEN 'HIGH_TEMP' WHEN temperature < -30 THEN 'LOW_TEMP'
             ELSE 'NORMAL' END AS anomaly_type,
        coalesce(temperature > 40 OR temperature < -30, false) AS is_anomaly
    FROM timed
),
distinct_labelled AS (
    SELECT * FROM labelled QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)"""

# One-decimal text of a temperature as the descriptions print it.
ONE_DECIMAL_SQL = r"""CASE WHEN isnan({t}) THEN 'NaN' WHEN {t} = 'Infinity'::DOUBLE THEN 'Infinity'
    WHEN {t} = '-Infinity'::DOUBLE THEN '-Infinity' ELSE CAST(round({t}, 1) AS VARCHAR) END"""

LANDED_TIMED_SQL = r"""
landed AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                 '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
        CASE WHEN temperature > 40 THEN 'HIGH_TEMP' WHEN temperature < -30 THEN 'LOW_TEMP'
             ELSE 'NORMAL' END AS anomaly_type,
        coalesce(temperature > 40 OR temperature < -30, false) AS is_anomaly
    FROM sensor_readings
)"""


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Jobs that use their decoded input in two branches (sizes and rows, statistics and rows) would
    otherwise decode the payloads twice, since the branches prune different columns and Spark
    cannot share the work. The written table also survives the loss of executors.
    """
    from sensorwatch.session import run_folder
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
