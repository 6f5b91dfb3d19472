"""Streaming jobs run over a stored message dump or landing folder until it is drained.

Each function replays the stored records through the same streaming job that runs against the
live topic, with an available-now trigger, and returns what the job's sink committed. Outputs and
checkpoints go to a fresh folder under the session's checkpoint root unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.readings import payload
from sensorwatch.operators.detection import detect, label
from sensorwatch.operators.messages import with_event_time
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, utc
from sensorwatch.plans.history import LATEST_READING_SQL
from sensorwatch.session import run_folder
from sensorwatch.sources.landing import read_landing
from sensorwatch.sources.messages import read_message_table
from sensorwatch.sources.tables import stream_table, table_path
from sensorwatch.streaming import jobs, sinks
from sensorwatch.streaming.keyed import read_keyed
from sensorwatch.streaming.publishing import start_publishing

NOW = sinks.AVAILABLE_NOW


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message dump of a tables folder as a stream (every file in the first batch)."""
    return read_message_table(spark, table_path(tables_dir, "sensor_messages"))


def _folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    root = work_dir or run_folder(spark, name)
    return os.path.join(root, "output"), os.path.join(root, "checkpoints")


def detect_and_fan_out(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       console: bool = True, num_rows: int = 20) -> DataFrame:
    """The whole detection job over the stored topic: all readings and anomalies to CSV, a console
    feed; returns the all-readings folder read back."""
    utc(spark)
    out, chk = _folders(spark, "fan-out", work_dir)
    jobs.run_detection(message_stream(spark, tables_dir), out, chk, trigger=NOW, console=console,
                       num_rows=num_rows)
    return sinks.read_csv_output(spark, jobs.output_paths(out, chk)["all_readings"][0], S.ALL_READINGS)


def detection_backfill(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Detection over everything stored, once, writing both CSV folders, then stop."""
    return detect_and_fan_out(spark, tables_dir, work_dir, console=False)


def all_readings_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    utc(spark)
    out, chk = _folders(spark, "all-readings", work_dir)
    jobs.run_detection(message_stream(spark, tables_dir), out, chk, trigger=NOW, console=False,
                       outputs=("all_readings",))
    return sinks.read_csv_output(spark, jobs.output_paths(out, chk)["all_readings"][0], S.ALL_READINGS)


def anomalies_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    utc(spark)
    out, chk = _folders(spark, "anomalies", work_dir)
    jobs.run_detection(message_stream(spark, tables_dir), out, chk, trigger=NOW, console=False,
                       outputs=("anomalies",))
    return sinks.read_csv_output(spark, jobs.output_paths(out, chk)["anomalies"][0], S.ANOMALIES)


def console_monitor(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    num_rows: int = 20) -> DataFrame:
    """The console feed over the stored topic, also captured to Parquet; returns the capture."""
    utc(spark)
    out, _ = _folders(spark, "monitor", work_dir)
    capture = os.path.join(out, "monitor")
    labelled = detect(message_stream(spark, tables_dir))
    jobs.run_all([sinks.monitor(labelled, trigger=NOW, num_rows=num_rows, capture=capture)])
    return spark.read.schema(_monitor_schema()).parquet(capture)


def _monitor_schema():
    from pyspark.sql.types import StructField, StructType, TimestampType
    return StructType([StructField("kafka_timestamp", TimestampType())] + list(S.ALL_READINGS.fields))


def _window_job(spark: SparkSession, tables_dir: str, duration: str, work_dir: str | None) -> DataFrame:
    utc(spark)
    out, chk = _folders(spark, "window-stats", work_dir)
    path, checkpoint = jobs.output_paths(out, chk)["aggregations"]
    labelled = detect(message_stream(spark, tables_dir))
    jobs.run_all([jobs.start_window_stats(labelled, path, checkpoint, duration, trigger=NOW)])
    return spark.read.schema(S.WINDOW_STATS).parquet(path)


def window_stats_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-city 30-second window statistics, each closed window appended once."""
    return _window_job(spark, tables_dir, S.WINDOW, work_dir)


def hourly_window_stats_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return _window_job(spark, tables_dir, "1 hour", work_dir)


def approx_window_median_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Approximate median per city and closed one-hour window."""
    utc(spark)
    out, chk = _folders(spark, "window-median", work_dir)
    labelled = detect(message_stream(spark, tables_dir))
    path = os.path.join(out, "medians")
    jobs.run_all([jobs.start_window_median(labelled, path, os.path.join(chk, "medians"), trigger=NOW)])
    return spark.read.parquet(path).select("window_start", "window_end", "city", "n_readings", "median_approx")


def running_anomaly_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    utc(spark)
    out, chk = _folders(spark, "running-totals", work_dir)
    path = os.path.join(out, "totals")
    labelled = detect(message_stream(spark, tables_dir))
    jobs.run_all([jobs.start_running_totals(labelled, path, os.path.join(chk, "totals"), trigger=NOW)])
    return read_keyed(spark, path).select("city", "anomaly_type", "n_anomalies")


def city_status_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The per-city status table after the stored topic has been merged in."""
    utc(spark)
    out, chk = _folders(spark, "city-status", work_dir)
    table = os.path.join(out, "status")
    labelled = detect(message_stream(spark, tables_dir), keep=("partition", "offset"))
    jobs.run_all([jobs.start_city_status(labelled, table, os.path.join(chk, "status"), trigger=NOW)])
    return read_keyed(spark, table).select(
        "city", "timestamp", "kafka_timestamp", "temperature", "anomaly_type", "batch_id")


def daily_city_stats_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The per-city daily statistics table after the stored topic has been merged in."""
    utc(spark)
    out, chk = _folders(spark, "daily-stats", work_dir)
    table = os.path.join(out, "daily")
    labelled = detect(message_stream(spark, tables_dir), keep=("partition", "offset"))
    jobs.run_all([jobs.start_daily_stats(labelled, table, os.path.join(chk, "daily"), trigger=NOW)])
    return read_keyed(spark, table).select(
        "city", "event_date", "n_readings", "n_anomalies", "min_temperature", "max_temperature")


def dedupe_stream_watermark(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Labelled readings with repeats dropped on the stream within the lateness bound."""
    utc(spark)
    out, chk = _folders(spark, "dedupe", work_dir)
    path = os.path.join(out, "unique")
    labelled = detect(message_stream(spark, tables_dir), keep=("partition", "offset"))
    jobs.run_all([jobs.start_dedupe(labelled, path, os.path.join(chk, "unique"), trigger=NOW)])
    return spark.read.parquet(path)


def publish_anomaly_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Anomaly alert messages written to a message folder; returns the folder's messages."""
    utc(spark)
    out, chk = _folders(spark, "alerts", work_dir)
    path = os.path.join(out, "alerts")
    labelled = detect(message_stream(spark, tables_dir))
    jobs.run_all([jobs.start_alerts(labelled, path, os.path.join(chk, "alerts"), trigger=NOW)])
    return spark.read.parquet(path).select("key", "value")


def publish_readings_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landed readings sent to a message folder as they arrive; returns its messages with their
    decoded fields."""
    out, chk = _folders(spark, "publishing", work_dir)
    path = os.path.join(out, "messages")
    readings = stream_table(spark, table_path(tables_dir, "sensor_readings"), S.LANDED)
    jobs.run_all([start_publishing(readings, os.path.join(chk, "messages"), folder=path, trigger=NOW)])
    return spark.read.schema("key binary, value binary").parquet(path).select(
        "key", "value", F.inline(F.array(payload("value"))))


def processing_latency(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Send-to-detection delay of the two CSV outputs per minute of processing."""
    utc(spark)
    out, chk = _folders(spark, "latency", work_dir)
    outputs = jobs.start_detection(message_stream(spark, tables_dir), out, chk, trigger=NOW, console=False)
    jobs.run_all(outputs)
    return jobs.read_delays(spark, outputs)


def ingest_messages(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Raw records (value, timestamp) delivered by the message source, drained into a folder."""
    utc(spark)
    out, chk = _folders(spark, "ingest", work_dir)
    path = os.path.join(out, "raw")
    raw = message_stream(spark, tables_dir).select("value", "timestamp")
    jobs.run_all([sinks.write_parquet(raw, path, os.path.join(chk, "raw"), trigger=NOW)])
    return spark.read.parquet(path).select("value", "timestamp")


LANDED_COLUMNS = ["source_file", "line_no", "batch_id", "city", "temperature", "timestamp",
                  "anomaly_type", "is_anomaly", "anomaly_details"]


def landing_stream(spark: SparkSession, landing_dir: str, work_dir: str | None = None, skip_dirs: int = 0,
                   trigger: str | None = NOW, max_files_per_trigger: int | None = None,
                   packed: bool = False) -> DataFrame:
    """Stream a landing folder of JSON-lines files, plain or ``packed`` (see ``read_landing``): label each line, append readings and anomalies
    to Parquet folders with their own checkpoints; returns the readings folder read back."""
    utc(spark)
    out, chk = _folders(spark, "landing", work_dir)
    lines = read_landing(spark, landing_dir, max_files_per_trigger=max_files_per_trigger, skip_dirs=skip_dirs,
                         packed=packed)
    labelled = label(with_event_time(lines)).select(*LANDED_COLUMNS)
    readings, anomalies = os.path.join(out, "readings"), os.path.join(out, "anomalies")
    jobs.run_all([
        sinks.write_parquet(labelled, readings, os.path.join(chk, "readings"), trigger),
        sinks.write_parquet(labelled.where("is_anomaly").drop("is_anomaly"), anomalies,
                            os.path.join(chk, "anomalies"), trigger),
    ])
    return spark.read.parquet(readings).select(*LANDED_COLUMNS)


# Reference SQL (DuckDB) for the drained streams above ------------------------------------------

_CLOSED_WINDOWS = """WITH {ctes}
SELECT * FROM (
    SELECT time_bucket(INTERVAL '{width}', event_time) AS window_start,
        time_bucket(INTERVAL '{width}', event_time) + INTERVAL '{width}' AS window_end, city,
        count(*) AS n_readings, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
        min(temperature) AS min_temperature, max(temperature) AS max_temperature,
        avg(temperature) AS avg_temperature
    FROM labelled WHERE event_time IS NOT NULL GROUP BY ALL)
WHERE window_end <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL '1 minute' FROM timed)"""

CLOSED_WINDOW_STATS_SQL = _CLOSED_WINDOWS.format(ctes=DECODED_MESSAGES_SQL, width="30 seconds")
CLOSED_HOURLY_STATS_SQL = _CLOSED_WINDOWS.format(ctes=DECODED_MESSAGES_SQL, width="1 hour")

RUNNING_TOTALS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, anomaly_type, count(*) AS n_anomalies FROM labelled WHERE is_anomaly GROUP BY ALL"""

CITY_STATUS_SQL = LATEST_READING_SQL

DAILY_STATS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, CAST(event_time AS DATE) AS event_date, count(*) AS n_readings,
    count(*) FILTER (WHERE is_anomaly) AS n_anomalies, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature
FROM distinct_labelled WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

RAW_RECORDS_SQL = """SELECT value, "timestamp" AT TIME ZONE 'UTC' AS "timestamp" FROM sensor_messages"""
