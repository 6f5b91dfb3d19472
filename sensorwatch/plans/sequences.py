"""Per-city sequence reports in event-time order: streaks, rolling means, gaps, transitions and
anomaly sessions. All use the balanced sequence operators, never one task per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.readings import seconds_between
from sensorwatch.operators.sequence import (
    CHUNK, HOME, chunk_window, previous_values, sequence_positions, with_lookback,
)
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, labelled, labelled_distinct, materialise, utc

ORDER = ["timestamp", "kafka_timestamp", "partition", "offset"]
# Rows of one city are numbered in pieces of event time holding at most about this many rows.
ROWS_PER_PIECE = 2_000_000
CHUNK_ROWS = 1_000_000


def piece_seconds(rows: DataFrame, target: int = ROWS_PER_PIECE) -> int:
    """Width in seconds of the event-time pieces: an hour, narrowed until the busiest city-hour
    would hold about ``target`` rows. One small aggregate, read before planning the job."""
    per_hour = rows.groupBy("city", F.floor(F.unix_seconds("timestamp") / F.lit(3600))).count()
    peak = per_hour.agg(F.max("count")).first()[0] or 1
    return 3600 if peak <= target else max(1, int(3600 * target / peak))


def _bucket(seconds: int):
    return F.floor(F.unix_seconds(F.col("timestamp")) / F.lit(seconds))


def _ordered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_distinct(spark, tables_dir).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    return materialise(spark, rows.drop("batch_id"), "ordered-readings")


def anomaly_streaks(spark: SparkSession, tables_dir: str, min_length: int = 3,
                    bucket_seconds: int | None = None) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive anomalous readings per city.

    Consecutive anomalies share ``position - anomalies so far``, so a streak is a plain group.
    """
    utc(spark)
    readings = _ordered_readings(spark, tables_dir)
    rows = sequence_positions(readings, ["city"], ORDER, _bucket(bucket_seconds or piece_seconds(readings)),
                              counts=["is_anomaly"])
    runs = rows.where("is_anomaly").groupBy("city", (F.col("_pos") - F.col("_cum_is_anomaly")).alias("g")).agg(
        F.min("timestamp").alias("streak_start"), F.max("timestamp").alias("streak_end"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("anomaly_type") == S.HIGH_TEMP).alias("n_high"))
    return runs.where(F.col("n_readings") >= min_length).select(
        "city", "streak_start", "streak_end", "n_readings", "n_high")


def rolling_city_mean(spark: SparkSession, tables_dir: str, length: int = 12,
                      bucket_seconds: int | None = None, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Per reading, the mean temperature of its city's last ``length`` readings up to it."""
    utc(spark)
    readings = _ordered_readings(spark, tables_dir)
    rows = sequence_positions(readings, ["city"], ORDER, _bucket(bucket_seconds or piece_seconds(readings)))
    staged = with_lookback(rows, length - 1, chunk)
    frame = chunk_window(["city"]).rowsBetween(-(length - 1), 0)
    out = (staged.withColumn("rolling_avg", F.avg("temperature").over(frame))
           .withColumn("n_window", F.count(F.lit(1)).over(frame).cast("int"))
           .where(F.col(CHUNK) == F.col(HOME)))
    return out.select("partition", "offset", "city", "timestamp", "temperature", "rolling_avg", "n_window")


def city_reporting_gaps(spark: SparkSession, tables_dir: str, gap: float = 3600.0,
                        bucket_seconds: int | None = None, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Consecutive readings of a city more than ``gap`` seconds apart in event time."""
    utc(spark)
    readings = _ordered_readings(spark, tables_dir)
    rows = previous_values(readings, ["city"], ORDER, _bucket(bucket_seconds or piece_seconds(readings)),
                           ["timestamp"], chunk)
    rows = rows.withColumn("gap_seconds", seconds_between("timestamp", "prev_timestamp"))
    return rows.where(F.col("gap_seconds") > gap).select(
        "city", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), "gap_seconds")


def anomaly_transitions(spark: SparkSession, tables_dir: str, bucket_seconds: int | None = None,
                        chunk: int = CHUNK_ROWS) -> DataFrame:
    """Per city, how often consecutive readings change verdict, by (from, to) pair."""
    utc(spark)
    readings = _ordered_readings(spark, tables_dir)
    rows = previous_values(readings, ["city"], ORDER, _bucket(bucket_seconds or piece_seconds(readings)),
                           ["anomaly_type"], chunk)
    changes = rows.where(F.col("prev_anomaly_type").isNotNull()
                         & (F.col("prev_anomaly_type") != F.col("anomaly_type")))
    return changes.groupBy("city", F.col("prev_anomaly_type").alias("from_type"),
                           F.col("anomaly_type").alias("to_type")).agg(F.count(F.lit(1)).alias("n_transitions"))


def anomaly_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 120,
                     bucket_seconds: int | None = None, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Episodes of anomalies per city, split where consecutive anomalies are more than
    ``gap_seconds`` apart; a session ends ``gap_seconds`` after its last anomaly."""
    utc(spark)
    rows = labelled(spark, tables_dir).where(
        F.col("is_anomaly") & F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    rows = materialise(spark, rows.select("city", "temperature", "timestamp", "kafka_timestamp", "partition",
                                          "offset", "anomaly_type"), "anomalies")
    bucket_seconds = bucket_seconds or piece_seconds(rows)
    with_prev = previous_values(rows, ["city"], ORDER, _bucket(bucket_seconds), ["timestamp"], chunk)
    # Copies of a record tie on every order column; the second numbering follows the first.
    # The starts are written once: the second numbering reads them twice (piece sizes and rows),
    # which would otherwise repeat the first numbering's shuffles and sorts.
    starts = with_prev.select(
        "city", "timestamp", "anomaly_type", F.col("_pos").alias("_first_pos"),
        (F.col("prev_timestamp").isNull()
         | (seconds_between("timestamp", "prev_timestamp") > F.lit(float(gap_seconds)))).alias("is_start"))
    starts = materialise(spark, starts, "session-starts")
    numbered = sequence_positions(starts, ["city"], ["_first_pos"], _bucket(bucket_seconds), counts=["is_start"])
    sessions = numbered.groupBy("city", "_cum_is_start").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_if(F.col("anomaly_type") == S.HIGH_TEMP).alias("n_high"))
    return sessions.select("city", "session_start",
                           (F.col("last") + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                           "n_anomalies", "n_high")


# Reference SQL (DuckDB) for the reports above: the same rules with per-city windows -------------

_ORDERED = f"""WITH {DECODED_MESSAGES_SQL},
ordered AS (
    SELECT *, row_number() OVER w AS pos,
        sum(CAST(is_anomaly AS INTEGER)) OVER (w ROWS UNBOUNDED PRECEDING) AS n_anom,
        lag(event_time) OVER w AS prev_time, lag(anomaly_type) OVER w AS prev_type,
        avg(temperature) OVER (w ROWS 11 PRECEDING) AS rolling_avg,
        count(*) OVER (w ROWS 11 PRECEDING) AS n_window
    FROM distinct_labelled WHERE city IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (PARTITION BY city ORDER BY event_time, kafka_timestamp, "partition", "offset")
)"""

STREAKS_SQL = _ORDERED + """
SELECT city, min(event_time) AS streak_start, max(event_time) AS streak_end, count(*) AS n_readings,
    count(*) FILTER (WHERE anomaly_type = 'HIGH_TEMP') AS n_high
FROM ordered WHERE is_anomaly GROUP BY city, pos - n_anom HAVING count(*) >= 3"""

ROLLING_MEAN_SQL = _ORDERED + """
SELECT "partition", "offset", city, event_time AS "timestamp", temperature, rolling_avg,
    CAST(n_window AS INTEGER) AS n_window
FROM ordered"""

REPORTING_GAPS_SQL = _ORDERED + """
SELECT city, prev_time AS gap_start, event_time AS gap_end,
    (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 AS gap_seconds
FROM ordered WHERE (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 > 3600"""

TRANSITIONS_SQL = _ORDERED + """
SELECT city, prev_type AS from_type, anomaly_type AS to_type, count(*) AS n_transitions
FROM ordered WHERE prev_type IS NOT NULL AND prev_type <> anomaly_type GROUP BY ALL"""

SESSIONS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
anomalies AS (
    SELECT *, lag(event_time) OVER (PARTITION BY city ORDER BY event_time) AS prev_time
    FROM labelled WHERE is_anomaly AND city IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL '2 minutes'
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY city ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
    FROM anomalies
)
SELECT city, min(event_time) AS session_start, max(event_time) + INTERVAL '2 minutes' AS session_end,
    count(*) AS n_anomalies, count(*) FILTER (WHERE anomaly_type = 'HIGH_TEMP') AS n_high
FROM numbered GROUP BY city, session"""
