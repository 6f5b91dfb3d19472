"""Batch reports over the stored message history: counts, windows, extremes, current status."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.cities import fold_city
from sensorwatch.functions.readings import is_finite
from sensorwatch.operators.messages import decode_readings
from sensorwatch.operators.windows import window_stats as _window_stats
from sensorwatch.functions.readings import event_time
from sensorwatch.plans.common import (
    DECODED_MESSAGES_SQL, decoded, labelled, labelled_distinct, landed_timed, timed, utc,
)
from sensorwatch.sources import tables


def anomaly_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per exact city text and verdict over the whole history."""
    utc(spark)
    return labelled(spark, tables_dir).groupBy("city", "anomaly_type").agg(
        F.count(F.lit(1)).alias("n_readings"))


def daily_anomaly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day and city: readings, anomalies and their share."""
    utc(spark)
    rows = labelled(spark, tables_dir).where(F.col("timestamp").isNotNull())
    out = rows.groupBy(F.to_date("timestamp").alias("day"), "city").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_if("is_anomaly").alias("n_anomalies"))
    return out.withColumn("anomaly_share", F.col("n_anomalies") / F.col("n_readings"))


def window_stats(spark: SparkSession, tables_dir: str, duration: str = S.WINDOW,
                 keys=("city",)) -> DataFrame:
    """Per city and tumbling event-time window over the stored history, open windows included."""
    utc(spark)
    return _window_stats(labelled(spark, tables_dir), duration, keys)


def hourly_city_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_stats(spark, tables_dir, "1 hour")


def sliding_window_stats(spark: SparkSession, tables_dir: str, duration: str = "5 minutes",
                         slide: str = "1 minute") -> DataFrame:
    """Per city, event-time windows of ``duration`` sliding every ``slide``.

    Readings are summed up over the pieces that windows consist of, and only these sums are copied into
    every window that holds them.
    """
    utc(spark)
    piece = math.gcd(*[pd.Timedelta(length) // pd.Timedelta(microseconds=1) for length in (duration, slide)])
    pieces = labelled(spark, tables_dir).where(F.col("timestamp").isNotNull()).groupBy(
        F.window("timestamp", f"{piece} microseconds")["start"].alias("start"), "city").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("anomalies"),
        F.count("temperature").alias("measured"), F.sum("temperature").alias("total"))
    out = pieces.groupBy(F.window("start", duration, slide).alias("w"), "city").agg(
        F.sum("n").alias("n_readings"), F.sum("anomalies").alias("n_anomalies"),
        F.try_divide(F.sum("total"), F.sum("measured")).alias("avg_temperature"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city",
                      "n_readings", "n_anomalies", "avg_temperature")


def daily_city_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day and city (NFC, trimmed, case kept): lowest and highest finite temperature
    of the landed archive.

    Aggregates per raw spelling first, folds only the distinct spellings in Python, then merges.
    """
    utc(spark)
    rows = landed_timed(spark, tables_dir).where(
        F.col("timestamp").isNotNull() & F.col("city").isNotNull() & is_finite("temperature"))
    per_spelling = rows.groupBy(F.to_date("timestamp").alias("day"), F.col("city").alias("raw")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("lo"), F.max("temperature").alias("hi"))
    return (per_spelling.withColumn("city", fold_city(F.col("raw"), lower=False))
            .groupBy("day", "city").agg(F.sum("n").alias("n_readings"),
                                        F.min("lo").alias("min_temperature"),
                                        F.max("hi").alias("max_temperature")))


def dedupe_resent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct reading (batch_id, city, temperature, event-time text), with its
    earliest record time and number of copies. Grouping treats nulls alike and NaN alike."""
    rows = decoded(spark, tables_dir, keep=[])
    rows = rows.where(F.col("batch_id").isNotNull() | F.col("city").isNotNull()
                      | F.col("temperature").isNotNull() | F.col("timestamp").isNotNull())
    return rows.groupBy("batch_id", "city", "temperature", "timestamp").agg(
        F.min("kafka_timestamp").alias("first_kafka_timestamp"), F.count(F.lit(1)).alias("n_records"))


def top_extremes_per_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hottest distinct readings per city; rank = 1 + distinct readings strictly hotter.

    Copies are removed only after a cut to each city's ``k`` hottest temperatures: a reading of
    rank at most ``k`` has fewer than ``k`` hotter distinct readings, so fewer than ``k`` hotter
    temperatures, and its copies all pass ``dense_rank() <= k``. Spark applies both cuts inside
    every task before the shuffle (window group limits), so neither the copy removal nor a busy
    city moves more than a few rows per task.
    """
    utc(spark)
    w = Window.partitionBy("city").orderBy(F.col("temperature").desc())
    rows = decoded(spark, tables_dir, keep=[]).where(F.col("city").isNotNull() & is_finite("temperature"))
    hottest = rows.withColumn("_d", F.dense_rank().over(w)).where(F.col("_d") <= k)
    rows = hottest.select("city", "temperature", F.col("timestamp").alias("ts_text"), "batch_id").distinct()
    ranked = rows.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int"), "temperature",
                         event_time(F.col("ts_text")).alias("timestamp"), "batch_id")


def latest_reading_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's most recent reading by event time (ties: record time, partition, offset).

    A max over a struct is a partial aggregate, so no city needs all its rows in one task.
    """
    utc(spark)
    rows = labelled(spark, tables_dir).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    best = F.max(F.struct("timestamp", "kafka_timestamp", "partition", "offset", "temperature",
                          "anomaly_type", "batch_id")).alias("r")
    return rows.groupBy("city").agg(best).select(
        "city", "r.timestamp", "r.kafka_timestamp", "r.temperature", "r.anomaly_type", "r.batch_id")


def round_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sampling round (UTC event hour and batch_id text): cities reporting and readings."""
    utc(spark)
    rows = timed(spark, tables_dir).where(F.col("batch_id").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "batch_id").agg(
        F.count_distinct("city").alias("n_cities"), F.count(F.lit(1)).alias("n_readings"))


def temperature_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, readings in one-degree bins [floor(t), floor(t) + 1)."""
    rows = decoded(spark, tables_dir, keep=[]).where(F.col("city").isNotNull() & is_finite("temperature"))
    return rows.groupBy("city", F.floor("temperature").cast("double").alias("bin_low")).agg(
        F.count(F.lit(1)).alias("n_readings"))


def first_anomaly_per_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC event hour: the first anomaly and how many anomalies the hour had."""
    utc(spark)
    rows = labelled_distinct(spark, tables_dir).where(
        F.col("is_anomaly") & F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    first = F.min(F.struct("timestamp", "kafka_timestamp", "partition", "offset", "temperature",
                           "anomaly_type")).alias("f")
    out = rows.groupBy("city", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        first, F.count(F.lit(1)).alias("n_anomalies"))
    return out.select("city", "hour_start", "f.timestamp", "f.temperature", "f.anomaly_type", "n_anomalies")


def top_anomalous_cities_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per UTC event date, the ``k`` cities with most anomalies (ties by city code points)."""
    utc(spark)
    rows = labelled_distinct(spark, tables_dir).where(
        F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    per_city = rows.groupBy(F.to_date("timestamp").alias("event_date"), "city").agg(
        F.count_if("is_anomaly").alias("n_anomalies"), F.count(F.lit(1)).alias("n_readings"))
    w = Window.partitionBy("event_date").orderBy(F.col("n_anomalies").desc(),
                                                 F.col("city").cast("binary").asc())
    ranked = per_city.where(F.col("n_anomalies") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "event_date", F.col("rank").cast("int"), "city", "n_anomalies", "n_readings")


def _spelling_counts(spark: SparkSession, tables_dir: str, distinct: bool) -> DataFrame:
    rows = labelled_distinct(spark, tables_dir) if distinct else decoded(spark, tables_dir, keep=[])
    if not distinct:
        from sensorwatch.operators.detection import classify
        rows = classify(rows)
    return rows.groupBy(F.col("city").alias("raw")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("anomaly_type") == S.HIGH_TEMP).alias("hi"),
        F.count_if(F.col("anomaly_type") == S.LOW_TEMP).alias("lo"))


def normalised_city_anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and anomalies per folded city (NFC, trimmed, lower-cased), one record each.

    Counts are taken per raw spelling first; only distinct spellings pass through Python.
    """
    per_raw = _spelling_counts(spark, tables_dir, distinct=True)
    folded = per_raw.withColumn("city_norm", fold_city(F.col("raw")))
    folded = folded.withColumn("city_norm", F.when(F.col("city_norm") != "", F.col("city_norm")))
    return folded.groupBy("city_norm").agg(
        F.sum("n").alias("n_readings"), F.sum("hi").alias("n_high"), F.sum("lo").alias("n_low"),
        F.count("raw").alias("n_spellings"))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city texts whose folded form is sent in at least two spellings."""
    rows = decoded(spark, tables_dir, keep=[]).where(F.col("city").isNotNull())
    per_raw = rows.groupBy(F.col("city").alias("city_raw")).agg(F.count(F.lit(1)).alias("n_readings"))
    folded = per_raw.withColumn("city_norm", fold_city(F.col("city_raw")))
    w = Window.partitionBy("city_norm")
    return (folded.withColumn("n_spellings", F.count(F.lit(1)).over(w))
            .where(F.col("n_spellings") >= 2).select("city_norm", "city_raw", "n_readings"))


# Reference SQL (DuckDB) for the reports above ---------------------------------------------------

CITY_VERDICT_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, anomaly_type, count(*) AS n_readings FROM labelled GROUP BY ALL"""

DAILY_ANOMALY_SHARE_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT CAST(event_time AS DATE) AS day, city, count(*) AS n_readings,
    count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
    count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_share
FROM labelled WHERE event_time IS NOT NULL GROUP BY ALL"""

_WINDOW_SQL = """WITH {ctes}
SELECT time_bucket(INTERVAL '{width}', event_time) AS window_start,
    time_bucket(INTERVAL '{width}', event_time) + INTERVAL '{width}' AS window_end, city,
    count(*) AS n_readings, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
    min(temperature) AS min_temperature, max(temperature) AS max_temperature,
    avg(temperature) AS avg_temperature
FROM labelled WHERE event_time IS NOT NULL GROUP BY ALL"""

WINDOW_STATS_SQL = _WINDOW_SQL.format(ctes=DECODED_MESSAGES_SQL, width="30 seconds")
HOURLY_CITY_STATS_SQL = _WINDOW_SQL.format(ctes=DECODED_MESSAGES_SQL, width="1 hour")

SLIDING_WINDOW_STATS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
starts AS (
    SELECT *, unnest(generate_series(0, 4)) AS k FROM labelled WHERE event_time IS NOT NULL
)
SELECT time_bucket(INTERVAL '1 minute', event_time) - k * INTERVAL '1 minute' AS window_start,
    time_bucket(INTERVAL '1 minute', event_time) - k * INTERVAL '1 minute' + INTERVAL '5 minutes'
        AS window_end, city,
    count(*) AS n_readings, count(*) FILTER (WHERE is_anomaly) AS n_anomalies,
    avg(temperature) AS avg_temperature
FROM starts GROUP BY ALL"""

DISTINCT_READINGS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT batch_id, city, temperature, ts_text AS "timestamp", min(kafka_timestamp) AS first_kafka_timestamp,
    count(*) AS n_records
FROM decoded
WHERE batch_id IS NOT NULL OR city IS NOT NULL OR temperature IS NOT NULL OR ts_text IS NOT NULL
GROUP BY ALL"""

LATEST_READING_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, event_time AS "timestamp", kafka_timestamp, temperature, anomaly_type, batch_id
FROM labelled WHERE city IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city
    ORDER BY event_time DESC, kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1"""

ROUND_COMPLETENESS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT date_trunc('hour', event_time) AS hour, batch_id, count(DISTINCT city) AS n_cities,
    count(*) AS n_readings
FROM timed WHERE batch_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""

TEMPERATURE_HISTOGRAM_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, CAST(floor(temperature) AS DOUBLE) AS bin_low, count(*) AS n_readings
FROM decoded WHERE city IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND NOT isinf(temperature)
GROUP BY ALL"""

FIRST_ANOMALY_PER_HOUR_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT city, hour_start, event_time AS "timestamp", temperature, anomaly_type, n_anomalies FROM (
    SELECT *, date_trunc('hour', event_time) AS hour_start,
        count(*) OVER (PARTITION BY city, date_trunc('hour', event_time)) AS n_anomalies,
        row_number() OVER (PARTITION BY city, date_trunc('hour', event_time)
            ORDER BY event_time, kafka_timestamp, "partition", "offset") AS rn
    FROM distinct_labelled WHERE is_anomaly AND city IS NOT NULL AND event_time IS NOT NULL)
WHERE rn = 1"""

TOP_ANOMALOUS_CITIES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
per_city AS (
    SELECT CAST(event_time AS DATE) AS event_date, city,
        count(*) FILTER (WHERE is_anomaly) AS n_anomalies, count(*) AS n_readings
    FROM distinct_labelled WHERE city IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT event_date, rank, city, n_anomalies, n_readings FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY event_date
        ORDER BY n_anomalies DESC, encode(city)) AS INTEGER) AS rank
    FROM per_city WHERE n_anomalies > 0)
WHERE rank <= 10"""

TOP_EXTREMES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
readings AS (
    SELECT batch_id, city, temperature, ts_text FROM decoded
    WHERE city IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
    GROUP BY ALL
)
SELECT city, rank, temperature,
    CASE WHEN regexp_full_match(ts_text,
             '\\d{{4}}-\\d{{2}}-\\d{{2}}(T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?)?')
         THEN TRY_CAST(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS "timestamp",
    batch_id
FROM (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY temperature DESC) AS INTEGER) AS rank FROM readings)
WHERE rank <= 10"""
