"""Health of the message topic and the landing archive: offsets, re-reads, gaps, arrival rates,
lateness, twice-loaded files and rows a windowed stream would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.readings import seconds_between
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, materialise, timed, utc
from sensorwatch.sources import tables

# Offsets of one partition are examined in blocks of this many offsets.
OFFSET_BLOCK = 1_000_000


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range and record-time range."""
    utc(spark)
    return tables.messages(spark, tables_dir).groupBy("partition").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("offset").alias("n_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))


def reread_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset) pairs stored more than once, with their number of copies."""
    return (tables.messages(spark, tables_dir).groupBy("partition", "offset")
            .agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") > 1))


def offset_gaps(spark: SparkSession, tables_dir: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's smallest and largest offset.

    A topic has few partitions, so ordering offsets per partition would use few tasks. Offsets are
    instead split into blocks: gaps inside a block come from the next offset within the block, and
    a gap across blocks from the small table of per-block first and last offsets.
    """
    offsets = tables.messages(spark, tables_dir).select("partition", "offset").distinct() \
        .withColumn("blk", F.floor(F.col("offset") / F.lit(block)))
    w = Window.partitionBy("partition", "blk").orderBy("offset")
    inside = offsets.withColumn("nxt", F.lead("offset").over(w)).where(F.col("nxt") > F.col("offset") + 1) \
        .select("partition", (F.col("offset") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end"))
    ends = offsets.groupBy("partition", "blk").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    wb = Window.partitionBy("partition").orderBy("blk")
    across = ends.withColumn("next_first", F.lead("first").over(wb)) \
        .where(F.col("next_first") > F.col("last") + 1) \
        .select("partition", (F.col("last") + 1).alias("gap_start"), (F.col("next_first") - 1).alias("gap_end"))
    gaps = inside.unionByName(across)
    return gaps.withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)


def ingest_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes per partition and UTC minute of arrival."""
    utc(spark)
    return tables.messages(spark, tables_dir).groupBy(
        "partition", F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("n_bytes"))


def late_arrivals(spark: SparkSession, tables_dir: str, delay: float = 60.0) -> DataFrame:
    """Records that reached the topic more than ``delay`` seconds after their event time."""
    utc(spark)
    rows = timed(spark, tables_dir).withColumn("lag_seconds", seconds_between("kafka_timestamp", "timestamp"))
    return rows.where(F.col("lag_seconds") > delay).select(
        "partition", "offset", "city", "timestamp", "kafka_timestamp", "lag_seconds")


def event_lag_by_hour(spark: SparkSession, tables_dir: str, late_after: float = 60.0) -> DataFrame:
    """Per UTC hour of arrival: records, late and early records, maximum and mean lag."""
    utc(spark)
    rows = timed(spark, tables_dir).where(F.col("timestamp").isNotNull()) \
        .withColumn("lag", seconds_between("kafka_timestamp", "timestamp"))
    return rows.groupBy(F.date_trunc("hour", "kafka_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("lag") > late_after).alias("n_late"),
        F.count_if(F.col("lag") < 0).alias("n_ahead"), F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("avg_lag_seconds"))


def twice_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files in which some line was loaded more than once."""
    per_line = tables.landed(spark, tables_dir).groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("copies").alias("n_rows"), F.max("copies").alias("most"))
    return per_file.where(F.col("most") > 1).select("source_file", "n_lines", "n_rows")


def late_window_drops(spark: SparkSession, tables_dir: str, duration: str = S.WINDOW,
                      delay_seconds: int = 60, trigger_seconds: int = 5,
                      block_triggers: int = 4096) -> DataFrame:
    """Readings a windowed stream would discard because their window had closed on arrival.

    The stream is replayed in record-time order with one micro-batch per ``trigger_seconds`` of
    arrival. A batch's watermark is the greatest event time of all earlier batches minus
    ``delay_seconds``; a reading is dropped when its window ends at or before that watermark. The
    running maximum runs over one row per trigger interval, not over readings, in blocks of
    ``block_triggers`` intervals.
    """
    utc(spark)
    rows = timed(spark, tables_dir).where(F.col("timestamp").isNotNull()).withColumn(
        "trigger", F.floor(F.unix_micros("kafka_timestamp") / F.lit(trigger_seconds * 1_000_000)))
    rows = materialise(spark, rows.select("partition", "offset", "city", "timestamp", "kafka_timestamp", "trigger"),
                       "timed-records")
    per_trigger = rows.groupBy("trigger").agg(F.max("timestamp").alias("max_event")) \
        .withColumn("block", F.floor(F.col("trigger") / F.lit(block_triggers)))
    # Running maximum in two levels: within each block of triggers, then across the block maxima,
    # so no window partition holds more than one block.
    blocks = per_trigger.groupBy("block").agg(F.max("max_event").alias("block_max")).select(
        "block", F.max("block_max").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier_blocks"))
    in_block = Window.partitionBy("block").orderBy("trigger").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_trigger.withColumn("earlier_in_block", F.max("max_event").over(in_block)).join(blocks, "block") \
        .select("trigger", (F.greatest("earlier_in_block", "earlier_blocks")
                            - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"))
    win = F.window("timestamp", duration)
    dropped = rows.join(marks, "trigger").withColumn("w", win) \
        .where(F.col("watermark").isNotNull() & (F.col("w.end") <= F.col("watermark")))
    return dropped.select("partition", "offset", "city", "timestamp", "kafka_timestamp",
                          F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "watermark")


# Reference SQL (DuckDB) for the reports above ---------------------------------------------------

PARTITION_SUMMARY_SQL = """SELECT "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
    min("offset") AS min_offset, max("offset") AS max_offset,
    min("timestamp") AT TIME ZONE 'UTC' AS min_timestamp, max("timestamp") AT TIME ZONE 'UTC' AS max_timestamp
FROM sensor_messages GROUP BY ALL"""

REREAD_RECORDS_SQL = """SELECT "partition", "offset", count(*) AS n_copies FROM sensor_messages
GROUP BY ALL HAVING count(*) > 1"""

OFFSET_GAPS_SQL = """SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS n_missing
FROM (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT "partition", "offset" FROM sensor_messages))
WHERE nxt > "offset" + 1"""

INGEST_RATE_SQL = """SELECT "partition", date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute,
    count(*) AS n_records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes
FROM sensor_messages GROUP BY ALL"""

LATE_ARRIVALS_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT "partition", "offset", city, event_time AS "timestamp", kafka_timestamp,
    (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM timed WHERE (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 > 60"""

EVENT_LAG_SQL = f"""WITH {DECODED_MESSAGES_SQL},
lags AS (SELECT kafka_timestamp, (epoch_us(kafka_timestamp) - epoch_us(event_time)) / 1e6 AS lag
         FROM timed WHERE event_time IS NOT NULL)
SELECT date_trunc('hour', kafka_timestamp) AS hour, count(*) AS n_records,
    count(*) FILTER (WHERE lag > 60) AS n_late, count(*) FILTER (WHERE lag < 0) AS n_ahead,
    max(lag) AS max_lag_seconds, avg(lag) AS avg_lag_seconds
FROM lags GROUP BY ALL"""

TWICE_LOADED_SQL = """SELECT source_file, count(*) AS n_lines, sum(c) AS n_rows FROM (
    SELECT source_file, line_no, count(*) AS c FROM sensor_readings GROUP BY ALL)
GROUP BY source_file HAVING max(c) > 1"""

LATE_WINDOW_DROPS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
arrivals AS (SELECT "partition", "offset", city, event_time, kafka_timestamp,
        floor(epoch_us(kafka_timestamp) / 5000000) AS trig
    FROM timed WHERE event_time IS NOT NULL),
marks AS (SELECT trig, max(max_event) OVER (ORDER BY trig ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL '60 seconds' AS watermark
    FROM (SELECT trig, max(event_time) AS max_event FROM arrivals GROUP BY trig))
SELECT "partition", "offset", city, event_time AS "timestamp", kafka_timestamp,
    time_bucket(INTERVAL '30 seconds', event_time) AS window_start,
    time_bucket(INTERVAL '30 seconds', event_time) + INTERVAL '30 seconds' AS window_end, watermark
FROM arrivals JOIN marks USING (trig)
WHERE time_bucket(INTERVAL '30 seconds', event_time) + INTERVAL '30 seconds' <= watermark"""
