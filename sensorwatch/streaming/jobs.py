"""Restartable streaming jobs built from the operators and sinks.

Every output has its own checkpoint under ``checkpoint_dir``; restarting a job on the same folders
continues each output where it stopped. City status, daily statistics and running totals are keyed
tables (see ``keyed``), to which a batch replayed after a failure applies once.
"""

from __future__ import annotations

import os
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorwatch import schema as S
from sensorwatch.operators.detection import detect
from sensorwatch.operators.messages import encode_readings
from sensorwatch.operators.windows import window_stats
from sensorwatch.streaming import sinks
from sensorwatch.streaming.keyed import KeyedTable, joined_ranges, not_seen, offset_ranges
from sensorwatch.streaming.publishing import start_messages


def run_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for all queries. If one fails, stop the others and raise its error."""
    queries = list(queries)
    try:
        while True:
            active = 0
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
                if q.isActive:
                    active += 1
            if not active:
                return
            time.sleep(poll_seconds)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def output_paths(output_dir: str, checkpoint_dir: str) -> dict[str, tuple[str, str]]:
    """(output folder, checkpoint folder) of each output of the detection job."""
    return {
        "all_readings": (os.path.join(output_dir, "normal_data"), os.path.join(checkpoint_dir, "normal_data")),
        "anomalies": (os.path.join(output_dir, "anomalies"), os.path.join(checkpoint_dir, "anomalies")),
        "aggregations": (os.path.join(output_dir, "aggregations"), os.path.join(checkpoint_dir, "aggregations")),
    }


def start_detection(messages: DataFrame, output_dir: str, checkpoint_dir: str,
                    trigger: str | None = S.TRIGGER, low: float = S.LOW_THRESHOLD,
                    high: float = S.HIGH_THRESHOLD, console: bool = True, num_rows: int = 20,
                    outputs: Sequence[str] = ("all_readings", "anomalies")) -> list[StreamingQuery]:
    """Start the detection fan-out: all readings and anomalies to CSV folders, and a console feed.

    The three are independent queries over one labelled stream, each committing exactly once to
    its own sink. The console keeps no checkpoint. If one can't start, those already running stop.
    """
    labelled = detect(messages, low, high)
    paths = output_paths(output_dir, checkpoint_dir)
    started = []
    try:
        if "all_readings" in outputs:
            out, chk = paths["all_readings"]
            started.append(sinks.write_readings(with_delays(labelled, "all_readings"), out, chk, trigger))
        if "anomalies" in outputs:
            out, chk = paths["anomalies"]
            started.append(sinks.write_anomalies(with_delays(labelled.where("is_anomaly"), "anomalies"), out, chk, trigger))
        if console:
            started.append(sinks.monitor(labelled, trigger=trigger, num_rows=num_rows))
    except BaseException:
        for query in started:
            query.stop()
        raise
    return started


def run_detection(messages: DataFrame, output_dir: str, checkpoint_dir: str, **kwargs) -> None:
    """Start the fan-out and wait; any failed output stops the rest and raises."""
    run_all(start_detection(messages, output_dir, checkpoint_dir, **kwargs))


def start_window_stats(labelled: DataFrame, path: str, checkpoint: str, duration: str = S.WINDOW,
                       delay: str = S.LATENESS, trigger: str | None = S.TRIGGER,
                       keys: Sequence[str] = ("city",)) -> StreamingQuery:
    """Per-key event-time window statistics with a lateness bound, each window appended once,
    when the watermark passes its end. State is kept per open window only."""
    timed = labelled.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    return sinks.write_parquet(window_stats(timed, duration, keys), path, checkpoint, trigger)


def start_window_median(labelled: DataFrame, path: str, checkpoint: str, duration: str = "1 hour",
                        delay: str = S.LATENESS, trigger: str | None = S.TRIGGER,
                        accuracy: int = 10000) -> StreamingQuery:
    """Approximate median temperature per city and closed window, from mergeable sketches."""
    from sensorwatch.functions.readings import is_finite
    rows = labelled.where(F.col("timestamp").isNotNull() & is_finite("temperature")) \
        .withWatermark("timestamp", delay)
    agg = rows.groupBy(F.window("timestamp", duration).alias("w"), "city").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("temperature", 0.5, accuracy).alias("median_approx"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "city",
                     "n_readings", "median_approx")
    return sinks.write_parquet(out, path, checkpoint, trigger)


def start_running_totals(labelled: DataFrame, table: str, checkpoint: str,
                         trigger: str | None = S.TRIGGER) -> StreamingQuery:
    """Running anomaly totals per city and kind, kept current in a keyed table. Each trigger emits the
    totals that changed; totals only rise, so the greatest of a key is its current one."""
    totals = labelled.where("is_anomaly").groupBy("city", "anomaly_type").agg(
        F.count(F.lit(1)).alias("n_anomalies"))
    store = KeyedTable(table, lambda changes: changes.groupBy("part", "city", "anomaly_type").agg(
        F.max("n_anomalies").alias("n_anomalies")))

    def keep(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch.withColumn("part", F.lit("all")), batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
    return sinks.with_trigger(writer, trigger).start()


# Keyed tables ---------------------------------------------------------------------------------

STATUS_FIELDS = ["timestamp", "kafka_timestamp", "partition", "offset", "temperature", "anomaly_type", "batch_id"]


def start_city_status(labelled: DataFrame, table: str, checkpoint: str,
                      trigger: str | None = S.TRIGGER) -> StreamingQuery:
    """Keep a per-city status table: each micro-batch's newest reading per city is merged in, and
    a city's row is replaced only by a reading that is newer (event time, then record time,
    partition, offset). Late readings never overwrite newer ones."""
    rows = labelled.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())

    def newest(changes: DataFrame) -> DataFrame:
        return changes.groupBy("part", "city").agg(F.max(F.struct(*STATUS_FIELDS)).alias("r")).select("part", "city", "r.*")

    store = KeyedTable(table, newest)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(newest(batch.withColumn("part", F.lit("all"))), batch_id)

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return sinks.with_trigger(writer, trigger).start()


def start_daily_stats(labelled: DataFrame, table: str, checkpoint: str,
                      trigger: str | None = S.TRIGGER) -> StreamingQuery:
    """Keep a per-city, per-day statistics table current. A batch rewrites only the days it touches.

    Records delivered again are not counted twice. What has been merged is kept as ranges of
    offsets per partition, so that memory of it grows with the gaps, not with the records."""

    def combined(changes: DataFrame) -> DataFrame:
        return changes.groupBy("part", "city", "event_date").agg(
            F.sum("n_readings").alias("n_readings"), F.sum("n_anomalies").alias("n_anomalies"),
            F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature"))

    store = KeyedTable(table, combined)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Kept for this batch, since its payloads would be decoded again for every use.
        rows = batch.select("partition", "offset", "city", "timestamp", "temperature", "is_anomaly").persist()
        seen = store.seen(batch.sparkSession, batch_id)
        ranges = offset_ranges(rows)
        day = F.to_date("timestamp")
        fresh = not_seen(rows, seen).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
        changes = fresh.groupBy(day.cast("string").alias("part"), "city", day.alias("event_date")).agg(
            F.count(F.lit(1)).alias("n_readings"), F.count_if("is_anomaly").alias("n_anomalies"),
            F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))
        store.apply(changes, batch_id, joined_ranges(ranges if seen is None else ranges.unionByName(seen)))
        rows.unpersist()

    writer = labelled.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return sinks.with_trigger(writer, trigger).start()


def start_dedupe(labelled: DataFrame, path: str, checkpoint: str, delay: str = S.LATENESS,
                 trigger: str | None = S.TRIGGER) -> StreamingQuery:
    """Drop repeated readings (same batch_id, city, temperature and event time) on the stream.

    Copies are sent moments after each other, so state is kept by record time within ``delay``; a
    reading that arrives long after its event time still passes.
    """
    keys = ["batch_id", "city", "temperature", "timestamp"]
    unique = labelled.withWatermark("kafka_timestamp", delay).dropDuplicatesWithinWatermark(keys)
    return sinks.write_parquet(unique, path, checkpoint, trigger)


def anomaly_alerts(labelled: DataFrame) -> DataFrame:
    """Anomalies as keyed messages: key is the city (UTF-8), value a JSON object of the reading,
    its verdict and description."""
    anomalies = labelled.where("is_anomaly")
    return encode_readings(anomalies, key="city", extra=("anomaly_type", "anomaly_details"))


def start_alerts(labelled: DataFrame, path: str, checkpoint: str, trigger: str | None = S.TRIGGER,
                 topic_servers: str | None = None, topic: str = "temperature-alerts") -> StreamingQuery:
    """Publish anomaly alerts to a topic (when ``topic_servers`` is given) or a Parquet folder,
    checkpointed so a restart sends no message twice to the folder."""
    return start_messages(anomaly_alerts(labelled), checkpoint, folder=path, servers=topic_servers,
                          trigger=trigger, topic=topic)


def with_delays(labelled: DataFrame, output: str) -> DataFrame:
    """Measure, inside the output's own query, how long readings took from record time to detection."""
    lag = (F.unix_micros("processing_time") - F.unix_micros("kafka_timestamp")) / F.lit(1e6)
    return labelled.observe(output, F.count(F.lit(1)).alias("n_records"), F.sum(lag).alias("sum_lag"), F.max(lag).alias("max_lag"),
                            F.max(F.unix_micros("processing_time")).alias("at"))


def read_delays(spark: SparkSession, queries: Sequence[StreamingQuery]) -> DataFrame:
    """Delays per output and minute of processing, from what the outputs measured.

    Spark keeps the figures of a query's last ``spark.sql.streaming.numRecentProgressUpdates``
    batches (100), which is eight minutes of five-second triggers; a live dashboard reads them more often.
    """
    measured = [(output, *(figures[name] for name in ("at", "n_records", "sum_lag", "max_lag")))
                for query in queries for progress in query.recentProgress
                for output, figures in progress.observedMetrics.items() if figures["n_records"]]
    rows = spark.createDataFrame([(o, int(at), int(n), float(total), float(most)) for o, at, n, total, most in measured],
                                 "output string, at long, n_records long, sum_lag double, max_lag double")
    return rows.groupBy("output", F.date_trunc("minute", F.timestamp_micros("at")).alias("minute")).agg(
        F.sum("n_records").alias("n_records"), (F.sum("sum_lag") / F.sum("n_records")).alias("avg_latency_seconds"),
        F.max("max_lag").alias("max_latency_seconds"))
