"""Check anomalies of the topic against what stations of the same city measured at about that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.cities import fold_city
from sensorwatch.functions.readings import is_finite
from sensorwatch.operators.detection import label
from sensorwatch.plans.common import (
    DECODED_MESSAGES_SQL, LANDED_TIMED_SQL, RECORD, labelled_distinct, landed_timed, materialise, utc)


def _comparable(rows: DataFrame) -> DataFrame:
    """Readings with a time, a finite temperature and a city, the city folded."""
    rows = rows.where(F.col("timestamp").isNotNull() & is_finite("temperature") & F.col("city").isNotNull())
    return rows.withColumn("city", fold_city(F.col("city"))).where("city <> ''")


def nearby_counts(probes: DataFrame, readings: DataFrame, key: list[str], span_seconds: int) -> DataFrame:
    """For each probe, how many ``readings`` of its city lie within ``span_seconds`` of it (bounds
    included), and how many of those have its verdict.

    Both have city, timestamp and anomaly_type; ``key`` identifies a probe, whose verdict is not
    NORMAL. Nothing is paired. Time is cut into pieces longer than twice the span. Within a city's piece
    a running count of readings is taken at both ends of each probe's span, and the difference is the
    answer; a span that crosses into the next piece also needs the first piece's total. So work grows
    with the rows, not with the pairs, and a busy city is spread over as many tasks as it has pieces.
    """
    span = span_seconds * 1_000_000
    piece = 2 * span + 1_000_000
    at = F.unix_micros("timestamp")

    def pieces(time):
        return F.floor(time / F.lit(piece))

    counted = readings.select("city", at.alias("time"), F.lit(0).alias("edge"), "anomaly_type", *[
        F.lit(None).cast(probes.schema[k].dataType).alias(k) for k in key], F.lit(False).alias("crosses"))
    # Readings at a time come before edge 1 (counted up to its time) of the same time; the lower
    # edge stands one microsecond before the span, so that its first moment counts.
    low, high = at - F.lit(span + 1), at + F.lit(span)
    edges = F.explode(F.array(F.struct(low.alias("time"), F.lit(-1).alias("edge")),
                              F.struct(high.alias("time"), F.lit(1).alias("edge"))))
    asked = probes.select("city", edges.alias("e"), "anomaly_type", *key, (pieces(low) != pieces(high)).alias("crosses")) \
        .select("city", "e.time", "e.edge", "anomaly_type", *key, "crosses")
    rows = counted.unionByName(asked).withColumn("piece", pieces(F.col("time")))

    whole = Window.partitionBy("city", "piece")
    so_far = whole.orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def within(kind):
        """Readings of one kind up to an upper edge, or (negative) up to a lower one."""
        one = F.count_if((F.col("edge") == 0) & kind)
        rest = F.when((F.col("edge") == -1) & F.col("crosses"), one.over(whole)).otherwise(0)
        return rest + F.col("edge") * one.over(so_far)

    same = F.when(F.col("anomaly_type") == S.HIGH_TEMP, within(F.col("anomaly_type") == S.HIGH_TEMP)).otherwise(
        within(F.col("anomaly_type") == S.LOW_TEMP))
    parts = rows.select(*key, "edge", within(F.lit(True)).alias("nearby"), same.alias("agreeing")).where("edge <> 0")
    return parts.groupBy(*key).agg(F.sum("nearby").alias("n_nearby"), F.sum("agreeing").alias("n_agreeing"))


def cross_checked_anomalies(spark: SparkSession, tables_dir: str, span_seconds: int = 300) -> DataFrame:
    """Anomalous messages with the number of station readings of their city within ``span_seconds``,
    and of those that have the same verdict. A real extreme has company, a sensor fault has none."""
    utc(spark)
    anomalies = _comparable(labelled_distinct(spark, tables_dir).where("is_anomaly")).select(
        *RECORD, "city", "timestamp", "temperature", "anomaly_type")
    anomalies = materialise(spark, anomalies, "anomalies")
    lines = landed_timed(spark, tables_dir).dropDuplicates(["source_file", "line_no"])
    stations = _comparable(label(lines)).select("city", "timestamp", "anomaly_type")
    counts = nearby_counts(anomalies, stations, RECORD, span_seconds)
    return anomalies.join(counts, RECORD).select(
        *RECORD, "city", "timestamp", "temperature", "anomaly_type", "n_nearby", "n_agreeing")


_FOLDED_CITY = r"""lower(regexp_replace(nfc_normalize(city), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'))"""

CROSS_CHECKED_SQL = f"""WITH {DECODED_MESSAGES_SQL}, {LANDED_TIMED_SQL},
probes AS (SELECT *, {_FOLDED_CITY} AS c FROM distinct_labelled
    WHERE is_anomaly AND event_time IS NOT NULL AND isfinite(temperature)),
stations AS (SELECT DISTINCT source_file, line_no, {_FOLDED_CITY} AS c, event_time, anomaly_type FROM landed
    WHERE event_time IS NOT NULL AND isfinite(temperature))
SELECT p."partition", p."offset", p.c AS city, p.event_time AS "timestamp", p.temperature, p.anomaly_type,
    count(s.line_no) AS n_nearby, count(s.line_no) FILTER (WHERE s.anomaly_type = p.anomaly_type) AS n_agreeing
FROM probes p LEFT JOIN stations s ON s.c = p.c AND s.event_time BETWEEN p.event_time - INTERVAL '5 minutes'
    AND p.event_time + INTERVAL '5 minutes'
WHERE p.c <> '' GROUP BY ALL"""
