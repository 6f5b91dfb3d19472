"""Cities whose anomalies happen at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions.cities import fold_city
from sensorwatch.plans.clean import FOLDED_CITY_SQL
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, labelled, materialise, utc


def co_anomalous_cities(spark: SparkSession, tables_dir: str, length: str = "10 minutes") -> DataFrame:
    """Pairs of cities with an anomaly of the same kind in the same stretches of event time.

    ``lift`` compares the stretches they share with what chance would give: well above 1 points to shared
    weather or a shared gateway. Spellings of a city count as one, and repeated readings change nothing.
    Only (kind, stretch, city) is paired, so the work depends on the number of cities, not of readings.
    """
    utc(spark)
    rows = labelled(spark, tables_dir, keep=()).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    seen = rows.select("anomaly_type", "city", F.window("timestamp", length)["start"].alias("start")).distinct()
    seen = seen.withColumn("city", fold_city(F.col("city"))).where(F.col("city") != "").distinct()
    seen = materialise(spark, seen, "city-windows")
    n_windows = seen.agg(F.count_distinct("start").alias("n_windows"))

    anomalous = seen.where(F.col("anomaly_type") != S.NORMAL)
    per_city = anomalous.groupBy("anomaly_type", "city").agg(F.count(F.lit(1)).alias("n"))
    first, second = (anomalous.withColumnRenamed("city", name) for name in ("city_a", "city_b"))
    pairs = (first.join(second, ["anomaly_type", "start"]).where(F.col("city_a") < F.col("city_b"))
             .groupBy("anomaly_type", "city_a", "city_b").agg(F.count(F.lit(1)).alias("n_both")))
    for side in ("a", "b"):
        counts = per_city.withColumnsRenamed({"city": f"city_{side}", "n": f"n_{side}"})
        pairs = pairs.join(counts, ["anomaly_type", f"city_{side}"])
    lift = F.col("n_both") * F.col("n_windows") / (F.col("n_a") * F.col("n_b"))
    return pairs.join(F.broadcast(n_windows)).select(
        "anomaly_type", "city_a", "city_b", "n_both", "n_a", "n_b", lift.alias("lift"))


# Reference SQL (DuckDB) -------------------------------------------------------------------------

COINCIDING_ANOMALIES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
seen AS (
    SELECT DISTINCT anomaly_type, {FOLDED_CITY_SQL} AS city, floor(epoch_us(event_time) / 600000000) AS w
    FROM labelled WHERE event_time IS NOT NULL AND {FOLDED_CITY_SQL} <> ''
),
anomalous AS (SELECT *, count(*) OVER (PARTITION BY anomaly_type, city) AS n FROM seen WHERE anomaly_type <> 'NORMAL')
SELECT *, n_both * (SELECT count(DISTINCT w) FROM seen) / (n_a * n_b) AS lift FROM (
    SELECT a.anomaly_type, a.city AS city_a, b.city AS city_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM anomalous a JOIN anomalous b ON a.anomaly_type = b.anomaly_type AND a.w = b.w AND a.city < b.city
    GROUP BY ALL)"""
