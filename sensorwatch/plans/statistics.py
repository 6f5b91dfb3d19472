"""Distribution statistics over the history: percentiles, sketches, outliers, learned thresholds
and iterative fits (three-centre clustering, three-part mixture)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.functions.readings import is_finite
from sensorwatch.operators.messages import decode_readings
from sensorwatch.operators.quantiles import nearest_rank_percentiles
from sensorwatch.plans.common import DECODED_MESSAGES_SQL, decoded, decoded_distinct, materialise, timed, utc
from sensorwatch.session import checkpoint_root
from sensorwatch.sources import tables


def _finite_by_city(spark: SparkSession, tables_dir: str, distinct: bool) -> DataFrame:
    rows = decoded_distinct(spark, tables_dir) if distinct else \
        decode_readings(tables.messages(spark, tables_dir), keep=["partition", "offset"])
    return rows.where(F.col("city").isNotNull() & is_finite("temperature"))


def exact_city_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile per city."""
    rows = _finite_by_city(spark, tables_dir, distinct=True)
    return nearest_rank_percentiles(rows, "city", "temperature", [500, 900, 990], ["p50", "p90", "p99"])


def approx_quantiles_by_city(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles per city from mergeable quantile sketches;
    the rank error is at most n / ``accuracy``."""
    rows = _finite_by_city(spark, tables_dir, distinct=False)
    out = rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("temperature", [0.01, 0.5, 0.99], accuracy).alias("q"))
    return out.select("city", "n_readings", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p99"))


def approx_distinct_cities_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cities per UTC event day (HyperLogLog++), exact reading counts."""
    utc(spark)
    rows = timed(spark, tables_dir, keep=[]).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("city", rsd).alias("n_cities_approx"), F.count(F.lit(1)).alias("n_readings"))


def approx_heavy_cities(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Cities sending at least ``share`` of all readings, with their counts.

    Counting is a partial aggregation (each task keeps one counter per city it sees), and the total
    is a scalar subquery over the per-city counts, so no rows reach the driver.
    """
    rows = decoded(spark, tables_dir, keep=[]).where(F.col("city").isNotNull())
    per_city = rows.groupBy("city").agg(F.count(F.lit(1)).alias("est_readings"))
    total = per_city.select(F.sum("est_readings")).scalar()
    return per_city.where(F.col("est_readings") >= total * F.lit(share)).select("city", "est_readings")


def city_zscore_outliers(spark: SparkSession, tables_dir: str, limit: float = 3.0) -> DataFrame:
    """Readings more than ``limit`` sample standard deviations from their city's mean.

    City statistics are one row per city; the join back lets adaptive execution broadcast them
    when they are small and split a busy city's partition when they are not.
    """
    rows = materialise(spark, _finite_by_city(spark, tables_dir, distinct=True).select(
        "partition", "offset", "city", "temperature"), "finite-readings")
    stats = rows.groupBy("city").agg(F.avg("temperature").alias("_mean"),
                                     F.stddev_samp("temperature").alias("_sd"),
                                     F.count(F.lit(1)).alias("_n"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    z = rows.join(stats, "city").withColumn("z", (F.col("temperature") - F.col("_mean")) / F.col("_sd"))
    return z.where(F.abs("z") > limit).select("partition", "offset", "city", "temperature", "z")


def learned_city_thresholds(spark: SparkSession, tables_dir: str, min_readings: int = 200,
                            low_q: float = 0.005, high_q: float = 0.995) -> DataFrame:
    """Per-city low and high thresholds: the temperatures whose ranks are nearest to ``low_q`` and
    ``high_q`` of the city's readings, found from counts per temperature."""
    counts = _finite_by_city(spark, tables_dir, distinct=True).groupBy("city", "temperature").agg(F.count(F.lit(1)).alias("c"))
    city = Window.partitionBy("city")
    ranked = counts.withColumn("n", F.sum("c").over(city)).withColumn("upto", F.sum("c").over(city.orderBy("temperature")))

    def at_rank(q: float):
        return F.min(F.when(F.col("upto") >= F.greatest(F.lit(1), F.floor(F.col("n") * q + 0.5)), F.col("temperature")))

    return ranked.where(F.col("n") >= min_readings).groupBy("city").agg(
        F.max("n").alias("n_readings"), at_rank(low_q).alias("low_threshold"), at_rank(high_q).alias("high_threshold"))


def _value_counts(spark: SparkSession, tables_dir: str, keys=()) -> DataFrame:
    """Distinct finite temperatures with their counts, written once under the checkpoint root so
    the iterations below re-read a small table instead of re-decoding the messages."""
    rows = decoded_distinct(spark, tables_dir).where(is_finite("temperature"))
    if keys:
        rows = rows.where(F.col("city").isNotNull())
    counts = rows.groupBy(*keys, "temperature").agg(F.count(F.lit(1)).alias("c"))
    return materialise(spark, counts, "value-counts")


def temperature_clusters(spark: SparkSession, tables_dir: str, centres=(-40.0, 20.0, 50.0)) -> DataFrame:
    """One-dimensional k-means from the given starting centres until no assignment changes.

    Each round is one aggregation over the distinct-value table; only k centres reach the driver.
    Ties go to the lower-numbered centre.
    """
    values = _value_counts(spark, tables_dir)
    current = [float(c) for c in centres]
    previous_members = None
    while True:
        dist = [F.abs(F.col("temperature") - F.lit(c)) for c in current]
        assign = F.lit(len(current) - 1)
        for i in reversed(range(len(current) - 1)):
            nearer = F.lit(True)
            for j in range(i + 1, len(current)):
                nearer = nearer & (dist[i] <= dist[j])
            for j in range(i):
                nearer = nearer & (dist[i] < dist[j])
            assign = F.when(nearer, F.lit(i)).otherwise(assign)
        stats = (values.withColumn("cluster", assign).groupBy("cluster")
                 .agg(F.sum("c").alias("n"), (F.sum(F.col("temperature") * F.col("c")) / F.sum("c")).alias("m"),
                      F.min("temperature").alias("lo"), F.max("temperature").alias("hi"))
                 .collect())
        members = {r["cluster"]: (r["n"], r["lo"], r["hi"]) for r in stats}
        means = {r["cluster"]: r["m"] for r in stats}
        current = [means.get(i, current[i]) for i in range(len(current))]
        if members == previous_members:
            break
        previous_members = members
    rows = [(i, current[i], *(members.get(i, (0, None, None)))) for i in range(len(current))]
    return spark.createDataFrame(
        rows, "cluster int, centre double, n_readings bigint, min_temperature double, max_temperature double")


def mixture_share_estimate(spark: SparkSession, tables_dir: str, settled: float = 0.001,
                           start=((-40.0, 5.0, 0.1), (20.0, 6.0, 0.8), (50.0, 5.0, 0.1))) -> DataFrame:
    """Per city, shares of cold, normal and hot readings from a three-part Gaussian mixture fitted
    by expectation maximisation over the city's distinct temperatures and their counts.

    Every round is a distributed aggregation per city; the per-city parameters are checkpointed
    each round so the plan does not grow with the number of rounds. They are joined by shuffling, since
    a broadcast would bring those of all cities to the driver in every round. Rounds end when no city's
    share moves by more than ``settled``.
    """
    values = _value_counts(spark, tables_dir, keys=("city",))
    names = ["cold", "normal", "hot"]
    params = values.groupBy("city").agg(F.sum("c").alias("n_readings"))
    for k, (mu, sd, w) in zip(names, start):
        params = params.withColumn(f"mu_{k}", F.lit(mu)).withColumn(f"sd_{k}", F.lit(sd)) \
            .withColumn(f"w_{k}", F.lit(w))
    checkpoint_root(spark)
    params = params.checkpoint()
    floor_sd = 0.05
    moved = 1.0
    while moved > settled:
        joined = values.join(params.drop("n_readings", "moved").hint("shuffle_hash"), "city")
        dens = {}
        for k in names:
            sd = F.greatest(F.col(f"sd_{k}"), F.lit(floor_sd))
            zz = (F.col("temperature") - F.col(f"mu_{k}")) / sd
            dens[k] = F.col(f"w_{k}") * F.exp(-0.5 * zz * zz) / (sd * F.lit(math.sqrt(2 * math.pi)))
        total = dens["cold"] + dens["normal"] + dens["hot"] + F.lit(1e-300)
        for k in names:
            joined = joined.withColumn(f"r_{k}", dens[k] / total * F.col("c"))
        aggs = [F.sum("c").alias("n_readings"), *[F.max(f"w_{k}").alias(f"old_{k}") for k in names]]
        for k in names:
            aggs += [F.sum(f"r_{k}").alias(f"s_{k}"),
                     F.sum(F.col(f"r_{k}") * F.col("temperature")).alias(f"t_{k}"),
                     F.sum(F.col(f"r_{k}") * F.col("temperature") * F.col("temperature")).alias(f"q_{k}")]
        sums = joined.groupBy("city").agg(*aggs)
        cols = ["city", "n_readings"]
        for k in names:
            s = F.col(f"s_{k}")
            mu = F.when(s > 0, F.col(f"t_{k}") / s)
            var = F.when(s > 0, F.col(f"q_{k}") / s - mu * mu)
            cols += [F.coalesce(mu, F.lit(0.0)).alias(f"mu_{k}"),
                     F.coalesce(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(floor_sd)).alias(f"sd_{k}"),
                     (s / F.col("n_readings")).alias(f"w_{k}")]
        cols.append(F.greatest(*[F.abs(F.col(f"s_{k}") / F.col("n_readings") - F.col(f"old_{k}")) for k in names]).alias("moved"))
        params = sums.select(*cols).checkpoint()
        moved = params.agg(F.max("moved")).first()[0] or 0.0
    return params.select(
        "city", "n_readings",
        F.col("w_normal").alias("share_normal"), F.col("w_hot").alias("share_hot"),
        F.col("w_cold").alias("share_cold"),
        F.col("mu_normal").alias("mean_normal"), F.col("mu_hot").alias("mean_hot"),
        F.col("mu_cold").alias("mean_cold"))


# Reference SQL (DuckDB) for the exact statistics above -----------------------------------------

EXACT_PERCENTILES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
vals AS (
    SELECT city, temperature FROM distinct_labelled
    WHERE city IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
),
ranked AS (
    SELECT city, temperature, row_number() OVER (PARTITION BY city ORDER BY temperature) AS r,
        count(*) OVER (PARTITION BY city) AS n
    FROM vals
)
SELECT city, max(n) AS n_readings,
    min(temperature) FILTER (WHERE r >= greatest(1, ceil(n * 0.5))) AS p50,
    min(temperature) FILTER (WHERE r >= greatest(1, (n * 900 + 999) // 1000)) AS p90,
    min(temperature) FILTER (WHERE r >= greatest(1, (n * 990 + 999) // 1000)) AS p99
FROM ranked GROUP BY city"""

ZSCORE_OUTLIERS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
vals AS (
    SELECT "partition", "offset", city, temperature FROM distinct_labelled
    WHERE city IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature) AND NOT isinf(temperature)
),
stats AS (
    SELECT city, avg(temperature) AS m, stddev_samp(temperature) AS sd, count(*) AS n FROM vals GROUP BY city
)
SELECT "partition", "offset", city, temperature, (temperature - m) / sd AS z
FROM vals JOIN stats USING (city)
WHERE n >= 2 AND sd > 0 AND abs((temperature - m) / sd) > 3"""

HEAVY_CITIES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
per_city AS (SELECT city, count(*) AS est_readings FROM decoded WHERE city IS NOT NULL GROUP BY city)
SELECT city, est_readings FROM per_city
WHERE est_readings >= 0.01 * (SELECT sum(est_readings) FROM per_city)"""
