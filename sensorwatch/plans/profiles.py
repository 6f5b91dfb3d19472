"""Threshold profiles: compare verdicts under each named setting before changing thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.functions import readings as R
from sensorwatch.plans.common import ONE_DECIMAL_SQL, materialise
from sensorwatch.sources import tables

# Temperatures beyond this magnitude (infinities) share the outermost one-degree pieces.
_PIECE_CLAMP = 1e15


def profile_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per verdict under every profile."""
    return ranked_class_counts(tables.landed(spark, tables_dir), tables.profiles(spark, tables_dir))


def _is_ordered(c):
    """Not null and not NaN: the values a running count in temperature order covers."""
    return c.isNotNull() & ~F.isnan(c)


def ranked_class_counts(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Verdict counts per profile for a profile table of any size, exact, without pairing readings
    or temperatures with profiles.

    Over the ordered temperatures (not null, not NaN) a profile needs two counts: how many are at
    most its high threshold and how many are below its low threshold. Both sets are prefixes of the
    order, so LOW_TEMP is the smaller count; HIGH_TEMP is the rest plus the NaN readings, which rank
    above every number. The counts come from one running sum over temperature counts and threshold
    probes together, taken in two levels: the small table of one-degree piece totals is
    prefix-summed, then each piece adds its own running sum, so no task holds every value.
    """
    t = F.col("temperature")
    totals = readings.agg(F.count(F.lit(1)), F.count_if(F.isnan(t)), F.count_if(_is_ordered(t))).first()
    n_all, n_nan, n_ordered = (int(x) for x in totals)

    prof = profiles.groupBy("profile", F.col("low_threshold").alias("low"),
                            F.col("high_threshold").alias("high")).agg(F.count(F.lit(1)).alias("copies"))
    key = F.struct("profile", "low", "high").alias("key")
    key_type = "struct<profile:string,low:double,high:double>"
    # Order at equal temperatures: probes for "below low" first, then values, then "at most high".
    events = (
        readings.where(_is_ordered(t)).groupBy("temperature").agg(F.count(F.lit(1)).alias("w"))
        .select(F.col("temperature").alias("v"), F.lit(1).alias("tie"), "w",
                F.lit(None).cast(key_type).alias("key"), F.lit(None).cast("string").alias("probe"))
        .unionByName(prof.where(_is_ordered(F.col("low"))).select(
            F.col("low").alias("v"), F.lit(0).alias("tie"), F.lit(0).cast("long").alias("w"), key,
            F.lit("below_low").alias("probe")))
        .unionByName(prof.where(_is_ordered(F.col("high"))).select(
            F.col("high").alias("v"), F.lit(2).alias("tie"), F.lit(0).cast("long").alias("w"), key,
            F.lit("upto_high").alias("probe")))
        .withColumn("piece", F.floor(F.least(F.greatest("v", F.lit(-_PIECE_CLAMP)), F.lit(_PIECE_CLAMP))))
    )
    # Written once: both levels read it, and the readings are then scanned only once.
    events = materialise(readings.sparkSession, events, "profile-probes")
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    bases = events.groupBy("piece").agg(F.sum("w").alias("pw")).select(
        "piece", F.coalesce(F.sum("pw").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("piece").orderBy("v", "tie").rowsBetween(Window.unboundedPreceding, 0)
    probes = (events.join(bases, "piece").withColumn("n", F.col("base") + F.sum("w").over(within))
              .where(F.col("probe").isNotNull()))
    looked = probes.groupBy("key").agg(
        F.max(F.when(F.col("probe") == "below_low", F.col("n"))).alias("n_below_low"),
        F.max(F.when(F.col("probe") == "upto_high", F.col("n"))).alias("n_upto_high")).select(
        F.col("key.profile").alias("k_profile"), F.col("key.low").alias("k_low"),
        F.col("key.high").alias("k_high"), "n_below_low", "n_upto_high")
    same = (F.col("profile").eqNullSafe(F.col("k_profile")) & F.col("low").eqNullSafe(F.col("k_low"))
            & F.col("high").eqNullSafe(F.col("k_high")))
    joined = prof.join(looked, same, "left")

    low, high = F.col("low"), F.col("high")
    no_high = high.isNull() | F.isnan(high)
    upto_high = F.when(no_high, F.lit(n_ordered)).otherwise(F.col("n_upto_high"))
    n_high = F.when(no_high, F.lit(0)).otherwise(F.lit(n_ordered) - F.col("n_upto_high") + F.lit(n_nan))
    below_low = F.when(low.isNull(), F.lit(0)).when(F.isnan(low), F.lit(n_ordered)).otherwise(F.col("n_below_low"))
    n_low = F.least(below_low, upto_high)
    verdicts = F.array(
        F.struct(F.lit(S.HIGH_TEMP).alias("anomaly_type"), n_high.cast("long").alias("n")),
        F.struct(F.lit(S.LOW_TEMP).alias("anomaly_type"), n_low.cast("long").alias("n")),
        F.struct(F.lit(S.NORMAL).alias("anomaly_type"), (F.lit(n_all) - n_high - n_low).cast("long").alias("n")))
    per = joined.select("profile", "copies", F.explode(verdicts).alias("x"))
    return (per.select("profile", "x.anomaly_type", (F.col("x.n") * F.col("copies")).alias("n"))
            .where(F.col("n") > 0).groupBy("profile", "anomaly_type").agg(F.sum("n").alias("n_readings")))


def classify_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed reading labelled under every profile, described in the profile's unit."""
    settings = tables.profiles(spark, tables_dir).select(
        "profile", F.col("low_threshold").alias("low"), F.col("high_threshold").alias("high"), "unit")
    base = tables.landed(spark, tables_dir).select("source_file", "line_no", "temperature")
    verdicts = base.crossJoin(settings).withColumn(
        "anomaly_type", R.classify("temperature", F.col("low"), F.col("high")))
    verdicts = verdicts.withColumn("is_anomaly", R.is_anomaly("anomaly_type")).withColumn(
        "anomaly_details", R.describe("anomaly_type", "temperature", F.col("unit")))
    return verdicts.select("source_file", "line_no", "profile", "temperature", "anomaly_type", "is_anomaly",
                         "anomaly_details")


# Reference SQL (DuckDB) for the jobs above ------------------------------------------------------

_PROFILE_VERDICT = """CASE WHEN r.temperature > p.high_threshold THEN 'HIGH_TEMP'
    WHEN r.temperature < p.low_threshold THEN 'LOW_TEMP' ELSE 'NORMAL' END"""

PROFILE_CLASS_COUNTS_SQL = f"""SELECT p.profile, {_PROFILE_VERDICT} AS anomaly_type, count(*) AS n_readings
FROM sensor_readings r, threshold_profiles p GROUP BY ALL"""

_ONE_DECIMAL = ONE_DECIMAL_SQL.format(t="temperature")

PROFILE_LABELS_SQL = f"""SELECT source_file, line_no, profile, temperature, anomaly_type,
    anomaly_type <> 'NORMAL' AS is_anomaly,
    CASE anomaly_type WHEN 'HIGH_TEMP' THEN 'Very hot: ' || {_ONE_DECIMAL} || unit
        WHEN 'LOW_TEMP' THEN 'Very cold: ' || {_ONE_DECIMAL} || unit ELSE 'Normal reading' END AS anomaly_details
FROM (SELECT r.source_file, r.line_no, p.profile, r.temperature, p.unit, {_PROFILE_VERDICT} AS anomaly_type
      FROM sensor_readings r, threshold_profiles p)"""
