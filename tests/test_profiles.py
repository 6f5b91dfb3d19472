"""Verdict counts by threshold lookups equal counting every (reading, profile) pair."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from sensorwatch.functions import readings as R
from sensorwatch.plans.profiles import ranked_class_counts
from tests.conftest import rows_of


def test_ranked_counts_match_every_pair_on_edge_thresholds(spark):
    inf, nan = math.inf, math.nan
    # Made-up readings: repeats, ties with thresholds, nulls, NaN, infinities, values in one piece.
    temps = [40.0, 40.0, 40.04, -30.0, -30.1, 20.5, 20.5, 20.55, None, nan, nan, inf, -inf, 0.0, -0.5,
             5.0, 38.0, 38.01, 104.0, 1e20, -1e20]
    readings = spark.createDataFrame([(t,) for t in temps], "temperature double")
    # Made-up profiles: ordinary, inverted (low above high), open-ended, NaN and infinite bounds,
    # and one profile name stored twice.
    profiles = spark.createDataFrame([
        ("default", -30.0, 40.0, "°C"), ("default", -30.0, 40.0, "°C"), ("inverted", 38.0, 5.0, "°C"),
        ("no_high", -30.0, None, "°C"), ("no_low", None, 40.0, "°C"), ("none", None, None, "°C"),
        ("nan_high", -30.0, nan, "°C"), ("nan_low", nan, 40.0, "°C"), ("wide", -inf, inf, "°C"),
        ("same", 20.5, 20.5, "°C"), ("split", 20.5, 20.55, "°C"),
    ], "profile string, low_threshold double, high_threshold double, unit string")
    got = ranked_class_counts(readings, profiles)
    pairs = readings.crossJoin(profiles).withColumn(
        "anomaly_type", R.classify("temperature", F.col("low_threshold"), F.col("high_threshold")))
    want = pairs.groupBy("profile", "anomaly_type").agg(F.count(F.lit(1)).alias("n_readings"))
    assert rows_of(got) == rows_of(want)
