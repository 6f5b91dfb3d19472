"""Exact nearest-rank percentiles per group, computed from value counts.

Values are first counted per (group, value) with partial aggregation, so each group's work is
bounded by its number of distinct values (one-decimal temperatures give about a thousand), not by
its number of readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, key: str, value: str, permille: Sequence[int],
                             names: Sequence[str]) -> DataFrame:
    """Per ``key``: n and, for each q = permille/1000, the smallest value v with at least q * n
    values at most v. Ranks use integer arithmetic, so q * n is never rounded wrongly."""
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(key)))
    picks = []
    for q, name in zip(permille, names):
        target = F.greatest(F.lit(1), F.floor((F.col("_n") * q + 999) / 1000))
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return cum.groupBy(key).agg(F.max("_n").alias("n_readings"), *picks)
