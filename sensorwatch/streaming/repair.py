"""Correct the live window statistics after readings that came too late for their window.

The statistics job appends each window once, when it closes. A repair works out the few windows that
lost readings anew, and keeps them in ``<table>/_repaired/v=<n>``, next to the files of the job,
which can go on writing. Readers take the newest repair of a window, else the job's own row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.operators.windows import window_stats
from sensorwatch.streaming.snapshots import read_snapshot, snapshot_versions


def _other_windows(stats: DataFrame, repaired: DataFrame) -> DataFrame:
    keys = repaired.select(F.col("window_start").alias("_start"), F.col("city").alias("_city"))
    return stats.join(keys, (F.col("window_start") == F.col("_start")) & F.col("city").eqNullSafe(F.col("_city")), "left_anti")


def read_window_stats(spark: SparkSession, table: str) -> DataFrame:
    """The statistics table with its repairs: one row per city and window."""
    live = spark.read.schema(S.WINDOW_STATS).parquet(table)
    repaired = read_snapshot(spark, os.path.join(table, "_repaired"))
    return live if repaired is None else _other_windows(live, repaired).unionByName(repaired)


def repair_windows(labelled: DataFrame, late: DataFrame, table: str, duration: str = S.WINDOW) -> DataFrame:
    """Bring the windows that lost readings up to date in the statistics ``table``.

    ``labelled`` holds all readings, ``late`` the discarded ones with window_start and city. Only readings of
    damaged windows are aggregated. Returns each damaged window with its right values and
    ``n_late``, the readings it had lost. Repairing again with the same readings writes nothing.
    """
    spark = labelled.sparkSession
    damaged = late.groupBy(F.col("window_start").alias("_start"), F.col("city").alias("_city")).agg(
        F.count(F.lit(1)).alias("n_late"))
    timed = labelled.where(F.col("timestamp").isNotNull()).withColumn("_own", F.window("timestamp", duration).start)
    affected = timed.join(damaged, (F.col("_own") == F.col("_start")) & F.col("city").eqNullSafe(F.col("_city")), "left_semi")
    right = window_stats(affected, duration)
    root = os.path.join(table, "_repaired")
    before = read_snapshot(spark, root)
    names = [field.name for field in S.WINDOW_STATS.fields]
    # An older repair stays in force for windows that this run doesn't touch.
    now = right if before is None else _other_windows(before, right).unionByName(right)
    attempts = snapshot_versions(spark, root, complete=False)
    target = os.path.join(root, f"v={attempts[-1] + 1 if attempts else 0}")
    if before is None or not now.exceptAll(before.select(names)).isEmpty():
        now.select(names).write.parquet(target)
    repaired = read_snapshot(spark, root)
    return repaired.join(damaged, (F.col("window_start") == F.col("_start")) & F.col("city").eqNullSafe(F.col("_city"))) \
        .select("window_start", "window_end", "city", "n_late", *names[3:])
