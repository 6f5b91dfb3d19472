"""Event-time window statistics, for stored tables and streams alike."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_measures():
    """Count, anomaly count, minimum, maximum and mean temperature (nulls ignored, NaN highest)."""
    return [
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("is_anomaly")).alias("n_anomalies"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    ]


def window_stats(df: DataFrame, duration: str = "30 seconds", keys: Sequence[str] = ("city",),
                 slide: str | None = None, time_col: str = "timestamp") -> DataFrame:
    """Per key and tumbling (or, with ``slide``, sliding) event-time window, epoch aligned.

    Rows without an event time are left out. Aggregation is partial before the shuffle, so a busy
    key costs one row per task, not one task.
    """
    win = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    out = (df.where(F.col(time_col).isNotNull())
           .groupBy(win.alias("w"), *keys).agg(*window_measures()))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "n_readings", "n_anomalies", "min_temperature", "max_temperature",
                      "avg_temperature")
