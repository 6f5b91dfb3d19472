"""Bring the CSV outputs of the detection job up to date after a change of thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.operators.detection import label
from sensorwatch.plans.common import materialise
from sensorwatch.streaming.merging import current_files, list_taken, read_merged_output
from sensorwatch.streaming.sinks import WRITE_OPTIONS

CHANGED = ["batch_id", "city", "temperature", "timestamp", "old_type", "anomaly_type", "anomaly_details"]


def relabel_outputs(spark: SparkSession, readings: str, anomalies: str, low: float, high: float,
                    unit: str = S.UNIT) -> DataFrame:
    """Label both outputs anew and return every reading whose verdict changed.

    ``readings`` and ``anomalies`` are the folders of all readings and of anomalies. Processing times stay.
    Read both with ``read_merged_output``. Stop the detection job first, once both outputs have taken the
    same messages; it can then restart on its old checkpoints, with the new thresholds. Both outputs
    change in the same moment, when the last folder is complete. A run that breaks off changes neither.
    """
    columns = S.ALL_READINGS_COLUMNS
    before, listed = Observation(), Observation()
    old = read_merged_output(spark, readings, S.ALL_READINGS).observe(before, F.count_if("is_anomaly").alias("n"))
    new = label(old.withColumn("old_type", F.col("anomaly_type")), low=low, high=high, unit=unit)
    changed = materialise(spark, new.where(F.col("old_type") != F.col("anomaly_type")), "changed-verdicts")

    held = {path: [item for items in current_files(spark, path) for item in items] for path in (readings, anomalies)}
    new_readings = list_taken(spark, readings, held[readings])
    new_anomalies = list_taken(spark, anomalies, held[anomalies], needs=new_readings)
    former = read_merged_output(spark, anomalies, S.ANOMALIES).observe(listed, F.count(F.lit(1)).alias("n"))
    kept = label(former, low=low, high=high, unit=unit).select(*columns)
    added = changed.where(F.col("old_type") == S.NORMAL).select(*columns)
    kept.unionByName(added).where("is_anomaly").select(*S.ANOMALY_COLUMNS).write.options(**WRITE_OPTIONS).csv(new_anomalies)
    if before.get["n"] != listed.get["n"]:
        raise ValueError(f"the outputs hold {before.get['n']} and {listed.get['n']} anomalies: "
                         "let the detection job bring both to the same message first")
    new.select(*columns).write.options(**WRITE_OPTIONS).csv(new_readings)
    return changed.select(*CHANGED)
