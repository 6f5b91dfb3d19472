"""Outputs labelled anew after a change of thresholds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sensorwatch import schema as S
from sensorwatch.sources import tables
from sensorwatch.sources.messages import read_message_folder
from sensorwatch.streaming import jobs, relabelling, sinks
from sensorwatch.streaming.merging import merge_output, read_merged_output
from tests.conftest import rows_of

LOW, HIGH = -40.0, 35.0


class Job:
    """The detection job over a message folder that the test fills."""

    def __init__(self, spark):
        root = tempfile.mkdtemp(prefix="relabel-")
        self.spark = spark
        self.inbox, self.out, self.chk = (os.path.join(root, p) for p in ("inbox", "out", "chk"))
        paths = jobs.output_paths(self.out, self.chk)
        self.readings, self.anomalies = paths["all_readings"][0], paths["anomalies"][0]

    def take(self, messages, **thresholds):
        messages.repartition(3).write.mode("append").parquet(self.inbox)
        jobs.run_detection(read_message_folder(self.spark, self.inbox, max_files_per_trigger=1), self.out, self.chk,
                           trigger=sinks.AVAILABLE_NOW, console=False, **thresholds)

    def relabel(self):
        return relabelling.relabel_outputs(self.spark, self.readings, self.anomalies, LOW, HIGH)

    def rows(self, drop="processing_time"):
        return [rows_of(read_merged_output(self.spark, path, schema).drop(drop))
                for path, schema in ((self.readings, S.ALL_READINGS), (self.anomalies, S.ANOMALIES))]


def test_relabelled_outputs_equal_a_run_with_the_new_thresholds(spark, sf0001):
    messages = tables.messages(spark, sf0001)
    early = F.col("offset") <= messages.agg(F.expr("percentile(offset, 0.5)")).first()[0]
    job, fresh = Job(spark), Job(spark)
    job.take(messages.where(early))
    merge_output(spark, job.readings, S.ALL_READINGS)       # merged and small files are both replaced
    times = rows_of(read_merged_output(spark, job.readings, S.ALL_READINGS).select("city", "timestamp", "processing_time"))
    changed = job.relabel()
    fresh.take(messages.where(early), low=LOW, high=HIGH)
    assert job.rows() == fresh.rows()
    assert rows_of(read_merged_output(spark, job.readings, S.ALL_READINGS).select("city", "timestamp", "processing_time")) == times

    t = F.col("temperature")
    moved = ((t > HIGH) & (t <= S.HIGH_THRESHOLD)) | ((t >= LOW) & (t < S.LOW_THRESHOLD))
    assert changed.count() == read_merged_output(spark, job.readings, S.ALL_READINGS).where(moved).count() > 0
    assert changed.where("old_type = anomaly_type").isEmpty()
    assert job.relabel().isEmpty() and job.rows() == fresh.rows()

    # The job goes on with its old checkpoints and adds new records only; a merge may follow.
    for one in (job, fresh):
        one.take(messages.where(~early), low=LOW, high=HIGH)
    merge_output(spark, job.anomalies, S.ANOMALIES)
    assert job.rows() == fresh.rows()
    assert sum(job.rows()[0].values()) == messages.count()


def test_broken_run_changes_neither_output(spark, sf0001):
    job = Job(spark)
    job.take(tables.messages(spark, sf0001))
    before = job.rows()
    # The anomalies' rows get complete, but the place of all readings' rows is taken.
    os.makedirs(os.path.join(job.readings, "_merged", "rows", "v=0"))
    with pytest.raises(AnalysisException):
        job.relabel()
    assert os.path.exists(os.path.join(job.anomalies, "_merged", "rows", "v=0", "_SUCCESS"))
    assert job.rows() == before
    assert not job.relabel().isEmpty()
    assert job.rows() != before and sum(job.rows()[0].values()) == sum(before[0].values())


def test_outputs_at_different_messages_are_refused(spark, sf0001):
    job = Job(spark)
    job.take(tables.messages(spark, sf0001))
    job.anomalies, whole = tempfile.mkdtemp(prefix="half-"), job.anomalies
    sinks.read_csv_output(spark, whole, S.ANOMALIES).limit(3).write.mode("append").options(**sinks.CSV_OPTIONS).csv(job.anomalies)
    before = job.rows()
    with pytest.raises(ValueError, match="same message"):
        job.relabel()
    assert job.rows() == before
