"""The balanced sequence operators equal plain per-city windows even when every time bucket and
row chunk boundary is exercised (tiny buckets and chunks)."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorwatch.operators.sequence import (
    CHUNK, HOME, chunk_window, previous_values, sequence_positions, with_lookback,
)
from sensorwatch.plans import sequences as seq
from tests.conftest import assert_same_rows, rows_of

@pytest.mark.parametrize("job,sql,chunk", [
    (seq.rolling_city_mean, seq.ROLLING_MEAN_SQL, 13),
    (seq.city_reporting_gaps, seq.REPORTING_GAPS_SQL, 2),
    (seq.anomaly_transitions, seq.TRANSITIONS_SQL, 2),
    (seq.anomaly_sessions, seq.SESSIONS_SQL, 2),
])
def test_small_chunks_match_reference(spark, sf0001, job, sql, chunk):
    assert_same_rows(job(spark, sf0001, bucket_seconds=600, chunk=chunk), sf0001, sql)


def test_small_buckets_streaks_match_reference(spark, sf0001):
    assert_same_rows(seq.anomaly_streaks(spark, sf0001, bucket_seconds=60), sf0001, seq.STREAKS_SQL)


def test_positions_are_dense_per_key(spark):
    # Made-up keys and times: one busy key, one sparse key, with ties broken by the second column.
    rows = [("a", t, i) for i, t in enumerate([0, 0, 5, 61, 62, 300, 301, 302, 900])] + [("b", 7, 0), ("b", 4000, 1)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    got = sequence_positions(df, ["k"], ["t", "i"], F.floor(F.col("t") / 60), counts=[]).select("k", "i", "_pos")
    want = df.withColumn("_pos", F.row_number().over(Window.partitionBy("k").orderBy("t", "i"))).select("k", "i", "_pos")
    assert rows_of(got) == rows_of(want)


def test_previous_values_cross_chunks(spark):
    rows = [("a", t, t * 10) for t in range(23)] + [("b", t, -t) for t in range(0, 100, 9)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = previous_values(df, ["k"], ["t"], F.floor(F.col("t") / 4), ["v"], chunk=3).select("k", "t", "prev_v")
    want = df.withColumn("prev_v", F.lag("v").over(Window.partitionBy("k").orderBy("t"))).select("k", "t", "prev_v")
    assert rows_of(got) == rows_of(want)


def test_piece_width_narrows_for_a_busy_city(spark):
    import datetime as dt
    # Made-up readings: 100 for one city inside one hour, 3 for another.
    base = dt.datetime(2025, 3, 1, 10, 0, 0)
    rows = [("busy", base + dt.timedelta(seconds=i)) for i in range(100)] + \
           [("quiet", base + dt.timedelta(hours=i)) for i in range(3)]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp")
    assert seq.piece_seconds(df, target=10) == 360
    assert seq.piece_seconds(df, target=1000) == 3600


def _tasks_holding(df, key: str, used: str) -> int:
    """Tasks that computed ``used`` for ``key``; summing ``used`` keeps its window in the plan."""
    tasks = df.select("k", used, F.spark_partition_id().alias("p")).where(F.col("k") == key)
    return tasks.groupBy("p").agg(F.sum(used)).count()


def test_a_key_with_most_rows_spreads_over_many_tasks(spark):
    # Made-up rows: one key holds 90% of them, spread over 30 time buckets of 30 ticks.
    rows = [("hot", t, t) for t in range(900)] + [(f"k{i}", t, t) for i in range(10) for t in range(0, 100, 10)]
    df = spark.createDataFrame(rows, "k string, t long, i long")
    # Tables this small would be broadcast and their partitions merged; at scale neither happens.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        numbered = sequence_positions(df, ["k"], ["t", "i"], F.floor(F.col("t") / 30))
        assert _tasks_holding(numbered, "hot", "_pos") > 1
        staged = with_lookback(numbered, 2, chunk=100)
        rolled = staged.withColumn("s", F.sum("i").over(chunk_window(["k"]).rowsBetween(-2, 0))).where(
            F.col(CHUNK) == F.col(HOME)).select("k", "i", "s")
        assert _tasks_holding(rolled, "hot", "s") > 1
        plain = df.withColumn("s", F.sum("i").over(Window.partitionBy("k").orderBy("t", "i").rowsBetween(-2, 0)))
        assert rows_of(rolled) == rows_of(plain.select("k", "i", "s"))
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
