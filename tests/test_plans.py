"""The physical plans keep their scale properties: per-task cuts and partial aggregation sit below
every shuffle, and scans read only the columns a report needs."""

from __future__ import annotations

import re

from sensorwatch.operators.windows import window_stats
from sensorwatch.plans import history, statistics
from sensorwatch.plans.common import labelled
from tests.conftest import rows_of


def _plan_lines(df) -> list[str]:
    """The planned physical operators, root first; in the tree, leaves come last."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _first(lines: list[str], pattern: str) -> int:
    hits = [i for i, line in enumerate(lines) if re.search(pattern, line)]
    assert hits, f"no operator matches {pattern!r}"
    return hits[0]


def test_top_extremes_cut_each_city_before_the_shuffle(spark, sf0001):
    lines = _plan_lines(history.top_extremes_per_city(spark, sf0001))
    shuffle = _first(lines, r"Exchange hashpartitioning\(city")
    partial = _first(lines, r"WindowGroupLimit \[city.*dense_rank.*Partial")
    assert partial > shuffle


def test_daily_top_cities_cut_each_day_before_the_shuffle(spark, sf0001):
    lines = _plan_lines(history.top_anomalous_cities_daily(spark, sf0001))
    shuffle = _first(lines, r"Exchange hashpartitioning\(event_date")
    partial = _first(lines, r"WindowGroupLimit \[event_date.*Partial")
    assert partial > shuffle


def test_city_counts_aggregate_before_the_shuffle_and_read_one_column(spark, sf0001):
    lines = _plan_lines(history.anomaly_counts_by_city(spark, sf0001))
    shuffle = _first(lines, r"Exchange hashpartitioning\(city")
    partial = _first(lines, r"HashAggregate.*partial_count")
    assert partial > shuffle
    scan = lines[_first(lines, r"FileScan parquet")]
    assert re.search(r"FileScan parquet \[value#\d+\]", scan), scan


def test_city_statistics_are_partially_aggregated_before_joining_back(spark, sf0001):
    lines = _plan_lines(statistics.city_zscore_outliers(spark, sf0001))
    shuffle = _first(lines, r"Exchange hashpartitioning\(city")
    partial = _first(lines, r"HashAggregate.*partial_avg")
    assert partial > shuffle
    assert any(re.search(r"ReadSchema: struct<partition:int,offset:bigint,city:string,temperature:double>", line)
               or re.search(r"FileScan parquet \[partition#\d+,offset#\d+,city#\d+,temperature#\d+\]", line)
               for line in lines)


def test_sliding_windows_are_made_from_sums_of_their_pieces(spark, sf0001):
    got = history.sliding_window_stats(spark, sf0001, "5 minutes", "2 minutes")
    plain = window_stats(labelled(spark, sf0001), "5 minutes", slide="2 minutes").select(*got.columns)
    assert rows_of(got) == rows_of(plain)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2
