"""Approximate and iterative statistics checked against exact brute-force answers computed in
Python from the same decoded rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorwatch.functions.readings import is_finite
from sensorwatch.plans import detection, history, statistics
from sensorwatch.plans.common import decoded, decoded_distinct, labelled


def _finite(spark, tables_dir, distinct):
    rows = decoded_distinct(spark, tables_dir) if distinct else decoded(spark, tables_dir, keep=[])
    rows = rows.where(F.col("city").isNotNull() & is_finite("temperature"))
    by_city = defaultdict(list)
    for r in rows.select("city", "temperature").collect():
        by_city[r[0]].append(r[1])
    return {c: sorted(v) for c, v in by_city.items()}


def _rank_range(values, v):
    """1-based ranks that value v occupies in sorted values."""
    lo = next(i for i, x in enumerate(values) if x == v) + 1
    hi = len(values) - next(i for i, x in enumerate(reversed(values)) if x == v)
    return lo, hi


def _within(values, v, target, slack):
    lo, hi = _rank_range(values, v)
    return lo - slack <= target <= hi + slack


def test_approx_quantiles_rank_error(spark, sf001):
    exact = _finite(spark, sf001, distinct=False)
    for r in statistics.approx_quantiles_by_city(spark, sf001).collect():
        vals = exact[r["city"]]
        assert r["n_readings"] == len(vals)
        for q, v in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            assert _within(vals, v, max(1, math.ceil(q * len(vals))), 0.01 * len(vals))


def test_learned_thresholds_in_band(spark, sf001):
    exact = _finite(spark, sf001, distinct=True)
    got = statistics.learned_city_thresholds(spark, sf001).collect()
    assert {r["city"] for r in got} == {c for c, v in exact.items() if len(v) >= 200}
    for r in got:
        vals = exact[r["city"]]
        n = len(vals)
        for name, low, high in (("low_threshold", 4, 6), ("high_threshold", 994, 996)):
            lo, hi = _rank_range(vals, r[name])
            ranks = range(-(-low * n // 1000), high * n // 1000 + 1)
            # A band without a whole rank leaves only the rank nearest to its middle.
            allowed = ranks or [max(1, int((low + high) * n / 2000 + 0.5))]
            assert any(lo <= rank <= hi for rank in allowed)
        assert r["low_threshold"] <= r["high_threshold"]


def test_approx_distinct_cities(spark, sf001):
    rows = labelled(spark, sf001, keep=[]).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    exact = Counter()
    seen = defaultdict(set)
    for r in rows.select(F.to_date("timestamp").alias("d"), "city").collect():
        exact[r[0]] += 1
        seen[r[0]].add(r[1])
    for r in statistics.approx_distinct_cities_by_day(spark, sf001).collect():
        assert r["n_readings"] == exact[r["day"]]
        assert abs(r["n_cities_approx"] - len(seen[r["day"]])) <= 0.05 * len(seen[r["day"]])


def _kmeans(values, centres):
    assign = None
    while True:
        new = [min(range(len(centres)), key=lambda i: (abs(v - centres[i]), i)) for v in values]
        if new == assign:
            return centres, assign
        assign = new
        for i in range(len(centres)):
            members = [v for v, a in zip(values, assign) if a == i]
            if members:
                centres[i] = sum(members) / len(members)


def test_clusters_match_plain_kmeans(spark, sf0001):
    rows = decoded_distinct(spark, sf0001).where(is_finite("temperature")).select("temperature").collect()
    values = [r[0] for r in rows]
    centres, assign = _kmeans(values, [-40.0, 20.0, 50.0])
    got = {r["cluster"]: r for r in statistics.temperature_clusters(spark, sf0001).collect()}
    for i in range(3):
        members = [v for v, a in zip(values, assign) if a == i]
        assert got[i]["n_readings"] == len(members)
        assert math.isclose(got[i]["centre"], centres[i], rel_tol=1e-9)
        assert got[i]["min_temperature"] == min(members) and got[i]["max_temperature"] == max(members)


def test_mixture_shares_are_plausible(spark, sf0001):
    for r in statistics.mixture_share_estimate(spark, sf0001).where("n_readings >= 20").collect():
        total = r["share_normal"] + r["share_hot"] + r["share_cold"]
        assert math.isclose(total, 1.0, rel_tol=1e-6)


def _fold(text, lower=True):
    t = unicodedata.normalize("NFC", text).strip(" \t\n\r\x0b\x0c")
    return t.lower() if lower else t


def test_city_folding_counts(spark, sf001):
    rows = labelled(spark, sf001, keep=[]).select("city", "anomaly_type").collect()
    rows_distinct = history.normalised_city_anomaly_counts(spark, sf001).collect()
    distinct = decoded_distinct(spark, sf001).select("city").collect()
    want = Counter()
    for (c,) in distinct:
        key = _fold(c) if c is not None else None
        want[key or None] += 1
    got = {r["city_norm"]: r["n_readings"] for r in rows_distinct}
    assert got == dict(want)
    variants = defaultdict(set)
    for c, _ in rows:
        if c is not None:
            variants[_fold(c)].add(c)
    got_variants = {r["city_raw"] for r in history.city_name_variants(spark, sf001).collect()}
    assert got_variants == {c for vs in variants.values() if len(vs) >= 2 for c in vs}


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = detection.sample_readings(spark, sf001, seed=7)
    b = detection.sample_readings(spark, sf001, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = spark.read.parquet(f"{sf001}/sensor_messages.parquet").count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(a.count() - 0.01 * n) <= 5 * sd


@pytest.mark.parametrize("scale_fixture", ["sf0001"])
def test_daily_extremes_fold_spellings(spark, request, scale_fixture):
    tables_dir = request.getfixturevalue(scale_fixture)
    got = {(r["day"], r["city"]): (r["n_readings"], r["min_temperature"], r["max_temperature"])
           for r in history.daily_city_extremes(spark, tables_dir).collect()}
    from sensorwatch.plans.common import landed_timed
    rows = landed_timed(spark, tables_dir).where(
        F.col("timestamp").isNotNull() & F.col("city").isNotNull() & is_finite("temperature")).select(
        F.to_date("timestamp").alias("d"), "city", "temperature").collect()
    want = defaultdict(list)
    for d, c, t in rows:
        want[(d, _fold(c, lower=False))].append(t)
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_mixture_parameters_are_not_broadcast(spark, sf0001, monkeypatch):
    plans, checkpoint = [], type(spark.range(1)).checkpoint

    def kept(df, *args):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return checkpoint(df, *args)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", kept)
    statistics.mixture_share_estimate(spark, sf0001, settled=0.5)
    assert any("Join" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
