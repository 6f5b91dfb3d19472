"""Each job with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from sensorwatch.plans import clean, coincidence, crosscheck, payloads
from sensorwatch.plans import detection as det
from sensorwatch.plans import history as hist
from sensorwatch.plans import profiles as prof
from sensorwatch.plans import sequences as seq
from sensorwatch.plans import statistics as stat
from sensorwatch.plans import topic_health as th
from tests.conftest import assert_same_rows, data_root

CASES = {
    "decode_messages": (det.decode_messages, det.DECODED_READINGS_SQL),
    "parse_event_time": (det.parse_event_time, det.TIMED_READINGS_SQL),
    "classify_thresholds": (det.classify_thresholds, det.LANDED_VERDICTS_SQL),
    "flag_anomalies": (det.flag_anomalies, det.LANDED_FLAGS_SQL),
    "describe_anomalies": (det.describe_anomalies, det.LANDED_DESCRIPTIONS_SQL),
    "archive_detection": (det.label_landed, det.LANDED_LABELLED_SQL),
    "anomalies_only": (det.anomalies_only, det.LANDED_ANOMALIES_SQL),
    "quarantine_bad_messages": (det.quarantine_bad_messages, det.QUARANTINED_MESSAGES_SQL),
    "decode_quality_summary": (det.decode_quality_summary, det.DECODE_OUTCOMES_SQL),
    "validate_landed_readings": (det.validate_landed_readings, det.QUARANTINED_LINES_SQL),
    "unified_readings": (det.unified_readings, det.UNIFIED_READINGS_SQL),
    "replay_offset_range": (det.replay_offset_range, det.REPLAYED_RECORDS_SQL),
    "clean_readings": (clean.clean_readings, clean.CLEAN_READINGS_SQL),
    "cross_checked_anomalies": (crosscheck.cross_checked_anomalies, crosscheck.CROSS_CHECKED_SQL),
    "payload_schema_drift": (payloads.payload_schema_drift, payloads.PAYLOAD_FIELDS_SQL),
    "co_anomalous_cities": (coincidence.co_anomalous_cities, coincidence.COINCIDING_ANOMALIES_SQL),
    "anomaly_counts_by_city": (hist.anomaly_counts_by_city, hist.CITY_VERDICT_COUNTS_SQL),
    "daily_anomaly_share": (hist.daily_anomaly_share, hist.DAILY_ANOMALY_SHARE_SQL),
    "window_stats": (hist.window_stats, hist.WINDOW_STATS_SQL),
    "hourly_city_stats": (hist.hourly_city_stats, hist.HOURLY_CITY_STATS_SQL),
    "sliding_window_stats": (hist.sliding_window_stats, hist.SLIDING_WINDOW_STATS_SQL),
    "dedupe_resent_readings": (hist.dedupe_resent_readings, hist.DISTINCT_READINGS_SQL),
    "latest_reading_per_city": (hist.latest_reading_per_city, hist.LATEST_READING_SQL),
    "round_completeness": (hist.round_completeness, hist.ROUND_COMPLETENESS_SQL),
    "temperature_histogram": (hist.temperature_histogram, hist.TEMPERATURE_HISTOGRAM_SQL),
    "first_anomaly_per_city_hour": (hist.first_anomaly_per_city_hour, hist.FIRST_ANOMALY_PER_HOUR_SQL),
    "top_anomalous_cities_daily": (hist.top_anomalous_cities_daily, hist.TOP_ANOMALOUS_CITIES_SQL),
    "top_extremes_per_city": (hist.top_extremes_per_city, hist.TOP_EXTREMES_SQL),
    "anomaly_streaks": (seq.anomaly_streaks, seq.STREAKS_SQL),
    "rolling_city_mean": (seq.rolling_city_mean, seq.ROLLING_MEAN_SQL),
    "city_reporting_gaps": (seq.city_reporting_gaps, seq.REPORTING_GAPS_SQL),
    "anomaly_transitions": (seq.anomaly_transitions, seq.TRANSITIONS_SQL),
    "anomaly_sessions": (seq.anomaly_sessions, seq.SESSIONS_SQL),
    "exact_city_percentiles": (stat.exact_city_percentiles, stat.EXACT_PERCENTILES_SQL),
    "city_zscore_outliers": (stat.city_zscore_outliers, stat.ZSCORE_OUTLIERS_SQL),
    "approx_heavy_cities": (stat.approx_heavy_cities, stat.HEAVY_CITIES_SQL),
    "partition_offset_summary": (th.partition_offset_summary, th.PARTITION_SUMMARY_SQL),
    "reread_records": (th.reread_records, th.REREAD_RECORDS_SQL),
    "offset_gaps": (th.offset_gaps, th.OFFSET_GAPS_SQL),
    "ingest_rate_per_minute": (th.ingest_rate_per_minute, th.INGEST_RATE_SQL),
    "late_arrivals": (th.late_arrivals, th.LATE_ARRIVALS_SQL),
    "event_lag_by_hour": (th.event_lag_by_hour, th.EVENT_LAG_SQL),
    "twice_loaded_files": (th.twice_loaded_files, th.TWICE_LOADED_SQL),
    "late_window_drops": (th.late_window_drops, th.LATE_WINDOW_DROPS_SQL),
    "profile_class_counts": (prof.profile_class_counts, prof.PROFILE_CLASS_COUNTS_SQL),
    "classify_by_profile": (prof.classify_by_profile, prof.PROFILE_LABELS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    tables_dir = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_window_drops_across_many_blocks(spark, scale):
    # Blocks of three trigger intervals put the running maximum through the cross-block step.
    tables_dir = os.path.join(data_root(), scale)
    assert_same_rows(th.late_window_drops(spark, tables_dir, block_triggers=3), tables_dir,
                     th.LATE_WINDOW_DROPS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranked_profile_counts_match_reference_sql(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    assert_same_rows(prof.profile_class_counts(spark, tables_dir), tables_dir,
                     prof.PROFILE_CLASS_COUNTS_SQL)
