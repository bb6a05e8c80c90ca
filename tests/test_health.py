"""Tests for health metrics and anomaly scores against hand-calculated values."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql.functions import lit

from linepulse import schemas
from linepulse.operators import anomalies, health
from linepulse.operators.placement import assign_dslam_and_interval
from linepulse.settings import Settings
from tests.compare import assert_rows
from tests.rows import make_dataframe, millis_at, make_record

FIVE_SECOND_SETTINGS = Settings(interval_seconds=5)
BUSY_INTERVAL_COUNTERS = {
    1: (20, 14, 2),
    2: (40, 8, 12),
    4: (10, 0, 10),
    5: (30, 21, 3),
}


def make_counters_df(spark, counts_by_interval):
    rows = [
        (interval * 5000, "b", "b/1", *counts)
        for interval, counts in counts_by_interval.items()
    ]
    return make_dataframe(spark, schemas.INTERVAL_COUNTERS_SCHEMA, rows)


def scores(spark, sigmas_by_second):
    rows = [
        (second * 1000, "b", "b/1", sigmas)
        for second, sigmas in sigmas_by_second.items()
    ]
    return make_dataframe(
        spark, "time_millis bigint, bras string, dslam string, sigmas double", rows
    )


def test_counts_records_by_type_and_arrival_interval(spark):
    state_durations = [
        ("A", 0),
        ("A", 9),
        ("C", -1),
        ("C", 4),
        ("C", 5),
        ("C", None),
        ("c", 0),
        (None, 0),
    ]
    records = [
        make_record(119.999, -9999, state=state, duration=duration)
        for state, duration in state_durations
    ]
    records += [make_record(120), make_record(0, nas_port=None)]
    assert_rows(
        health.count_records(
            assign_dslam_and_interval(
                make_dataframe(spark, schemas.RECORDS_SCHEMA, records)
            )
        ),
        [
            (millis_at(120), "b", "b/1", 8, 2, 2, 1),
            (millis_at(240), "b", "b/1", 1, 1, 0, 0),
        ],
    )


def test_rate_change_skips_silent_intervals_and_low_traffic_defaults_to_healthy(spark):
    metrics_df = health.compute_health_metrics(
        make_counters_df(spark, BUSY_INTERVAL_COUNTERS), FIVE_SECOND_SETTINGS
    )
    assert_rows(
        metrics_df.select("time_millis", *schemas.METRIC_COLUMNS, health.is_alert()),
        [
            (5000, 4, 0, 0.7, 0.1, False),
            (10_000, 8, 1, 0.2, 0.3, True),
            (20_000, 2, -0.75, 1, 0, True),
            (25_000, 6, 0, 0.7, 0.1, False),
        ],
    )


def test_rate_drops_to_zero_in_gap_filled_interval(spark):
    filled_df = health.fill_silent_intervals(
        make_counters_df(spark, BUSY_INTERVAL_COUNTERS), FIVE_SECOND_SETTINGS
    )
    assert_rows(
        health.compute_health_metrics(filled_df, FIVE_SECOND_SETTINGS).select(
            "time_millis", "cdr_rate", "cdr_rate_change"
        ),
        [(5000, 4, 0), (10_000, 8, 1), (15_000, 0, -1), (20_000, 2, 0), (25_000, 6, 0)],
    )


def test_sigma_scores_cover_start_of_gap_and_stop_at_end_of_input(spark):
    totals_df = make_counters_df(
        spark, {1: (50,), 2: (50,), 3: (200,), 4: (50,), 5: (60,), 10: (5,)}
    )
    assert_rows(
        anomalies.compute_sigma_scores(totals_df, FIVE_SECOND_SETTINGS).select(
            "time_millis", "cdr_rate", "mean_rate", "sigmas"
        ),
        [
            (5000, 10, 10, 0),
            (10_000, 10, 10, 0),
            (15_000, 40, 20, math.sqrt(2)),
            (20_000, 10, 20, -math.sqrt(0.5)),
            (25_000, 12, 62 / 3, -130 / math.sqrt(42_200)),
            (30_000, 0, 11, -11),
            (35_000, 0, 12, 0),
            (50_000, 1, 1, 0),
        ],
    )


def test_large_constant_counts_have_zero_standard_deviation(spark):
    totals_df = make_counters_df(spark, dict.fromkeys([1, 2, 3], (10**12 + 1,)))
    assert {
        (row.stdev_rate, row.sigmas)
        for row in anomalies.compute_sigma_scores(
            totals_df, FIVE_SECOND_SETTINGS
        ).collect()
    } == {(0, 0)}


def test_debounce_drops_only_events_shortly_before_stronger_event(spark):
    events_df = scores(spark, {5: 1.4, 10: -2.0, 15: 1.5, 60: 3.0, 65: -3.0})
    debounced_df = anomalies.debounce(events_df, FIVE_SECOND_SETTINGS).select(
        "time_millis"
    )
    assert_rows(debounced_df, [(10_000,), (15_000,), (60_000,), (65_000,)])


def test_events_expire_relative_to_latest_element_score_or_explicit_time(spark):
    history_df = scores(spark, {5: 1.4, 10: 1.3, 15: 1.5, 55: 3.0, 60: 0.0})
    settings = replace(FIVE_SECOND_SETTINGS, event_timeout_millis=45_000)
    assert_rows(
        anomalies.build_event_log(history_df, settings),
        [("b", "b/1", [(15_000, 1.5), (55_000, 3.0)], 1)],
    )
    assert_rows(
        anomalies.build_event_log(history_df, settings, now=lit(200_000)),
        [("b", "b/1", [], 3)],
    )
