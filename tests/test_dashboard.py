"""Tests for dashboard tables and JSON reports, checked against hand-computed results."""

from __future__ import annotations

import json
import math

from linepulse import schemas
from linepulse.operators import dashboard, reports
from tests.compare import assert_rows
from tests.rows import make_dataframe


def test_rate_change_bands_exclude_inner_bounds(spark):
    expected = [
        (-0.75, -2, -2),
        (-0.5, -1, -1),
        (0.5, 1, 1),
        (0.75, 1, 2),
        (math.inf, 1, 2),
    ]
    expected += [(change, None, None) for change in (-0.25, 0.25, math.nan, None)]
    changes = make_dataframe(spark, "cdr_rate_change double", expected)
    assert_rows(
        changes.select(
            "*",
            dashboard.rate_change_band(),
            dashboard.rate_change_band(four_bands=True),
        ),
        expected,
    )


def test_dslam_ids_follow_lexicographic_order_and_support_history_lookup(spark):
    rows = [
        (1000, "a", "a/2", 0.5),
        (1000, "a", "a/10"),
        (4000, "b", "b/0"),
        (2000, "a", "a/2", 0.25),
    ]
    statistics = make_dataframe(spark, schemas.STATISTICS_SCHEMA, rows)
    assert_rows(
        dashboard.build_dslam_index(statistics),
        [("a/10", 0, "a"), ("a/2", 1, "a"), ("b/0", 2, "b")],
    )
    assert_rows(
        dashboard.get_rate_history_by_id(statistics, 1),
        [(1, "a/2", 3, 0.5), (2, "a/2", 2, 0.25)],
    )
    assert_rows(dashboard.get_rate_history_by_id(statistics, 3), [])


def test_data_age_is_truncated_toward_zero(spark):
    statistics = make_dataframe(
        spark, schemas.STATISTICS_SCHEMA, [(8001, "a", "a/1"), (11_500, "a", "a/2")]
    )
    ages = dashboard.compute_data_freshness(statistics, now_millis=10_000).select(
        "dslam", "seconds_ago"
    )
    assert_rows(ages, [("a/1", 1), ("a/2", -1), (None, -1)])


def test_sessions_report_contains_only_latest_snapshot(spark):
    rows = [
        (1000, "b", "b/3", 4),
        (2000, "b", "b/2", 3),
        (2000, "b", "b/2", None),
        (2000, 'é"\n', "b.c/1", None),
    ]
    [(time_millis, report)] = reports.build_sessions_report(
        make_dataframe(spark, schemas.SESSION_COUNTS_SCHEMA, rows)
    ).collect()
    expected = {
        "sessionsPerDslam": [
            ["b.c/1", 'é"\n', None],
            ["b/2", "b", None],
            ["b/2", "b", 3],
        ],
        "sessionsPerBras": [["b", 3], ['é"\n', 0]],
    }
    assert (time_millis, report) == (
        2000,
        json.dumps(expected, separators=(",", ":"), ensure_ascii=False),
    )


def test_rate_change_report_assigns_ids_to_dslams_without_events(spark):
    rows = [
        (1000, "a", "a/1", 1, 0),
        (2000, "a", "a/2", 1, 0.9),
        (1000, "a", "a/2", 1, -0.9),
    ]
    assert_rows(
        reports.build_rate_change_report(
            make_dataframe(spark, schemas.STATISTICS_SCHEMA, rows), now_millis=10_000
        ),
        [
            (
                0,
                2,
                '{"dslamMap":{"0":"a/1","1":"a/2"},"events":[[9,1,-2],[8,1,1]],"maxTime":8}',
            )
        ],
    )


def test_rate_history_report_supports_dslam_filter(spark):
    rates = [(2000, 0.0000005), (1000, 1e40), (1000, math.nan), (3000, -1e-9)]
    statistics = make_dataframe(
        spark,
        schemas.STATISTICS_SCHEMA,
        [(time_millis, "a", "10.0.0.1/2", rate) for time_millis, rate in rates],
    )
    expected_rates = f"[2,null],[2,{10**40}.000000],[1,0.000001],[0,0.000000]"
    assert_rows(
        reports.build_rate_history_report(statistics),
        [("10.0.0.1/2", 4, f'{{"cdrRates":[{expected_rates}],"dslam":"10.0.0.1/2"}}')],
    )
    assert_rows(
        reports.build_rate_history_report(statistics, "x/1"),
        [("x/1", 0, '{"cdrRates":[],"dslam":"x/1"}')],
    )
