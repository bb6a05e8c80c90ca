"""Tests for baselines and correlations, checked against pure-Python reference implementations."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest

from linepulse import schemas
from linepulse.operators import baselines, correlation
from linepulse.plans.baselines import sigma_clipped_baseline
from linepulse.plans.shared_sql import RATES
from tests.compare import assert_rows, sql_rows
from tests.rows import make_dataframe


def compute_element_rates(spark, series, step=120_000):
    rows = [
        (i * step, "b", dslam, rate)
        for dslam, values in series.items()
        for i, rate in enumerate(values)
    ]
    return baselines.get_element_rates(
        make_dataframe(spark, schemas.STATISTICS_SCHEMA, rows)
    )


def compute_clipped_stats(rates: list[float]) -> tuple:
    inliers, iterations = rates, 0
    while iterations < 10:
        mean, threshold = (
            statistics.fmean(inliers),
            3 * statistics.pstdev(inliers) + 1e-9,
        )
        next_inliers = [rate for rate in inliers if abs(rate - mean) <= threshold]
        if next_inliers == inliers:
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        len(inliers),
        len(rates) - len(inliers),
        iterations,
        statistics.fmean(inliers),
        statistics.pstdev(inliers),
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_sigma_clipping_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series = defaultdict(list)
    for _, bras, dslam, rate in sql_rows(RATES, data_dir):
        series[bras, dslam].append(rate)
    assert_rows(
        sigma_clipped_baseline(spark, data_dir),
        [(*key, *compute_clipped_stats(rates)) for key, rates in series.items()],
    )


def test_sigma_clipping_stops_after_ten_iterations_and_constant_rates_have_zero_stdev(
    spark,
):
    series = {
        "steep": [1.0, 1.5] * 20 + [10.0**power for power in range(2, 16)],
        "flat": [0.1] * 30 + [50.0],
    }
    result = baselines.sigma_clipped_baseline(compute_element_rates(spark, series))
    assert_rows(
        result,
        [("b", name, *compute_clipped_stats(rates)) for name, rates in series.items()],
    )
    assert {(row.rounds, row.stdev_rate == 0) for row in result.collect()} == {
        (10, False),
        (1, True),
    }


def test_ewma_matches_recurrence_on_long_series(spark):
    rng = random.Random(6)
    series = {
        "noisy": [1e6 if i in (700, 1310) else rng.random() for i in range(4200)],
        "flat": [0.1] * 1500,
    }
    expected = []
    for name, (mean, *remaining_rates) in series.items():
        variance = 0.0
        for i, rate in enumerate(remaining_rates, 1):
            residual, stdev = rate - mean, math.sqrt(variance)
            is_anomaly = i >= 10 and abs(residual) > 3 * stdev + 1e-9
            expected.append((i * 120_000, "b", name, rate, mean, stdev, is_anomaly))
            mean = mean + 0.1 * residual
            variance = 0.9 * (variance + 0.1 * residual * residual)
    assert_rows(
        baselines.compute_ewma_baseline(compute_element_rates(spark, series)), expected
    )


def test_correlations_aggregate_across_tiles_and_weeks(spark):
    rng = random.Random(8)
    days = range(40)
    series = {
        f"n{i}": [rng.choice([None, day + rng.random() * i, 0.5]) for day in days]
        for i in range(9)
    }
    series["far from zero"] = [1e9 + rng.randrange(9) for _ in days]
    series["flat each week"] = [day // 7 / 10 for day in days]
    series["flat on even days"] = [rng.random() if day % 2 else 0.1 for day in days]
    series["only on even days"] = [None if day % 2 else rng.random() for day in days]
    series["too short"] = [rng.random() for _ in range(9)]
    expected = []
    for a, b in itertools.combinations(sorted(series), 2):
        left, right = zip(
            *(
                pair
                for pair in zip(series[a], series[b], strict=False)
                if None not in pair
            ),
            strict=True,
        )
        if len(left) >= 10 and len(set(left)) > 1 and len(set(right)) > 1:
            expected.append(
                ("b", a, b, len(left), round(statistics.correlation(left, right), 6))
            )
    assert_rows(
        correlation.compute_rate_correlations(
            compute_element_rates(spark, series, step=86_400_000), nodes_per_tile=4
        ),
        expected,
    )
