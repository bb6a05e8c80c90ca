"""Tests that approximate aggregates match the exact values within their error bounds."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from linepulse import schemas
from linepulse.operators import network
from linepulse.plans.live_records import stream_heavy_logins
from linepulse.plans.network import (
    approx_distinct_subscribers,
    approx_duration_quantiles,
)
from linepulse.plans.shared_sql import RECORDS_WITH_DSLAM
from linepulse.sources.feed import follow_records
from linepulse.streaming.flood_jobs import heavy_logins_job
from tests.compare import sql_rows
from tests.rows import Inbox, make_dataframe, make_record


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_subscribers(spark, data_dir):
    query = f"""
        SELECT arrived_at::DATE AS day, ['dslam', 'bras', NULL, 'global'][grouping(bras, dslam) + 1], bras, dslam,
            count(*), count(DISTINCT phone)
        FROM ({RECORDS_WITH_DSLAM}) WHERE phone IS NOT NULL GROUP BY day, ROLLUP (bras, dslam)
    """
    exact = {row[:-1]: row[-1] for row in sql_rows(query, data_dir)}
    estimated = {
        row[:-1]: row[-1]
        for row in approx_distinct_subscribers(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_merged_sketches_deduplicate_subscribers_across_dslams(spark):
    records = [
        make_record(0, vlan=vlan, phone=str(i))
        for vlan in (1, 2)
        for i in range(vlan * 5000, vlan * 5000 + 20_000)
    ]
    estimates = network.estimate_distinct_subscribers(
        network.build_subscriber_sketches(
            make_dataframe(spark, schemas.RECORDS_SCHEMA, records)
        )
    )
    actual = sorted(row.subscribers for row in estimates.collect())
    assert actual == pytest.approx([20_000, 20_000, 25_000, 25_000], rel=0.05)


def test_duration_quantiles(spark, data_dir):
    query = """
        SELECT bras, list(duration ORDER BY duration) FROM cdr_records
        WHERE state = 'C' AND bras IS NOT NULL AND duration >= 0 GROUP BY ROLLUP (bras)
    """
    durations_by_bras = dict(sql_rows(query, data_dir))
    rows = approx_duration_quantiles(spark, data_dir).collect()
    assert {row.bras: row.stops for row in rows} == {
        bras: len(durations) for bras, durations in durations_by_bras.items()
    }
    for bras, stop_count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations_by_bras[bras]
            assert (
                bisect_left(durations_by_bras[bras], estimate)
                <= (quantile + 0.005) * stop_count + 1
            )
            assert (
                bisect_right(durations_by_bras[bras], estimate)
                >= (quantile - 0.005) * stop_count - 1
            )


def assert_heavy_hitter_logins(rows, exact_counts: Counter, share: float) -> None:
    total = exact_counts.total()
    assert (
        {row.login for row in rows}
        >= {login for login, count in exact_counts.items() if count > share * total}
        != set()
    )
    for login, estimated_count, total_records in rows:
        assert total_records == total
        assert exact_counts[login] >= share / 2 * total
        assert 0 <= exact_counts[login] - estimated_count <= share / 4 * total


def test_heavy_hitter_logins(spark, data_dir):
    exact_counts = Counter(
        login
        for (login,) in sql_rows(
            "SELECT login FROM cdr_records WHERE login <> ''", data_dir
        )
    )
    assert_heavy_hitter_logins(
        stream_heavy_logins(spark, data_dir).collect(), exact_counts, share=0.002
    )


def test_finds_heavy_hitters_when_login_cardinality_exceeds_summary_capacity(
    spark, tmp_path, folder
):
    rng = random.Random(9)
    inbox = Inbox(spark, tmp_path / "in")
    exact_counts = Counter()
    for batch in range(4):
        logins = [f"u{int(rng.paretovariate(0.3))}" for _ in range(2000)] + [
            f"burst{batch % 3}"
        ] * 500
        exact_counts.update(logins)
        inbox.drop_records(make_record(0, login=login) for login in [*logins, "", None])
        job = heavy_logins_job(follow_records(inbox), folder, share=0.08)
        job.catch_up()
        assert_heavy_hitter_logins(
            job.read("logins").collect(), exact_counts, share=0.08
        )
    assert (
        spark.read.parquet(f"{folder.path}/_state/summary/version=3").count()
        <= 102
        < len(exact_counts) / 10
    )
