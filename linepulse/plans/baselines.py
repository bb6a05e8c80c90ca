"""Per-element rate baselines computed from historical statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import baselines, correlation
from linepulse.plans import shared_sql as sql
from linepulse.sources.tables import read_table


def _load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.get_element_rates(read_table(spark, data_dir, "stats_history"))


def day_over_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly rates with the same hour of the previous seven days to detect drift too slow for live scoring."""
    return baselines.compare_day_over_day(
        baselines.aggregate_hourly_statistics(
            read_table(spark, data_dir, "stats_history")
        )
    )


DAY_OVER_DAY_RATES_SQL = f"""
    WITH hourly AS (
        SELECT {sql.HOUR_OF_INTERVAL} AS hour_millis, bras, dslam, avg(cdr_rate) AS mean_rate
        FROM ({sql.RATES}) GROUP BY ALL
    )
    SELECT a.hour_millis, bras, dslam, a.mean_rate, count(*)::INT AS days_used, median(b.mean_rate) AS usual_rate,
        if(usual_rate > 0, a.mean_rate / usual_rate, NULL) AS ratio
    FROM hourly a JOIN hourly b USING (bras, dslam)
    WHERE (a.hour_millis - b.hour_millis) / 86400000 IN (1, 2, 3, 4, 5, 6, 7)
    GROUP BY a.hour_millis, bras, dslam, a.mean_rate
"""


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each element's long-term mean and standard deviation, sigma-clipped to exclude spikes and faults."""
    return baselines.sigma_clipped_baseline(_load_rates(spark, data_dir))


def smoothed_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rate with the exponentially weighted moving average (EWMA) of the preceding rates."""
    return baselines.compute_ewma_baseline(_load_rates(spark, data_dir))


SMOOTHED_RATE_BASELINE_SQL = f"""
    WITH RECURSIVE series AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS n FROM ({sql.RATES})
    ),
    smoothed AS (
        SELECT bras, dslam, n, cdr_rate AS m, 0::DOUBLE AS v FROM series WHERE n = 1
        UNION ALL
        SELECT x.bras, x.dslam, x.n, m + 0.1 * (cdr_rate - m), 0.9 * (v + 0.1 * (cdr_rate - m) * (cdr_rate - m))
        FROM smoothed s JOIN series x ON x.bras = s.bras AND x.dslam = s.dslam AND x.n = s.n + 1
    )
    SELECT time_millis, x.bras, x.dslam, cdr_rate, m AS expected_rate, sqrt(v) AS stdev_rate,
        s.n >= 10 AND abs(cdr_rate - m) > 3 * sqrt(v) + 1e-9 AS alarm
    FROM smoothed s JOIN series x ON x.bras = s.bras AND x.dslam = s.dslam AND x.n = s.n + 1
"""


def element_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rate correlations between DSLAMs on the same BRAS to select peers for fault analysis."""
    return correlation.compute_rate_correlations(_load_rates(spark, data_dir))


ELEMENT_RATE_CORRELATION_SQL = f"""
    SELECT bras, a.dslam AS dslam_a, b.dslam AS dslam_b, count(*) AS common_times,
        round(corr(a.cdr_rate, b.cdr_rate), 6) AS correlation
    FROM ({sql.RATES}) a JOIN ({sql.RATES}) b USING (bras, time_millis) WHERE a.dslam < b.dslam GROUP BY ALL
    HAVING count(*) >= 10 AND min(a.cdr_rate) < max(a.cdr_rate) AND min(b.cdr_rate) < max(b.cdr_rate)
"""
