"""Queries for the operations dashboard: chart tables and three JSON reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import dashboard, reports
from linepulse.plans import shared_sql as sql
from linepulse.sources.tables import read_table

# Default reference time for the freshness check: 2025-03-10 00:05 UTC.
FRESHNESS_CHECK_MILLIS = 1_741_565_100_000

_AGE = "((SELECT max(time_millis) FROM stats_history) - time_millis) // 1000"
_BAND = """CASE WHEN isnan(cdr_rate_change) THEN NULL WHEN cdr_rate_change < -0.5 THEN -2
    WHEN cdr_rate_change < -0.25 THEN -1 WHEN cdr_rate_change > 0.25 THEN 1 END"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored session snapshot."""
    return dashboard.get_latest_snapshot(read_table(spark, data_dir, "session_counts"))


LATEST_SNAPSHOT_SQL = "SELECT * FROM session_counts WHERE time_millis = (SELECT max(time_millis) FROM session_counts)"


def sessions_per_bras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum open sessions per BRAS in the latest snapshot."""
    return dashboard.sum_sessions(latest_snapshot(spark, data_dir), "bras")


SESSIONS_PER_BRAS_SQL = f"""
    SELECT bras, coalesce(sum(sessions), 0)::BIGINT AS sessions FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY bras
"""


def topology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest snapshot into DSLAM, BRAS and global session totals."""
    return dashboard.build_topology_rollup(latest_snapshot(spark, data_dir))


TOPOLOGY_ROLLUP_SQL = f"""
    SELECT CASE grouping(bras, dslam) WHEN 0 THEN 'dslam' WHEN 1 THEN 'bras' ELSE 'global' END AS tier,
        bras, dslam, coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM ({LATEST_SNAPSHOT_SQL}) GROUP BY ROLLUP (bras, dslam)
"""


def topology_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot as node-parent rows for a treemap."""
    return dashboard.build_topology_tree(latest_snapshot(spark, data_dir))


TOPOLOGY_TREE_SQL = f"""
    SELECT dslam AS node, bras AS parent, sessions FROM ({LATEST_SNAPSHOT_SQL})
    UNION ALL SELECT DISTINCT bras, 'Global', 0 FROM ({LATEST_SNAPSHOT_SQL})
    UNION ALL SELECT 'Global', NULL, 0
"""


def dslam_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each DSLAM to its numeric ID on the events chart."""
    return dashboard.build_dslam_index(read_table(spark, data_dir, "stats_history"))


DSLAM_INDEX_SQL = """
    SELECT dslam, row_number() OVER (ORDER BY min(bras), dslam) - 1 AS dslam_id, min(bras) AS bras
    FROM stats_history GROUP BY dslam
"""


def rate_change_events(
    spark: SparkSession, data_dir: str, now_millis: int | None = None
) -> DataFrame:
    """Return significant rate changes with their band, age and DSLAM ID."""
    return dashboard.get_rate_change_events(
        read_table(spark, data_dir, "stats_history"), now_millis
    )


RATE_CHANGE_EVENTS_SQL = f"""
    SELECT time_millis, dslam, dslam_id, {_AGE} AS seconds_ago, {_BAND} AS band
    FROM stats_history JOIN ({DSLAM_INDEX_SQL}) USING (dslam) WHERE band IS NOT NULL
"""


def band_pivot(
    spark: SparkSession, data_dir: str, now_millis: int | None = None
) -> DataFrame:
    """Pivot significant rate changes by band into four scatter chart series."""
    statistics = read_table(spark, data_dir, "stats_history")
    return dashboard.pivot_bands(
        dashboard.get_rate_change_events(statistics, now_millis, four_bands=True)
    )


BAND_PIVOT_SQL = f"""
    SELECT {_AGE} AS seconds_ago, if(band = -2, dslam_id, NULL) AS below_50, if(band = -1, dslam_id, NULL) AS below_25,
        if(band = 1 AND cdr_rate_change <= 0.5, dslam_id, NULL) AS above_25,
        if(cdr_rate_change > 0.5, dslam_id, NULL) AS above_50
    FROM (SELECT *, {_BAND} AS band FROM stats_history) JOIN ({DSLAM_INDEX_SQL}) USING (dslam) WHERE band IS NOT NULL
"""


def rate_history(
    spark: SparkSession,
    data_dir: str,
    dslam: str = dashboard.DEFAULT_DSLAM,
    now_millis: int | None = None,
) -> DataFrame:
    """Return the rate history of one DSLAM, oldest first."""
    return dashboard.rate_history(
        read_table(spark, data_dir, "stats_history"), dslam, now_millis
    )


_HISTORY_OF = f"""
    SELECT row_number() OVER (ORDER BY time_millis, cdr_rate NULLS FIRST) AS point_no, dslam,
        {_AGE} AS seconds_ago, cdr_rate
    FROM stats_history WHERE dslam =
"""
RATE_HISTORY_SQL = f"{_HISTORY_OF} '{dashboard.DEFAULT_DSLAM}'"


def drilldown_by_id(
    spark: SparkSession, data_dir: str, dslam_id: int = 1, now_millis: int | None = None
) -> DataFrame:
    """Return the rate history for a DSLAM ID selected on the events chart."""
    return dashboard.get_rate_history_by_id(
        read_table(spark, data_dir, "stats_history"), dslam_id, now_millis
    )


DRILLDOWN_BY_ID_SQL = (
    f"{_HISTORY_OF} (SELECT dslam FROM ({DSLAM_INDEX_SQL}) WHERE dslam_id = 1)"
)


def data_freshness(
    spark: SparkSession, data_dir: str, now_millis: int = FRESHNESS_CHECK_MILLIS
) -> DataFrame:
    """Compute the age of the latest statistics, overall and per element, to detect stalled jobs or offline nodes."""
    return dashboard.compute_data_freshness(
        read_table(spark, data_dir, "stats_history"), now_millis
    )


DATA_FRESHNESS_SQL = f"""
    SELECT bras, dslam, max(time_millis) AS newest_millis,
        ({FRESHNESS_CHECK_MILLIS} - max(time_millis)) // 1000 AS seconds_ago
    FROM stats_history GROUP BY GROUPING SETS ((bras, dslam), ())
"""


def stats_by_element(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rate change history with global row numbers ordered by element and time."""
    return dashboard.get_rate_changes_by_element(
        read_table(spark, data_dir, "stats_history")
    )


STATS_BY_ELEMENT_SQL = """
    SELECT row_number() OVER (ORDER BY bras, dslam, time_millis, cdr_rate_change NULLS FIRST) AS row_no,
        time_millis, bras, dslam, cdr_rate_change
    FROM stats_history
"""


def sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON report for the topology page."""
    return reports.build_sessions_report(read_table(spark, data_dir, "session_counts"))


SESSIONS_REPORT_SQL = f"""
    SELECT max(time_millis) AS time_millis, json_object(
        'sessionsPerDslam',
        coalesce(list(json_array(dslam, bras, sessions) ORDER BY dslam, bras, sessions NULLS FIRST), []),
        'sessionsPerBras',
        (SELECT coalesce(list(json_array(bras, sessions) ORDER BY bras), []) FROM ({SESSIONS_PER_BRAS_SQL}))
    )::VARCHAR AS report
    FROM ({LATEST_SNAPSHOT_SQL})
"""


def rate_change_report(
    spark: SparkSession, data_dir: str, now_millis: int | None = None
) -> DataFrame:
    """Build the JSON reports for the events page, one per hour of history."""
    return reports.build_rate_change_report(
        read_table(spark, data_dir, "stats_history"), now_millis
    )


RATE_CHANGE_REPORT_SQL = f"""
    WITH aged AS (SELECT *, {sql.HOUR_OF_INTERVAL} AS hour_millis, {_AGE} AS age, {_BAND} AS band FROM stats_history),
    ids AS (
        SELECT hour_millis, dslam, row_number() OVER (PARTITION BY hour_millis ORDER BY min(bras), dslam) - 1 AS id
        FROM aged GROUP BY hour_millis, dslam
    ),
    maps AS (SELECT hour_millis, map(list(id ORDER BY id), list(dslam ORDER BY id)) AS names FROM ids GROUP BY ALL)
    SELECT hour_millis, count(band) AS events, json_object(
        'dslamMap', first(names),
        'events', coalesce(list([age, id, band] ORDER BY id, time_millis, band) FILTER (band IS NOT NULL), []),
        'maxTime', min(age)
    )::VARCHAR AS report
    FROM aged JOIN ids USING (hour_millis, dslam) JOIN maps USING (hour_millis) GROUP BY hour_millis
"""


def rate_history_report(
    spark: SparkSession,
    data_dir: str,
    dslam: str | None = None,
    now_millis: int | None = None,
) -> DataFrame:
    """Build the JSON reports for the history page, for all DSLAMs or only the given one."""
    statistics = read_table(spark, data_dir, "stats_history")
    if dslam is None:
        return reports.build_rate_history_reports(statistics, now_millis)
    return reports.build_rate_history_report(statistics, dslam, now_millis)


RATE_HISTORY_REPORT_SQL = f"""
    SELECT dslam, count(*) AS points,
        '{{"cdrRates":[' || string_agg(entry, ',' ORDER BY time_millis, rate NULLS FIRST)
            || '],"dslam":' || to_json(dslam) || '}}' AS report
    FROM (SELECT *, {sql.finite_or_null("cdr_rate")} AS rate,
              '[' || {_AGE} || ',' || coalesce(rate::VARCHAR::DECIMAL(38, 6)::VARCHAR, 'null') || ']' AS entry
          FROM stats_history)
    GROUP BY dslam
"""
