"""Queries that detect, classify and group faults in the stored records, statistics and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import alerts, outages
from linepulse.operators.placement import assign_dslam_and_interval
from linepulse.plans import shared_sql as sql
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.tables import read_table


def _ticks(table: str) -> str:
    return f"""
        SELECT time_millis, lead(time_millis) OVER (ORDER BY time_millis) AS next_millis
        FROM (SELECT DISTINCT time_millis FROM {table})
    """


_EXPECTED = f"""
    SELECT bras, dslam, string_split(dslam, '/')[-1] AS vlan, cdr_rate, next_millis, NOT EXISTS (
        SELECT 1 FROM stats_history s WHERE s.bras = r.bras AND s.dslam = r.dslam AND s.time_millis = next_millis
    ) AS lost
    FROM ({sql.RATES}) r JOIN ({_ticks("stats_history")}) USING (time_millis)
    WHERE cdr_rate > 0.09 AND next_millis IS NOT NULL
"""


def ratio_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect intervals in which an element's short-stop ratio was too high or its start ratio too low."""
    return alerts.detect_ratio_events(
        read_table(spark, data_dir, "stats_history"), settings
    )


RATIO_EVENTS_SQL = """
    SELECT time_millis, bras, dslam, 'short_stop' AS kind, max(short_stop_ratio) AS ratio
    FROM stats_history WHERE short_stop_ratio >= 0.3 AND NOT isnan(short_stop_ratio) GROUP BY ALL
    UNION ALL
    SELECT time_millis, bras, dslam, 'start', min(start_ratio) FROM stats_history WHERE start_ratio <= 0.2 GROUP BY ALL
"""


def session_drop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect elements that lost more than half their sessions between consecutive snapshots."""
    return outages.detect_session_drops(read_table(spark, data_dir, "session_counts"))


SESSION_DROP_EVENTS_SQL = f"""
    WITH counts AS (SELECT time_millis, bras, dslam, max(sessions) AS n FROM session_counts GROUP BY ALL)
    SELECT next_millis AS time_millis, a.bras, a.dslam, a.n AS sessions_before, if(b.bras IS NULL, 0, b.n) AS sessions
    FROM counts a JOIN ({_ticks("session_counts")}) t ON a.time_millis = t.time_millis
    LEFT JOIN counts b ON a.bras = b.bras AND a.dslam = b.dslam AND b.time_millis = next_millis
    WHERE next_millis IS NOT NULL AND a.n > 10 AND 2 * sessions < a.n
"""


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outage episodes: periods in which a previously busy element sent no records."""
    return outages.detect_outage_episodes(read_table(spark, data_dir, "stats_history"))


OUTAGE_EPISODES_SQL = f"""
    SELECT bras, dslam, start_millis,
        (SELECT count(*) FROM ({_ticks("stats_history")}) t WHERE t.time_millis >= start_millis
         AND (recovered_millis IS NULL OR t.time_millis < recovered_millis)) AS silent_ticks,
        recovered_millis, cdr_rate AS rate_before
    FROM (SELECT bras, dslam, cdr_rate, next_millis AS start_millis,
              (SELECT min(time_millis) FROM stats_history s
               WHERE s.bras = e.bras AND s.dslam = e.dslam AND s.time_millis > next_millis) AS recovered_millis
          FROM ({_EXPECTED}) e WHERE lost)
"""


def outage_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each outage as affecting a BRAS, a VLAN or a single DSLAM."""
    return outages.outage_scope(read_table(spark, data_dir, "stats_history"))


OUTAGE_SCOPE_SQL = f"""
    SELECT next_millis AS time_millis, tier,
        CASE tier WHEN 'bras' THEN bras WHEN 'vlan' THEN vlan ELSE dslam END AS node, count(*) AS lost
    FROM (
        SELECT *, CASE WHEN sum(lost::INT) OVER b >= 2 AND avg(lost::INT) OVER b > 0.5 THEN 'bras'
                       WHEN sum(lost::INT) OVER v >= 2 AND avg(lost::INT) OVER v > 0.5 THEN 'vlan'
                       ELSE 'dslam' END AS tier
        FROM ({_EXPECTED}) WINDOW b AS (PARTITION BY next_millis, bras), v AS (PARTITION BY next_millis, vlan)
    ) e WHERE e.lost GROUP BY ALL
"""


def outage_affected_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the subscriber lines affected by each outage of a busy element, with their reconnection times."""
    return outages.find_affected_lines(
        assign_dslam_and_interval(read_table(spark, data_dir, "cdr_records"), settings),
        settings,
    )


OUTAGE_AFFECTED_LINES_SQL = f"""
    WITH records AS ({sql.RECORDS_WITH_DSLAM}), counted AS ({sql.select_counters("FROM records")}),
    outages AS (
        SELECT time_millis + 120000 AS outage_millis, bras, dslam FROM counted
        WHERE total > 10 AND time_millis < (SELECT max(time_millis) FROM counted)
        EXCEPT SELECT time_millis, bras, dslam FROM counted
    ),
    deciding AS (
        SELECT * FROM records JOIN (SELECT DISTINCT outage_millis FROM outages) ON time_millis < outage_millis
        QUALIFY row_number() OVER (PARTITION BY outage_millis, phone ORDER BY time_millis DESC, {sql.NEWEST_FIRST}) = 1
    )
    SELECT outage_millis AS time_millis, bras, dslam, phone, state IS NOT DISTINCT FROM 'A' AS was_online, (
        SELECT min({sql.to_epoch_millis("r.arrived_at")}) FROM records r
        WHERE r.phone = d.phone AND r.state = 'A' AND r.time_millis >= d.outage_millis
    ) AS back_millis
    FROM deciding d SEMI JOIN outages USING (outage_millis, bras, dslam)
    WHERE phone IS NOT NULL AND (state = 'A' OR d.time_millis = outage_millis - 120000)
"""


def alert_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each element's successive alerts into episodes."""
    return alerts.merge_alerts_into_episodes(
        read_table(spark, data_dir, "stats_history"), settings
    )


ALERT_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, (time_millis - lag(time_millis) OVER (PARTITION BY bras, dslam ORDER BY time_millis) < 396000)
            IS NOT TRUE AS begins
        FROM (SELECT DISTINCT time_millis, bras, dslam FROM stats_history WHERE {sql.IS_ALERT})
    )
    SELECT bras, dslam, min(time_millis) AS start_millis, max(time_millis) AS end_millis, count(*) AS alerts
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY bras, dslam ORDER BY time_millis) AS episode FROM marked)
    GROUP BY bras, dslam, episode
"""


def incident_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group alerts that span a BRAS or an entire VLAN into incidents."""
    return alerts.group_alerts_into_incidents(
        read_table(spark, data_dir, "stats_history"), settings
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest sixteen candidate alert thresholds against the fault tickets."""
    statistics, tickets = (
        read_table(spark, data_dir, name) for name in ("stats_history", "fault_tickets")
    )
    return alerts.threshold_backtest(statistics, tickets)


THRESHOLD_BACKTEST_SQL = """
    WITH trials AS (
        SELECT 'decrease' AS rule, unnest([-25, -50, -75, -90]) AS limit_pct
        UNION ALL SELECT 'increase', unnest([25, 50, 100, 150])
        UNION ALL SELECT 'short_stop', unnest([10, 20, 30, 40])
        UNION ALL SELECT 'start', unnest([10, 20, 30, 40])
    ),
    raised AS (
        SELECT DISTINCT rule, limit_pct, time_millis, bras, dslam FROM trials JOIN stats_history ON CASE rule
            WHEN 'decrease' THEN cdr_rate_change <= limit_pct / 100
            WHEN 'increase' THEN cdr_rate_change >= limit_pct / 100 AND NOT isnan(cdr_rate_change)
            WHEN 'short_stop' THEN short_stop_ratio >= limit_pct / 100 AND NOT isnan(short_stop_ratio)
            ELSE start_ratio <= limit_pct / 100 END
    ),
    covering AS (
        SELECT rule, limit_pct, (time_millis, r.bras, r.dslam) AS alert, ticket_id
        FROM raised r LEFT JOIN fault_tickets t ON r.bras = t.bras AND r.dslam = t.dslam
            AND time_millis * 1000 BETWEEN epoch_us(opened_at) AND epoch_us(closed_at)
    )
    SELECT rule, limit_pct, count(DISTINCT alert) AS alerts,
        count(DISTINCT alert) FILTER (ticket_id IS NOT NULL) AS covered_alerts,
        count(DISTINCT ticket_id) AS tickets_found,
        (SELECT count(closed_at) FROM fault_tickets) - count(DISTINCT ticket_id) AS tickets_missed
    FROM trials LEFT JOIN covering USING (rule, limit_pct) GROUP BY rule, limit_pct
"""
