"""Health statistics and rate anomalies, computed in batch from the stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from linepulse.functions.values import all_not_null
from linepulse.operators import anomalies, health, sessions
from linepulse.operators.placement import assign_dslam_and_interval
from linepulse.plans import shared_sql as sql
from linepulse.schemas import ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.tables import read_table


def cdr_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count records, starts, short stops and long stops per element and arrival interval."""
    return health.count_records(
        assign_dslam_and_interval(read_table(spark, data_dir, "cdr_records"), settings),
        settings,
    )


CDR_COUNTERS_SQL = sql.select_counters(sql.RECORDS_WITH_DSLAM)


def cdr_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the record rate, rate change, start ratio and short-stop ratio per element and interval."""
    return health.compute_health_metrics(
        cdr_counters(spark, data_dir, settings), settings
    )


CDR_STATS_SQL = sql.select_health_metrics(CDR_COUNTERS_SQL)


def cdr_stats_by_record_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute statistics by event time (the BRAS clock), so a late file does not cause a dip followed by a spike."""
    timestamped_records = read_table(spark, data_dir, "cdr_records").filter(
        all_not_null("last_update")
    )
    counters = health.count_records(
        assign_dslam_and_interval(timestamped_records, settings, clock="last_update"),
        settings,
    )
    return health.compute_health_metrics(counters, settings)


CDR_STATS_BY_RECORD_TIME_SQL = sql.select_health_metrics(
    sql.select_counters(sql.RECORDS_BY_RECORD_TIME)
)


def cdr_stats_gap_filled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute statistics with empty intervals gap-filled, so that a total outage is visible."""
    counters = cdr_counters(spark, data_dir, settings).drop("long_stops")
    return health.compute_health_metrics(
        health.fill_silent_intervals(counters, settings), settings
    )


CDR_STATS_GAP_FILLED_SQL = sql.select_health_metrics(f"""
    WITH counted AS ({CDR_COUNTERS_SQL}),
    grid AS (
        SELECT bras, dslam, unnest(range(first, (SELECT max(time_millis) + 1 FROM counted), 120000)) AS time_millis
        FROM (SELECT bras, dslam, min(time_millis) AS first FROM counted GROUP BY ALL)
    )
    SELECT * REPLACE (coalesce(total, 0) AS total) FROM grid LEFT JOIN counted USING (time_millis, bras, dslam)
""")


def threshold_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statistics rows that reach any of the four alert thresholds."""
    return cdr_stats(spark, data_dir, settings).filter(health.is_alert(settings))


THRESHOLD_ALERTS_SQL = f"SELECT * FROM ({CDR_STATS_SQL}) WHERE {sql.IS_ALERT}"


def health_by_tier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up statistics to BRAS, VLAN and network level to reveal faults spread thinly across elements."""
    counters = health.roll_up_counters(cdr_counters(spark, data_dir, settings))
    return health.compute_health_metrics(counters, settings, node=["tier", "node"])


_TIER_RECORDS = f"""
    SELECT *, unnest(['bras', 'vlan', 'global']) AS tier, unnest([bras, vlan::VARCHAR, 'Global']) AS node
    FROM ({sql.RECORDS_WITH_DSLAM})
"""
HEALTH_BY_TIER_SQL = sql.select_health_metrics(
    sql.select_counters(_TIER_RECORDS, "tier, node"), "tier, node"
)


def sigma_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the z-score of each element's rate from the mean and standard deviation of its last three intervals."""
    return anomalies.compute_sigma_scores(
        cdr_counters(spark, data_dir, settings), settings
    )


SIGMA_SCORES_SQL = sql.scores(sql.RECORDS_WITH_DSLAM)


def sigma_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sigma scores whose absolute value exceeds the anomaly threshold."""
    return anomalies.filter_anomalies(sigma_scores(spark, data_dir, settings), settings)


SIGMA_EVENTS_SQL = f"SELECT time_millis, bras, dslam, sigmas FROM ({SIGMA_SCORES_SQL}) WHERE abs(sigmas) > 1.3"


def debounce_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Debounce anomalies by dropping those closely followed by a stronger one."""
    return anomalies.debounce(sigma_events(spark, data_dir, settings), settings)


DEBOUNCE_EVENTS_SQL = f"""
    SELECT * FROM ({SIGMA_EVENTS_SQL}) WINDOW w AS (PARTITION BY bras, dslam ORDER BY time_millis)
    QUALIFY (lead(time_millis) OVER w - time_millis < 396000 AND abs(lead(sigmas) OVER w) - abs(sigmas) > 1e-9)
        IS NOT TRUE
"""


def event_log_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each element's anomalies from the last 24 hours of input, with a count of expired events."""
    totals = cdr_counters(spark, data_dir, settings).select(
        *ELEMENT_INTERVAL_KEYS, "total"
    )
    event_log = anomalies.build_event_log(
        anomalies.compute_sigma_scores(totals, settings),
        settings,
        now=health.latest_interval(totals),
    )
    rounded_events = transform(
        "events", lambda event: event.withField("sigmas", F.round(event["sigmas"], 6))
    )
    return event_log.withColumn("events", rounded_events)


EVENT_LOG_SNAPSHOT_SQL = f"""
    SELECT bras, dslam,
        coalesce(list(struct_pack(time_millis, sigmas := round(sigmas, 6)) ORDER BY time_millis) FILTER (live), [])
            AS events,
        count(*) FILTER (NOT live) AS expired
    FROM (SELECT *, time_millis >= (SELECT max(time_millis) FROM ({sql.RECORDS_WITH_DSLAM})) - 86400000 AS live
          FROM ({SIGMA_EVENTS_SQL}))
    GROUP BY ALL
"""


def anomaly_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each anomaly with its element's open session counts immediately before and after it."""
    deltas = sessions.compute_session_deltas(
        assign_dslam_and_interval(read_table(spark, data_dir, "cdr_records"), settings)
    )
    return anomalies.compute_session_impact(
        sigma_events(spark, data_dir, settings), deltas
    )


ANOMALY_IMPACT_SQL = f"""
    SELECT time_millis, bras, dslam, sigmas,
        count(*) FILTER (since < time_millis AND (until IS NULL OR until >= time_millis)) AS sessions_before,
        count(*) FILTER (since <= time_millis AND (until IS NULL OR until > time_millis)) AS sessions_after
    FROM ({SIGMA_EVENTS_SQL}) LEFT JOIN ({sql.OPEN_SESSION_SPANS}) USING (bras, dslam) GROUP BY ALL
"""
