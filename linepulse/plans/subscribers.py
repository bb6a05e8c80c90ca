"""Queries on subscriber lines: usage, connection stability, IP addresses and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import addresses, subscribers, usage
from linepulse.plans import shared_sql as sql
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.tables import read_table

_USAGE = """
    SELECT *, lag(last_update) OVER w AS previous_update,
        if(bytes_down >= lag(bytes_down) OVER w, bytes_down - lag(bytes_down) OVER w, bytes_down) AS used_down,
        if(bytes_up >= lag(bytes_up) OVER w, bytes_up - lag(bytes_up) OVER w, bytes_up) AS used_up
    FROM cdr_records WHERE session_id IS NOT NULL AND last_update IS NOT NULL AND bytes_down >= 0 AND bytes_up >= 0
    WINDOW w AS (PARTITION BY session_id ORDER BY last_update, bytes_down, bytes_up, record_id)
"""
_ADDRESSED = """
    SELECT * FROM cdr_records
    WHERE session_id IS NOT NULL AND last_update IS NOT NULL AND user_ip NOT IN ('', '0.0.0.0')
"""


def _load_usage_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.compute_usage_deltas(read_table(spark, data_dir, "cdr_records"))


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes used per line and day, accounting for duplicate records and counter resets."""
    return usage.aggregate_daily_usage(_load_usage_deltas(spark, data_dir))


SUBSCRIBER_DAILY_USAGE_SQL = f"""
    SELECT phone, last_update::DATE AS usage_date, count(DISTINCT session_id) AS sessions,
        sum(used_down)::BIGINT AS bytes_down, sum(used_up)::BIGINT AS bytes_up
    FROM ({_USAGE}) GROUP BY ALL
"""


def element_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bytes transferred per access node and hour, for capacity planning."""
    return usage.aggregate_hourly_traffic(_load_usage_deltas(spark, data_dir))


ELEMENT_HOURLY_TRAFFIC_SQL = f"""
    WITH spans AS (
        SELECT bras, bras || '/' || {sql.extract_vlan()} AS dslam, used_down, used_up, epoch_us(last_update) AS until,
            if(last_update - previous_update <= INTERVAL 24 HOUR, epoch_us(previous_update), until) AS since
        FROM ({_USAGE}) WHERE bras IS NOT NULL AND nas_port IS NOT NULL
    ),
    hours AS (
        SELECT *, unnest(range({sql.floor_div("since", 3_600_000_000)} * 3600000000, until + 1, 3600000000)) AS hour
        FROM spans
    ),
    shares AS (
        SELECT *, if(since = until, 1, (least(until, hour + 3600000000) - greatest(since, hour)) / (until - since))
            AS share
        FROM hours
    )
    SELECT hour // 1000 AS hour_millis, bras, dslam, sum(used_down * share) AS bytes_down,
        sum(used_up * share) AS bytes_up
    FROM shares GROUP BY ALL HAVING bytes_down > 0 OR bytes_up > 0
"""


def top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lines by download volume for each access server."""
    return usage.get_top_talkers(_load_usage_deltas(spark, data_dir))


TOP_TALKERS_SQL = f"""
    SELECT bras, (row_number() OVER (PARTITION BY bras ORDER BY used DESC, phone))::INT AS place, phone,
        used::BIGINT AS bytes_down, used / sum(used) OVER (PARTITION BY bras) AS share
    FROM (SELECT bras, phone, sum(used_down) AS used FROM ({_USAGE}) GROUP BY ALL)
    WHERE bras IS NOT NULL AND phone IS NOT NULL AND used > 0 QUALIFY place <= 10
"""


def flapping_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find lines with three or more very short sessions within an hour, which raise the short-stop ratio."""
    return subscribers.flapping_lines(
        read_table(spark, data_dir, "cdr_records"), settings
    )


FLAPPING_LINES_SQL = f"""
    WITH short AS (
        SELECT phone, session_id, min(last_update) AS ended FROM cdr_records
        WHERE state = 'C' AND duration < 5 AND session_id IS NOT NULL AND last_update IS NOT NULL GROUP BY ALL
    ),
    counted AS (
        SELECT phone, a.session_id, a.ended, count(*) AS n FROM short a JOIN short b USING (phone)
        WHERE b.ended <= a.ended AND b.ended > a.ended - INTERVAL 1 HOUR GROUP BY ALL
    )
    SELECT phone, count(*) AS short_sessions, max(n) AS peak_per_hour,
        {sql.to_epoch_millis("first(ended ORDER BY n DESC, ended)")} AS peak_millis
    FROM counted GROUP BY phone HAVING max(n) >= 3
"""


def reconnect_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stop-to-reconnect time percentiles per access server, to measure how quickly lines recover."""
    return subscribers.compute_reconnect_gap_percentiles(
        read_table(spark, data_dir, "cdr_records")
    )


RECONNECT_GAP_PERCENTILES_SQL = f"""
    WITH timed AS (
        SELECT *, {sql.to_epoch_millis("last_update")} AS t FROM cdr_records
        WHERE phone IS NOT NULL AND bras IS NOT NULL AND last_update IS NOT NULL
    ),
    gaps AS (
        SELECT bras, (SELECT min(s.t) FROM timed s
                      WHERE s.phone = c.phone AND s.state = 'A' AND s.duration = 0 AND s.t > c.t) - t AS gap
        FROM (SELECT DISTINCT phone, bras, t FROM timed WHERE state = 'C') c
    )
    SELECT bras, count(*) AS stops, count(gap) AS reconnected, {sql.percentile("gap", 50)} AS p50_gap,
        {sql.percentile("gap", 90)} AS p90_gap, {sql.percentile("gap", 99)} AS p99_gap
    FROM gaps GROUP BY bras
"""


def subscriber_element_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the access node serving each line, to track migrations."""
    return subscribers.build_element_history(read_table(spark, data_dir, "cdr_records"))


SUBSCRIBER_ELEMENT_HISTORY_SQL = f"""
    WITH visits AS (
        SELECT *, row_number() OVER (PARTITION BY phone ORDER BY last_update, bras, dslam, record_id) AS n,
            n - row_number() OVER (PARTITION BY phone, bras, dslam ORDER BY last_update, record_id) AS island
        FROM ({sql.RECORDS_WITH_DSLAM}) WHERE phone IS NOT NULL AND last_update IS NOT NULL
    ),
    stays AS (
        SELECT phone, bras, dslam, island, min(n) AS n, {sql.to_epoch_millis("min(last_update)")} AS from_millis,
            count(*) AS records
        FROM visits GROUP BY ALL
    )
    SELECT phone, row_number() OVER w AS stay_no, bras, dslam, from_millis, lead(from_millis) OVER w AS until_millis,
        records
    FROM stays WINDOW w AS (PARTITION BY phone ORDER BY n)
"""


def ip_lookup_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup to the session and line that held the IP address as of the requested time."""
    lookups, records = (
        read_table(spark, data_dir, name) for name in ("ip_lookups", "cdr_records")
    )
    return addresses.resolve_ip_lookups(lookups, records)


IP_LOOKUP_ATTRIBUTION_SQL = f"""
    SELECT lookup_id, CASE WHEN record_id IS NULL THEN 'unknown' WHEN state = 'A' THEN 'held' ELSE 'released' END
            AS status,
        session_id, phone, {sql.to_epoch_millis("last_update")} AS evidence_millis
    FROM ip_lookups l LEFT JOIN ({_ADDRESSED}) r ON l.user_ip = r.user_ip AND last_update <= seen_at
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def ip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sessions that held the same IP address during overlapping time ranges."""
    return addresses.find_ip_conflicts(read_table(spark, data_dir, "cdr_records"))


IP_CONFLICTS_SQL = f"""
    WITH held AS (
        SELECT user_ip, session_id, {sql.to_epoch_millis("min(last_update)")} AS since, {sql.to_epoch_millis("max(last_update)")} AS until
        FROM ({_ADDRESSED}) GROUP BY ALL
    )
    SELECT user_ip, a.session_id AS session_a, b.session_id AS session_b,
        greatest(a.since, b.since) AS from_millis, least(a.until, b.until) AS until_millis
    FROM held a JOIN held b USING (user_ip) WHERE session_a < session_b AND from_millis < until_millis
"""


def account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lines connected by common logins, which suggest shared or factory-default credentials."""
    return subscribers.find_account_groups(read_table(spark, data_dir, "cdr_records"))
