"""Batch queries for open sessions, session history and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import audits, sessions
from linepulse.operators.placement import assign_intervals, assign_dslam_and_interval
from linepulse.plans import shared_sql as sql
from linepulse.schemas import ELEMENT_KEYS
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.tables import read_table

_TIMED = (
    "SELECT * FROM cdr_records WHERE session_id IS NOT NULL AND last_update IS NOT NULL"
)


def latest_cdr_per_session(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest record per session and interval, which determines the session's state."""
    return sessions.get_latest_per_interval(
        assign_intervals(read_table(spark, data_dir, "cdr_records"), settings)
    )


LATEST_CDR_PER_SESSION_SQL = f"""
    SELECT time_millis, session_id, record_id, state, {sql.to_epoch_millis("last_update")} AS last_update_millis,
        count(*) OVER (PARTITION BY session_id, time_millis) AS records
    FROM (SELECT *, {sql.interval_end("arrived_at")} AS time_millis FROM cdr_records WHERE session_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY session_id, time_millis ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def active_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sessions that a streaming job would consider open after processing all stored records."""
    return sessions.get_open_sessions(
        assign_dslam_and_interval(read_table(spark, data_dir, "cdr_records"), settings)
    )


ACTIVE_SESSIONS_SQL = sql.select_open_sessions(sql.RECORDS_WITH_DSLAM)


def sessions_per_element(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open sessions per element, matching the final snapshot that the main job would write."""
    return sessions.count_sessions(
        active_sessions(spark, data_dir, settings), *ELEMENT_KEYS
    )


SESSIONS_PER_ELEMENT_SQL = f"SELECT bras, dslam, count(*) AS sessions FROM ({ACTIVE_SESSIONS_SQL}) GROUP BY ALL"


def sessions_per_server(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open sessions per element and accounting server."""
    return sessions.count_sessions(
        active_sessions(spark, data_dir, settings), *ELEMENT_KEYS, "last_server"
    )


SESSIONS_PER_SERVER_SQL = f"""
    SELECT bras, dslam, last_server, count(*) AS sessions FROM ({ACTIVE_SESSIONS_SQL}) GROUP BY ALL
"""

_SESSIONS_BY_BRAS = """
    SELECT bras, count(*) AS sessions, count(DISTINCT dslam) AS dslams, count(DISTINCT phone) AS subscribers
    FROM sessions GROUP BY bras
"""


def sessions_sql_view(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register open sessions as the temp view ``sessions`` for ad hoc SQL, and count them per access server."""
    active_sessions(spark, data_dir, settings).createOrReplaceTempView("sessions")
    return spark.sql(_SESSIONS_BY_BRAS)


SESSIONS_SQL_VIEW_SQL = f"WITH sessions AS ({ACTIVE_SESSIONS_SQL}) {_SESSIONS_BY_BRAS}"


def session_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open sessions per element at the end of every interval."""
    return sessions.build_session_snapshots(
        assign_dslam_and_interval(read_table(spark, data_dir, "cdr_records"), settings),
        settings,
    )


SESSION_SNAPSHOTS_SQL = f"""
    SELECT time_millis, bras, dslam, count(*) AS sessions
    FROM (SELECT *, unnest(range(since, coalesce(until, (SELECT max(time_millis) + 1 FROM ({sql.RECORDS_WITH_DSLAM}))), 120000))
              AS time_millis
          FROM ({sql.OPEN_SESSION_SPANS}))
    GROUP BY ALL
"""


def flow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the saved open sessions into weighted links for a flow diagram."""
    return sessions.build_flow_links(read_table(spark, data_dir, "saved_sessions"))


FLOW_LINKS_SQL = """
    SELECT 'access' AS link_kind, dslam AS source_node, bras AS target_node, count(*) AS weight
    FROM saved_sessions GROUP BY dslam, bras
    UNION ALL SELECT 'accounting', bras, last_server, count(*) FROM saved_sessions GROUP BY bras, last_server
"""


def activity_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the connect and disconnect log into session start and stop records."""
    return sessions.activity_to_sessions(read_table(spark, data_dir, "line_activity"))


ACTIVITY_TO_SESSIONS_SQL = f"""
    SELECT seq, client, (n + 1) // 2 AS session_no, if(n % 2 = 1, 'A', 'C') AS state,
        {sql.to_epoch_millis("if(n % 2 = 1, ts, previous)")} AS start_millis,
        if(n % 2 = 1, 0, (epoch_us(ts) - epoch_us(previous)) // 1000000) AS duration
    FROM (SELECT *, row_number() OVER w AS n, lag(ts) OVER w AS previous
          FROM (SELECT DISTINCT * FROM line_activity WHERE client IS NOT NULL AND ts IS NOT NULL)
          WINDOW w AS (PARTITION BY client ORDER BY ts, seq))
"""


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate records into one row per session with its time range, final counters and outcome."""
    return audits.summarize_sessions(read_table(spark, data_dir, "cdr_records"))


_LAST_KNOWN = ", ".join(
    f"first({name} ORDER BY {sql.NEWEST_FIRST}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in [
        "phone",
        "login",
        "bras",
        "bytes_down",
        "bytes_up",
        "duration",
        "termination_cause",
    ]
)
SESSION_SUMMARIES_SQL = f"""
    SELECT session_id, count(*) AS records,
        {sql.to_epoch_millis("min(last_update)")} AS first_millis, {sql.to_epoch_millis("max(last_update)")} AS last_millis,
        {_LAST_KNOWN}, first(state ORDER BY {sql.NEWEST_FIRST}) IS NOT DISTINCT FROM 'A' AS is_open
    FROM ({_TIMED}) GROUP BY session_id
"""


def session_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with incomplete or inconsistent records."""
    return audits.audit_session_lifecycle(read_table(spark, data_dir, "cdr_records"))


SESSION_LIFECYCLE_AUDIT_SQL = f"""
    SELECT session_id,
        count(*) FILTER (a.state = 'A' AND a.duration = 0) = 0 AS no_start,
        count(*) FILTER (a.state = 'C' AND b.state = 'C' AND a.last_update < b.last_update) > 0 AS many_stops,
        count(*) FILTER (a.state = 'C' AND b.state = 'A' AND a.last_update < b.last_update) > 0 AS after_stop,
        count(*) FILTER (a.bytes_down > b.bytes_down AND a.last_update < b.last_update) > 0 AS counter_drop,
        count(*) FILTER (a.phone <> b.phone) > 0 AS many_phones
    FROM ({_TIMED}) a JOIN ({_TIMED}) b USING (session_id) GROUP BY session_id
    HAVING no_start OR many_stops OR after_stop OR counter_drop OR many_phones
"""


def ghost_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stale sessions (still counted as open but probably ended), with a reason for each."""
    return audits.ghost_sessions(read_table(spark, data_dir, "cdr_records"), settings)


GHOST_SESSIONS_SQL = f"""
    WITH timed AS ({_TIMED}),
    held AS (
        SELECT * FROM timed QUALIFY state = 'A' AND 1 = row_number() OVER (
            PARTITION BY session_id ORDER BY {sql.interval_end("arrived_at")} DESC, {sql.NEWEST_FIRST})
    )
    SELECT * FROM (
        SELECT session_id, phone, bras, {sql.to_epoch_millis("last_update")} AS last_update_millis, CASE
            WHEN EXISTS (SELECT 1 FROM timed t WHERE t.session_id = h.session_id AND t.state = 'C'
                         AND t.last_update >= h.last_update) THEN 'reopened'
            WHEN EXISTS (SELECT 1 FROM timed t WHERE t.phone = h.phone AND t.session_id <> h.session_id
                         AND t.start_time > h.last_update) THEN 'superseded'
            WHEN arrived_at < (SELECT max(arrived_at) FROM cdr_records) - INTERVAL 24 HOUR THEN 'idle'
        END AS reason FROM held h
    ) WHERE reason IS NOT NULL
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per access server and when it occurred."""
    return sessions.compute_peak_concurrency(read_table(spark, data_dir, "cdr_records"))


PEAK_CONCURRENCY_SQL = f"""
    WITH spans AS (
        SELECT bras, session_id, min(last_update) AS since,
            CASE WHEN first(state ORDER BY {sql.NEWEST_FIRST}) IS DISTINCT FROM 'A' THEN max(last_update) END AS until
        FROM ({_TIMED}) WHERE bras IS NOT NULL GROUP BY ALL
    ),
    levels AS (
        SELECT bras, a.session_id, a.since,
            count(*) FILTER (b.since <= a.since AND (b.until IS NULL OR a.since < b.until)) AS level
        FROM spans a JOIN spans b USING (bras) GROUP BY ALL
    )
    SELECT bras, count(*) AS sessions, max(level) AS peak_sessions,
        {sql.to_epoch_millis("first(since ORDER BY level DESC, since) FILTER (level > 0)")} AS peak_millis
    FROM levels GROUP BY bras
"""
