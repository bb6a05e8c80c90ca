"""Streaming queries over typed records. Each replays the stored records through a job and returns its final output.

A replay stops the job between input batches and resumes it from its checkpoint. ``linepulse follow`` (``cli.py``)
runs the same jobs continuously on a directory of incoming files, configured by a settings file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from linepulse.operators.placement import DSLAM_SOURCE_FIELDS
from linepulse.plans import shared_sql as sql
from linepulse.schemas import WIRE_FIELDS
from linepulse.sources.folders import Folder
from linepulse.sources.scratch import create_scratch_folder
from linepulse.sources.tables import read_table
from linepulse.streaming import element_jobs, flood_jobs, session_jobs
from linepulse.streaming.job import LiveJob
from linepulse.streaming.replay import Replay

_WHOLE_RECORD = ["record_id", *WIRE_FIELDS]
_DECIDING_FIELDS = [*DSLAM_SOURCE_FIELDS, "last_update", "state", "record_id"]
_TIMELY = "abs(epoch_us(arrived_at) - epoch_us(last_update)) <= 600000000"


def _replayed(
    spark: SparkSession,
    data_dir: str,
    build: Callable[[DataFrame, Folder], LiveJob],
    fields: Sequence[str],
) -> LiveJob:
    """Replay all stored records through a job, copying only the ``fields`` needed to produce its outputs."""
    with Replay.of_records(
        read_table(spark, data_dir, "cdr_records").select("arrived_at", *fields)
    ) as replay:
        return replay.play(build(replay.stream, create_scratch_folder(spark, "job")))


def stream_event_time_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counters per element and event-time interval, including records up to ten minutes late."""
    return _replayed(
        spark, data_dir, element_jobs.event_time_counters_job, _WHOLE_RECORD
    ).read("counters")


STREAM_EVENT_TIME_COUNTERS_SQL = sql.select_counters(
    f"{sql.RECORDS_BY_RECORD_TIME} AND {_TIMELY}"
)


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms for busy elements that sent no records for an interval, with the time each was cleared."""
    return _replayed(
        spark, data_dir, element_jobs.silence_alarms_job, DSLAM_SOURCE_FIELDS
    ).read("alarms")


STREAM_SILENCE_ALARMS_SQL = f"""
    WITH counted AS ({sql.select_counters(sql.RECORDS_WITH_DSLAM)})
    SELECT * FROM (
        SELECT time_millis + 120000 AS time_millis, bras, dslam, total AS records_before,
            (SELECT min(n.time_millis) FROM counted n
             WHERE n.bras = c.bras AND n.dslam = c.dslam AND n.time_millis > c.time_millis) AS cleared_millis
        FROM counted c WHERE total > 10
    ) WHERE cleared_millis IS DISTINCT FROM time_millis AND time_millis <= (SELECT max(time_millis) FROM counted)
"""


def stream_masked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records passed and masked by the maintenance lists, per element."""

    def build_job(records: DataFrame, folder: Folder) -> LiveJob:
        return element_jobs.masking_job(
            records, lambda: read_table(spark, data_dir, "element_masks"), folder
        )

    return _replayed(spark, data_dir, build_job, _WHOLE_RECORD).read("counts")


STREAM_MASKED_COUNTS_SQL = f"""
    SELECT bras, dslam, count(*) FILTER (NOT covered) AS passed, count(*) FILTER (covered) AS masked
    FROM (SELECT *, {sql.IS_MASKED} AS covered FROM ({sql.RECORDS_WITH_DSLAM}) r) GROUP BY ALL
"""


def stream_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open sessions by event time, so an out-of-order start cannot reopen a closed session."""
    fields = [*_DECIDING_FIELDS, "phone", "user_ip", "last_server"]
    return _replayed(spark, data_dir, session_jobs.active_sessions_job, fields).read(
        "sessions"
    )


STREAM_ACTIVE_SESSIONS_SQL = sql.select_open_sessions(
    f"{sql.RECORDS_WITH_DSLAM} AND last_update IS NOT NULL", sql.NEWEST_FIRST
)


def stream_session_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of sessions opening, moving to another element and closing."""
    return _replayed(
        spark, data_dir, session_jobs.session_changes_job, _DECIDING_FIELDS
    ).read("changes")


STREAM_SESSION_CHANGES_SQL = f"""
    WITH states AS (
        SELECT time_millis, session_id, if(state = 'A', dslam, NULL) AS to_dslam FROM ({sql.RECORDS_WITH_DSLAM})
        QUALIFY row_number() OVER (PARTITION BY session_id, time_millis ORDER BY {sql.NEWEST_FIRST}) = 1
    )
    SELECT time_millis, session_id,
        CASE WHEN from_dslam IS NULL THEN 'opened' WHEN to_dslam IS NULL THEN 'closed' ELSE 'moved' END AS change_kind,
        from_dslam, to_dslam
    FROM (SELECT *, lag(to_dslam) OVER (PARTITION BY session_id ORDER BY time_millis) AS from_dslam FROM states)
    WHERE from_dslam IS DISTINCT FROM to_dslam
"""


def stream_start_stop_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session start to its stop, leaving the stop null if none occurred within an hour."""
    fields = ["session_id", "last_update", "state", "duration"]
    return _replayed(spark, data_dir, session_jobs.start_stop_job, fields).read(
        "matches"
    )


STREAM_START_STOP_MATCH_SQL = f"""
    WITH timely AS (
        SELECT *, {sql.to_epoch_millis("last_update")} AS t FROM cdr_records WHERE session_id IS NOT NULL AND {_TIMELY}
    )
    SELECT a.session_id, a.t AS start_millis, min(c.t) AS stop_millis
    FROM timely a LEFT JOIN timely c
        ON a.session_id = c.session_id AND c.state = 'C' AND c.t BETWEEN a.t AND a.t + 3600000
    WHERE a.state = 'A' AND a.duration = 0 GROUP BY ALL
"""


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, dropping retransmissions that arrive within an hour of the previous occurrence."""
    deduplicated = _replayed(
        spark, data_dir, flood_jobs.dedupe_job, _WHOLE_RECORD
    ).read("records")
    return deduplicated.select(
        "record_id",
        "session_id",
        "state",
        unix_millis("arrived_at").alias("arrived_millis"),
    )


STREAM_DEDUPE_RECORDS_SQL = f"""
    SELECT record_id, session_id, state, {sql.to_epoch_millis("arrived_at")} AS arrived_millis
    FROM ({sql.RECORDS_WITH_DUPLICATE_FLAG}) WHERE NOT resent
"""


def stream_reconnect_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more session starts on a line, with gaps of under five minutes."""
    fields = ["phone", "session_id", "state", "duration"]
    return _replayed(spark, data_dir, flood_jobs.reconnect_bursts_job, fields).read(
        "bursts"
    )


STREAM_RECONNECT_BURSTS_SQL = f"""
    WITH marked AS (
        SELECT *, (arrived_at < lag(arrived_at) OVER (PARTITION BY phone ORDER BY arrived_at) + INTERVAL 5 MINUTE)
            IS NOT TRUE AS begins
        FROM cdr_records WHERE state = 'A' AND duration = 0 AND phone IS NOT NULL AND session_id IS NOT NULL
    )
    SELECT phone, {sql.to_epoch_millis("min(arrived_at)")} AS start_millis, {sql.to_epoch_millis("max(arrived_at)")} AS end_millis,
        count(DISTINCT session_id) AS sessions
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY phone ORDER BY arrived_at) AS burst FROM marked)
    GROUP BY phone, burst HAVING sessions >= 3
"""


def stream_heavy_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter logins, with counts estimated from a fixed-size sketch."""
    return _replayed(spark, data_dir, flood_jobs.heavy_logins_job, ["login"]).read(
        "logins"
    )
