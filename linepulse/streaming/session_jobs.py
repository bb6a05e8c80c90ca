"""Session-level live jobs over a stream of typed records (``sources.feed.follow_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_millis

from linepulse import schemas
from linepulse.functions.clock import HOUR_MILLIS
from linepulse.functions.records import (
    is_clock_skew_within,
    is_active,
    is_start,
    is_stop,
)
from linepulse.functions.values import all_not_null
from linepulse.operators import sessions
from linepulse.operators.ordering import get_last_row_per_key
from linepulse.operators.placement import resolve_dslam
from linepulse.schemas import ELEMENT_INTERVAL_KEYS, SESSION_COLUMNS
from linepulse.session import run_concurrently
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.folders import Folder
from linepulse.streaming.carry import BatchProgress
from linepulse.streaming.job import LiveJob
from linepulse.streaming.tracking import IntervalAssigner


def active_sessions_job(
    records: DataFrame, folder: Folder, settings: Settings = DEFAULTS
) -> LiveJob:
    """Build a job that maintains open sessions in the ``sessions`` table by event time, regardless of arrival order.

    Late records are never dropped, so the state store must also retain closed sessions: one row per session ID.
    Each batch writes only the sessions it contains.
    """
    job = LiveJob(folder, settings, large_state=True)
    table = job.add_deltas(
        "sessions",
        f"{schemas.OPEN_SESSIONS_SCHEMA}, stays boolean, batch_id bigint",
        _get_open_sessions,
    )
    latest_df = (
        resolve_dslam(records.filter(all_not_null("last_update")))
        .groupBy("session_id")
        .agg(
            F.max(
                struct(*sessions.record_time_order(), "state", *SESSION_COLUMNS[1:])
            ).alias("record")
        )
        .select("session_id", "record.*")
        .select(*SESSION_COLUMNS, is_active().alias("stays"))
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        table.fold_if_due(batch_id)
        table.add(
            batch_id, updates.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )

    job.add_query("sessions", latest_df, upsert, mode="update")
    return job


def _get_open_sessions(updates: DataFrame) -> DataFrame:
    """Return the sessions that are open as of their latest update.

    Compacted rows have no batch ID, so any update supersedes them.
    """
    latest_df = get_last_row_per_key(updates, ["session_id"], ["batch_id"])
    return latest_df.filter(~col("stays").eqNullSafe(False)).select(*SESSION_COLUMNS)


def session_changes_job(
    records: DataFrame, folder: Folder, settings: Settings = DEFAULTS
) -> LiveJob:
    """Build a job that appends to ``changes`` when a session opens, changes element or closes in an interval.

    Only unfinalized intervals are carried between batches. Earlier state is looked up for the sessions in them.
    """
    job = LiveJob(folder, settings)
    changes_table = job.add_history(
        "changes", schemas.SESSION_CHANGES_SCHEMA, col("time_millis")
    )
    assigner = IntervalAssigner(job)
    stream_df = assigner.stream(resolve_dslam(records))
    columns = [
        "session_id",
        *ELEMENT_INTERVAL_KEYS,
        "last_update",
        "state",
        "record_id",
    ]
    schema = stream_df.select(*columns).schema.toDDL()

    def get_latest_per_session(df: DataFrame) -> DataFrame:
        return get_last_row_per_key(df, ["session_id"], ["time_millis"])

    finalized_table = job.add_deltas("_state/settled", schema, get_latest_per_session)

    def merge(
        previous_df: DataFrame, batch_df: DataFrame, _: int, watermark: int
    ) -> DataFrame:
        return sessions.deciding_per_interval(
            previous_df.filter(col("time_millis") > watermark).unionByName(batch_df)
        )

    def publish(recent_df: DataFrame, progress: BatchProgress) -> None:
        finalized_table.fold_if_due(
            progress.batch_id, lambda df: df.filter(is_active())
        )
        finalized_df = finalized_table.before_batch(progress.batch_id)
        prior_state_df = get_latest_per_session(
            finalized_df.join(recent_df.select("session_id"), "session_id", "left_semi")
        )
        newly_finalized_df = get_latest_per_session(
            recent_df.filter(col("time_millis") <= progress.settled)
        )
        run_concurrently(
            folder.spark,
            lambda: progress.append(
                changes_table,
                sessions.classify_session_changes(
                    sessions.with_transitions(prior_state_df.unionByName(recent_df))
                ),
            ),
            lambda: finalized_table.add(progress.batch_id, newly_finalized_df),
        )

    job.add_steps(
        "changes", stream_df, assigner.step("recent", schema, columns, merge, publish)
    )
    return job


def start_stop_job(
    records: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    wait_millis: int = HOUR_MILLIS,
) -> LiveJob:
    """Build a job that writes each start to ``matches`` with its session's first stop within ``wait_millis``.

    Starts and stops may arrive in any order and are stored in hourly partitions. Each batch appends its events and
    recomputes matches only for its own sessions in the surrounding hours, however old those are. New input can only
    make the matched stop earlier, so the minimum stop time is kept. A stream-stream join would pair every start of
    a reused session ID with every one of its stops.
    """

    def get_earliest_stops(matches_df: DataFrame) -> DataFrame:
        return matches_df.groupBy("session_id", "start_millis").agg(
            F.min("stop_millis").alias("stop_millis")
        )

    job = LiveJob(folder, settings)
    schema = "session_id string, start_millis bigint, stop_millis bigint"
    matches_table = job.add_history(
        "matches", schema, col("start_millis"), merge=get_earliest_stops
    )
    is_valid_event = (
        all_not_null("session_id")
        & is_clock_skew_within(settings.record_delay_seconds)
        & (is_start() | is_stop())
    )
    stream_df = records.filter(is_valid_event).select(
        "session_id",
        unix_millis("last_update").alias("time_millis"),
        is_stop().alias("stops"),
    )
    events_table = job.add_history(
        "_state/marks", stream_df.schema, col("time_millis"), period="hour"
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        nearby_events_df = events_table.read_around(
            events_table.append(batch_id, batch_df.distinct()), wait_millis
        )
        affected_events_df = nearby_events_df.join(
            batch_df.select("session_id").distinct(), "session_id", "left_semi"
        ).distinct()
        matches_table.append(
            batch_id, sessions.match_starts_to_stops(affected_events_df, wait_millis)
        )

    job.add_query("matches", stream_df, on_batch)
    return job
