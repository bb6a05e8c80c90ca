"""Queries that replay the stored feed through the text-file streaming jobs and return their final output.

A replay stops the job between deliveries and resumes it from its checkpoint. ``linepulse follow`` (``cli.py``) runs
the same jobs on a folder of incoming files, configured by a settings file, until they are stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    lit,
    timestamp_millis,
    when,
    zeroifnull,
)

from linepulse.jobs import maintenance
from linepulse.operators import anomalies, dashboard, health, parsing
from linepulse.plans import shared_sql as sql
from linepulse.schemas import ELEMENT_KEYS, METRIC_COLUMNS
from linepulse.session import run_concurrently
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.feed import read_heartbeat_stream
from linepulse.sources.folders import Folder
from linepulse.sources.scratch import materialize, create_scratch_folder
from linepulse.sources.stores import (
    SESSIONS_TABLE,
    STATISTICS_TABLE,
    ResultStore,
    open_store,
)
from linepulse.sources.tables import read_table
from linepulse.streaming import feed_jobs
from linepulse.streaming.job import LiveJob
from linepulse.streaming.replay import Replay

_THRESHOLDS_ON = Settings(apply_thresholds=True)
# Match the column names and types of result tables created by a legacy system.
_EXISTING_TABLES = Settings(
    statistics_columns=(
        "timeMillis",
        *ELEMENT_KEYS,
        "cdrRate",
        "cdrRateChange",
        "startCDRRatio",
        "shortStopCDRRatio",
    ),
    sessions_columns=("timeMillis", *ELEMENT_KEYS, "sessions"),
    strict_columns=True,
)
_LAST_LINE_FIRST = "time_millis DESC, last_update DESC, state <> 'A' DESC, line DESC"
_DELAYED_FEED = sql.select_feed_records(table="delayed_feed", clock="visible_at")


def _replayed(
    spark: SparkSession,
    data_dir: str,
    build: Callable[[DataFrame, Folder], LiveJob],
    table: str = "cdr_lines",
) -> LiveJob:
    """Replay a stored feed through a job. Relayed files use ``visible_at`` as their arrival time."""
    with Replay.of_lines(
        read_table(spark, data_dir, table).withColumnRenamed("visible_at", "arrived_at")
    ) as replay:
        return replay.play(build(replay.stream, create_scratch_folder(spark, "job")))


def _make_job_builder(
    store: ResultStore,
    settings: Settings,
    build: Callable[..., LiveJob] = feed_jobs.health_job,
) -> Callable:
    return lambda lines, folder: build(lines, store, folder, settings)


def _populate_store(
    spark: SparkSession,
    data_dir: str,
    build: Callable[..., LiveJob],
    settings: Settings,
) -> ResultStore:
    store = open_store(create_scratch_folder(spark, "results"), settings)
    _replayed(spark, data_dir, _make_job_builder(store, settings, build))
    return store


def stream_health_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the statistics table from the health job, which also writes a session snapshot and quarantined lines."""
    return _populate_store(spark, data_dir, feed_jobs.health_job, settings).read(
        STATISTICS_TABLE
    )


STREAM_HEALTH_JOB_SQL = sql.select_health_metrics(
    sql.select_counters(sql.select_feed_records())
)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = _THRESHOLDS_ON
) -> DataFrame:
    """Return the statistics table with thresholds enabled, keeping only the intervals that reach a threshold."""
    return _populate_store(spark, data_dir, feed_jobs.statistics_job, settings).read(
        STATISTICS_TABLE
    )


STREAM_THRESHOLD_ALERTS_SQL = (
    f"SELECT * FROM ({STREAM_HEALTH_JOB_SQL}) WHERE {sql.IS_ALERT}"
)


def stream_overdue_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the health job's statistics for a delayed feed, with late-arriving record and file counts per row."""
    store = open_store(create_scratch_folder(spark, "results"), settings)
    job = _replayed(
        spark, data_dir, _make_job_builder(store, settings), table="delayed_feed"
    )
    return health.with_overdue_counts(store.read(STATISTICS_TABLE), job.read("overdue"))


STREAM_OVERDUE_FILES_SQL = f"""
    SELECT * FROM ({sql.select_health_metrics(sql.select_counters(_DELAYED_FEED))}) JOIN (
        SELECT time_millis, bras, dslam,
            count(*) FILTER (overdue) AS overdue_records, count(DISTINCT file_name) FILTER (overdue) AS overdue_files
        FROM (SELECT *, {sql.interval_end("modified_at")} < time_millis AS overdue FROM ({_DELAYED_FEED})) GROUP BY ALL
    ) USING (time_millis, bras, dslam)
"""


def stream_existing_store(
    spark: SparkSession, data_dir: str, settings: Settings = _EXISTING_TABLES
) -> DataFrame:
    """Return a preloaded statistics table with a legacy schema after two health jobs each append a feed."""
    folder = create_scratch_folder(spark, "results")
    store = open_store(folder, settings)
    history = {STATISTICS_TABLE: read_table(spark, data_dir, "stats_history")}
    maintenance.load_result_tables(store, history, folder / "refused")
    for table in ("cdr_lines", "delayed_feed"):
        _replayed(spark, data_dir, _make_job_builder(store, settings), table=table)
    return store.read(STATISTICS_TABLE)


STREAM_EXISTING_STORE_SQL = f"""
    SELECT * FROM (
        FROM stats_history UNION ALL ({STREAM_HEALTH_JOB_SQL}) UNION ALL ({sql.select_health_metrics(sql.select_counters(_DELAYED_FEED))})
    )
    WHERE length(bras) <= 20 AND length(dslam) <= 40
        AND {" AND ".join(f"isfinite({name}) IS NOT FALSE" for name in METRIC_COLUMNS)}
"""


def stream_archive_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the archive to reproduce the statistics the health job would have written at the time."""
    store = open_store(create_scratch_folder(spark, "results"), settings)
    with Replay.of_archive(
        read_table(spark, data_dir, "cdr_archive"), time_format=settings.time_format
    ) as replay:
        replay.play(
            feed_jobs.health_job(
                replay.stream, store, create_scratch_folder(spark, "job"), settings
            )
        )
    return store.read(STATISTICS_TABLE)


_ARCHIVED_FEED = f"""
    WITH timed AS (SELECT *, {sql.parse_timestamp("last_update")} AS time FROM ({sql.select_parsed_lines("cdr_archive")})),
    judged AS (
        SELECT *, if(next IS NULL OR 2 * len([t FOR t IN next IF t >= time]) >= len(next), time, NULL) AS confirmed
        FROM (
            SELECT *, list(time) OVER (
                PARTITION BY archive_name, time IS NULL ORDER BY line_id ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING
            ) AS next FROM timed
        )
    )
    SELECT *, coalesce(max(confirmed) OVER (PARTITION BY archive_name ORDER BY line_id), min(confirmed) OVER ())
        AS arrived_at
    FROM judged
"""
STREAM_ARCHIVE_REPLAY_SQL = sql.select_health_metrics(sql.select_counters(f"""
    SELECT *, {sql.interval_end("arrived_at")} AS time_millis FROM ({_ARCHIVED_FEED}) WHERE reason IS NULL
"""))


def stream_sessions_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sessions table that the health job maintains: the latest open session count per element."""
    return _populate_store(spark, data_dir, feed_jobs.sessions_job, settings).read(
        SESSIONS_TABLE
    )


STREAM_SESSIONS_JOB_SQL = f"""
    SELECT (SELECT max(time_millis) FROM ({sql.select_feed_records()})) AS time_millis, bras, dslam, count(*) AS sessions
    FROM ({sql.select_open_sessions(sql.select_feed_records(), _LAST_LINE_FIRST)}) GROUP BY bras, dslam
"""


def stream_dashboard_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the dashboard overview of a store after an initial load, a health job run and a backfill."""
    folder = create_scratch_folder(spark, "results")
    store = open_store(folder, settings)
    store.create()
    store.replace(STATISTICS_TABLE, read_table(spark, data_dir, "stats_history"))
    _replayed(spark, data_dir, _make_job_builder(store, settings))
    maintenance.backfill_statistics(
        store,
        read_table(spark, data_dir, "cdr_archive"),
        folder / "quarantine",
        settings,
    )
    return dashboard.build_node_overview(
        store.read(STATISTICS_TABLE),
        dashboard.get_latest_snapshot(store.read(SESSIONS_TABLE)),
    )


STREAM_DASHBOARD_JOB_SQL = f"""
    WITH stored AS ({sql.select_backfilled_statistics(f"FROM stats_history UNION ALL ({STREAM_HEALTH_JOB_SQL})")})
    SELECT dslam, row_number() OVER (ORDER BY min(bras), dslam) - 1 AS dslam_id, count(*) AS points,
        (max(max(time_millis)) OVER () - max(time_millis)) // 1000 AS seconds_ago,
        count(*) FILTER (change < -0.5) AS below_50, count(*) FILTER (change >= -0.5 AND change < -0.25) AS below_25,
        count(*) FILTER (change > 0.25 AND change <= 0.5) AS above_25, count(*) FILTER (change > 0.5) AS above_50,
        coalesce(max(sessions), 0) AS sessions
    FROM (SELECT *, if(isnan(cdr_rate_change), 0, cdr_rate_change) AS change FROM stored)
    LEFT JOIN (SELECT dslam, sessions FROM ({STREAM_SESSIONS_JOB_SQL})) USING (dslam)
    GROUP BY dslam
"""


def stream_console_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open session counts per DSLAM from the console job, which prints the first rows after each batch."""
    return _replayed(spark, data_dir, feed_jobs.console_job).read("counts")


STREAM_CONSOLE_JOB_SQL = f"""
    SELECT dslam, count(*) AS sessions FROM ({sql.select_open_sessions(sql.select_feed_records(5000), _LAST_LINE_FIRST)}) GROUP BY dslam
"""


def stream_sigma_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each element's sigma scores against its sliding-window baseline as files arrive."""
    return _replayed(
        spark, data_dir, partial(feed_jobs.scores_job, settings=settings)
    ).read("scores")


STREAM_SIGMA_SCORES_SQL = sql.scores(sql.select_feed_records())


def stream_anomaly_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events logged by the anomaly job, which also maintains session counts and current scores."""
    job = _replayed(spark, data_dir, partial(feed_jobs.anomaly_job, settings=settings))
    return anomalies.explode_event_log(job.read("events"))


STREAM_ANOMALY_JOB_SQL = f"""
    SELECT time_millis, bras, dslam, sigmas FROM ({STREAM_SIGMA_SCORES_SQL})
    QUALIFY abs(sigmas) > 1.3 AND time_millis >= max(time_millis) OVER (PARTITION BY bras, dslam) - 86400000
"""


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined lines per file across restarts of the ingest job."""
    ingested_lines = _replayed(spark, data_dir, feed_jobs.ingest_job).read("landed")
    is_accepted = col("outcome") == parsing.ACCEPTED
    return ingested_lines.groupBy("file_name").agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
    )


STREAM_INGEST_RESUME_SQL = f"""
    SELECT file_name, count(*) - count(reason) AS accepted, count(reason) AS rejected
    FROM ({sql.select_parsed_lines("cdr_lines")}) GROUP BY file_name
"""


def stream_idle_ticks(
    spark: SparkSession, data_dir: str, idle_intervals: int = 4
) -> DataFrame:
    """Return health job sessions and anomaly job scores and events per element and interval after the feed ends.

    In production, heartbeat ticks use wall-clock time. A replay must use the feed's timestamps, so its clock advances
    one interval per batch after the feed ends. The default ``idle_intervals`` is long enough for empty intervals to be
    scored and for scoring to stop, while old events expire and sessions stay open.
    """
    interval_millis = DEFAULTS.interval_millis
    store = open_store(create_scratch_folder(spark, "results"), DEFAULTS)
    with Replay.of_lines(
        read_table(spark, data_dir, "cdr_lines"), deliveries=1
    ) as replay:
        feed_end = (replay.last_millis // interval_millis + 1) * interval_millis
        batch_index = col("value")
        ticks = read_heartbeat_stream(
            spark,
            DEFAULTS,
            now=when(
                batch_index > 0,
                timestamp_millis(feed_end + batch_index * interval_millis),
            ),
        )
        health_job = feed_jobs.health_job(
            replay.stream, store, create_scratch_folder(spark, "job"), ticks=ticks
        )
        anomaly_job = feed_jobs.anomaly_job(
            replay.stream, create_scratch_folder(spark, "job"), ticks=ticks
        )

        def run_idle_tick(tick_number: int) -> DataFrame:
            run_concurrently(spark, health_job.catch_up, anomaly_job.catch_up)
            outputs = (
                store.read(SESSIONS_TABLE),
                anomaly_job.read("rates"),
                anomaly_job.read("events"),
            )
            return materialize(
                _aggregate_per_element(
                    *outputs, feed_end + tick_number * interval_millis
                ),
                "tick",
            )

        replay.play(health_job, anomaly_job)
        return reduce(
            DataFrame.union,
            [
                run_idle_tick(tick_number)
                for tick_number in range(1, idle_intervals + 1)
            ],
        )


def _aggregate_per_element(
    sessions: DataFrame, rates: DataFrame, events: DataFrame, time_millis: int
) -> DataFrame:
    return (
        sessions.unionByName(rates, allowMissingColumns=True)
        .unionByName(events, allowMissingColumns=True)
        .groupBy(lit(time_millis).cast("bigint").alias("time_millis"), *ELEMENT_KEYS)
        .agg(
            zeroifnull(F.max("sessions")).alias("sessions"),
            F.max("sigmas").alias("sigmas"),
            zeroifnull(F.sum(array_size("events"))).alias("events"),
        )
    )


_SILENT_TICKS = f"""
    SELECT (SELECT max({sql.interval_end("arrived_at")}) FROM cdr_lines) + 120000 * unnest([1, 2, 3, 4]) AS time_millis
"""
STREAM_IDLE_TICKS_SQL = f"""
    WITH ticks AS ({_SILENT_TICKS}),
    scores AS ({sql.scores(sql.select_feed_records(), until=f"SELECT max(time_millis) FROM ({_SILENT_TICKS})")}),
    shown AS (
        SELECT unnest((SELECT list(time_millis) FROM ticks)) AS time_millis, bras, dslam, session_id
        FROM ({sql.select_open_sessions(sql.select_feed_records(), _LAST_LINE_FIRST)})
        UNION ALL BY NAME SELECT time_millis, bras, dslam, sigmas FROM scores SEMI JOIN ticks USING (time_millis)
        UNION ALL BY NAME SELECT t.time_millis, bras, dslam, s.time_millis >= t.time_millis - 86400000 AS live
        FROM scores s JOIN ticks t ON s.time_millis <= t.time_millis WHERE abs(sigmas) > 1.3
    )
    SELECT time_millis, bras, dslam, count(session_id) AS sessions, max(sigmas) AS sigmas,
        count(*) FILTER (live) AS events
    FROM shown GROUP BY ALL
"""
