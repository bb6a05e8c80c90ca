"""Streaming jobs over raw text lines (``sources.feed.follow_lines``). Invalid lines never fail a job.

The ``ticks`` heartbeat (``sources.feed.read_heartbeat_stream``) advances a job while no files arrive. With it, an
interval's results are emitted when the interval ends. Without it, they are emitted immediately and stay pending
while they can still change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linepulse import schemas
from linepulse.operators import anomalies, health, parsing
from linepulse.schemas import ELEMENT_KEYS
from linepulse.session import run_concurrently
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.folders import Folder
from linepulse.sources.stores import (
    RESULT_TABLES,
    SESSIONS_TABLE,
    STATISTICS_TABLE,
    ResultStore,
    RowValidation,
)
from linepulse.streaming.carry import BatchProgress
from linepulse.streaming.job import LiveJob, Step
from linepulse.streaming.tracking import (
    IntervalAssigner,
    track_counters,
    track_sessions,
)

CONSOLE_SETTINGS = Settings(interval_seconds=5)
CONSOLE_ROWS = 20


def health_job(
    lines: DataFrame,
    store: ResultStore,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """The main job: write statistics and the latest session snapshot to ``store``, invalid lines to ``quarantine``."""
    assigner = IntervalAssigner(LiveJob(folder, settings), ticks)
    store.create()
    steps = _build_statistics_step(assigner, store), _build_snapshot_step(
        assigner, store
    )
    return _build_feed_job(assigner, "health", lines, *steps, quarantine=True)


def statistics_job(
    lines: DataFrame,
    store: ResultStore,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """Write only the statistics output of ``health_job``."""
    assigner = IntervalAssigner(LiveJob(folder, settings), ticks)
    store.create()
    return _build_feed_job(
        assigner, "statistics", lines, _build_statistics_step(assigner, store)
    )


def sessions_job(
    lines: DataFrame,
    store: ResultStore,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """Write only the session snapshot output of ``health_job``."""
    assigner = IntervalAssigner(
        LiveJob(folder, settings), ticks, log_name="overdue_sessions"
    )
    store.create()
    return _build_feed_job(
        assigner, "sessions", lines, _build_snapshot_step(assigner, store)
    )


def console_job(
    lines: DataFrame,
    folder: Folder,
    settings: Settings = CONSOLE_SETTINGS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """After each batch, write the open-session counts per access node to ``counts`` and print the first rows."""
    job = LiveJob(folder, settings)
    counts_table = job.add_snapshot("counts", "dslam string, sessions bigint")

    def publish_counts(snapshot_df: DataFrame, _: BatchProgress) -> None:
        counts_table.replace(snapshot_df.select("dslam", "sessions")).orderBy(
            "dslam"
        ).show(CONSOLE_ROWS, truncate=False)

    assigner = IntervalAssigner(job, ticks)
    return _build_feed_job(
        assigner, "console", lines, track_sessions(assigner, publish_counts)
    )


def scores_job(
    lines: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """Append the anomaly score for each element and interval to ``scores``."""
    job = LiveJob(folder, settings)
    scores_table = job.add_history("scores", schemas.SCORES_SCHEMA, col("time_millis"))

    def publish_scores(counters_df: DataFrame, progress: BatchProgress) -> None:
        progress.append(
            scores_table,
            anomalies.compute_sigma_scores(
                counters_df, settings, until=lit(progress.current)
            ),
        )

    assigner = IntervalAssigner(job, ticks)
    return _build_feed_job(
        assigner, "scores", lines, track_counters(assigner, publish_scores)
    )


def anomaly_job(
    lines: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """After each batch, overwrite ``sessions`` (open sessions per element), ``rates`` (current scores) and ``events``.

    With ``ticks``, events expire by heartbeat time. Without it, an element that stops reporting retains its events.
    """
    job = LiveJob(folder, settings)
    sessions_table = job.add_snapshot("sessions", schemas.SESSION_COUNTS_SCHEMA)
    rates_table = job.add_snapshot("rates", schemas.SCORES_SCHEMA)
    events_table = job.add_snapshot("events", schemas.EVENT_LOG_SCHEMA)
    score_state = job.add_state("scores", schemas.SCORES_SCHEMA)

    def publish_scores(counters_df: DataFrame, progress: BatchProgress) -> None:
        now = lit(progress.current).cast("bigint")
        finalized_df = score_state.before_batch(progress.batch_id).filter(
            col("time_millis") <= progress.settled_before
        )
        new_scores_df = progress.unpublished(
            anomalies.compute_sigma_scores(counters_df, settings, until=now)
        )
        scores_df = score_state.write_batch(
            progress.batch_id,
            _compact_score_history(finalized_df.unionByName(new_scores_df), settings),
        )
        event_scores_df = (
            anomalies.debounce(scores_df, settings)
            if settings.debounce_events
            else scores_df
        )
        event_log_df = anomalies.build_event_log(
            event_scores_df, settings, None if ticks is None else now
        )
        run_concurrently(
            folder.spark,
            lambda: rates_table.replace(scores_df.filter(col("time_millis") == now)),
            lambda: events_table.replace(event_log_df.drop("expired")),
        )

    assigner = IntervalAssigner(job, ticks)
    steps = track_counters(assigner, publish_scores), track_sessions(
        assigner, lambda df, _: sessions_table.replace(df)
    )
    return _build_feed_job(assigner, "anomalies", lines, *steps)


def ingest_job(
    lines: DataFrame, folder: Folder, settings: Settings = DEFAULTS
) -> LiveJob:
    """Write every line exactly once to ``landed``, either as a typed record or quarantined with the reason.

    Each batch writes both partitions at once; read them with ``parsing.accepted_part`` and
    ``parsing.quarantined_part``.
    """
    job = LiveJob(folder, settings)
    classified_df = parsing.classify_lines(lines)
    landing_log = job.add_log("landed", classified_df.schema, partition_by=["outcome"])
    job.add_query(
        "landed",
        classified_df,
        lambda batch_df, batch_id: landing_log.append(batch_id, batch_df),
    )
    return job


def _build_feed_job(
    assigner: IntervalAssigner,
    name: str,
    lines: DataFrame,
    *steps: Step,
    quarantine: bool = False,
) -> LiveJob:
    """Build a single-query job that parses each batch and passes its valid lines and heartbeat tick to the steps."""
    job = assigner.job
    parsed_df = assigner.stream(parsing.parse_lines(lines, job.settings.lenient_lines))
    quarantine_steps = [_build_quarantine_step(job, lines)] if quarantine else []
    job.add_steps(name, parsed_df, *map(_on_valid_lines, steps), *quarantine_steps)
    return job


def _on_valid_lines(step: Step) -> Step:
    return Step(
        [*step.columns, "reason"],
        lambda df, batch_id: step(df.filter(parsing.is_valid()), batch_id),
    )


def _build_quarantine_step(job: LiveJob, lines: DataFrame) -> Step:
    columns = [*lines.columns, "reason", "field_count"]
    quarantine_log = job.add_log(
        "quarantine", f"{lines.schema.toDDL()}, reason string, field_count int"
    )
    return Step(
        columns,
        lambda df, batch_id: quarantine_log.append(
            batch_id, df.filter(~parsing.is_valid())
        ),
    )


def _build_statistics_step(assigner: IntervalAssigner, store: ResultStore) -> Step:
    job = assigner.job
    write_context = _make_write_context(job, store, STATISTICS_TABLE)

    def publish_statistics(counters_df: DataFrame, progress: BatchProgress) -> None:
        metrics_df = progress.unpublished(
            health.compute_health_metrics(counters_df, job.settings)
        )
        if job.settings.apply_thresholds:
            metrics_df = metrics_df.filter(health.is_alert(job.settings))
        with write_context(metrics_df, progress) as valid_df:
            store.append_statistics(
                job.identity(), progress.batch_id, valid_df, progress.settled
            )

    return track_counters(assigner, publish_statistics)


def _build_snapshot_step(assigner: IntervalAssigner, store: ResultStore) -> Step:
    write_context = _make_write_context(assigner.job, store, SESSIONS_TABLE)

    def publish_snapshot(snapshot_df: DataFrame, progress: BatchProgress) -> None:
        with write_context(snapshot_df, progress) as valid_df:
            store.replace(SESSIONS_TABLE, valid_df)

    return track_sessions(assigner, publish_snapshot)


def _make_write_context(
    job: LiveJob, store: ResultStore, table: str
) -> Callable[[DataFrame, BatchProgress], AbstractContextManager]:
    """Return a factory for a context manager that yields the rows valid for the store, then logs the rejected rows.

    In a database, a single invalid row would fail its batch on every retry.
    """
    if not store.limits_width:
        return lambda df, _: nullcontext(df)
    rejected_log = job.add_log(
        f"refused_{table}", f"{RESULT_TABLES[table]}, reason string"
    )

    @contextmanager
    def validate_rows(df: DataFrame, progress: BatchProgress) -> Iterator[DataFrame]:
        validation = RowValidation(df)
        yield validation.fitting
        progress.append(rejected_log, validation.refused())

    return validate_rows


def _compact_score_history(scores_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep only the rows the event log needs: each element's first event, unexpired events and latest score."""
    element_window = Window.partitionBy(*ELEMENT_KEYS)
    time_col = col("time_millis")
    is_event = anomalies.is_anomaly(settings)
    latest_time = F.max(time_col).over(element_window)
    is_unexpired = is_event & (time_col >= latest_time - settings.event_timeout_millis)
    is_needed = (
        is_unexpired
        | (time_col == latest_time)
        | (time_col == F.min(when(is_event, time_col)).over(element_window))
    )
    return scores_df.withColumn("_needed", is_needed).filter("_needed").drop("_needed")
