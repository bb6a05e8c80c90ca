"""Streaming jobs that monitor network elements using typed records (``sources.feed.follow_records``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from linepulse import schemas
from linepulse.functions.records import is_clock_skew_within
from linepulse.functions.values import all_not_null
from linepulse.operators import health
from linepulse.operators.masks import faulty_masks, flag_masked
from linepulse.operators.placement import (
    DSLAM_SOURCE_FIELDS,
    resolve_dslam,
    assign_dslam_and_interval,
)
from linepulse.schemas import ELEMENT_KEYS
from linepulse.session import run_concurrently
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.folders import Folder
from linepulse.streaming.carry import BatchProgress
from linepulse.streaming.job import LiveJob, Step
from linepulse.streaming.tracking import IntervalAssigner, track_counters

# Possible outcomes of applying the maintenance masks to a record.
PASSED = "passed"
MASKED = "masked"


def event_time_counters_job(
    records: DataFrame, folder: Folder, settings: Settings = DEFAULTS
) -> LiveJob:
    """Maintain ``counters`` by event time, updating them for late records.

    Rejected records go to ``set_aside`` with the reason. Lateness is measured against each record's own arrival time.
    There is no watermark: each batch adds its counts to the intervals they belong to, so the result is independent
    of batching and file order.
    """
    job = LiveJob(folder, settings)
    null_checks = [
        when(col(name).isNull(), f"{name} is missing")
        for name in [*DSLAM_SOURCE_FIELDS, "last_update"]
    ]
    skew_reason = when(col("last_update") < col("arrived_at"), "too late").otherwise(
        "too early"
    )
    clock_skew_check = when(
        ~is_clock_skew_within(settings.record_delay_seconds), skew_reason
    )
    validated_df = records.withColumn(
        "reason", coalesce(*null_checks, clock_skew_check)
    )

    rejected_log = job.add_log("set_aside", validated_df.schema)
    counters_table = job.add_history(
        "counters",
        schemas.INTERVAL_COUNTERS_SCHEMA,
        col("time_millis"),
        merge=health.sum_counters,
    )

    def write_counters(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = assign_dslam_and_interval(
            batch_df.filter(col("reason").isNull()), settings, clock="last_update"
        )
        counters_table.append(batch_id, health.count_records(valid_df, settings))

    def write_rejected(batch_df: DataFrame, batch_id: int) -> None:
        rejected_log.append(batch_id, batch_df.filter(all_not_null("reason")))

    job.add_steps(
        "counters",
        validated_df,
        Step(validated_df.columns, write_counters),
        Step(validated_df.columns, write_rejected),
    )
    return job


def silence_alarms_job(
    records: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """Append to ``alarms`` when a busy element sends no records for an interval; clear the alarm when it resumes."""
    job = LiveJob(folder, settings)
    alarms_log = job.add_log("alarms", schemas.SILENCE_ALARMS_SCHEMA)

    def publish_alarms(counters_df: DataFrame, progress: BatchProgress) -> None:
        cleared_at = col("cleared_millis")
        alarms_df = health.detect_silence_alarms(
            counters_df, lit(progress.current), settings
        )
        unpublished_df = alarms_df.filter(
            cleared_at.isNull() | (cleared_at > progress.settled_before)
        )
        alarms_log.append(
            progress.batch_id,
            unpublished_df,
            pending=cleared_at.isNull() | (cleared_at > progress.settled),
        )

    assigner = IntervalAssigner(job, ticks)
    job.add_steps(
        "alarms",
        assigner.stream(resolve_dslam(records)),
        track_counters(assigner, publish_alarms),
    )
    return job


def masking_job(
    records: DataFrame,
    read_masks: Callable[[], DataFrame],
    folder: Folder,
    settings: Settings = DEFAULTS,
) -> LiveJob:
    """Append each record to ``records`` with its maintenance mask ``outcome``, and maintain ``counts`` per outcome.

    Passed and masked records are written to separate partitions. ``read_masks`` is called for every batch, so mask
    changes apply without a restart; invalid entries are written to the ``faulty_masks`` table. Counts are computed
    from the written output, so they stay consistent with it even if the masks change before a batch is retried.
    """
    job = LiveJob(folder, settings)
    stream_df = resolve_dslam(records)
    records_log = job.add_log(
        "records",
        f"{stream_df.schema.toDDL()}, outcome string",
        partition_by=["outcome"],
    )
    counts_table = job.add_snapshot(
        "counts", f"bras string, dslam string, {PASSED} bigint, {MASKED} bigint"
    )
    invalid_masks_table = job.add_snapshot(
        "faulty_masks", f"{schemas.ELEMENT_MASKS_SCHEMA}, status string"
    )
    outcomes = (PASSED, MASKED)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        masks_df = read_masks()
        outcome = when(col("masked"), MASKED).otherwise(PASSED)
        labeled_df = (
            flag_masked(batch_df, masks_df)
            .withColumn("outcome", outcome)
            .drop("masked")
        )
        run_concurrently(
            folder.spark,
            lambda: records_log.append(batch_id, labeled_df),
            lambda: invalid_masks_table.replace(faulty_masks(masks_df)),
        )
        indicators = (
            (col("outcome") == name).cast("bigint").alias(name) for name in outcomes
        )
        combined_df = counts_table.before_batch(batch_id).unionByName(
            records_log.read_batch(batch_id).select(*ELEMENT_KEYS, *indicators)
        )
        counts_table.write_batch(
            batch_id,
            combined_df.groupBy(*ELEMENT_KEYS).agg(
                *(F.sum(name).alias(name) for name in outcomes)
            ),
        )

    job.add_query("masking", stream_df, process_batch)
    return job
