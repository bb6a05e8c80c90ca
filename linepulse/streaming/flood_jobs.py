"""Streaming jobs for deduplication and flood detection over typed records (``sources.feed.follow_records``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    lit,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from linepulse.functions.clock import HOUR_MILLIS, floor_to_multiple, to_millis
from linepulse.functions.records import is_start
from linepulse.functions.values import all_not_null
from linepulse.operators.copies import (
    DEDUP_WINDOW_SECONDS,
    deduplicate_records,
    record_fingerprint,
)
from linepulse.operators.skew import HotKeys
from linepulse.operators.timelines import with_run_start
from linepulse.settings import DEFAULTS, Settings, SettingsError
from linepulse.sources.folders import Folder
from linepulse.streaming.carry import WatermarkedState
from linepulse.streaming.job import LiveJob

_SLOT_KEYS = ["phone", "slot"]


def dedupe_job(
    records: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    memory_seconds: int = DEDUP_WINDOW_SECONDS,
) -> LiveJob:
    """Append to ``records``, dropping duplicates that arrive within ``memory_seconds`` of their previous occurrence.

    ``dropDuplicatesWithinWatermark`` would not let a duplicate extend the window, and would drop late files. Instead,
    record fingerprints are stored in hourly partitions, and each batch looks up its fingerprints in the surrounding
    partitions, regardless of their age. A late record is also dropped if a later duplicate is already finalized.

    Every pass over a batch decodes all its fields, so there are only two: one to store its fingerprints and one to
    write the deduplicated records. Watermark tracking, the lookup and hot key detection read the stored fingerprints.
    """
    job = LiveJob(folder, settings)
    records_log = job.add_log("records", records.schema)
    arrival_millis = unix_millis("arrived_at")
    fingerprint_schema = (
        "fingerprint binary, arrived_at timestamp, record_id bigint, batch_id bigint"
    )
    fingerprint_table = job.add_history(
        "_state/memory", fingerprint_schema, arrival_millis, period="hour"
    )
    watermark_delay_millis = settings.file_delay_seconds * 1000 + 1
    dedup_window_millis = memory_seconds * 1000
    watermark_state = WatermarkedState(
        job.add_state("clock", "time_millis bigint"), watermark_delay_millis
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fingerprints_df = batch_df.select(
            record_fingerprint(),
            "arrived_at",
            "record_id",
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        batch_hours = sorted(fingerprint_table.append(batch_id, fingerprints_df))

        def read_batch_fingerprints(hours: list[int]) -> DataFrame:
            return fingerprint_table.read_around(hours, 0).filter(
                col("batch_id") == batch_id
            )

        def merge_latest_arrival(previous_df: DataFrame, _: int) -> DataFrame:
            # Fingerprints with a null arrival time are stored in hour 0, which could be the last partition.
            arrival_times_df = read_batch_fingerprints(batch_hours[-2:]).select(
                arrival_millis
            )
            return previous_df.union(arrival_times_df).agg(
                F.max("time_millis").alias("time_millis")
            )

        _, progress = watermark_state.advance(batch_id, merge_latest_arrival)
        # Records after this cutoff are outside the deduplication window of all earlier batches, and pending records
        # were already checked against those batches.
        lookup_cutoff_millis = (
            progress.settled_before + watermark_delay_millis + dedup_window_millis
        )
        lookup_hours = [hour for hour in batch_hours if hour <= lookup_cutoff_millis]
        seen_df = (
            fingerprint_table.read_around(lookup_hours, dedup_window_millis)
            .filter(col("batch_id") < batch_id)
            .join(
                read_batch_fingerprints(lookup_hours).select("fingerprint").distinct(),
                "fingerprint",
                "left_semi",
            )
            .withColumn("settled", arrival_millis <= progress.settled_before)
        )
        deduplicated_df = deduplicate_records(
            records_log.pending_before(batch_id).unionByName(batch_df),
            seen_df,
            memory_seconds,
            read_batch_fingerprints(batch_hours),
        )
        records_log.append(
            batch_id, deduplicated_df, pending=arrival_millis > progress.settled
        )

    job.add_query("records", records, process_batch)
    return job


def reconnect_bursts_job(
    records: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    pause_seconds: int = 300,
    least_sessions: int = 3,
) -> LiveJob:
    """Write to ``bursts`` the periods in which a line starts sessions less than ``pause_seconds`` apart.

    Ongoing bursts are included. Session starts are stored in hourly partitions. Each batch appends its starts and
    recomputes the affected bursts, regardless of their age, widening the scan until it fully covers each burst.
    Sessions are kept as rows so that counting is exact and parallel even for a line that reconnects continuously;
    ``session_window`` would have to collect them into a single value.
    """
    if (folder / "bursts").count("batch=*"):
        raise SettingsError(
            f"{folder.path} holds bursts without their starts; use a new output folder"
        )
    job = LiveJob(folder, settings)
    bursts_schema = (
        "phone string, start_millis bigint, end_millis bigint, sessions bigint"
    )
    bursts_table = job.add_history(
        "bursts", bursts_schema, col("start_millis"), merge=_drop_superseded_bursts
    )
    stream_df = records.filter(is_start() & all_not_null("phone", "session_id")).select(
        "phone", "session_id", unix_micros("arrived_at").alias("micros")
    )
    starts_schema = "phone string, session_id string, micros bigint, batch_id bigint"
    starts_table = job.add_history(
        "_state/starts", starts_schema, to_millis(col("micros")), period="hour"
    )
    gap_micros = pause_seconds * 1_000_000

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_hours = starts_table.append(
            batch_id, batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        phones_df = batch_df.select("phone").distinct()
        scan_margin_millis = HOUR_MILLIS
        while True:
            starts_df = starts_table.read_around(batch_hours, scan_margin_millis).join(
                phones_df, "phone", "left_semi"
            )
            starts_df = starts_df.withColumn(
                "slot", floor_to_multiple(col("micros"), gap_micros)
            )
            slots_df = _get_affected_bursts(starts_df, batch_id, gap_micros)
            [(max_duration_millis,)] = slots_df.agg(
                zeroifnull(F.max(col("end_millis") - col("start_millis")))
            ).collect()
            required_margin_millis = max_duration_millis + pause_seconds * 1000
            if required_margin_millis < scan_margin_millis:
                break
            scan_margin_millis = 2 * required_margin_millis

        burst_sessions_df = HotKeys(starts_df, _SLOT_KEYS).join(
            starts_df.select(*_SLOT_KEYS, "session_id"), slots_df, "inner", "session_id"
        )
        sessions_by_burst = burst_sessions_df.groupBy(
            "phone", "start_millis", "end_millis"
        )
        bursts_df = sessions_by_burst.agg(
            count_distinct("session_id").alias("sessions")
        )
        bursts_table.append(
            batch_id, bursts_df.filter(col("sessions") >= least_sessions)
        )

    job.add_query("bursts", stream_df, process_batch)
    return job


def heavy_logins_job(
    records: DataFrame,
    folder: Folder,
    settings: Settings = DEFAULTS,
    share: float = 0.002,
) -> LiveJob:
    """Maintain the heavy-hitter logins in ``logins``.

    The output includes every login with more than ``share`` of the records, and none with less than ``0.75 * share``.

    The state is a fixed-size Misra-Gries summary, into which each batch's exact counts are merged (Agarwal et al.,
    "Mergeable Summaries", PODS 2012). Counts are never overestimated, and are underestimated by less than
    ``share / 8`` of the total.
    """
    job = LiveJob(folder, settings)
    logins_table = job.add_snapshot(
        "logins", "login string, records bigint, total_records bigint"
    )
    summary_state = job.add_state("summary", "login string, records bigint")
    # The total is stored as the count of a null login. When the summary is full, its minimum count is subtracted
    # from every count except the total.
    summary_size = math.ceil(8 / share) + 2
    count = col("records")
    is_total = col("login").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = summary_state.before_batch(batch_id)
        decrement = previous_df.agg(
            when(F.count("*") == summary_size, F.min(count)).otherwise(0)
        ).scalar()
        decremented_df = previous_df.select(
            "login", when(is_total, count).otherwise(count - decrement).alias("records")
        )
        increments_df = batch_df.select(explode(array("login", lit(None))), lit(1))
        merged_df = (
            decremented_df.filter(count > 0)
            .union(increments_df)
            .groupBy("login")
            .agg(F.sum(count).alias("records"))
        )
        summary_df = summary_state.write_batch(
            batch_id, merged_df.orderBy(count.desc(), "login").limit(summary_size)
        )
        login_counts_df = summary_df.filter(~is_total).withColumn(
            "total_records", summary_df.agg(F.max(count)).scalar()
        )
        logins_table.replace(
            login_counts_df.filter(count >= col("total_records") * (0.75 * share))
        )

    job.add_query(
        "logins", records.filter(col("login") != "").select("login"), process_batch
    )
    return job


def _get_affected_bursts(
    starts_df: DataFrame, batch_id: int, gap_micros: int
) -> DataFrame:
    """Return the time slots of bursts containing a session start from this batch, each with its burst's time range.

    Each slot is ``gap_micros`` long, so all starts in it belong to the same burst and only a line's slots need sorting.
    """
    slots_df = starts_df.groupBy(*_SLOT_KEYS).agg(
        F.min("micros").alias("begin"),
        F.max("micros").alias("end"),
        F.max("batch_id").alias("batch_id"),
    )
    burst_window = Window.partitionBy("phone", "run_start")
    burst_slots_df = with_run_start(
        slots_df, ["phone"], gap_micros - 1, "begin", "end"
    ).select(
        *_SLOT_KEYS,
        to_millis(col("run_start")).alias("start_millis"),
        F.max(to_millis(col("end"))).over(burst_window).alias("end_millis"),
        F.max("batch_id").over(burst_window).alias("batch_id"),
    )
    return burst_slots_df.filter(col("batch_id") == batch_id).drop("batch_id")


def _drop_superseded_bursts(stated: DataFrame) -> DataFrame:
    """Drop burst versions whose time range is contained in another's for the same line.

    New session starts can only fill in, extend or merge bursts, so the containing version supersedes them.
    """
    longest_df = stated.groupBy("phone", "start_millis").agg(
        F.max("end_millis").alias("end_millis"), F.max("sessions").alias("sessions")
    )
    preceding_window = (
        Window.partitionBy("phone")
        .orderBy("start_millis")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = longest_df.withColumn(
        "spanned", F.max("end_millis").over(preceding_window) >= col("end_millis")
    )
    return flagged_df.filter(~col("spanned").eqNullSafe(True)).drop("spanned")
