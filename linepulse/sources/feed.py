"""Batch and streaming readers for accounting files, plus a heartbeat stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    substring_index,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    url_decode,
    url_encode,
)
from pyspark.sql.streaming import DataStreamReader

from linepulse import schemas
from linepulse.functions.clock import floor_to_multiple
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.folders import Folder

# Spark requires a finite maxFileAge, so use a very large value to mean no limit.
_UNLIMITED_FILE_AGE_DAYS = 3_650_000


def follow_lines(
    folder: Folder,
    captured: bool = False,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream ``file_name``, ``modified_at``, ``arrived_at`` and ``line`` from existing and new files in a folder.

    Arrival time is the file's modification time, or the batch's processing time if ``settings.wall_clock`` is set.
    In a ``captured`` feed (see ``format_capture_line``), each file bundles many source files, and each line carries
    its original file name and timestamps.
    """
    raw_df = _create_stream_reader(folder, files_per_batch, settings).text(folder.path)
    if captured:
        split_df = raw_df.select(explode(array(split("value", "\t", 3))).alias("parts"))
        timestamps = col("parts")[0]
        return split_df.select(
            url_decode(col("parts")[1]).alias("file_name"),
            timestamp_micros(substring_index(timestamps, " ", -1).cast("bigint")).alias(
                "modified_at"
            ),
            timestamp_micros(substring_index(timestamps, " ", 1).cast("bigint")).alias(
                "arrived_at"
            ),
            col("parts")[2].alias("line"),
        )
    modified_at = col("_metadata.file_modification_time")
    now = current_timestamp()
    return raw_df.select(
        _file_name().alias("file_name"),
        modified_at.alias("modified_at"),
        # Cap at the current time: a future timestamp caused by clock skew would make subsequent files appear late.
        (now if settings.wall_clock else least(modified_at, now)).alias("arrived_at"),
        col("value").alias("line"),
    )


def format_capture_line(lines_df: DataFrame) -> Column:
    """Serialize a stored line in the captured feed format: tab-separated timestamps, file name and line text.

    The timestamps are the arrival time and, if available, the file modification time, in epoch microseconds.
    """
    timestamps = (
        unix_micros(name)
        for name in ("arrived_at", "modified_at")
        if name in lines_df.columns
    )
    return concat_ws("\t", concat_ws(" ", *timestamps), url_encode("file_name"), "line")


def follow_records(
    folder: Folder, files_per_batch: int | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream typed records from existing and new Parquet files in a folder."""
    return (
        _create_stream_reader(folder, files_per_batch, settings)
        .schema(schemas.RECORDS_SCHEMA)
        .parquet(folder.path)
    )


def read_heartbeat_stream(
    spark: SparkSession, settings: Settings, now: Column | None = None
) -> DataFrame:
    """Return a stream with one heartbeat row per batch, with ``arrived_at`` in the last completed interval.

    Union it with a feed to keep triggering batches while no files arrive. ``now`` defaults to the wall clock and
    may reference the ``value`` column, a zero-based batch counter. No heartbeat is emitted if it evaluates to null.
    """
    now_millis = unix_millis(current_timestamp() if now is None else now)
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    heartbeat_df = rate_df.select(
        timestamp_millis(
            floor_to_multiple(now_millis, settings.interval_millis) - 1
        ).alias("arrived_at")
    )
    return heartbeat_df.filter(col("arrived_at").isNotNull())


def read_archive(folder: Folder) -> DataFrame:
    """Read an archived text file or folder of files, adding a ``line_id`` that orders the lines within each file."""
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("offset")
    )
    return (
        folder.spark.read.option("recursiveFileLookup", True)
        .text(folder.path)
        .select(
            position.alias("line_id"),
            _file_name().alias("archive_name"),
            col("value").alias("line"),
        )
    )


def _file_name() -> Column:
    # Spark reports the name URI-encoded, where "+" is literal. Escape it so it is not decoded as a space.
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def _create_stream_reader(
    folder: Folder, files_per_batch: int | None, settings: Settings
) -> DataStreamReader:
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": f"{settings.max_file_age_days or _UNLIMITED_FILE_AGE_DAYS}d",
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    elif settings.batch_megabytes:
        options["maxBytesPerTrigger"] = settings.batch_megabytes << 20
    return folder.spark.readStream.options(**options)
