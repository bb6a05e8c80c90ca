"""Operators for archived files, whose lines have an ``archive_name`` and a ``line_id`` order but no arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    length,
    sequence,
    size,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from linepulse.functions.clock import parse_time, integer_divide
from linepulse.functions.text import strip
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.operators.parsing import parse_lines
from linepulse.sources.scratch import materialize

# Number of following timestamps used to validate a line's timestamp.
_LOOKAHEAD_LINES = 5
_LINES_PER_BLOCK = 256


def parse_line_millis(time_format: str | None = None) -> Column:
    """Parse a line's first field to epoch milliseconds, or null if unparseable. Other fields are ignored."""
    return unix_millis(parse_time(strip(substring_index("line", ",", 1)), time_format))


def scan_archive(archive: DataFrame, time_format: str | None = None) -> DataFrame:
    """Return each archived file's time range and its total, valid, timestamped and out-of-order line counts."""
    lines = parse_lines(archive).select(
        "archive_name",
        "line_id",
        col("reason").isNull().alias("valid"),
        parse_line_millis(time_format).alias("millis"),
    )
    return (
        SkewAwareWindow(archive, ["archive_name"], ["line_id"])
        .scan(lines, reached=PrecedingAggregate.greatest("millis"))
        .groupBy("archive_name")
        .agg(
            count("*").alias("line_count"),
            count_if("valid").alias("valid_lines"),
            count("millis").alias("timed_lines"),
            F.min("millis").alias("first_millis"),
            F.max("millis").alias("last_millis"),
            count_if(col("millis") < col("reached")).alias("out_of_order"),
        )
    )


def archive_to_feed(archive: DataFrame, time_format: str | None = None) -> DataFrame:
    """Reconstruct the original feed from archived lines, with a ``file_name`` and an inferred ``arrived_at``.

    Lines were archived in arrival order, so the arrival time is the running maximum timestamp within each file. A
    timestamp counts towards that maximum only if at least half of the next few timestamps are no earlier. A line
    that is late, unparseable or stamped by a fast clock therefore inherits the preceding arrival time and does not
    affect other lines. Lines before a file's first accepted timestamp get the earliest one in the archive.
    """
    file_window = SkewAwareWindow(archive, ["archive_name"], ["line_id"])
    timestamped = archive.select(
        "archive_name",
        "line_id",
        "line",
        parse_line_millis(time_format).alias("millis"),
    )
    numbered = materialize(
        file_window.scan(
            timestamped,
            number=PrecedingAggregate.total(all_not_null("millis").cast("int")),
        ),
        "recorded",
    )
    validated = _nullify_outlier_times(numbered.filter(all_not_null("millis")))
    lines = validated.unionByName(numbered.filter(~all_not_null("millis")))
    min_millis = validated.agg(zeroifnull(F.min("millis"))).scalar()
    arrived_at = timestamp_millis(coalesce(greatest("millis", "reached"), min_millis))
    return file_window.scan(
        lines, reached=PrecedingAggregate.greatest("millis")
    ).select(
        col("archive_name").alias("file_name"), arrived_at.alias("arrived_at"), "line"
    )


def _nullify_outlier_times(lines: DataFrame) -> DataFrame:
    """Set ``millis`` to null on numbered lines where most of the next few timestamps are earlier.

    Each file is processed in blocks that overlap the start of the next block, so the lookahead crosses boundaries.
    """
    block = integer_divide(col("number"), _LINES_PER_BLOCK)
    in_overlap = col("number") % _LINES_PER_BLOCK < _LOOKAHEAD_LINES
    lookahead_window = (
        Window.partitionBy("archive_name", "block")
        .orderBy("number")
        .rowsBetween(1, _LOOKAHEAD_LINES)
    )
    in_order_count = size(
        F.filter("following", lambda next_millis: next_millis >= col("millis"))
    )
    return (
        lines.withColumn(
            "block", explode(sequence(block - in_overlap.cast("int"), block))
        )
        .withColumn("following", collect_list("millis").over(lookahead_window))
        .filter(col("block") == block)
        .withColumn(
            "millis", when(2 * in_order_count >= size("following"), col("millis"))
        )
        .select(*lines.columns)
    )


def with_slice_numbers(
    archive: DataFrame, slice_seconds: int, time_format: str | None = None
) -> DataFrame:
    """Add ``slice_no``, starting from 1 at the earliest timestamp. It is null for lines without a timestamp."""
    millis = parse_line_millis(time_format)
    min_millis = archive.agg(F.min(millis)).scalar()
    return archive.withColumn(
        "slice_no", integer_divide(millis - min_millis, slice_seconds * 1000) + 1
    )


def summarize_slices(sliced_lines: DataFrame) -> DataFrame:
    """Return the size and time range of each slice, to verify that slicing lost no data."""
    return sliced_lines.groupBy("slice_no").agg(
        count("*").alias("line_count"),
        F.sum(length("line")).alias("chars"),
        F.min(parse_line_millis()).alias("first_millis"),
        F.max(parse_line_millis()).alias("last_millis"),
    )


def parse_timed_lines(archive: DataFrame, time_format: str | None = None) -> DataFrame:
    """Parse lines and add ``recorded_at``. Otherwise valid lines with a bad timestamp get reason ``last_update``."""
    parsed = parse_lines(archive).withColumn(
        "recorded_at", parse_time(col("last_update"), time_format)
    )
    return parsed.withColumn(
        "reason", coalesce("reason", when(col("recorded_at").isNull(), "last_update"))
    )
