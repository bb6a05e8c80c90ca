"""Compute traffic volumes from the records' cumulative byte counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    unix_micros,
    when,
)

from linepulse.functions.clock import (
    DAY_MILLIS,
    HOUR_MILLIS,
    floor_to_multiple,
    integer_divide,
    to_millis,
    utc_date,
)
from linepulse.functions.records import dslam_name
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.schemas import ELEMENT_KEYS

_BYTE_COUNTERS = ["bytes_down", "bytes_up"]
_HOUR_MICROS = HOUR_MILLIS * 1000


def compute_usage_deltas(records: DataFrame) -> DataFrame:
    """Replace cumulative byte counters with deltas from the session's previous record.

    A decrease is treated as a counter reset, so the full value counts; duplicate records have a zero delta.
    ``micros`` is the record's timestamp and ``since_micros`` is the previous record's.
    """
    valid_records = records.filter(
        all_not_null("session_id", "last_update")
        & (col("bytes_down") >= 0)
        & (col("bytes_up") >= 0)
    ).withColumn("micros", unix_micros("last_update"))
    window = SkewAwareWindow(
        valid_records, ["session_id"], ["micros", *_BYTE_COUNTERS, "record_id"]
    )

    def compute_delta(name: str) -> Column:
        current = col(name)
        previous = col("previous")[name]
        return when(current >= previous, current - previous).otherwise(current)

    return (
        window.scan(
            valid_records, previous=PrecedingAggregate.row("micros", *_BYTE_COUNTERS)
        )
        .withColumns(
            {name: compute_delta(name) for name in _BYTE_COUNTERS}
            | {"since_micros": col("previous.micros")}
        )
        .drop("previous")
    )


def aggregate_daily_usage(usage: DataFrame) -> DataFrame:
    """Aggregate session counts and bytes per subscriber line and UTC day."""
    day = utc_date(to_millis(col("micros")))
    byte_sums = [F.sum(name).alias(name) for name in _BYTE_COUNTERS]
    return (
        usage.groupBy("session_id", "phone", day.alias("usage_date"))
        .agg(*byte_sums)
        .groupBy("phone", "usage_date")
        .agg(count("*").alias("sessions"), *byte_sums)
    )


def aggregate_hourly_traffic(
    usage: DataFrame, max_span_millis: int = DAY_MILLIS
) -> DataFrame:
    """Aggregate bytes per element and hour, prorating each delta over the time span it covers.

    A span longer than ``max_span_millis`` indicates a clock reset, so its usage is assigned to the record's timestamp.
    """
    micros = col("micros")
    should_prorate = (micros - col("since_micros")).between(1, max_span_millis * 1000)
    spans = usage.filter(
        all_not_null("bras", "nas_port")
        & ((col("bytes_down") > 0) | (col("bytes_up") > 0))
    ).select(
        "bras",
        dslam_name(col("nas_port")).alias("dslam"),
        *_BYTE_COUNTERS,
        when(should_prorate, col("since_micros")).otherwise(micros).alias("begin"),
        when(should_prorate, micros).otherwise(micros + 1).alias("end"),
    )
    begin = col("begin")
    end = col("end")
    hour = col("hour")
    hours = sequence(floor_to_multiple(begin, _HOUR_MICROS), end - 1, lit(_HOUR_MICROS))
    overlap_fraction = (least(end, hour + _HOUR_MICROS) - greatest(begin, hour)) / (
        end - begin
    )
    return (
        spans.withColumn("hour", explode(hours))
        .groupBy(integer_divide(hour, 1000).alias("hour_millis"), *ELEMENT_KEYS)
        .agg(
            *(
                F.sum(col(name) * overlap_fraction).alias(name)
                for name in _BYTE_COUNTERS
            )
        )
    )


def get_top_talkers(usage: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each access server's ``top_n`` lines by download volume, with their share of the server's total."""
    line_totals = (
        usage.filter(all_not_null("bras", "phone") & (col("bytes_down") > 0))
        .groupBy("bras", "phone")
        .agg(F.sum("bytes_down").alias("bytes_down"))
    )
    server_totals = line_totals.groupBy("bras").agg(
        F.sum(col("bytes_down").cast("decimal(38, 0)")).alias("all_bytes")
    )
    rank = row_number().over(
        Window.partitionBy("bras").orderBy(desc("bytes_down"), "phone")
    )
    share = col("bytes_down") / col("all_bytes").cast("double")
    return (
        line_totals.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(server_totals, "bras")
        .select("bras", "place", "phone", "bytes_down", share.alias("share"))
    )
