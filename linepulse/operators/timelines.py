"""Generic time series operators: span overlap, gaps and islands, and distinct timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from linepulse.functions.clock import to_millis
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import (
    PrecedingAggregate,
    SkewAwareWindow,
    with_global_row_number,
)
from linepulse.sources.scratch import materialize


def compute_peak_overlap(spans: DataFrame, key_col: str) -> DataFrame:
    """Compute the number of ``spans`` per key, their ``peak`` overlap, and when that peak is first reached.

    Spans are half-open ranges ``[begin, end)`` in microseconds. A null ``end`` means the span is unbounded.
    """
    boundary_events = array(
        struct(col("begin").alias("micros"), lit(1).alias("step")),
        struct(col("end").alias("micros"), lit(-1).alias("step")),
    )
    deltas = materialize(
        spans.select(key_col, inline(boundary_events))
        .filter(all_not_null("micros"))
        .groupBy(key_col, "micros")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("begun")),
        "instants",
    )
    running_counts = SkewAwareWindow(deltas, [key_col], ["micros"]).scan(
        deltas, before=PrecedingAggregate.total("step")
    )
    peak = F.max(
        struct((col("before") + col("step")).alias("level"), -col("micros"), "micros")
    )
    return running_counts.groupBy(key_col).agg(
        F.sum("begun").alias("spans"),
        peak["level"].alias("peak"),
        when(peak["level"] > 0, to_millis(peak["micros"])).alias("peak_millis"),
    )


def with_run_start(
    df: DataFrame, keys: Sequence[str], max_gap: int, start_col: str, end_col: str
) -> DataFrame:
    """Add ``run_start``, the earliest ``start_col`` in each run of rows separated by at most ``max_gap``.

    Intended for input already reduced to one row per key and interval.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    continues_run = (
        col(start_col)
        - F.max(end_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        <= max_gap
    )
    flagged = df.withColumn(
        "run_start", when(continues_run, None).otherwise(col(start_col))
    )
    return flagged.withColumn("run_start", F.max("run_start").over(window))


def get_distinct_ticks(df: DataFrame) -> DataFrame:
    """Return each distinct ``time_millis`` with its row number (``tick_no``) and next timestamp (``next_millis``)."""
    ticks = with_global_row_number(
        df.select("time_millis").distinct(), ["time_millis"], "tick_no"
    )
    next_ticks = ticks.select(
        (col("tick_no") - 1).alias("tick_no"), col("time_millis").alias("next_millis")
    )
    return ticks.join(next_ticks, "tick_no", "left")
