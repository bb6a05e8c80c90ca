"""Score record rates against a sliding-window baseline and log the resulting anomaly events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from linepulse.operators.health import latest_interval
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings

_SCORE_TOLERANCE = 1e-9


def compute_sigma_scores(
    counters: DataFrame, settings: Settings = DEFAULTS, until: Column | None = None
) -> DataFrame:
    """Compute the z-score of each element's count against its last ``window_size`` intervals.

    The baseline includes the current interval and excludes empty ones. An element is scored as long as it has
    records anywhere in the window, so one that has just stopped reporting gets a rate of 0 and a score. A window
    function would have no row for that interval, so each count is exploded into the intervals it contributes to.
    The explode runs after repartitioning by element, so the extra rows are never shuffled and downstream operators
    need no shuffle either. Scoring ends at ``until``, which defaults to the last interval with records.
    """
    totals = counters.select(*ELEMENT_INTERVAL_KEYS, "total")
    step = settings.interval_millis
    last_scored_millis = col("time_millis") + (settings.window_size - 1) * step
    if until is None:
        until = latest_interval(totals)
    else:
        totals = totals.filter(col("time_millis") <= until)

    # Integer sums are exact, so equal counts give a standard deviation of exactly 0 regardless of partitioning.
    decimal_total = col("total").cast("decimal(18, 0)")
    window_sums = (
        totals.repartition(*ELEMENT_KEYS)
        .withColumn(
            "_scored",
            explode(
                sequence("time_millis", least(last_scored_millis, until), lit(step))
            ),
        )
        .groupBy("_scored", *ELEMENT_KEYS)
        .agg(
            F.sum(
                when(col("_scored") == col("time_millis"), col("total")).otherwise(0)
            ).alias("current"),
            count("*").alias("size"),
            F.sum("total").alias("records"),
            F.sum(decimal_total * decimal_total).alias("squares"),
        )
    )
    current_count = col("current")
    num_intervals = col("size")
    num_records = col("records")
    decimal_records = num_records.cast("decimal(18, 0)")
    scaled_stdev = sqrt(
        num_intervals * col("squares") - decimal_records * decimal_records
    )
    return window_sums.select(
        col("_scored").alias("time_millis"),
        *ELEMENT_KEYS,
        (current_count / settings.interval_seconds).alias("cdr_rate"),
        (num_records / num_intervals / settings.interval_seconds).alias("mean_rate"),
        (scaled_stdev / num_intervals / settings.interval_seconds).alias("stdev_rate"),
        zeroifnull(
            try_divide(num_intervals * current_count - num_records, scaled_stdev)
        ).alias("sigmas"),
    )


def is_anomaly(settings: Settings = DEFAULTS) -> Column:
    """Return whether the absolute score is strictly greater than the threshold."""
    return F.abs("sigmas") > settings.sigma_threshold


def filter_anomalies(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the scores whose absolute value exceeds the threshold."""
    return scores.filter(is_anomaly(settings)).select(*ELEMENT_INTERVAL_KEYS, "sigmas")


def debounce(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop an event if the element's next event is stronger and within the debounce period. Keep all other scores."""
    event_window = Window.partitionBy(*ELEMENT_KEYS, is_anomaly(settings)).orderBy(
        "time_millis"
    )
    within_debounce = (
        lead("time_millis").over(event_window) - col("time_millis")
        < settings.debounce_millis
    )
    next_is_stronger = (
        F.abs(lead("sigmas").over(event_window)) - F.abs("sigmas") > _SCORE_TOLERANCE
    )
    is_superseded = (
        is_anomaly(settings) & within_debounce & next_is_stronger
    ).eqNullSafe(True)
    return (
        scores.withColumn("_outdone", is_superseded)
        .filter(~col("_outdone"))
        .drop("_outdone")
    )


def build_event_log(
    scores: DataFrame, settings: Settings = DEFAULTS, now: Column | None = None
) -> DataFrame:
    """Return one row per element that ever had an event, with its unexpired ``events``, oldest first.

    Events more than ``event_timeout_millis`` before ``now`` expire, which bounds the array size, and are counted in
    ``expired``. ``now`` defaults to each element's latest score time, so an inactive element retains its events.
    """
    if now is None:
        now = F.max("time_millis").over(Window.partitionBy(*ELEMENT_KEYS))
    within_timeout = col("time_millis") >= col("_now") - settings.event_timeout_millis
    return (
        scores.withColumn("_now", now)
        .filter(is_anomaly(settings))
        .groupBy(*ELEMENT_KEYS)
        .agg(
            sort_array(
                collect_list(when(within_timeout, struct("time_millis", "sigmas")))
            ).alias("events"),
            count_if(~within_timeout).alias("expired"),
        )
    )


def explode_event_log(event_log: DataFrame) -> DataFrame:
    """Explode an event log into one row per unexpired event."""
    return event_log.select(*ELEMENT_KEYS, inline("events")).select(
        *ELEMENT_INTERVAL_KEYS, "sigmas"
    )


def compute_session_impact(events: DataFrame, deltas: DataFrame) -> DataFrame:
    """Enrich each event with its element's open session count at the start and end of the interval.

    ``deltas`` holds the net change in open sessions per element and interval.
    """
    timeline = (
        events.unionByName(deltas, allowMissingColumns=True)
        .repartition(*ELEMENT_KEYS)
        .groupBy(*ELEMENT_INTERVAL_KEYS)
        .agg(F.max("sigmas").alias("sigmas"), zeroifnull(F.sum("delta")).alias("delta"))
        .withColumn(
            "sessions_after",
            F.sum("delta").over(
                Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
            ),
        )
    )
    return timeline.filter(col("sigmas").isNotNull()).select(
        *ELEMENT_INTERVAL_KEYS,
        "sigmas",
        (col("sessions_after") - col("delta")).alias("sessions_before"),
        "sessions_after",
    )
