"""Hourly rollups and per-element baselines computed from the statistics history.

Stored rows are first aggregated to one per element and interval, so every window's size is bounded by the time range.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lag,
    last,
    lit,
    pmod,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from linepulse.functions.clock import DAY_MILLIS, hour_of_interval, integer_divide
from linepulse.functions.values import finite_or_null, all_not_null
from linepulse.operators.skew import HotKeys
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS

_TOLERANCE = 1e-9
# A weight this small has no effect at double precision, even when applied to the square of a large outlier.
_NEGLIGIBLE_WEIGHT = 1e-60


def aggregate_per_interval(
    statistics: DataFrame, **aggregations: tuple[Callable[[str], Column], str]
) -> DataFrame:
    """Aggregate to one row per element and interval, partitioned by element.

    Each keyword maps an output column to ``F.min`` or ``F.max`` and a source column. Non-finite values are ignored.
    """
    finite_cols = [
        finite_or_null(source_col).alias(name)
        for name, (_, source_col) in aggregations.items()
    ]
    metrics = statistics.select(*ELEMENT_INTERVAL_KEYS, *finite_cols)
    agg_exprs = [
        agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items()
    ]
    return HotKeys(metrics, ELEMENT_KEYS).gather(
        metrics, lambda df: df.groupBy(*ELEMENT_INTERVAL_KEYS).agg(*agg_exprs)
    )


def get_interval_rates(statistics: DataFrame) -> DataFrame:
    """Return the maximum finite ``cdr_rate`` per element and interval, or null if there is none."""
    return aggregate_per_interval(statistics, cdr_rate=(F.max, "cdr_rate"))


def get_element_rates(statistics: DataFrame) -> DataFrame:
    """Return each element's rate time series, skipping intervals without a finite rate."""
    return get_interval_rates(statistics).filter(all_not_null("cdr_rate"))


def aggregate_hourly_statistics(statistics: DataFrame) -> DataFrame:
    """Compute the mean rate, peak rate and worst ratios per element and hour. Duplicate rows count once."""
    intervals = aggregate_per_interval(
        statistics,
        rate=(F.max, "cdr_rate"),
        starts=(F.min, "start_ratio"),
        short_stops=(F.max, "short_stop_ratio"),
    )
    return intervals.groupBy(
        hour_of_interval(col("time_millis")).alias("hour_millis"), *ELEMENT_KEYS
    ).agg(
        count("*").alias("intervals"),
        avg("rate").alias("mean_rate"),
        F.max("rate").alias("peak_rate"),
        F.min("starts").alias("min_start_ratio"),
        F.max("short_stops").alias("max_short_stop_ratio"),
    )


def compare_day_over_day(hourly_stats: DataFrame, days: int = 7) -> DataFrame:
    """Compare each hour's mean rate with the median for the same hour on up to ``days`` previous days."""
    same_hour_window = Window.partitionBy(
        *ELEMENT_KEYS, pmod("hour_millis", lit(DAY_MILLIS))
    ).orderBy("hour_millis")
    prior_rates = sort_array(
        collect_list("mean_rate").over(
            same_hour_window.rangeBetween(-days * DAY_MILLIS, -DAY_MILLIS)
        )
    )
    days_used = size("earlier")
    median = (
        get("earlier", shiftright(days_used - 1, 1))
        + get("earlier", shiftright(days_used, 1))
    ) / 2
    return (
        hourly_stats.filter(all_not_null("mean_rate"))
        .withColumn("earlier", prior_rates)
        .filter(days_used > 0)
        .select(
            "hour_millis",
            *ELEMENT_KEYS,
            "mean_rate",
            days_used.alias("days_used"),
            median.alias("usual_rate"),
        )
        .withColumn(
            "ratio", when(col("usual_rate") > 0, col("mean_rate") / col("usual_rate"))
        )
    )


def sigma_clipped_baseline(
    rates: DataFrame, sigmas: float = 3.0, max_iterations: int = 10
) -> DataFrame:
    """Compute each element's mean and standard deviation, iteratively clipping rates beyond ``sigmas`` deviations.

    A rate is a count divided by the interval length, so even a long history has few distinct rates. Iterations run
    on these distinct values, weighted by frequency. All windows share one partitioning and add no shuffle.
    """
    element_window = Window.partitionBy(*ELEMENT_KEYS)
    is_retained = col("discarded_in").isNull()
    rate, weight = (when(is_retained, col(name)) for name in ("cdr_rate", "count"))
    residual = rate - col("mean")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(element_window) / F.sum(weight).over(
            element_window
        )

    mean = weighted_mean(rate)
    is_outlier = (
        F.abs(residual) > sigmas * sqrt(weighted_mean(residual * residual)) + _TOLERANCE
    )
    clipped = (
        rates.groupBy(*ELEMENT_KEYS, "cdr_rate")
        .count()
        .withColumn("discarded_in", lit(None).cast("int"))
    )
    for iteration in range(1, max_iterations + 1):
        discarded_in = when(is_outlier, iteration).otherwise(col("discarded_in"))
        clipped = clipped.withColumn("mean", mean).withColumn(
            "discarded_in", discarded_in
        )

    stdev = sqrt(F.sum(weight * residual * residual) / F.sum(weight))
    return (
        clipped.withColumn("mean", mean)
        .groupBy(*ELEMENT_KEYS)
        .agg(
            F.sum(weight).alias("kept"),
            (F.sum("count") - F.sum(weight)).alias("discarded"),
            zeroifnull(F.max("discarded_in")).alias("rounds"),
            F.max("mean").alias("mean_rate"),
            when(count(rate) > 1, stdev).otherwise(0.0).alias("stdev_rate"),
        )
    )


def compute_ewma_baseline(
    rates: DataFrame, alpha: float = 0.1, sigmas: float = 3.0, warm_up: int = 10
) -> DataFrame:
    """Compare each rate with the exponentially weighted mean and standard deviation of the element's earlier rates.

    A rate's residual from the mean is a decaying sum of first differences, and the variance is a decaying sum of
    squared residuals. Both can therefore be computed with window sums, and a constant series gives exact zeros.
    """
    decay = 1 - alpha
    block_length = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    rate = col("cdr_rate")
    residual = col("distance")
    position = col("position")
    time_window = Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    series = rates.withColumns(
        {
            "position": row_number().over(time_window) - 1,
            "step": zeroifnull(rate - lag(rate).over(time_window)),
        }
    ).withColumns(
        {
            "block": integer_divide(position, block_length),
            "offset": position % block_length,
        }
    )
    # Same ordering as time_window, expressed so that all remaining windows share one sort.
    series_window = Window.partitionBy(*ELEMENT_KEYS).orderBy("block", "offset")

    def with_decaying_sum(df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column that evaluates the recurrence ``sum = value + decay * previous sum``.

        Dividing by powers of the decay turns it into a running sum. The exponent resets in each block to avoid
        underflow and overflow, and blocks are long enough that anything before the previous block is negligible.
        """
        decay_power = F.pow(decay, "offset")
        block_window = Window.partitionBy(*ELEMENT_KEYS, "block").orderBy("offset")
        block_sums = df.withColumn(
            name, F.sum(value / decay_power).over(block_window) * decay_power
        )
        block_end_sum = last(
            when(col("offset") == block_length - 1, col(name)), ignorenulls=True
        )
        carryover = zeroifnull(
            block_end_sum.over(series_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        return block_sums.withColumn(name, col(name) + carryover * decay_power * decay)

    series = with_decaying_sum(series, "distance", col("step"))
    series = with_decaying_sum(series, "variance", decay * alpha * residual * residual)
    is_alarm = (position >= warm_up) & (
        F.abs(residual) > sigmas * col("stdev_rate") + _TOLERANCE
    )
    return (
        series.withColumns(
            {
                "expected_rate": lag(rate - decay * residual).over(series_window),
                "stdev_rate": sqrt(lag("variance").over(series_window)),
            }
        )
        .filter(position > 0)
        .select(
            *ELEMENT_INTERVAL_KEYS,
            "cdr_rate",
            "expected_rate",
            "stdev_rate",
            is_alarm.alias("alarm"),
        )
    )
