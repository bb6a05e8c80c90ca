"""Record counts and health metrics per element and interval.

Records are pre-aggregated, so downstream windows process one row per interval. Their size therefore depends on
the time range rather than on an element's record volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from linepulse.functions.records import (
    is_active,
    is_long_stop,
    is_short_stop,
    vlan_of_dslam,
)
from linepulse.functions.values import at_least
from linepulse.schemas import COUNTER_COLUMNS, ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings

ROOT_NODE = "Global"

# Maps each alert rule to its metric and whether high (rather than low) values trigger it.
_ALERT_RULES = {
    "decrease": ("cdr_rate_change", False),
    "increase": ("cdr_rate_change", True),
    "short_stop": ("short_stop_ratio", True),
    "start": ("start_ratio", False),
}


def counter_columns(settings: Settings = DEFAULTS) -> list[Column]:
    """Return aggregate expressions that count all records, active records (``starts``), and short and long stops."""
    return [
        count("*").alias("total"),
        count_if(is_active()).alias("starts"),
        count_if(is_short_stop(settings.short_stop_seconds)).alias("short_stops"),
        count_if(is_long_stop(settings.short_stop_seconds)).alias("long_stops"),
    ]


def count_records(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute counters for every element and interval that has records assigned to it."""
    return records.groupBy(*ELEMENT_INTERVAL_KEYS).agg(*counter_columns(settings))


def sum_counters(counters: DataFrame) -> DataFrame:
    """Sum partial counters into one row per element and interval."""
    return counters.groupBy(*ELEMENT_INTERVAL_KEYS).agg(
        *(F.sum(name).alias(name) for name in COUNTER_COLUMNS)
    )


def with_overdue_counts(statistics: DataFrame, overdue: DataFrame) -> DataFrame:
    """Add record and file counts from a streaming job's ``overdue`` log to each of its statistics rows."""
    aggregates = {
        "overdue_records": F.sum("records"),
        "overdue_files": count_distinct("file_name"),
    }
    totals = overdue.groupBy(*ELEMENT_INTERVAL_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return statistics.join(totals, ELEMENT_INTERVAL_KEYS, "left").fillna(
        0, list(aggregates)
    )


def latest_interval(counters: DataFrame) -> Column:
    """Return the latest interval of a derived table as a scalar subquery.

    The subquery references all value columns so that Spark reuses the table's shuffle instead of scanning again.
    """
    value_cols = [
        name for name in counters.columns if name not in ELEMENT_INTERVAL_KEYS
    ]
    return counters.agg(
        F.max(struct("time_millis", *value_cols))["time_millis"]
    ).scalar()


def fill_silent_intervals(
    counters: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill gaps with zero counters, from each element's first interval to the latest interval of any element."""
    step = settings.interval_millis
    next_time = lead("time_millis").over(
        Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    )
    intervals = counters.withColumn("_next", next_time).withColumn(
        "_filled",
        explode(
            sequence(
                "time_millis",
                coalesce(col("_next") - step, latest_interval(counters)),
                lit(step),
            )
        ),
    )
    is_observed = col("_filled") == col("time_millis")
    return intervals.select(
        col("_filled").alias("time_millis"),
        *ELEMENT_KEYS,
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in COUNTER_COLUMNS
            if name in counters.columns
        ),
    )


def roll_up_counters(counters: DataFrame) -> DataFrame:
    """Sum element counters per access server, per VLAN and network-wide, keyed by ``tier`` and ``node``."""
    node_by_tier = {
        "bras": col("bras"),
        "vlan": vlan_of_dslam(),
        "global": lit(ROOT_NODE),
    }
    tiers = array(
        *(
            struct(lit(tier).alias("tier"), node.alias("node"))
            for tier, node in node_by_tier.items()
        )
    )
    return (
        counters.select("time_millis", *COUNTER_COLUMNS, inline(tiers))
        .groupBy("time_millis", "tier", "node")
        .agg(*(F.sum(name).alias(name) for name in COUNTER_COLUMNS))
    )


def compute_health_metrics(
    counters: DataFrame,
    settings: Settings = DEFAULTS,
    node: Sequence[str] = ELEMENT_KEYS,
) -> DataFrame:
    """Compute records per second, the relative change from the node's previous row, and start and short-stop ratios.

    Ratios based on ``min_records`` or fewer records default to a healthy value, so low traffic raises no alert.
    """
    total = col("total")
    previous_total = lag("total").over(Window.partitionBy(*node).orderBy("time_millis"))

    def ratio_or_default(
        numerator: Column, denominator: Column, default: float
    ) -> Column:
        return when(
            denominator > settings.min_records, numerator / denominator
        ).otherwise(default)

    return counters.withColumn("_before", previous_total).select(
        "time_millis",
        *node,
        (total / settings.interval_seconds).alias("cdr_rate"),
        ratio_or_default(total - col("_before"), col("_before"), 0.0).alias(
            "cdr_rate_change"
        ),
        ratio_or_default(col("starts"), total, 1.0).alias("start_ratio"),
        ratio_or_default(col("short_stops"), total, 0.0).alias("short_stop_ratio"),
    )


def breaches_threshold(rule: str, threshold: float) -> Column:
    """Check whether a statistics row reaches the threshold of the given alert rule. Null and NaN never do."""
    metric, alerts_when_high = _ALERT_RULES[rule]
    return at_least(metric, threshold) if alerts_when_high else col(metric) <= threshold


def is_alert(settings: Settings = DEFAULTS) -> Column:
    """Check whether a statistics row reaches any of the four configured alert thresholds."""
    return (
        breaches_threshold("decrease", settings.decrease_limit)
        | breaches_threshold("increase", settings.increase_limit)
        | breaches_threshold("short_stop", settings.short_stop_limit)
        | breaches_threshold("start", settings.start_limit)
    )


def detect_silence_alarms(
    counters: DataFrame, until: Column, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an alarm for each empty interval up to ``until`` that directly follows a busy one on the same element."""
    next_time = lead("time_millis").over(
        Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    )
    candidates = counters.select(
        (col("time_millis") + settings.interval_millis).alias("time_millis"),
        *ELEMENT_KEYS,
        col("total").alias("records_before"),
        next_time.alias("cleared_millis"),
    )
    return candidates.filter(
        (col("records_before") > settings.min_records)
        & ~col("cleared_millis").eqNullSafe(col("time_millis"))
        & (col("time_millis") <= until)
    )
