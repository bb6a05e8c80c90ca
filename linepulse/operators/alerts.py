"""Group threshold alerts from the statistics history into episodes and incidents, and backtest thresholds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from linepulse.functions.records import vlan_of_dslam
from linepulse.functions.values import all_not_null
from linepulse.operators.components import connected_components
from linepulse.operators.health import is_alert, breaches_threshold
from linepulse.operators.ordering import PrecedingAggregate
from linepulse.operators.skew import HotKeys
from linepulse.operators.tickets import CLOSING, INTERVAL, build_ticket_timeline
from linepulse.operators.timelines import with_run_start
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.scratch import materialize

# Thresholds to backtest for each rule, in percent.
CANDIDATE_THRESHOLDS = {
    "decrease": (-25, -50, -75, -90),
    "increase": (25, 50, 100, 150),
    "short_stop": (10, 20, 30, 40),
    "start": (10, 20, 30, 40),
}


def detect_ratio_events(
    statistics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the worst ratio per interval with too many short stops (``short_stop``) or too few starts (``start``)."""
    short_stop_breach = breaches_threshold("short_stop", settings.short_stop_limit)
    start_breach = breaches_threshold("start", settings.start_limit)
    return (
        statistics.filter(short_stop_breach | start_breach)
        .groupBy(*ELEMENT_INTERVAL_KEYS)
        .agg(
            F.max(when(short_stop_breach, col("short_stop_ratio"))).alias("short_stop"),
            F.min(when(start_breach, col("start_ratio"))).alias("start"),
        )
        .unpivot(ELEMENT_INTERVAL_KEYS, ["short_stop", "start"], "kind", "ratio")
        .filter(all_not_null("ratio"))
    )


def merge_alerts_into_episodes(
    statistics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each element's alerts into episodes so that a single fault pages only once."""
    alerts = (
        statistics.filter(is_alert(settings)).select(*ELEMENT_INTERVAL_KEYS).distinct()
    )
    return (
        with_run_start(
            alerts,
            ELEMENT_KEYS,
            settings.debounce_millis - 1,
            "time_millis",
            "time_millis",
        )
        .groupBy(*ELEMENT_KEYS, col("run_start").alias("start_millis"))
        .agg(F.max("time_millis").alias("end_millis"), count("*").alias("alerts"))
    )


def group_alerts_into_incidents(
    statistics: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group alerts into incidents, each identified by its first alert.

    Alerts on the same access server form a run while they are at most one interval apart. Runs are linked across
    servers whenever more than half of a VLAN's elements alert at once. The graph has one node per run and a star
    of edges per such VLAN, so it is far smaller than a graph of all alert pairs.
    """
    vlan_keys = ["time_millis", "vlan"]
    vlan_window = Window.partitionBy(*vlan_keys)
    flagged = statistics.select(
        *ELEMENT_INTERVAL_KEYS,
        vlan_of_dslam().alias("vlan"),
        is_alert(settings).alias("alerting"),
    )
    intervals = HotKeys(flagged, vlan_keys).gather(
        flagged,
        lambda df: df.groupBy(*ELEMENT_INTERVAL_KEYS, "vlan").agg(
            bool_or("alerting").alias("alerting")
        ),
    )
    is_vlan_wide = count_if("alerting").over(vlan_window) * 2 > count("*").over(
        vlan_window
    )
    alerts = materialize(
        intervals.withColumn("vlan_wide", is_vlan_wide).filter("alerting"), "alerts"
    )
    server_times = alerts.select("bras", "time_millis").distinct()
    runs = with_run_start(
        server_times, ["bras"], settings.interval_millis, "time_millis", "time_millis"
    )
    run_alerts = alerts.join(runs, ["bras", "time_millis"]).withColumn(
        "node", concat_ws("@", "bras", "run_start")
    )

    edges = run_alerts.filter("vlan_wide").select(
        col("node").alias("a"), F.min("node").over(vlan_window).alias("b")
    )
    first_alert = F.min(struct("first_millis", *ELEMENT_KEYS))
    return (
        run_alerts.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("incident"), *ELEMENT_KEYS)
        .agg(
            F.min("time_millis").alias("first_millis"),
            F.max("time_millis").alias("last_millis"),
            count("*").alias("alerts"),
        )
        .groupBy("incident")
        .agg(
            first_alert["first_millis"].alias("start_millis"),
            *(first_alert[name].alias(name) for name in ELEMENT_KEYS),
            F.max("last_millis").alias("end_millis"),
            F.sum("alerts").alias("alerts"),
            count("*").alias("elements"),
            count_distinct("bras").alias("servers"),
        )
        .drop("incident")
    )


def threshold_backtest(
    statistics: DataFrame,
    tickets: DataFrame,
    candidates: Mapping[str, Sequence[int]] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the alerts each candidate threshold would have raised and compare them with the fault tickets.

    All candidates are evaluated in a single pass, with one flag column each. A candidate detects a ticket if its
    latest alert as of the ticket's close time is no earlier than the ticket's open time.
    """
    thresholds = [
        (rule, percent) for rule, percents in candidates.items() for percent in percents
    ]
    flags = {
        f"alert_{i}": breaches_threshold(rule, percent / 100)
        for i, (rule, percent) in enumerate(thresholds)
    }
    intervals = (
        statistics.filter(array_contains(array(*flags.values()), True))
        .groupBy(*ELEMENT_INTERVAL_KEYS)
        .agg(*(bool_or(flag).alias(name) for name, flag in flags.items()))
    )
    latest_alerts = {
        f"latest_{name}": PrecedingAggregate.greatest(when(col(name), col("micros")))
        for name in flags
    }
    is_interval = col("kind") == INTERVAL
    is_closing = col("kind") == CLOSING

    def build_metrics(name: str, rule: str, percent: int) -> Column:
        tickets_found = count_if(is_closing & (col(f"latest_{name}") >= col("opened")))
        return struct(
            lit(rule).alias("rule"),
            lit(percent).alias("limit_pct"),
            count_if(is_interval & col(name)).alias("alerts"),
            count_if(is_interval & col(name) & col("covered")).alias("covered_alerts"),
            tickets_found.alias("tickets_found"),
            (count_if(is_closing) - tickets_found).alias("tickets_missed"),
        )

    results = array(
        *(
            build_metrics(name, *threshold)
            for name, threshold in zip(flags, thresholds, strict=True)
        )
    )
    return (
        build_ticket_timeline(intervals, tickets, **latest_alerts)
        .agg(results.alias("results"))
        .select(inline("results"))
    )
