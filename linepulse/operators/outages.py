"""Detection of outages that appear only as missing rows.

On the result tables, these operators use *ticks*, the timestamps at which any element has a row, so writer downtime
is not reported as an outage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    shiftright,
    struct,
    unix_millis,
    when,
)

from linepulse.functions.clock import DAY_MILLIS, floor_to_multiple
from linepulse.functions.records import is_active, vlan_of_dslam
from linepulse.functions.values import all_not_null
from linepulse.operators.baselines import get_interval_rates
from linepulse.operators.health import (
    count_records,
    latest_interval,
    detect_silence_alarms,
)
from linepulse.operators.sessions import record_time_order
from linepulse.operators.timelines import get_distinct_ticks
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.settings import DEFAULTS, Settings

# In records per second; corresponds to more than ten records in two minutes.
BUSY_RATE_THRESHOLD = 0.09


def detect_outage_episodes(
    statistics: DataFrame, busy_rate: float = BUSY_RATE_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive ticks with no row for an element, directly after a tick at which it was busy."""
    all_ticks = get_distinct_ticks(statistics)
    recovery_ticks = all_ticks.select(
        col("time_millis").alias("recovered_millis"),
        col("tick_no").alias("recovered_no"),
    )
    end_tick_exclusive = all_ticks.agg(F.max("tick_no") + 1).scalar()
    return (
        _get_expected_elements(statistics, all_ticks, busy_rate)
        .filter("lost")
        .join(recovery_ticks, "recovered_millis", "left")
        .select(
            *ELEMENT_KEYS,
            col("next_millis").alias("start_millis"),
            (coalesce("recovered_no", end_tick_exclusive) - col("tick_no") - 1).alias(
                "silent_ticks"
            ),
            "recovered_millis",
            col("cdr_rate").alias("rate_before"),
        )
    )


def outage_scope(
    statistics: DataFrame, busy_rate: float = BUSY_RATE_THRESHOLD
) -> DataFrame:
    """Attribute each outage to the element's access server, VLAN or access node, in that order of precedence.

    A server or VLAN is down if at least two, and more than half, of its busy elements stop reporting at the same tick.
    """

    def is_down(node: Column) -> Column:
        peer_window = Window.partitionBy("next_millis", node)
        lost_count = count_if("lost").over(peer_window)
        return (lost_count >= 2) & (lost_count * 2 > count("*").over(peer_window))

    def build_scope(tier: str, node: Column) -> Column:
        return struct(lit(tier).alias("tier"), node.alias("node"))

    bras, vlan = col("bras"), col("vlan")
    outage_scope = (
        when(is_down(bras), build_scope("bras", bras))
        .when(is_down(vlan), build_scope("vlan", vlan))
        .otherwise(build_scope("dslam", col("dslam")))
    )
    return (
        _get_expected_elements(statistics, get_distinct_ticks(statistics), busy_rate)
        .withColumn("vlan", vlan_of_dslam())
        .withColumn("blamed", outage_scope)
        .filter("lost")
        .groupBy(col("next_millis").alias("time_millis"), "blamed.tier", "blamed.node")
        .agg(count("*").alias("lost"))
    )


def find_affected_lines(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the subscriber lines affected by each outage of a busy element, and when each line came back online.

    Records must already be assigned to an element and interval. A line is affected if its last record before the
    outage is on that element, and either left it online or falls in the immediately preceding interval. Each such
    record is valid until the line's next one; these validity periods are range-joined to outages using daily buckets.
    """
    time = col("time_millis")
    step = settings.interval_millis
    counters = count_records(records, settings).select(*ELEMENT_INTERVAL_KEYS, "total")
    outages = detect_silence_alarms(counters, latest_interval(counters), settings)

    lookahead = (
        Window.partitionBy("phone")
        .orderBy(time.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_periods = (
        records.filter(all_not_null("phone"))
        .groupBy("phone", "time_millis")
        .agg(
            F.max(
                struct(
                    *record_time_order(), *ELEMENT_KEYS, is_active().alias("was_online")
                )
            ).alias("last"),
            F.min(when(is_active(), unix_millis("arrived_at"))).alias("online_millis"),
        )
        .withColumns(
            {
                "next_millis": F.min(time).over(lookahead),
                "back_millis": F.min("online_millis").over(lookahead),
            }
        )
        .select(
            "phone",
            "last.*",
            (time + step).alias("since"),
            "next_millis",
            "back_millis",
        )
    )
    online_until = greatest("since", coalesce("next_millis", latest_interval(counters)))
    days = sequence(
        *(floor_to_multiple(col(bound), DAY_MILLIS) for bound in ("since", "until")),
        lit(DAY_MILLIS),
    )
    return (
        validity_periods.withColumn(
            "until", when(col("was_online"), online_until).otherwise(col("since"))
        )
        .withColumn("day", explode(days))
        .join(
            outages.withColumn("day", floor_to_multiple(time, DAY_MILLIS)),
            [*ELEMENT_KEYS, "day"],
        )
        .filter(time.between(col("since"), col("until")))
        .select(*ELEMENT_INTERVAL_KEYS, "phone", "was_online", "back_millis")
    )


def detect_session_drops(
    session_counts: DataFrame, session_threshold: int = 10
) -> DataFrame:
    """Find elements above ``session_threshold`` in one snapshot with under half the sessions, or no row, in the next."""
    next_row = lead(struct("time_millis", "sessions")).over(
        Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    )
    in_next_snapshot = col("following.time_millis") == col("next_millis")
    return (
        session_counts.groupBy(*ELEMENT_INTERVAL_KEYS)
        .agg(F.max("sessions").alias("sessions"))
        .withColumn("following", next_row)
        .filter(col("sessions") > session_threshold)
        .join(
            get_distinct_ticks(session_counts).filter(all_not_null("next_millis")),
            "time_millis",
        )
        .select(
            col("next_millis").alias("time_millis"),
            *ELEMENT_KEYS,
            col("sessions").alias("sessions_before"),
            when(in_next_snapshot, col("following.sessions"))
            .otherwise(0)
            .alias("sessions"),
        )
        .filter(col("sessions") <= shiftright(col("sessions_before") - 1, 1))
    )


def _get_expected_elements(
    statistics: DataFrame, all_ticks: DataFrame, busy_rate: float
) -> DataFrame:
    """Return rows above ``busy_rate`` with their next tick and whether the element is missing (``lost``) at it."""
    next_time = lead("time_millis").over(
        Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    )
    return (
        get_interval_rates(statistics)
        .withColumn("recovered_millis", next_time)
        .filter(col("cdr_rate") > busy_rate)
        .join(all_ticks.filter(all_not_null("next_millis")), "time_millis")
        .withColumn("lost", ~col("recovered_millis").eqNullSafe(col("next_millis")))
    )
