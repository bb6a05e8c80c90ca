"""Analyses per subscriber line (``phone``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from linepulse.functions.clock import HOUR_MILLIS, to_millis
from linepulse.functions.records import is_short_stop, is_start, is_stop
from linepulse.functions.text import lower_ascii, strip
from linepulse.functions.values import all_not_null
from linepulse.operators.components import connected_components
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.operators.percentiles import build_cumulative_histogram, exact_percentile
from linepulse.operators.placement import resolve_dslam
from linepulse.operators.skew import HotKeys
from linepulse.operators.timelines import compute_peak_overlap
from linepulse.schemas import ELEMENT_KEYS
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.scratch import materialize


def flapping_lines(
    records: DataFrame, settings: Settings = DEFAULTS, min_per_hour: int = 3
) -> DataFrame:
    """Find lines with at least ``min_per_hour`` short sessions in any one-hour sliding window."""
    short_sessions = (
        records.filter(
            is_short_stop(settings.short_stop_seconds)
            & all_not_null("phone", "session_id", "last_update")
        )
        .groupBy("phone", "session_id")
        .agg(unix_micros(F.min("last_update")).alias("begin"))
    )
    # Extend each stop into a one-hour span, so the peak overlap equals the maximum sliding-window count.
    return (
        compute_peak_overlap(
            short_sessions.withColumn("end", col("begin") + HOUR_MILLIS * 1000), "phone"
        )
        .filter(col("peak") >= min_per_hour)
        .withColumnsRenamed({"spans": "short_sessions", "peak": "peak_per_hour"})
    )


def compute_reconnect_gaps(records: DataFrame) -> DataFrame:
    """Compute the ``gap`` in milliseconds from each distinct stop to the line's next start, or null if none follows."""
    events = records.filter(
        all_not_null("phone", "bras", "last_update") & (is_stop() | is_start())
    ).select(
        "phone",
        (-unix_millis("last_update")).alias("backwards"),
        (~is_stop()).alias("starts"),
        "bras",
    )
    next_start = PrecedingAggregate.greatest(when(col("starts"), col("backwards")))
    return (
        SkewAwareWindow(events, ["phone"], ["backwards", "starts", "bras"])
        .scan(events.distinct(), next_start=next_start)
        .filter(~col("starts"))
        .select("phone", "bras", (col("backwards") - col("next_start")).alias("gap"))
    )


def compute_reconnect_gap_percentiles(records: DataFrame) -> DataFrame:
    """Compute stop counts, reconnect counts and exact reconnect gap percentiles per access server."""
    histogram = compute_reconnect_gaps(records).groupBy("bras", "gap").count()
    return (
        build_cumulative_histogram(histogram, "bras", "gap", "count")
        .groupBy("bras")
        .agg(
            F.sum("count").alias("stops"),
            F.sum(when(all_not_null("gap"), col("count")).otherwise(0)).alias(
                "reconnected"
            ),
            *(
                exact_percentile("gap", percent).alias(f"p{percent}_gap")
                for percent in (50, 90, 99)
            ),
        )
    )


def build_element_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line's network element.

    Consecutive records on the same element form one period, which ends when the next begins.
    """
    events = resolve_dslam(records.filter(all_not_null("phone", "last_update"))).select(
        "phone", unix_micros("last_update").alias("micros"), *ELEMENT_KEYS, "record_id"
    )
    window = SkewAwareWindow(events, ["phone"], ["micros", *ELEMENT_KEYS, "record_id"])
    change_flags = window.scan(
        window.split(events), previous=PrecedingAggregate.row(*ELEMENT_KEYS)
    ).withColumn(
        "arrives", (~col("previous").eqNullSafe(struct(*ELEMENT_KEYS))).cast("int")
    )
    change_counts = window.scan(
        change_flags.drop("previous"), left=PrecedingAggregate.total("arrives")
    )

    # The first record of a period is also assigned to the previous period to provide its end time.
    period_no = col("left") + col("arrives")
    in_period = col("stay_no") == period_no
    return (
        change_counts.withColumn(
            "stay_no", explode(sequence(greatest("left", lit(1)), period_no))
        )
        .groupBy("phone", "stay_no")
        .agg(
            *(F.min(when(in_period, col(name))).alias(name) for name in ELEMENT_KEYS),
            to_millis(F.min("micros")).alias("from_millis"),
            to_millis(F.min(when(~in_period, col("micros")))).alias("until_millis"),
            count_if(in_period).alias("records"),
        )
    )


def find_account_groups(records: DataFrame) -> DataFrame:
    """Group lines connected by shared logins, returning each line with its group's minimum ``phone`` and size.

    Each line is linked to its login's minimum ``phone`` instead of pairwise, so a factory-default login on a
    million modems produces a million edges rather than half a trillion.
    """
    login = nullif(lower_ascii(strip(col("login"))), lit(""))
    accounts = materialize(
        records.filter(col("phone") != "")
        .select("phone", "login")
        .distinct()
        .withColumn("login", login),
        "accounts",
    )
    logins = accounts.filter(all_not_null("login"))
    hubs = (
        logins.groupBy("login")
        .agg(F.min("phone").alias("hub"), F.max("phone").alias("last"))
        .filter("hub != last")
    )
    edges = HotKeys(logins, ["login"]).join(logins, hubs, "inner", spread_by="phone")

    members = materialize(
        connected_components(edges.select("phone", "hub").toDF("a", "b")), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_phone"), count("*").alias("group_size")
    )
    group_assignments = HotKeys(members, ["component"]).join(
        members, groups, "inner", spread_by="node"
    )
    return (
        accounts.select("phone")
        .distinct()
        .join(group_assignments.withColumnRenamed("node", "phone"), "phone", "left")
        .select(
            "phone",
            coalesce("group_phone", "phone").alias("group_phone"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
