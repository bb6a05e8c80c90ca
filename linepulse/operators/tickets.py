"""Match intervals to the fault tickets of their network element."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros, when

from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.schemas import ELEMENT_KEYS

# Timeline row types, in tie-break order for equal timestamps, so that both ticket bounds are inclusive.
OPENING, INTERVAL, CLOSING = range(3)


def build_ticket_timeline(
    intervals: DataFrame, tickets: DataFrame, **earlier: PrecedingAggregate
) -> DataFrame:
    """Merge each element's intervals and ticket open and close events into a timeline ordered by ``micros``.

    ``covered`` indicates whether a ticket is open at the row's time; unclosed tickets are excluded. This avoids
    a range join, which would compare every ticket of an element with every one of its intervals.
    """
    boundary_events = array(
        struct(col("opened").alias("micros"), lit(OPENING).alias("kind")),
        struct(col("closed").alias("micros"), lit(CLOSING).alias("kind")),
    )
    ticket_rows = (
        tickets.filter(all_not_null("closed_at"))
        .withColumns(
            {"opened": unix_micros("opened_at"), "closed": unix_micros("closed_at")}
        )
        .select(*ELEMENT_KEYS, "ticket_id", "opened", "closed", inline(boundary_events))
    )
    interval_rows = intervals.withColumns(
        {"micros": col("time_millis") * 1000, "kind": lit(INTERVAL)}
    )
    open_until = PrecedingAggregate.greatest(
        when(col("kind") == OPENING, col("closed"))
    )
    return (
        SkewAwareWindow(ticket_rows, ELEMENT_KEYS, ["micros", "kind", "ticket_id"])
        .scan(
            interval_rows.unionByName(ticket_rows, allowMissingColumns=True),
            open_until=open_until,
            **earlier,
        )
        .withColumn("covered", (col("open_until") >= col("micros")).eqNullSafe(True))
    )


def label_faults(intervals: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add a ``faulty`` flag indicating whether the element had an open ticket at the interval's timestamp."""
    timeline = build_ticket_timeline(intervals, tickets)
    return timeline.filter(col("kind") == INTERVAL).select(
        *intervals.columns, col("covered").alias("faulty")
    )
