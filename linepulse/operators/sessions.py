"""Track open sessions and their network elements.

A session's state comes from its *latest record*. If that record is active, the session is open on the
record's element; any other state closes it. Sessions do not require a start record and never time out.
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
    explode,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from linepulse.functions.clock import integer_divide, to_millis
from linepulse.functions.records import ACTIVE, CLOSED, is_active
from linepulse.functions.values import all_not_null
from linepulse.operators.health import latest_interval
from linepulse.operators.ordering import (
    PrecedingAggregate,
    SkewAwareWindow,
    get_last_row_per_key,
)
from linepulse.operators.skew import HotKeys
from linepulse.operators.timelines import compute_peak_overlap
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS, SESSION_COLUMNS
from linepulse.settings import DEFAULTS, Settings


def record_time_order(tie_break: str = "record_id") -> list[Column]:
    """Return the event-time sort keys for a session's records. A stop supersedes a start in the same second."""
    return [col("last_update"), ~is_active(), col(tie_break)]


def arrival_order(tie_break: str = "record_id") -> list[Column]:
    """Return sort keys matching a streaming job: a later interval takes precedence, even if its record is stale."""
    return [col("time_millis"), *record_time_order(tie_break)]


def get_latest_per_interval(records: DataFrame) -> DataFrame:
    """Return the latest record and the record count for each session and interval."""
    latest = F.max(struct(*record_time_order(), "state"))
    return (
        records.filter(all_not_null("session_id"))
        .groupBy("time_millis", "session_id")
        .agg(
            latest["record_id"].alias("record_id"),
            latest["state"].alias("state"),
            unix_millis(latest["last_update"]).alias("last_update_millis"),
            count("*").alias("records"),
        )
    )


def get_open_sessions(
    records: DataFrame, order_by: Sequence[Column] | None = None
) -> DataFrame:
    """Return the sessions whose latest record is active.

    Expects records with a DSLAM and interval assigned. ``order_by`` defaults to ``arrival_order()``.
    """
    return (
        get_last_row_per_key(records, ["session_id"], order_by or arrival_order())
        .filter(is_active())
        .select(*SESSION_COLUMNS)
    )


def count_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    """Count open ``sessions`` grouped by ``keys``. Groups with no sessions are omitted."""
    return sessions.groupBy(*keys).agg(count("*").alias("sessions"))


def upsert_sessions(existing_sessions: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert newer records into the existing open sessions, removing sessions that have closed.

    Expects records with a DSLAM and interval assigned. ``origin`` is ``kept``, ``updated`` or ``inserted``.
    """
    details = struct(*SESSION_COLUMNS[1:])
    latest_records = get_last_row_per_key(records, ["session_id"], arrival_order())
    joined = existing_sessions.select("session_id", details.alias("old")).join(
        latest_records.select(
            "session_id", details.alias("new"), is_active().alias("active")
        ),
        "session_id",
        "full",
    )
    origin = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        joined.filter(col("new").isNull() | col("active"))
        .select(
            "session_id",
            coalesce("new", "old").alias("details"),
            origin.alias("origin"),
        )
        .select("session_id", "details.*", "origin")
    )


def deciding_per_interval(records: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per session and interval, keeping all columns."""
    return get_last_row_per_key(
        records, ["session_id", "time_millis"], record_time_order()
    )


def with_transitions(latest_records: DataFrame) -> DataFrame:
    """Add the session's element ``before`` and ``after`` each interval's latest record, or null while closed.

    The window processes at most one row per interval, regardless of how many records share the session ID.
    """
    states = latest_records.withColumn(
        "after", when(is_active(), struct(*ELEMENT_KEYS))
    )
    return states.withColumn(
        "before",
        lag("after").over(Window.partitionBy("session_id").orderBy("time_millis")),
    )


def get_session_transitions(records: DataFrame) -> DataFrame:
    """Return each session's element ``before`` and ``after`` every interval in which it has records.

    Expects records with a DSLAM and interval assigned.
    """
    return with_transitions(
        HotKeys(records, ["session_id"]).gather(records, deciding_per_interval)
    )


def classify_session_changes(transitions: DataFrame) -> DataFrame:
    """Classify transitions as ``opened``, ``moved`` to another element or ``closed``, dropping unchanged rows."""
    before, after = col("before"), col("after")
    return transitions.filter(~before.eqNullSafe(after)).select(
        "time_millis",
        "session_id",
        when(before.isNull(), "opened")
        .when(after.isNull(), "closed")
        .otherwise("moved")
        .alias("change_kind"),
        before["dslam"].alias("from_dslam"),
        after["dslam"].alias("to_dslam"),
    )


def compute_session_deltas(records: DataFrame) -> DataFrame:
    """Compute the net change in open sessions per element and interval.

    The closed side of a transition is aggregated under a null element, so every interval with records has a row.
    """
    element_deltas = array(
        struct(col("before").alias("element"), lit(-1).alias("delta")),
        struct(col("after").alias("element"), lit(1).alias("delta")),
    )
    return (
        get_session_transitions(records)
        .select("time_millis", inline(element_deltas))
        .select("time_millis", "element.*", "delta")
        .groupBy(*ELEMENT_INTERVAL_KEYS)
        .agg(F.sum("delta").alias("delta"))
    )


def build_session_snapshots(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count open sessions per element at the end of every interval, forward-filling intervals without input."""
    step = settings.interval_millis
    deltas = compute_session_deltas(records)
    window = Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
    running_counts = deltas.withColumns(
        {
            "sessions": F.sum("delta").over(window),
            "_next": lead("time_millis").over(window),
        }
    )
    fill_until = coalesce(col("_next") - step, latest_interval(deltas))
    # The null element's count is the negated sum of all others, so it is never positive and is filtered out here.
    return running_counts.filter(col("sessions") > 0).select(
        explode(sequence("time_millis", fill_until, lit(step))).alias("time_millis"),
        *ELEMENT_KEYS,
        "sessions",
    )


def match_starts_to_stops(events: DataFrame, max_wait_millis: int) -> DataFrame:
    """Match each start to its session's earliest stop 0 to ``max_wait_millis`` later, or null if there is none.

    ``events`` has distinct rows of ``session_id``, ``time_millis`` and ``stops``, which is false for a start.
    """
    time = col("time_millis")
    keyed_events = events.withColumns({"backwards": -time, "starts": ~col("stops")})
    return (
        SkewAwareWindow(keyed_events, ["session_id"], ["backwards", "starts"])
        .scan(
            keyed_events, next_stop=PrecedingAggregate.least(when(col("stops"), time))
        )
        .filter("starts")
        .select(
            "session_id",
            time.alias("start_millis"),
            when(col("next_stop") <= time + max_wait_millis, col("next_stop")).alias(
                "stop_millis"
            ),
        )
    )


def build_flow_links(sessions: DataFrame) -> DataFrame:
    """Aggregate open sessions into weighted links from access node to access server to accounting server."""
    hops = {"access": ("dslam", "bras"), "accounting": ("bras", "last_server")}
    links = [
        struct(
            lit(kind).alias("link_kind"),
            col(source).alias("source_node"),
            col(target).alias("target_node"),
        )
        for kind, (source, target) in hops.items()
    ]
    return (
        sessions.select(inline(array(*links)))
        .groupBy("link_kind", "source_node", "target_node")
        .agg(count("*").alias("weight"))
    )


def compute_peak_concurrency(records: DataFrame) -> DataFrame:
    """Compute each access server's session count, peak concurrency in event time, and when it was first reached."""
    micros = unix_micros("last_update")
    spans = (
        records.filter(all_not_null("session_id", "bras", "last_update"))
        .groupBy("bras", "session_id")
        .agg(
            F.min(micros).alias("begin"),
            when(
                F.max(when(~is_active(), micros)) == F.max(micros), F.max(micros)
            ).alias("end"),
        )
    )
    return compute_peak_overlap(spans, "bras").withColumnsRenamed(
        {"spans": "sessions", "peak": "peak_sessions"}
    )


def activity_to_sessions(activity: DataFrame) -> DataFrame:
    """Sessionize a log without event types by treating each client's events as alternating starts and stops."""
    valid_events = activity.filter(all_not_null("client", "ts")).select(
        "seq", "client", unix_micros("ts").alias("micros")
    )
    events = SkewAwareWindow(valid_events, ["client"], ["micros", "seq"]).scan(
        valid_events.distinct(),
        earlier=PrecedingAggregate.total(lit(1)),
        previous=PrecedingAggregate.greatest("micros"),
    )
    is_start = col("earlier") % 2 == 0
    start_micros = when(is_start, col("micros")).otherwise(col("previous"))
    return events.select(
        "seq",
        "client",
        (integer_divide(col("earlier"), 2) + 1).alias("session_no"),
        when(is_start, ACTIVE).otherwise(CLOSED).alias("state"),
        to_millis(start_micros).alias("start_millis"),
        integer_divide(col("micros") - start_micros, 1_000_000).alias("duration"),
    )
