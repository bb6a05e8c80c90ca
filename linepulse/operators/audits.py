"""Session lifecycle summaries, consistency checks and stale session detection."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from linepulse.functions.clock import DAY_MILLIS
from linepulse.functions.records import is_active, is_start, is_stop
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.operators.placement import assign_intervals
from linepulse.operators.sessions import arrival_order, record_time_order
from linepulse.operators.skew import HotKeys
from linepulse.settings import DEFAULTS, Settings

_LAST_VALUE_FIELDS = [
    "phone",
    "login",
    "bras",
    "bytes_down",
    "bytes_up",
    "duration",
    "termination_cause",
]


def summarize_sessions(records: DataFrame) -> DataFrame:
    """Return one row per session with its time range, each field's last non-null value and whether it is open."""

    def last_non_null(name: str) -> Column:
        return max_by(name, when(all_not_null(name), col("_position"))).alias(name)

    return (
        records.filter(all_not_null("session_id", "last_update"))
        .withColumn("_position", struct(*record_time_order()))
        .groupBy("session_id")
        .agg(
            count("*").alias("records"),
            unix_millis(F.min("last_update")).alias("first_millis"),
            unix_millis(F.max("last_update")).alias("last_millis"),
            *map(last_non_null, _LAST_VALUE_FIELDS),
            max_by(is_active(), "_position").alias("is_open"),
        )
    )


def audit_session_lifecycle(records: DataFrame) -> DataFrame:
    """Return sessions with incomplete or inconsistent records, with one flag column per check."""
    session_records = records.filter(
        all_not_null("session_id", "last_update")
    ).withColumns(
        {"micros": unix_micros("last_update"), "uncounted": col("bytes_down").isNull()}
    )
    # Timestamp ties are sorted by ascending counter, so any decrease between adjacent rows is a decrease over time.
    session_window = SkewAwareWindow(
        session_records,
        ["session_id"],
        ["uncounted", "micros", "bytes_down", "record_id"],
    )
    stop_time = when(is_stop(), col("micros"))
    checks = {
        "no_start": count_if(is_start()) == 0,
        "many_stops": F.min(stop_time) < F.max(stop_time),
        "after_stop": F.max(when(is_active(), col("micros"))) > F.min(stop_time),
        "counter_drop": bool_or(col("bytes_down") < col("highest")),
        "many_phones": F.min("phone") < F.max("phone"),
    }
    return (
        session_window.scan(
            session_records, highest=PrecedingAggregate.greatest("bytes_down")
        )
        .groupBy("session_id")
        .agg(
            *(coalesce(check, lit(False)).alias(name) for name, check in checks.items())
        )
        .filter(reduce(operator.or_, map(col, checks)))
    )


def ghost_sessions(
    records: DataFrame, settings: Settings = DEFAULTS, idle_millis: int = DAY_MILLIS
) -> DataFrame:
    """Find sessions that a streaming job considers open but that have probably ended.

    The reason is ``reopened`` (a stale record arrived after the stop), ``superseded`` (the subscriber line has since
    started another session) or ``idle`` (no records for ``idle_millis``), whichever applies first.
    """
    session_records = assign_intervals(
        records.filter(all_not_null("session_id", "last_update")), settings
    )
    latest_record = F.max(
        struct(*arrival_order(), "state", "phone", "bras", "arrived_at")
    )
    open_sessions = (
        session_records.groupBy("session_id")
        .agg(
            latest_record.alias("deciding"),
            F.max(when(is_stop(), col("last_update"))).alias("last_stop"),
        )
        .select("session_id", "last_stop", "deciding.*")
        .filter(is_active())
    )
    with_latest_starts = HotKeys(session_records, ["phone"]).join(
        open_sessions,
        _get_latest_two_sessions(session_records),
        "left",
        spread_by="session_id",
    )

    latest = get("starts", 0)
    second_latest = get("starts", 1)
    latest_other_session = when(
        latest["session_id"] != col("session_id"), latest
    ).otherwise(second_latest)
    elapsed_micros = records.agg(
        unix_micros(F.max("arrived_at"))
    ).scalar() - unix_micros("arrived_at")
    reason = (
        when(col("last_stop") >= col("last_update"), "reopened")
        .when(latest_other_session["start_time"] > col("last_update"), "superseded")
        .when(elapsed_micros > idle_millis * 1000, "idle")
    )
    return with_latest_starts.select(
        "session_id",
        "phone",
        "bras",
        unix_millis("last_update").alias("last_update_millis"),
        reason.alias("reason"),
    ).filter(all_not_null("reason"))


def _get_latest_two_sessions(records: DataFrame) -> DataFrame:
    """Return each phone's two most recently started sessions, enough to find the latest other than any given one."""
    latest_first_window = Window.partitionBy("phone").orderBy(
        desc("start_time"), desc("session_id")
    )
    return (
        records.filter(all_not_null("phone", "start_time"))
        .groupBy("phone", "session_id")
        .agg(F.max("start_time").alias("start_time"))
        .withColumn("rank", row_number().over(latest_first_window))
        .filter(col("rank") <= 2)
        .groupBy("phone")
        .agg(
            sort_array(
                collect_list(struct("start_time", "session_id")), asc=False
            ).alias("starts")
        )
    )
