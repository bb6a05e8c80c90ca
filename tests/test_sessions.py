"""Session state tests with hand-computed expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linepulse import schemas
from linepulse.operators import sessions
from linepulse.operators.placement import assign_dslam_and_interval
from linepulse.plans.sessions import (
    session_snapshots,
    sessions_per_element,
    sessions_sql_view,
)
from tests.compare import assert_rows
from tests.rows import timestamp_at, make_dataframe, millis_at, make_record

SESSION_LIFECYCLES = {
    "idle": [make_record(0)],
    "closed": [make_record(1), make_record(3, state="C")],
    "disordered": [make_record(4, state="C"), make_record(5, updated=2)],
    "never started": [make_record(1, state="C")],
    "unknown state": [make_record(1), make_record(130, state="X")],
    "no state": [make_record(1), make_record(130, state=None)],
    "moved": [make_record(1), make_record(400, vlan=2)],
    "late start": [make_record(4, state="C"), make_record(130, updated=0)],
    "same second": [make_record(2, state="C"), make_record(2)],
}


@pytest.fixture
def records(spark):
    rows = [
        row | {"session_id": session_id}
        for session_id, lifecycle in SESSION_LIFECYCLES.items()
        for row in lifecycle
    ]
    return assign_dslam_and_interval(
        make_dataframe(spark, schemas.RECORDS_SCHEMA, rows)
    )


def test_late_start_reopens_session_in_arrival_order_but_not_record_time_order(records):
    always_open = [("idle", "b/1"), ("moved", "b/2")]
    assert_rows(
        sessions.get_open_sessions(records).select("session_id", "dslam"),
        [*always_open, ("late start", "b/1")],
    )
    assert_rows(
        sessions.get_open_sessions(records, sessions.record_time_order()).select(
            "session_id", "dslam"
        ),
        always_open,
    )


def test_snapshots_forward_fill_empty_intervals(records):
    assert_rows(
        sessions.build_session_snapshots(records).select(
            "time_millis", "dslam", "sessions"
        ),
        [
            (millis_at(120), "b/1", 4),
            (millis_at(240), "b/1", 3),
            (millis_at(360), "b/1", 3),
            (millis_at(480), "b/1", 2),
            (millis_at(480), "b/2", 1),
        ],
    )


def test_upsert_keeps_updates_inserts_and_deletes_sessions(spark, records):
    existing_df = make_dataframe(
        spark,
        schemas.OPEN_SESSIONS_SCHEMA,
        [
            (session_id, "p", None, "b", "b/9")
            for session_id in ("old", "moved", "closed")
        ],
    )
    assert_rows(
        sessions.upsert_sessions(existing_df, records).select(
            "session_id", "dslam", "origin"
        ),
        [
            ("old", "b/9", "kept"),
            ("moved", "b/2", "updated"),
            ("idle", "b/1", "inserted"),
            ("late start", "b/1", "inserted"),
        ],
    )


def test_activity_events_alternately_open_and_close_sessions(spark):
    events = [
        (1, 7, timestamp_at(0)),
        (2, 7, timestamp_at(42.9)),
        (2, 7, timestamp_at(42.9)),
        (3, 7, timestamp_at(100)),
        (4, None, timestamp_at(1)),
    ]
    assert_rows(
        sessions.activity_to_sessions(
            make_dataframe(spark, schemas.LINE_ACTIVITY_SCHEMA, events)
        ),
        [
            (1, 7, 1, "A", millis_at(0), 0),
            (2, 7, 1, "C", millis_at(0), 42),
            (3, 7, 2, "A", millis_at(100), 0),
        ],
    )


def test_latest_snapshot_matches_open_session_counts(spark, awkward_dir):
    snapshots_df = session_snapshots(spark, awkward_dir)
    latest_df = snapshots_df.filter(
        col("time_millis") == snapshots_df.agg(F.max("time_millis")).scalar()
    )
    assert_rows(
        latest_df.drop("time_millis"),
        sessions_per_element(spark, awkward_dir).collect(),
    )


def test_open_sessions_view_remains_queryable(spark, awkward_dir):
    session_count = sum(
        row.sessions for row in sessions_sql_view(spark, awkward_dir).collect()
    )
    assert spark.table("sessions").columns == schemas.SESSION_COLUMNS
    assert spark.table("sessions").count() == session_count > 0
