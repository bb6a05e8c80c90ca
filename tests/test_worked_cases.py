"""Boundary tests for catalog queries, with hand-computed expected results independent of the reference SQL."""

from __future__ import annotations

import pytest

from linepulse.plans.catalog import QUERIES
from tests.compare import assert_rows
from tests.rows import timestamp_at, millis_at, make_record, write_tables

HOUR, DAY = 3600, 86_400


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name].run(
        spark, write_tables(tmp_path, **tables)
    )


def test_find_stale_sessions(run):
    def make_session_record(
        session_id: str, arrival_seconds: float, **fields: object
    ) -> dict:
        return make_record(
            arrival_seconds, **{"session_id": session_id, "phone": session_id} | fields
        )

    records = [
        make_session_record("reopened", DAY, state="C"),
        make_session_record("reopened", DAY + 120, updated=DAY),
        make_session_record("superseded", DAY),
        make_session_record(
            "successor", 2 * DAY, phone="superseded", start_time=timestamp_at(DAY + 1)
        ),
        make_session_record("as old as its successor", DAY, phone="shared"),
        make_session_record("twin", DAY, phone="shared", start_time=timestamp_at(DAY)),
        make_session_record("idle", DAY - 1),
        make_session_record("closed", 0, state="C"),
    ]
    result_df = run("ghost_sessions", cdr_records=records).select(
        "session_id", "reason"
    )
    assert_rows(
        result_df, [(reason, reason) for reason in ("reopened", "superseded", "idle")]
    )


def test_ip_conflicts(run):
    lease_intervals = {
        "a": (0, 10),
        "touching": (10, 20),
        "b": (9, 12),
        "instant": (5, 5),
    }
    records = [
        make_record(second, session_id=session_id, user_ip=address)
        for session_id, seconds in lease_intervals.items()
        for second in seconds
        for address in ("172.16.0.1", "0.0.0.0")
    ]
    expected = [
        ("172.16.0.1", "a", "b", millis_at(9), millis_at(10)),
        ("172.16.0.1", "b", "touching", millis_at(10), millis_at(12)),
    ]
    assert_rows(run("ip_conflicts", cdr_records=records), expected)


def test_ip_lookup_attribution(run):
    records = [
        make_record(10, user_ip="x"),
        make_record(20, user_ip="x", state="C"),
        make_record(20, user_ip="x", session_id="s2"),
    ]
    lookups = [
        (1, "x", timestamp_at(9.999)),
        (2, "x", timestamp_at(10)),
        (3, "x", timestamp_at(20)),
        (4, " x", timestamp_at(10)),
        (5, "x", None),
    ]
    matched_rows = [
        (2, "held", "s1", "p1", millis_at(10)),
        (3, "released", "s1", "p1", millis_at(20)),
    ]
    unmatched_rows = [
        (lookup_id, "unknown", None, None, None) for lookup_id in (1, 4, 5)
    ]
    assert_rows(
        run("ip_lookup_attribution", cdr_records=records, ip_lookups=lookups),
        matched_rows + unmatched_rows,
    )


def test_classify_outage_scope(run):
    # DSLAMs down: two of three on BRAS a, both on VLAN 7, and exactly half on BRAS b.
    down_dslams = ["a/1", "a/2", "b/7", "c/7", "b/4"]
    healthy_dslams = ["a/3", "b/5", "b/6"]
    rows = [
        (millis_at(120), dslam[0], dslam, 0.1) for dslam in down_dslams + healthy_dslams
    ] + [(millis_at(120), "d", "d/9", 0.09)]
    rows += [(millis_at(9000), dslam[0], dslam, 0.0) for dslam in healthy_dslams]
    expected = [
        (millis_at(9000), *scope)
        for scope in [("bras", "a", 2), ("vlan", "7", 2), ("dslam", "b/4", 1)]
    ]
    assert_rows(run("outage_scope", stats_history=rows), expected)


def test_backtest_thresholds(run):
    rows = [
        (millis_at(second), "b", "b/1", 1.0, rate_change)
        for second, rate_change in [(120, -0.5), (120, -0.6), (360, -0.3)]
    ]
    tickets = [
        (1, "b", "b/1", timestamp_at(0), timestamp_at(120)),
        (2, "b", "b/1", timestamp_at(120), timestamp_at(359)),
        (3, "b", "b/1", timestamp_at(360), timestamp_at(360)),
    ]
    result_df = run(
        "threshold_backtest",
        stats_history=rows,
        fault_tickets=[*tickets, (4, "b", "b/1", timestamp_at(0), None)],
    )
    expected = [
        (-25, 2, 2, 3, 0),
        (-50, 1, 1, 2, 1),
        (-75, 0, 0, 0, 3),
        (-90, 0, 0, 0, 3),
    ]
    assert_rows(result_df.filter("rule = 'decrease'").drop("rule"), expected)


def test_find_flapping_lines(run):
    stop_times = {
        "flapping": [0, 10, HOUR - 1, 3 * HOUR],
        "an hour apart": [0, 10, HOUR],
        "resent": [0, 0, 0, 10],
    }
    records = [
        make_record(second, phone=phone, session_id=f"{second}", state="C", duration=4)
        for phone in stop_times
        for second in stop_times[phone]
    ]
    records += [
        make_record(second, phone="long", session_id=f"{second}", state="C", duration=5)
        for second in range(3)
    ]
    assert_rows(
        run("flapping_lines", cdr_records=records),
        [("flapping", 4, 3, millis_at(HOUR - 1))],
    )


def test_element_hourly_traffic(run):
    counter_readings = [(0.5, 100), (2, 400), (2.5, 30), (27, 35)]
    records = [
        make_record(hours * HOUR, bytes_down=cumulative_bytes)
        for hours, cumulative_bytes in counter_readings
    ]
    result_df = run("element_hourly_traffic", cdr_records=records).select(
        "hour_millis", "bytes_down"
    )
    assert_rows(
        result_df,
        [
            (millis_at(hour * HOUR), hourly_bytes)
            for hour, hourly_bytes in [(0, 200), (1, 200), (2, 30), (27, 5)]
        ],
    )


def test_mask_list_audit(run):
    mask_specs = [
        ("vlan", " 01", 0, 10),
        ("bras", "b", 5, None),
        ("dslam", "b/2", 0, None),
        ("vlan", "9" * 30, 0, None),
    ]
    mask_specs += [("vlan", "+1", 0, None), ("VLAN", None, 0, None)]
    masks = [
        (
            mask_id,
            kind,
            entry,
            timestamp_at(valid_from),
            valid_to and timestamp_at(valid_to),
        )
        for mask_id, (kind, entry, valid_from, valid_to) in enumerate(mask_specs)
    ]
    records = [
        make_record(0),
        make_record(0),
        make_record(5),
        make_record(10),
        make_record(10, vlan=2),
    ]
    expected = [
        (0, "effective", 3, 1, 2),
        (1, "effective", 3, 2, 1),
        (2, "redundant", 1, 1, 0),
    ]
    expected += [
        (3, "unused", 0, 0, 0),
        (4, "unreadable", 0, 0, 0),
        (5, "unknown_kind", 0, 0, 0),
    ]
    assert_rows(
        run("mask_list_audit", cdr_records=records, element_masks=masks), expected
    )


def test_outage_affected_lines(run):
    records = [make_record(2 * DAY, phone=None) for _ in range(10)] + [
        make_record(0, phone="online for days"),
        make_record(0, phone="long gone", state="C"),
        make_record(0, phone="moved"),
        make_record(DAY, phone="moved", vlan=2),
        make_record(2 * DAY + 119, phone="dropped", state="C"),
        make_record(2 * DAY + 120, phone="dropped", vlan=2),
    ]
    outage = millis_at(2 * DAY + 240), "b", "b/1"
    expected = [
        (*outage, "online for days", True, None),
        (*outage, "dropped", False, millis_at(2 * DAY + 120)),
    ]
    assert_rows(run("outage_affected_lines", cdr_records=records), expected)
