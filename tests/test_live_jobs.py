"""Tests for streaming job output across micro-batches as files arrive incrementally."""

from __future__ import annotations

import json
import time
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, unix_millis

from linepulse import schemas
from linepulse.operators import parsing
from linepulse.settings import Settings, SettingsError
from linepulse.sources.feed import read_heartbeat_stream, follow_lines, follow_records
from linepulse.sources.stores import SESSIONS_TABLE, STATISTICS_TABLE, FolderStore
from linepulse.streaming import element_jobs, feed_jobs, flood_jobs, session_jobs
from tests.compare import assert_rows
from tests.rows import (
    START_MILLIS,
    Inbox,
    timestamp_at,
    make_dataframe,
    line,
    millis_at,
    make_record,
)

ELEMENT = ("10.0.0.4", "10.0.0.4/1")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def starts(count: int, **overrides) -> list[str]:
    return [line(session_id=f"s{i}", **overrides) for i in range(count)]


def test_health_job_merges_interval_across_batches_and_clears_session_snapshot(
    inbox, store, folder
):
    def run_job():
        job = feed_jobs.health_job(follow_lines(inbox), store, folder)
        job.catch_up()
        return job

    inbox.drop_lines(10, [*starts(8), "noise"], name="first.txt")
    run_job()
    assert_rows(
        store.read(STATISTICS_TABLE), [(millis_at(120), *ELEMENT, 8 / 120, 0, 1, 0)]
    )
    assert_rows(store.read(SESSIONS_TABLE), [(millis_at(120), *ELEMENT, 8)])

    inbox.drop_lines(110, starts(12))
    inbox.drop_lines(9000, starts(12, state="C"))
    job = run_job()
    assert_rows(
        store.read(STATISTICS_TABLE),
        [
            (millis_at(120), *ELEMENT, 20 / 120, 0, 1, 0),
            (millis_at(9120), *ELEMENT, 12 / 120, -0.4, 0, 1),
        ],
    )
    assert_rows(store.read(SESSIONS_TABLE), [])
    assert_rows(
        job.read("quarantine").select("file_name", "line", "reason"),
        [("first.txt", "noise", "field_count")],
    )


def test_statistics_job_preserves_history_and_tolerates_oversized_name(
    spark, inbox, store, folder
):
    store.create()
    store.replace(
        STATISTICS_TABLE,
        make_dataframe(
            spark, schemas.STATISTICS_SCHEMA, [(millis_at(0), "old", "old/1")]
        ),
    )
    inbox.drop_lines(10, [line(), line(bras="x" * 30)])
    job = feed_jobs.statistics_job(follow_lines(inbox), store, folder)
    job.catch_up()
    stored_df = store.read(STATISTICS_TABLE).select("bras")
    if store.limits_width:
        stored_df = stored_df.union(job.read("refused_cdrstats").select("bras"))
    assert_rows(stored_df, [("old",), ("10.0.0.4",), ("x" * 30,)])


def test_failed_write_fails_batch_and_is_retried_on_restart(inbox, folder, monkeypatch):
    def fail_write(*_):
        raise OSError("store is down")

    store = FolderStore(folder)
    inbox.drop_lines(10, starts(3))
    with monkeypatch.context() as patch:
        patch.setattr(store, "append_statistics", fail_write)
        with pytest.raises(StreamingQueryException, match="store is down"):
            feed_jobs.health_job(follow_lines(inbox), store, folder).run()
    assert not folder.spark.streams.active
    feed_jobs.health_job(follow_lines(inbox), store, folder).catch_up()
    assert_rows(store.read(STATISTICS_TABLE).select("cdr_rate"), [(3 / 120,)])


def test_statistics_and_sessions_jobs_share_folder_but_other_jobs_cannot_reuse_their_tables(
    inbox, folder
):
    store = FolderStore(folder)
    inbox.drop_lines(10, starts(3))
    for build_job in (feed_jobs.statistics_job, feed_jobs.sessions_job):
        build_job(follow_lines(inbox), store, folder).catch_up()
    assert_rows(store.read(STATISTICS_TABLE).select("cdr_rate"), [(3 / 120,)])
    assert_rows(store.read(SESSIONS_TABLE).select("sessions"), [(3,)])
    with pytest.raises(SettingsError, match="no checkpoint of this job"):
        feed_jobs.health_job(follow_lines(inbox), store, folder).catch_up()


def test_late_file_updates_own_interval_and_overdue_file_counts_in_latest_interval(
    inbox, folder
):
    store = FolderStore(folder)
    job = feed_jobs.health_job(follow_lines(inbox), store, folder)
    for arrival_time, lines in [
        (9130, starts(30)),
        (9000, starts(20)),
        (0, starts(5, state="C")),
    ]:
        inbox.drop_lines(arrival_time, lines)
        job.catch_up()
    assert_rows(
        store.read(STATISTICS_TABLE).select(
            "time_millis", "cdr_rate", "cdr_rate_change"
        ),
        [(millis_at(9120), 20 / 120, 0), (millis_at(9240), 35 / 120, 0.75)],
    )
    assert_rows(store.read(SESSIONS_TABLE), [(millis_at(9240), *ELEMENT, 25)])
    assert_rows(
        job.read("overdue").select("file_name", "time_millis", "records"),
        [("2.txt", millis_at(9240), 5)],
    )


def test_console_job_prints_first_twenty_nodes_in_order(inbox, folder, capsys):
    inbox.drop_lines(
        0, [line(session_id=vlan, nas_port=vlan << 12) for vlan in range(25)]
    )
    job = feed_jobs.console_job(follow_lines(inbox), folder)
    job.catch_up()
    printed_nodes = [
        row.split("|")[1].strip()
        for row in capsys.readouterr().out.splitlines()
        if "10.0.0.4/" in row
    ]
    assert printed_nodes == sorted(f"10.0.0.4/{vlan}" for vlan in range(25))[:20]
    assert job.read("counts").count() == 25


def test_heartbeats_score_silent_intervals_and_expire_events_without_new_files(
    spark, inbox, folder
):
    def run_with_heartbeat(seconds: int):
        heartbeat_df = read_heartbeat_stream(
            spark, Settings(), now=lit(timestamp_at(seconds).replace(tzinfo=UTC))
        )
        job = feed_jobs.anomaly_job(follow_lines(inbox), folder, ticks=heartbeat_df)
        job.catch_up()
        return job

    inbox.drop_lines(10, starts(50))
    inbox.drop_lines(121, starts(60))
    assert_rows(
        run_with_heartbeat(122).read("rates").select("time_millis", "cdr_rate"),
        [(millis_at(120), 50 / 120)],
    )
    job = run_with_heartbeat(360)
    assert_rows(
        job.read("rates").select("time_millis", "cdr_rate", "sigmas"),
        [(millis_at(360), 0, -11)],
    )
    assert_rows(job.read("events"), [(*ELEMENT, [(millis_at(360), -11)])])
    job = run_with_heartbeat(90_000)
    assert_rows(job.read("rates"), [])
    assert_rows(job.read("events"), [(*ELEMENT, [])])
    assert_rows(job.read("sessions"), [(millis_at(90_000), *ELEMENT, 60)])


def test_wall_clock_heartbeats_trigger_periodic_snapshots(spark, inbox, folder):
    settings = Settings(interval_seconds=1)
    store = FolderStore(folder)
    Path(inbox.path, "now.txt").write_text(line())
    job = feed_jobs.sessions_job(
        follow_lines(inbox),
        store,
        folder,
        settings,
        read_heartbeat_stream(spark, settings),
    )
    snapshot_times, start_time = set(), time.time()

    def should_stop() -> bool:
        snapshot_times.update(
            row.time_millis for row in store.read(SESSIONS_TABLE).collect()
        )
        return len(snapshot_times) >= 3 or time.time() > start_time + 90

    job.run(until=should_stop)
    assert len(snapshot_times) >= 3 and all(
        start_time - 1 <= millis / 1000 <= time.time() for millis in snapshot_times
    )


def test_ingestion_restarted_mid_backlog_writes_each_line_exactly_once(inbox, folder):
    def get_ingested_counts() -> list[int]:
        return [
            select_rows(job.read("landed")).count()
            for select_rows in (parsing.accepted_part, parsing.quarantined_part)
        ]

    for arrival_time in range(3):
        inbox.drop_lines(arrival_time, [line(), line(), ""])
    job = feed_jobs.ingest_job(
        follow_lines(inbox, files_per_batch=1), folder, Settings(interval_seconds=10**8)
    )
    job.run(until=lambda: any(get_ingested_counts()))
    assert get_ingested_counts() == [2, 1]
    inbox.drop_lines(9, [line()])
    job.catch_up()
    assert get_ingested_counts() == [7, 3]


def test_future_file_timestamp_is_clamped_to_current_time(inbox, folder):
    inbox.drop_lines(time.time() - START_MILLIS / 1000 + 86_400, [line()])
    job = feed_jobs.ingest_job(follow_lines(inbox), folder)
    job.catch_up()
    assert (
        parsing.accepted_part(job.read("landed")).filter("arrived_at <= now()").count()
        == 1
    )


def test_event_from_partial_interval_is_retracted(inbox, folder):
    job = feed_jobs.anomaly_job(follow_lines(inbox), folder)
    for arrival_time, count in [(0, 20), (120, 20), (240, 5)]:
        inbox.drop_lines(arrival_time, starts(count))
    job.catch_up()
    assert job.read("events").count() == 1
    inbox.drop_lines(300, starts(15))
    job.catch_up()
    assert job.read("events").count() == 0


@pytest.mark.parametrize(("debounce", "seconds"), [(False, [360, 480]), (True, [480])])
def test_anomaly_job_supports_debouncing_and_json_output(
    inbox, folder, debounce, seconds
):
    for arrival_time, count in [(0, 20), (120, 20), (240, 25)]:
        inbox.drop_lines(arrival_time, starts(count))
    inbox.drop_lines(360, [line(session_id="other", bras="other")])
    job = feed_jobs.anomaly_job(
        follow_lines(inbox),
        folder,
        Settings(debounce_events=debounce, snapshot_format="json"),
    )
    job.catch_up()
    files = Path(job.outputs["events"].current().path).glob("*.json")
    [event_log] = [
        json.loads(text) for path in files for text in path.read_text().splitlines()
    ]
    assert [event["time_millis"] for event in event_log["events"]] == [
        millis_at(second) for second in seconds
    ]
    assert_rows(
        job.read("sessions").select("bras", "sessions"),
        [("10.0.0.4", 25), ("other", 1)],
    )


def test_silence_alarm_is_emitted_immediately_and_cleared_when_traffic_resumes(
    inbox, folder
):
    job = element_jobs.silence_alarms_job(follow_records(inbox), folder)
    inbox.drop_records(
        [*(make_record(0) for _ in range(11)), make_record(5000, vlan=2)]
    )
    job.catch_up()
    assert_rows(job.read("alarms"), [(millis_at(240), "b", "b/1", 11, None)])
    for arrival_time in (9000, 20_000):
        inbox.drop_records([make_record(arrival_time)])
        job.catch_up()
        assert_rows(
            job.read("alarms"), [(millis_at(240), "b", "b/1", 11, millis_at(9120))]
        )


def test_late_records_update_their_interval_or_are_quarantined(inbox, folder):
    job = element_jobs.event_time_counters_job(
        follow_records(inbox, files_per_batch=1), folder
    )
    inbox.drop_records([make_record(100), make_record(700, updated=1300)])
    inbox.drop_records([make_record(700, bras=None), make_record(700, updated=1301)])
    inbox.drop_records([make_record(700, updated=100), make_record(701, updated=100)])
    job.catch_up()
    assert_rows(
        job.read("counters").select("time_millis", "total"),
        [(millis_at(120), 2), (millis_at(1320), 1)],
    )
    assert_rows(
        job.read("set_aside").select("reason"),
        [("bras is missing",), ("too early",), ("too late",)],
    )


def test_updated_masks_apply_from_next_batch(spark, inbox, folder):
    mask_versions = iter([[], [(1, "vlan", " 01", timestamp_at(0), None)]])
    inbox.drop_records([make_record(0, session_id="before")])
    inbox.drop_records([make_record(1, session_id="after")])
    job = element_jobs.masking_job(
        follow_records(inbox, files_per_batch=1),
        lambda: make_dataframe(
            spark, schemas.ELEMENT_MASKS_SCHEMA, next(mask_versions)
        ),
        folder,
    )
    job.catch_up()
    assert_rows(job.read("counts"), [("b", "b/1", 1, 1)])
    assert_rows(
        job.read("records").select("session_id", "outcome"),
        [("before", "passed"), ("after", "masked")],
    )


def test_start_arriving_days_after_stop_does_not_reopen_session(inbox, folder):
    job = session_jobs.active_sessions_job(
        follow_records(inbox, files_per_batch=1), folder
    )
    inbox.drop_records([make_record(9, state="C"), make_record(9, session_id="open")])
    inbox.drop_records([make_record(900_000, updated=5)])
    job.catch_up()
    assert_rows(job.read("sessions").select("session_id"), [("open",)])


def test_counts_match_records_when_batch_is_replayed_with_different_masks(
    spark, inbox, folder, monkeypatch
):
    def fail_write(*_):
        raise OSError("storage is down")

    mask_versions = iter([[], [(1, "bras", "b", timestamp_at(0), None)]])
    inbox.drop_records([make_record(0)])
    job = element_jobs.masking_job(
        follow_records(inbox),
        lambda: make_dataframe(
            spark, schemas.ELEMENT_MASKS_SCHEMA, next(mask_versions)
        ),
        folder,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(job.outputs["counts"], "write_batch", fail_write)
        job.catch_up()
    job.catch_up()
    assert_rows(job.read("records").select("outcome"), [("passed",)])
    assert_rows(job.read("counts"), [("b", "b/1", 1, 0)])


def test_deduplication_keeps_late_records_and_breaks_cross_batch_ties_by_lowest_id(
    inbox, folder
):
    job = flood_jobs.dedupe_job(follow_records(inbox, files_per_batch=1), folder)
    inbox.drop_records([make_record(90_000, record_id=7)])
    inbox.drop_records([make_record(90_000, record_id=3), make_record(0, record_id=9)])
    inbox.drop_records([make_record(200_000, record_id=11)])
    job.catch_up()
    assert_rows(job.read("records").select("record_id"), [(3,), (9,), (11,)])


def test_each_duplicate_refreshes_deduplication_state_ttl(inbox, folder):
    job = flood_jobs.dedupe_job(follow_records(inbox, files_per_batch=1), folder)
    for arrival_times in ([0], [100, 3700], [7300], [10_901, 10_902]):
        inbox.drop_records(
            make_record(arrival_time, updated=0, login="x")
            for arrival_time in arrival_times
        )
    job.catch_up()
    deduplicated_df = job.read("records").select(unix_millis("arrived_at"), "login")
    assert_rows(deduplicated_df, [(millis_at(0), "x"), (millis_at(10_901), "x")])
