"""Tests that streaming jobs handle out-of-order or backlogged files without data loss and write only changed rows."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, substring_index, unix_millis

from linepulse import schemas
from linepulse.operators.archive import archive_to_feed
from linepulse.settings import Settings
from linepulse.sources.feed import read_heartbeat_stream, follow_lines, follow_records
from linepulse.sources.stores import SESSIONS_TABLE, STATISTICS_TABLE, FolderStore
from linepulse.streaming import element_jobs, feed_jobs, flood_jobs, session_jobs
from tests.compare import assert_rows
from tests.rows import Inbox, timestamp_at, make_dataframe, line, millis_at, make_record

SECONDS_PER_DAY = 86_400


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def process_files_sequentially(build_job, inbox, folder, *files: list[dict]):
    for records in files:
        inbox.drop_records(records)
    job = build_job(follow_records(inbox, files_per_batch=1), folder)
    job.catch_up()
    return job


def test_file_nine_days_late_is_counted_and_closes_session(inbox, folder):
    store = FolderStore(folder)
    job = feed_jobs.health_job(follow_lines(inbox), store, folder)
    for arrival_time, lines in [
        (9 * SECONDS_PER_DAY, [line()]),
        (0, [line(state="C")] * 3),
    ]:
        inbox.drop_lines(arrival_time, lines)
        job.catch_up()
    assert_rows(
        store.read(STATISTICS_TABLE).select("time_millis", "cdr_rate"),
        [(millis_at(9 * SECONDS_PER_DAY + 120), 4 / 120)],
    )
    assert_rows(store.read(SESSIONS_TABLE), [])


def test_wall_clock_mode_counts_old_file_at_processing_time_and_logs_both_timestamps(
    inbox, folder
):
    inbox.drop_lines(0, [line(), line(), "noise"], name="old.txt")
    job = feed_jobs.statistics_job(
        follow_lines(inbox, settings=Settings(wall_clock=True)),
        FolderStore(folder),
        folder,
    )
    job.catch_up()
    is_recent = expr(
        "arrived_at > now() - INTERVAL 1 HOUR AND time_millis > unix_millis(arrived_at)"
    )
    overdue_df = job.read("overdue").select(
        "file_name", unix_millis("modified_at"), is_recent, "records"
    )
    assert_rows(overdue_df, [("old.txt", millis_at(0), True, 2)])


def test_heartbeats_do_not_advance_time_past_size_limited_backlog(spark, inbox, folder):
    settings = Settings(interval_seconds=1, batch_megabytes=1)
    store = FolderStore(folder)
    for arrival_time in (0, 1000, 2000):
        inbox.drop_lines(arrival_time, [line(login="x" * 700_000)])
    lines_df = follow_lines(inbox, settings=settings)
    heartbeat_df = read_heartbeat_stream(spark, settings)
    job = feed_jobs.statistics_job(lines_df, store, folder, settings, heartbeat_df)
    job.run(until=(folder / "_checkpoints" / "statistics" / "commits" / "3").exists)
    assert_rows(
        store.read(STATISTICS_TABLE).select("time_millis"),
        [(millis_at(1),), (millis_at(1001),), (millis_at(2001),)],
    )
    assert (
        len((folder / "_checkpoints" / "statistics" / "sources" / "0").names("[0-9]"))
        == 3
    )


def test_late_file_is_counted_by_event_time(inbox, folder):
    files = (
        [make_record(0)],
        [make_record(SECONDS_PER_DAY)],
        [make_record(2 * SECONDS_PER_DAY)],
        [make_record(10), make_record(900, updated=10)],
    )
    job = process_files_sequentially(
        element_jobs.event_time_counters_job, inbox, folder, *files
    )
    expected = [
        (millis_at(120), 2),
        (millis_at(SECONDS_PER_DAY + 120), 1),
        (millis_at(2 * SECONDS_PER_DAY + 120), 1),
    ]
    assert_rows(job.read("counters").select("time_millis", "total"), expected)
    assert_rows(job.read("set_aside").select("reason"), [("too late",)])


def test_late_starts_and_stops_are_matched_without_duplicates(inbox, folder):
    first_batch = [make_record(0), make_record(3700, session_id="s2", state="C")]
    late_batch = [
        make_record(5, updated=0),
        make_record(30, state="C"),
        make_record(100, session_id="s2"),
    ]
    job = process_files_sequentially(
        session_jobs.start_stop_job,
        inbox,
        folder,
        first_batch,
        [make_record(SECONDS_PER_DAY)],
        late_batch,
    )
    expected = [
        ("s1", millis_at(0), millis_at(30)),
        ("s2", millis_at(100), millis_at(3700)),
        ("s1", millis_at(SECONDS_PER_DAY), None),
    ]
    assert_rows(job.read("matches"), expected)


def test_drops_late_duplicates_timestamped_before_or_after_finalized_original(
    inbox, folder
):
    late_batch = [
        make_record(arrival_time, updated=0)
        for arrival_time in (4000, 5000, 5060, 20_000)
    ]
    job = process_files_sequentially(
        flood_jobs.dedupe_job,
        inbox,
        folder,
        [make_record(5000, updated=0)],
        [make_record(SECONDS_PER_DAY)],
        late_batch,
    )
    deduplicated_df = job.read("records").select(unix_millis("arrived_at"))
    assert_rows(
        deduplicated_df,
        [(millis_at(5000),), (millis_at(20_000),), (millis_at(SECONDS_PER_DAY),)],
    )


def test_late_starts_complete_merge_and_extend_bursts(inbox, folder):
    def make_starts(phone: str, *seconds: int) -> list[dict]:
        return [
            make_record(second, phone=phone, session_id=f"s{second}")
            for second in seconds
        ]

    first_batch = (
        make_starts("two", 0, 100)
        + make_starts("split", 0, 10, 20, 500, 510, 520)
        + make_starts("long", *range(0, 20_001, 250))
    )
    late_batch = (
        make_starts("two", 100, 200)
        + make_starts("split", 260)
        + make_starts("long", -200)
    )
    job = process_files_sequentially(
        flood_jobs.reconnect_bursts_job,
        inbox,
        folder,
        first_batch,
        make_starts("two", SECONDS_PER_DAY),
        late_batch,
    )
    expected = [("two", 0, 200, 3), ("split", 0, 520, 7), ("long", -200, 20_000, 82)]
    assert_rows(
        job.read("bursts"),
        [
            (phone, millis_at(start), millis_at(end), size)
            for phone, start, end, size in expected
        ],
    )


@pytest.mark.parametrize(
    "build",
    [
        feed_jobs.console_job,
        session_jobs.active_sessions_job,
        session_jobs.session_changes_job,
        session_jobs.start_stop_job,
        flood_jobs.dedupe_job,
    ],
)
def test_small_batch_writes_few_rows_regardless_of_open_session_count(
    inbox, folder, build
):
    is_text_input = build is feed_jobs.console_job
    job = build(follow_lines(inbox) if is_text_input else follow_records(inbox), folder)

    def run_batch(*file_specs: tuple[int, range]) -> set[Path]:
        for arrival_time, session_ids in file_specs:
            if is_text_input:
                inbox.drop_lines(
                    arrival_time,
                    [line(session_id=session_id) for session_id in session_ids],
                )
            else:
                inbox.drop_records(
                    make_record(arrival_time, session_id=str(session_id))
                    for session_id in session_ids
                )
        job.catch_up()
        return set(Path(folder.path).rglob("*.parquet"))

    existing_files = run_batch((0, range(2000)), (900, range(1)))
    new_files = run_batch((910, range(1, 2))) - existing_files
    assert 0 < sum(pq.read_metadata(path).num_rows for path in new_files) <= 6


def test_future_dated_archive_line_does_not_shift_other_arrival_times(spark):
    seconds = list(range(0, 6000, 10))
    timestamps = [
        timestamp_at(second + SECONDS_PER_DAY * (second in (10, 2550, 2560)))
        for second in seconds
    ]
    timestamps[100], timestamps[200] = timestamp_at(3), "soon"
    rows = [
        (line_number, "tape", f"{timestamp},{line_number}")
        for line_number, timestamp in enumerate(timestamps)
    ]
    corrected_seconds = {1: 0, 100: 990, 200: 1990, 255: 2540, 256: 2540}
    feed_df = archive_to_feed(make_dataframe(spark, schemas.ARCHIVE_LINES_SCHEMA, rows))
    assert_rows(
        feed_df.select(
            substring_index("line", ",", -1).cast("int"), unix_millis("arrived_at")
        ),
        [
            (line_number, millis_at(corrected_seconds.get(line_number, second)))
            for line_number, second in enumerate(seconds)
        ],
    )
