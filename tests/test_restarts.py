"""Check that streaming results are unaffected by micro-batch boundaries, crashes and restarts.

The edge-case tables are split into files mid-interval, mid-burst and even between rows with the same timestamp. The
job is rebuilt for each file, and one batch crashes between writing and committing, which forces it to be reprocessed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pytest
from pyspark.errors import StreamingQueryException

from linepulse.operators import anomalies, health, parsing
from linepulse.operators.placement import assign_intervals
from linepulse.plans import live_feed, live_records
from linepulse.plans.catalog import QUERIES
from linepulse.settings import Settings
from linepulse.sources.feed import follow_lines, follow_records
from linepulse.sources.folders import Folder
from linepulse.sources.stores import STATISTICS_TABLE, FolderStore
from linepulse.sources.tables import read_table
from linepulse.streaming import feed_jobs
from linepulse.streaming.job import LiveJob
from linepulse.streaming.replay import Replay
from tests.compare import assert_matches_sql, assert_rows, sql_rows
from tests.rows import Inbox

# These two queries build their own input; their jobs are already covered by the other queries.
CUSTOM_INPUT_QUERIES = {"stream_idle_ticks", "stream_archive_replay"}
REPLAY_QUERIES = [
    name
    for name in QUERIES
    if name.startswith("stream_")
    and QUERIES[name].sql
    and name not in CUSTOM_INPUT_QUERIES
]
SPLIT_FRACTIONS = [0, 0.1, 0.25, 0.26, 0.6, 0.8, 1]
CRASHING_BATCH = 3


def captured(row: tuple) -> str:
    _, file_name, *timestamps, text = row
    epoch_micros = (
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in reversed(timestamps)
    )
    return f"{' '.join(map(str, epoch_micros))}\t{quote_plus(file_name)}\t{text}"


def make_replay_with_restarts(default_table: str, root: Path):
    def replay_with_restarts(spark, data_dir, build_job, *_, table=default_table):
        work_dir = root / uuid.uuid4().hex
        inbox = Inbox(spark, work_dir / "inbox")
        folder = Folder(spark, str(work_dir / "job"))
        time_column = "visible_at" if table == "delayed_feed" else "arrived_at"
        rows = sql_rows(f"SELECT * FROM {table} ORDER BY {time_column}, 1", data_dir)
        stream = (
            follow_records(inbox)
            if table == "cdr_records"
            else follow_lines(inbox, captured=True)
        )
        for batch_index in range(len(SPLIT_FRACTIONS) - 1):
            batch_rows = rows[
                int(SPLIT_FRACTIONS[batch_index] * len(rows)) : int(
                    SPLIT_FRACTIONS[batch_index + 1] * len(rows)
                )
            ]
            if table == "cdr_records":
                inbox.drop_records(batch_rows)
            else:
                inbox.drop_lines(batch_index, map(captured, batch_rows))
            job = build_job(stream, folder)
            if batch_index == CRASHING_BATCH:
                job.crashes = True
                with pytest.raises(
                    StreamingQueryException, match="crashed before the commit"
                ):
                    job.catch_up()
            else:
                job.catch_up()
        return job

    return replay_with_restarts


@pytest.fixture(scope="module")
def rough_runs(request, spark, awkward_dir, tmp_path_factory):
    original_add_query = LiveJob.add_query

    def add_crashing_query(job, name, stream, on_batch, **options):
        def process_batch_and_maybe_crash(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if getattr(job, "crashes", False):
                raise RuntimeError("crashed before the commit")

        original_add_query(job, name, stream, process_batch_and_maybe_crash, **options)

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
        )

    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if "rough_runs" in item.fixturenames
    }
    root = tmp_path_factory.mktemp("rough")
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        patch.setattr(LiveJob, "add_query", add_crashing_query)
        patch.setattr(
            live_feed, "_replayed", make_replay_with_restarts("cdr_lines", root)
        )
        patch.setattr(
            live_records, "_replayed", make_replay_with_restarts("cdr_records", root)
        )
        yield {
            name: pool.submit(check_query, name)
            for name in REPLAY_QUERIES
            if name in selected_queries
        }


@pytest.mark.parametrize("name", REPLAY_QUERIES)
def test_result_is_unchanged_by_crashes_and_restarts(rough_runs, name):
    rough_runs[name].result()


def test_streaming_matches_batch_with_custom_settings(spark, awkward_dir, folder):
    settings = Settings(
        interval_seconds=1700,
        window_size=7,
        min_records=2,
        short_stop_seconds=9,
        file_delay_seconds=0,
    )
    lines_df = read_table(spark, awkward_dir, "cdr_lines")
    counters_df = health.count_records(
        assign_intervals(parsing.parse_valid_records(lines_df), settings), settings
    )

    store = FolderStore(folder / "store")
    with Replay.of_lines(lines_df, deliveries=8) as replay:
        scores_job = feed_jobs.scores_job(replay.stream, folder / "scores", settings)
        replay.play(
            feed_jobs.statistics_job(
                replay.stream, store, folder / "statistics", settings
            ),
            scores_job,
        )
    assert (scores_job.folder / "_checkpoints" / "scores" / "commits").count(
        "[0-9]"
    ) == 8
    assert_rows(
        store.read(STATISTICS_TABLE),
        health.compute_health_metrics(counters_df, settings).collect(),
    )
    assert_rows(
        scores_job.read("scores"),
        anomalies.compute_sigma_scores(counters_df, settings).collect(),
    )
