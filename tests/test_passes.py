"""Tests that jobs avoid redundant input scans while still handling edge-case rows correctly."""

from __future__ import annotations

import math

import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, unix_millis, when

from linepulse import schemas
from linepulse.jobs import maintenance
from linepulse.operators import dashboard
from linepulse.operators.copies import deduplicate_records, record_fingerprint
from linepulse.settings import Settings
from linepulse.sources.feed import follow_lines, follow_records
from linepulse.sources.sinks import BatchLog, SnapshotTable
from linepulse.sources.stores import SESSIONS_TABLE, STATISTICS_TABLE, FolderStore
from linepulse.streaming import feed_jobs, flood_jobs
from linepulse.streaming.carry import WatermarkedState
from tests.compare import assert_rows
from tests.explain import get_query_plan
from tests.rows import START_MILLIS, Inbox, make_dataframe, line, millis_at, make_record


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts every row read from it."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def fail(*_, **__):
    raise OSError("storage is down")


def deduplicate_with_restarts(inbox, folder, *files: list[dict]) -> DataFrame:
    """Return the deduplicated records from the files, restarting the job between files."""
    for records in files:
        inbox.drop_records(records)
        job = flood_jobs.dedupe_job(follow_records(inbox), folder)
        job.catch_up()
    return job.read("records")


def test_deduplication_scans_each_batch_twice(inbox, folder):
    for arrival_time in (0, 1000):
        inbox.drop_records(
            make_record(arrival_time, updated=0, session_id=str(i)) for i in range(10)
        )
    records_df, read_counter = with_read_counter(
        follow_records(inbox, files_per_batch=1)
    )
    job = flood_jobs.dedupe_job(records_df, folder)
    job.catch_up()
    assert_rows(
        job.read("records").select(unix_millis("arrived_at")), [(millis_at(0),)] * 10
    )
    assert read_counter.value == 2 * 20


def test_deduplication_state_retains_latest_record_for_exactly_one_hour(inbox, folder):
    first_batch = [
        make_record(3600, updated=0, session_id=session_id)
        for session_id in ("in time", "too late")
    ]
    second_batch = [
        make_record(7200, updated=0, session_id="in time"),
        make_record(7200.001, updated=0, session_id="too late"),
    ]
    deduplicated_df = deduplicate_with_restarts(
        inbox, folder, first_batch, [], second_batch
    ).select("session_id", unix_millis("arrived_at"))
    assert_rows(
        deduplicated_df,
        [
            ("in time", millis_at(3600)),
            ("too late", millis_at(3600)),
            ("too late", millis_at(7200.001)),
        ],
    )


def test_deduplication_handles_null_fields_duplicate_ids_and_missing_arrival_times(
    inbox, folder
):
    pre_epoch_seconds = -START_MILLIS // 1000 - 9000
    null_fields = dict.fromkeys(schemas.WIRE_FIELDS)
    duplicate = make_record(pre_epoch_seconds, record_id=5, **null_fields)
    missing_arrival = make_record(0, record_id=6, arrived_at=None)
    first_batch = [
        duplicate,
        duplicate,
        missing_arrival,
        missing_arrival,
        make_record(pre_epoch_seconds + 1000, record_id=7),
    ]
    late_batch = [
        make_record(pre_epoch_seconds - 10, record_id=1, **null_fields),
        missing_arrival,
    ]
    assert_rows(
        deduplicate_with_restarts(inbox, folder, first_batch, late_batch).select(
            "record_id"
        ),
        [(5,), (6,), (6,), (6,), (7,)],
    )


def test_hot_key_is_detected_from_fingerprints_and_spread_across_partitions(
    spark, uncoalesced
):
    skewed_df = make_dataframe(
        spark,
        schemas.RECORDS_SCHEMA,
        [make_record(2 * (i // 2), updated=0) for i in range(3000)],
    )
    fingerprints_df = skewed_df.select(record_fingerprint(), "arrived_at", "record_id")
    deduplicated_df = deduplicate_records(
        skewed_df,
        fingerprints_df.limit(0).withColumn("settled", lit(False)),
        1,
        fingerprints_df,
    )
    partition_sizes = (
        deduplicated_df.select(spark_partition_id()).toPandas().value_counts().to_list()
    )
    assert (
        sum(partition_sizes) == 1500
        and len(partition_sizes) >= 5
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_load_without_rejected_rows_scans_input_once_and_clears_quarantine(
    spark, folder
):
    store = FolderStore(folder / "store")
    quarantine = SnapshotTable(folder / STATISTICS_TABLE, "reason string")
    quarantine.replace(make_dataframe(spark, "reason string", [("bras is too long",)]))
    valid_rows = [(1, "b", "b/1", 0.5, None, 1.0, 0.0)] * 2 + [(None,) * 7]
    input_df, read_counter = with_read_counter(
        make_dataframe(spark, schemas.STATISTICS_SCHEMA, valid_rows)
    )
    maintenance.load_result_tables(store, {STATISTICS_TABLE: input_df}, folder)
    assert_rows(store.read(STATISTICS_TABLE), valid_rows)
    assert_rows(quarantine.read(), [])
    assert read_counter.value == len(valid_rows)


@pytest.mark.parametrize(("fitting", "refused"), [(0, 0), (0, 2), (1, 2)])
def test_overwriting_table_from_itself_quarantines_all_rejected_rows(
    spark, store, folder, fitting, refused
):
    input_df = make_dataframe(
        spark,
        schemas.STATISTICS_SCHEMA,
        [(1, "b", "b/1")] * fitting + [(2, "b", "b/2")] * refused,
    )
    store.create()
    store.replace(STATISTICS_TABLE, input_df)
    corrupted_df = store.read(STATISTICS_TABLE).withColumn(
        "cdr_rate", when(col("time_millis") == 2, math.nan)
    )
    maintenance.load_result_tables(store, {STATISTICS_TABLE: corrupted_df}, folder)
    assert_rows(store.read(STATISTICS_TABLE).select("time_millis"), [(1,)] * fitting)
    assert_rows(
        SnapshotTable(folder / STATISTICS_TABLE, "time_millis bigint").read(),
        [(2,)] * refused,
    )


def test_load_leaves_table_unchanged_when_quarantine_write_fails(
    spark, store, folder, monkeypatch
):
    monkeypatch.setattr(SnapshotTable, "replace", fail)
    input_df = make_dataframe(
        spark, schemas.STATISTICS_SCHEMA, [(1, "b", "b/1"), (1, "b" * 21, "b/1")]
    )
    with pytest.raises(OSError, match="storage is down"):
        maintenance.load_result_tables(store, {STATISTICS_TABLE: input_df}, folder)
    assert_rows(store.read(STATISTICS_TABLE), [])


def test_batch_recomputes_results_only_when_rows_are_rejected(
    inbox, folder, monkeypatch
):
    original_append = BatchLog.append
    rescanned_batch_ids = []

    def spy_append(log, batch_id, rows, **options):
        if "/refused_" in log.folder.path and "FileScan" in get_query_plan(rows):
            rescanned_batch_ids.append(batch_id)
        original_append(log, batch_id, rows, **options)

    monkeypatch.setattr(BatchLog, "append", spy_append)
    inbox.drop_lines(0, [line()])
    inbox.drop_lines(1, [line(session_id="s2", bras="x" * 21)])
    store = FolderStore(folder, Settings(strict_columns=True))
    job = feed_jobs.health_job(follow_lines(inbox, files_per_batch=1), store, folder)
    job.catch_up()
    for table in (STATISTICS_TABLE, SESSIONS_TABLE):
        assert_rows(store.read(table).select("bras"), [("10.0.0.4",)])
        assert_rows(job.read(f"refused_{table}").select("bras"), [("x" * 21,)])
    assert rescanned_batch_ids == [1, 1]


def test_rejected_rows_are_logged_on_restart_after_log_write_failure(
    inbox, store, folder, monkeypatch
):
    store.limits_width = True
    inbox.drop_lines(0, [line(), line(bras="x" * 21)])
    job = feed_jobs.statistics_job(follow_lines(inbox), store, folder)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is down"
    ):
        patch.setattr(job.outputs["refused_cdrstats"], "append", fail)
        job.catch_up()
    job.catch_up()
    assert_rows(store.read(STATISTICS_TABLE).select("bras"), [("10.0.0.4",)])
    assert_rows(job.read("refused_cdrstats").select("bras"), [("x" * 21,)])


def test_state_is_rescanned_for_watermark_progress_only_on_batch_replay(
    spark, folder, monkeypatch
):
    table = SnapshotTable(folder, "time_millis bigint")
    read_counters = []

    def spy_write_batch(batch_id, rows):
        stored_df, counter = with_read_counter(
            SnapshotTable.write_batch(table, batch_id, rows)
        )
        read_counters.append(counter)
        return stored_df

    def advance_state(*timestamps: int | None) -> tuple[int, int]:
        _, progress = WatermarkedState(table, 10).advance(
            0, lambda *_: make_dataframe(spark, table.schema, zip(timestamps))
        )
        return progress.settled, progress.current

    monkeypatch.setattr(table, "write_batch", spy_write_batch)
    assert advance_state(None, 50, 50, 20) == advance_state(99) == (40, 50)
    assert [counter.value for counter in read_counters] == [0, 4]


def test_node_overview_scans_statistics_once(spark):
    rows = [
        (1000, "a", "a/1", 1, -0.9),
        (3000, "a", "a/1", 1, 0.3),
        (9000, "a", "a/2", 1, 0),
    ]
    statistics_df, read_counter = with_read_counter(
        make_dataframe(spark, schemas.STATISTICS_SCHEMA, rows)
    )
    overview_df = dashboard.build_node_overview(
        statistics_df,
        make_dataframe(spark, schemas.SESSION_COUNTS_SCHEMA, [(9000, "a", "a/1", 7)]),
    )
    assert_rows(
        overview_df, [("a/1", 0, 2, 6, 1, 0, 1, 0, 7), ("a/2", 1, 1, 0, 0, 0, 0, 0, 0)]
    )
    assert read_counter.value == len(rows)


def test_node_overview_handles_nulls_duplicates_multi_bras_nodes_and_empty_input(spark):
    shared_node_rows = [(1000, "z", "x", 1, 0.9)] * 2 + [
        (2000, None, "x", 1, math.nan),
        (None, "b", "x", 1, -0.3),
    ]
    statistics_df = make_dataframe(
        spark,
        schemas.STATISTICS_SCHEMA,
        [*shared_node_rows, (9000, "a", None), (None, "a", "y")],
    )
    snapshot_df = make_dataframe(
        spark,
        schemas.SESSION_COUNTS_SCHEMA,
        [(1, "z", "x", 2), (1, "b", "x", 3), (1, "a", None, 4)],
    )
    expected = [("x", 0, 4, 7, 0, 1, 0, 2, 5), ("y", 2, 1, None, 0, 0, 0, 0, 0)]
    assert_rows(dashboard.build_node_overview(statistics_df, snapshot_df), expected)
    assert_rows(
        dashboard.build_node_overview(statistics_df, snapshot_df, 5000).select(
            "seconds_ago"
        ),
        [(3,), (None,)],
    )
    assert_rows(dashboard.build_node_overview(statistics_df.limit(0), snapshot_df), [])
