"""Check that storage writes are idempotent and atomic, and leave unmanaged files untouched."""

from __future__ import annotations

import json
import math
import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, unix_millis

from linepulse import schemas
from linepulse.jobs import files, maintenance
from linepulse.operators import archive, parsing
from linepulse.sources import folders
from linepulse.sources.feed import read_archive
from linepulse.sources.scratch import create_scratch_folder
from linepulse.sources.sinks import BatchLog, DeltaTable, SnapshotTable
from linepulse.sources.stores import SESSIONS_TABLE, STATISTICS_TABLE, FolderStore
from tests.compare import assert_rows
from tests.explain import get_query_plan
from tests.rows import Inbox, timestamp_at, make_dataframe, line, millis_at, make_record

SECONDS_PER_DAY = 86_400


def inject_failure(df):
    return df.filter(raise_error("disk on fire").isNull())


def list_entry_names(folder) -> list[str]:
    return sorted(path.name for path in Path(folder.path).iterdir())


def test_run_deletes_only_its_own_versions_and_archives_those_of_previous_runs(
    spark, folder, monkeypatch
):
    table = SnapshotTable(folder, "id bigint")
    spark.range(1).write.parquet((folder / "version=0").path)
    (folder / "notes").create()
    with monkeypatch.context() as previous_run_patch:
        previous_run_patch.setattr(folders, "_MADE_BY_THIS_RUN", "_made-by-another")
        table.replace(spark.range(1, 2))
    for _ in range(4):
        table.replace(table.read().select((col("id") + 1).alias("id")))
    assert_rows(table.read(), [(5,)])
    assert list_entry_names(folder) == [
        folders.SUPERSEDED,
        "notes",
        "version=0",
        "version=3",
        "version=4",
        "version=5",
    ]
    [archived_version] = list_entry_names(folder / folders.SUPERSEDED)
    assert archived_version.startswith("version=1-") and list(
        Path(folder.path, folders.SUPERSEDED, archived_version).glob("*.parquet")
    )


def test_deltas_are_compacted_across_restarts_and_batch_retries(spark, folder):
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 5, 6]:
        table = DeltaTable(folder, "id bigint", lambda df: df.distinct())
        table.fold_if_due(batch_id, lambda df: df.filter("id > 0"))
        table.add(batch_id, spark.range(batch_id, batch_id + 2))
    assert_rows(table.read(), zip(range(1, 8)))
    assert list_entry_names(folder) == ["base=5", "delta=5", "delta=6"]


def test_completed_day_is_compacted_and_time_filter_prunes_partitions(spark, folder):
    store = FolderStore(folder)
    store.create()
    times = [
        millis_at(seconds)
        for seconds in (*range(120, 1320, 120), SECONDS_PER_DAY, SECONDS_PER_DAY + 120)
    ]
    for batch_id, batch_times in enumerate(pairwise(times)):
        batch_df = make_dataframe(
            spark,
            schemas.STATISTICS_SCHEMA,
            [(time, "b", "b/1") for time in batch_times],
        )
        store.append_statistics(
            "job", batch_id, batch_df, settled_millis=batch_times[0]
        )
    assert_rows(store.read(STATISTICS_TABLE).select("time_millis"), zip(times))
    assert list_entry_names(
        folder / STATISTICS_TABLE / "version=0" / f"day={millis_at(0)}"
    ) == ["segment=base.0"]
    recent_df = store.read(STATISTICS_TABLE, since_millis=millis_at(SECONDS_PER_DAY))
    assert_rows(recent_df.select("time_millis"), [(millis_at(SECONDS_PER_DAY + 120),)])
    assert re.search(
        rf"PartitionFilters: \[[^]]*day#\w+ >= {millis_at(SECONDS_PER_DAY)}",
        get_query_plan(recent_df),
    )


def test_streams_sharing_a_table_overwrite_only_their_own_rows(spark, store):
    def make_statistics(*rates: tuple):
        return make_dataframe(
            spark,
            schemas.STATISTICS_SCHEMA,
            [(time, "b", "b/1", rate) for time, rate in rates],
        )

    store.create()
    store.replace(STATISTICS_TABLE, make_statistics((2, 1.0), (2, None), (9, 1.0)))
    for writer in ("one", "one", "other"):
        store.append_statistics(
            writer, 0, make_statistics((1, 1.0), (2, 1.0)), settled_millis=1
        )
    store.append_statistics(
        "one", 1, make_statistics((2, 5.0), (3, 5.0)), settled_millis=2
    )
    expected = [(1, 1), (1, 1), (2, 1), (2, 1), (2, None), (2, 5), (3, 5), (9, 1)]
    assert_rows(
        store.read(STATISTICS_TABLE).select("time_millis", "cdr_rate"), expected
    )
    store.upsert_statistics(make_statistics((1, 7.0), (3, 7.0)))
    store.append_statistics("other", 1, make_statistics(), settled_millis=9)
    expected = [(1, 7), (2, 1), (2, None), (2, 5), (3, 7), (9, 1)]
    assert_rows(
        store.read(STATISTICS_TABLE).select("time_millis", "cdr_rate"), expected
    )


def test_pending_rows_expire_on_next_batch_and_append_is_idempotent(spark, folder):
    log = BatchLog(folder, "id bigint")
    for batch_id, start_id in [(0, 0), (1, 10), (1, 10)]:
        log.append(
            batch_id, spark.range(start_id, start_id + 2), pending=col("id") % 2 == 1
        )
    assert_rows(log.read(), [(0,), (10,), (11,)])
    assert_rows(log.read(include_pending=False), [(0,), (10,)])
    log.append(2, spark.range(0))
    assert_rows(log.read(), [(0,), (10,)])
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        log.append(0, spark.range(1))


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_folder(spark, "test").path.startswith(
        checkpoint_dir.rstrip("/")
    )


def test_load_is_idempotent_and_quarantines_invalid_rows(spark, store, folder):
    valid_rows = [(1, "b" * 20, "d" * 40, 0.1, None, 1.0, 0.0)] * 2 + [
        (9000, "b", "b/1", 2.0, 0.0, 1.0, 0.0)
    ]
    invalid_rows = [
        (2, "b" * 21, "d"),
        (3, "b", "d" * 41),
        (4, "b", "d", 1.0, math.nan),
        (5, "b", "d", -math.inf),
    ]
    for _ in range(2):
        tables = {
            STATISTICS_TABLE: make_dataframe(
                spark, schemas.STATISTICS_SCHEMA, valid_rows + invalid_rows
            )
        }
        maintenance.load_result_tables(store, tables, folder)
    assert_rows(store.read(STATISTICS_TABLE), valid_rows)
    assert store.read(STATISTICS_TABLE).dtypes == tables[STATISTICS_TABLE].dtypes
    assert_rows(
        store.read(STATISTICS_TABLE).filter(col("dslam") == "b/1"), valid_rows[2:]
    )
    assert_rows(store.read(SESSIONS_TABLE), [])
    assert_rows(
        SnapshotTable(folder / STATISTICS_TABLE, "reason string").read(),
        zip(
            [
                "bras is too long",
                "dslam is too long",
                "cdr_rate_change is not finite",
                "cdr_rate is not finite",
            ]
        ),
    )


def test_create_preserves_existing_data_and_drop_removes_it(spark, store):
    store.create()
    store.replace(
        SESSIONS_TABLE,
        make_dataframe(spark, schemas.SESSION_COUNTS_SCHEMA, [(1, "b", "b/1", 4)]),
    )
    store.create()
    assert store.read(SESSIONS_TABLE).count() == 1
    store.drop()
    store.drop()
    assert not store.exists(SESSIONS_TABLE) and not store.exists(STATISTICS_TABLE)
    store.create()
    assert store.read(SESSIONS_TABLE).count() == 0


def test_repeated_purge_and_failed_replace_preserve_latest_snapshot(spark, store):
    latest_rows = [(2, "b", "b/1", None), (2, "b", "b/1", None)]
    snapshots_df = make_dataframe(
        spark, schemas.SESSION_COUNTS_SCHEMA, [(1, "b", "b/2", 4), *latest_rows]
    )
    store.create()
    store.replace(SESSIONS_TABLE, snapshots_df)
    for _ in range(2):
        assert_rows(maintenance.purge_old_snapshots(store), latest_rows)
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(SESSIONS_TABLE, inject_failure(snapshots_df))
    assert_rows(store.read(SESSIONS_TABLE), latest_rows)


def test_session_merge_is_idempotent_and_atomic(spark, folder):
    state_table = SnapshotTable(folder, schemas.OPEN_SESSIONS_SCHEMA)
    state_table.replace(
        make_dataframe(
            spark,
            schemas.OPEN_SESSIONS_SCHEMA,
            [("old", "p", None, "b", "b/9"), ("s1", "p", None, "b", "b/9")],
        )
    )
    records_df = make_dataframe(
        spark,
        schemas.RECORDS_SCHEMA,
        [make_record(0, state="C"), make_record(0, session_id="new")],
    )
    for _ in range(2):
        maintenance.merge_session_state(state_table, records_df)
    with pytest.raises(Exception, match="disk on fire"):
        maintenance.merge_session_state(state_table, inject_failure(records_df))
    assert_rows(
        state_table.read().select("session_id", "dslam"),
        [("old", "b/9"), ("new", "b/1")],
    )
    assert list_entry_names(folder) == ["version=0", "version=1", "version=2"]


def test_backfill_is_idempotent_and_rewrites_only_affected_partitions(
    spark, store, folder, tmp_path
):
    element = ("10.0.0.4", "10.0.0.4/1")
    existing_rows = [
        (millis_at(seconds), *element, 9.0)
        for seconds in (120, 120, 240, SECONDS_PER_DAY + 120)
    ]
    store.create()
    store.replace(
        STATISTICS_TABLE,
        make_dataframe(spark, schemas.STATISTICS_SCHEMA, existing_rows),
    )
    raw_lines = [
        line(last_update=timestamp_at(5)),
        line(last_update=timestamp_at(400)),
        line(last_update="soon"),
        "noise",
    ]
    for _ in range(2):
        backfilled_df = maintenance.backfill_statistics(
            store, make_dataframe(spark, "line string", zip(raw_lines)), folder
        )
    backfilled_rows = [(millis_at(120), 1 / 120), (millis_at(480), 1 / 120)]
    unchanged_rows = [(millis_at(240), 9), (millis_at(SECONDS_PER_DAY + 120), 9)]
    assert_rows(backfilled_df.select("time_millis", "cdr_rate"), backfilled_rows)
    assert_rows(
        store.read(STATISTICS_TABLE).select("time_millis", "cdr_rate"),
        backfilled_rows + unchanged_rows,
    )
    assert_rows(
        SnapshotTable(folder / "lines", "reason string").read(),
        [("last_update",), ("field_count",)],
    )
    if isinstance(store, FolderStore):
        assert [path.name for path in sorted(tmp_path.rglob("segment=*"))] == [
            "segment=base.2",
            "segment=base.0",
        ]


def test_recompaction_overwrites_only_affected_hours(spark, folder):
    initial_rows = [
        (millis_at(3600), "b", "b/1", 1.0),
        (millis_at(3600), "b", "b/2", 1.0),
        (millis_at(3720), "b", "b/1", 2.0),
    ]
    maintenance.compact_statistics(
        make_dataframe(spark, schemas.STATISTICS_SCHEMA, initial_rows), folder
    )
    hourly_df = maintenance.compact_statistics(
        make_dataframe(
            spark, schemas.STATISTICS_SCHEMA, [(millis_at(120), "b", "b/1", 5.0)]
        ),
        folder,
    )
    assert_rows(
        hourly_df.select("hour_millis", "dslam", "mean_rate"),
        [(millis_at(0), "b/1", 5), (millis_at(3600), "b/1", 2)],
    )


def test_ingest_is_idempotent(spark, folder):
    lines_df = make_dataframe(
        spark, "line_id bigint, line string", [(1, line()), (2, line()), (3, " noise ")]
    )
    for _ in range(2):
        output = files.ingest_lines(lines_df, folder)
    assert_rows(
        output.accepted.select("line_id", "dslam"),
        [(1, "10.0.0.4/1"), (2, "10.0.0.4/1")],
    )
    assert_rows(output.quarantined, [(3, " noise ", "field_count")])
    assert spark.read.parquet(folder.path).count() == 3


def test_exported_records_round_trip(spark, folder):
    fields = {
        "start_time": timestamp_at(1),
        "login": "ü@x",
        "user_ip": "1.2.3.4",
        "last_server": "a",
        "termination_cause": "x",
    }
    valid_df = make_dataframe(
        spark,
        schemas.RECORDS_SCHEMA,
        [make_record(5, **fields), make_record(9, bytes_up=-(2**63), **fields)],
    )
    output = files.export_records(
        valid_df.union(
            make_dataframe(
                spark, schemas.RECORDS_SCHEMA, [make_record(0, login="a\nb")]
            )
        ),
        folder,
    )
    parsed_df = archive.parse_timed_lines(read_archive(output.folder))
    other_columns = schemas.WIRE_FIELDS[2:]
    assert_rows(
        parsed_df.select(unix_millis("recorded_at"), *other_columns),
        valid_df.select(unix_millis("last_update"), *other_columns).collect(),
    )
    [rejected_record] = [json.loads(row.line) for row in output.quarantined.collect()]
    assert (rejected_record["login"], rejected_record["reason"]) == (
        "a\nb",
        "login holds a separator",
    )


def test_slice_archive_preserves_all_lines_and_overwrites_previous_output(
    spark, tmp_path, folder
):
    slice_by_line = {
        f" {timestamp_at(7 + seconds)},x": slice_no
        for seconds, slice_no in [(200, 4), (0, 1), (59, 1), (60, 2), (210, 4)]
    }
    archive_inbox = Inbox(spark, tmp_path / "archive")
    archive_inbox.drop_lines(0, [*slice_by_line, "", "header"])
    files.slice_archive(read_archive(archive_inbox), folder, slice_seconds=10)
    output = files.slice_archive(read_archive(archive_inbox), folder, slice_seconds=60)
    assert_rows(output.accepted, slice_by_line.items())
    assert_rows(output.quarantined.select("line"), [("",), ("header",)])
    assert list_entry_names(output.folder) == ["slice_no=1", "slice_no=2", "slice_no=4"]
    assert read_archive(folder).count() == 7


def test_slice_archive_parses_custom_time_format_as_utc(spark, folder):
    # The Spark session time zone skips an hour for DST between these two timestamps.
    slice_by_line = {"10.03.2024 01:59,x": 1, "10.03.2024 03:00,x": 62}
    lines_df = make_dataframe(
        spark, "line string", zip([*slice_by_line, line(), "30.02.2024 00:00"])
    )
    output = files.slice_archive(
        lines_df, folder, slice_seconds=60, time_format="dd.MM.yyyy HH:mm"
    )
    assert_rows(output.accepted, slice_by_line.items())
    assert output.quarantined.count() == 2


def test_archive_line_order_is_preserved_across_partitions(spark, tmp_path):
    archive_inbox = Inbox(spark, tmp_path / "archive")
    seconds = [i - 5 if i % 50 == 49 else i for i in range(400)]
    archive_inbox.drop_lines(
        0,
        [line(last_update=timestamp_at(second)) for second in seconds],
        name="day 1+.txt",
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        lines_df = read_archive(archive_inbox)
        assert parsing.parse_valid_records(lines_df).rdd.getNumPartitions() > 8
        assert_rows(
            archive.scan_archive(lines_df),
            [("day 1+.txt", 400, 400, 400, millis_at(0), millis_at(398), 8)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
