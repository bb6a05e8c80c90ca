"""Tests for the CLI and settings file parsing."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest

from linepulse import schemas
from linepulse.cli import main
from linepulse.plans.catalog import QUERIES
from linepulse.settings import DEFAULTS, Settings, SettingsError
from linepulse.sources.sinks import SnapshotTable
from linepulse.sources.stores import SESSIONS_TABLE, STATISTICS_TABLE, FolderStore
from tests.compare import assert_rows
from tests.rows import (
    Inbox,
    timestamp_at,
    make_dataframe,
    line,
    millis_at,
    make_record,
    write_tables,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("linepulse.cli.build_session", lambda: spark)


def write_settings_file(tmp_path: Path, text: str) -> str:
    (tmp_path / "job.properties").write_text(text)
    return str(tmp_path / "job.properties")


def test_example_settings_match_defaults():
    example_path = Path(__file__).parents[1] / "conf" / "linepulse.properties"
    assert (
        Settings(interval_seconds=1, window_size=9, idle_ticks=False).updated_from(
            example_path
        )
        == DEFAULTS
    )


def test_settings_ignore_comments_and_report_unknown_keys(tmp_path, caplog):
    text = "# windowSize = 8\n  batchSeconds: 30 \r\napplyThresholds=TRUE\n"
    text += "databaseURL = jdbc:x://h/d;a=b\nwindowSise = 4"
    settings = DEFAULTS.updated_from(write_settings_file(tmp_path, text))
    assert settings == Settings(
        interval_seconds=30, apply_thresholds=True, database_url="jdbc:x://h/d;a=b"
    )
    assert "windowSise" in caplog.text


@pytest.mark.parametrize(
    "text",
    [
        "batchSeconds = soon",
        "batchSeconds = 0",
        "idleTicks = yes",
        "minCDRThreshold = -1",
        "snapshotFormat = x",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    with pytest.raises(SettingsError):
        DEFAULTS.updated_from(write_settings_file(tmp_path, text))


def test_job_exits_with_error_when_folder_is_missing(tmp_path):
    with pytest.raises(SystemExit, match="no input folder is given"):
        main(["follow", "health"])
    with pytest.raises(SystemExit, match="input folder .*nowhere does not exist"):
        main(["follow", "health", str(tmp_path / "nowhere"), str(tmp_path)])
    with pytest.raises(SystemExit, match="output folder .*nowhere does not exist"):
        main(["follow", "anomalies", str(tmp_path), str(tmp_path / "nowhere")])


def test_health_job_uses_settings_file_with_cli_input_override(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.drop_lines(1, [line()] * 4)
    inbox.drop_lines(6, [line()] * 6)
    folder.create()
    text = f"inputDirectory=/nowhere\noutputDirectory={folder.path}\nbatchSeconds=5\nminCDRThreshold=2\n"
    text += "applyThresholds=true\ntotalCDRIncreaseThreshold=0.5"
    main(
        [
            "--settings",
            write_settings_file(tmp_path, text),
            "follow",
            "health",
            inbox.path,
            "--once",
        ]
    )
    statistics = FolderStore(folder).read(STATISTICS_TABLE)
    assert_rows(
        statistics.select("time_millis", "cdr_rate", "cdr_rate_change"),
        [(millis_at(10), 1.2, 0.5)],
    )


def test_dashboard_reports_use_health_job_output(spark, tmp_path, folder, capsys):
    def run_report(page: str, *extra_args: str) -> list:
        main(
            [
                "report",
                page,
                folder.path,
                "--now-millis",
                str(millis_at(300)),
                *extra_args,
            ]
        )
        return [json.loads(text) for text in capsys.readouterr().out.splitlines()]

    folder.create()
    with pytest.raises(SystemExit, match="table sessions does not exist"):
        run_report("sessions")
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.drop_lines(1, [line(session_id=i) for i in range(12)])
    inbox.drop_lines(121, [line(session_id=i, state="C") for i in range(3)])
    main(["follow", "health", inbox.path, folder.path, "--once"])

    bras, dslam = "10.0.0.4", "10.0.0.4/1"
    assert run_report("sessions") == [
        {"sessionsPerDslam": [[dslam, bras, 9]], "sessionsPerBras": [[bras, 9]]}
    ]
    assert run_report("rate-changes") == [
        {"dslamMap": {"0": dslam}, "events": [[60, 0, -2]], "maxTime": 60}
    ]
    assert run_report(
        "rate-history", "--dslam", dslam, "--since-millis", str(millis_at(120))
    ) == [{"cdrRates": [[60, 0.025]], "dslam": dslam}]
    main(
        [
            "compact",
            folder.path,
            "--since-millis",
            str(millis_at(200)),
            "--save",
            str(tmp_path / "hourly"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "hourly")).select("intervals", "peak_rate"),
        [(2, 0.1)],
    )


def test_typed_record_job_streams_from_text_feed(spark, tmp_path, folder):
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.drop_lines(
        1,
        [line(state="C", last_update=timestamp_at(9)), line(session_id="s2"), "noise"],
    )
    inbox.drop_lines(
        500,
        [
            line(last_update="2024/01/01 00:00:05"),
            line(session_id="s3", last_update="soon"),
        ],
    )
    folder.create()
    main(["follow", "active-sessions", inbox.path, folder.path, "--once", "--text"])
    main(
        [
            "read",
            "active-sessions",
            "sessions",
            folder.path,
            "--save",
            str(tmp_path / "open"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "open")).select("session_id"), [("s2",)]
    )


def test_dashboard_queries_on_live_store_include_backfilled_rows(
    spark, tmp_path, folder
):
    def run_dashboard_query(name: str):
        main(
            [
                "dashboard",
                name,
                folder.path,
                "--now-millis",
                str(millis_at(900)),
                "--save",
                str(tmp_path / name),
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    inbox = Inbox(spark, tmp_path / "inbox")
    archive = Inbox(spark, tmp_path / "archive")
    inbox.drop_lines(601, [line()] * 12)
    inbox.drop_lines(721, [line()] * 24)
    archive.drop_lines(0, [line(last_update="01.01.2024 00:01")] * 6)
    folder.create()
    main(["follow", "health", inbox.path, folder.path, "--once"])
    main(["backfill", archive.path, folder.path, "--time-format", "dd.MM.yyyy HH:mm"])

    bras, dslam = "10.0.0.4", "10.0.0.4/1"
    assert_rows(
        run_dashboard_query("drilldown"),
        [(1, dslam, 780, 0.05), (2, dslam, 180, 0.1), (3, dslam, 60, 0.2)],
    )
    assert_rows(run_dashboard_query("pivot"), [(60, None, None, None, 0)])
    assert_rows(
        run_dashboard_query("tree"),
        [(dslam, bras, 1), (bras, "Global", 0), ("Global", None, 0)],
    )
    assert_rows(
        run_dashboard_query("freshness"),
        [(bras, dslam, millis_at(840), 60), (None, None, millis_at(840), 60)],
    )


def test_job_appends_to_jdbc_tables_with_custom_column_names(
    spark, tmp_path, folder, capsys
):
    # Derby runs in memory, embedded in the Spark JVM.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    statement = (
        getattr(spark.sparkContext._jvm, "java.sql.DriverManager")
        .getConnection(url)
        .createStatement()
    )
    key_columns = "node VARCHAR(40), server VARCHAR(20), endMillis BIGINT"
    statement.execute(
        f"CREATE TABLE CDRSTATS ({key_columns}, rate FLOAT, rateChange FLOAT, starts FLOAT, stops FLOAT, note INT)"
    )
    statement.execute(f"CREATE TABLE SESSIONS ({key_columns}, online BIGINT)")
    statement.execute(
        f"INSERT INTO CDRSTATS VALUES ('10.0.0.4/1', '10.0.0.4', {millis_at(240)}, 2.5, 0, 1, 0, 7)"
    )
    text = f"databaseURL = {url}\nsessionsColumns = endMillis, server, node, online\n"
    text += (
        "statisticsColumns = endMillis, server, node, rate, rateChange, starts, stops"
    )
    inbox = Inbox(spark, tmp_path / "inbox")
    settings_args = ["--settings", write_settings_file(tmp_path, text)]
    inbox.drop_lines(1, [line()] * 6)
    folder.create()
    main([*settings_args, "follow", "health", inbox.path, folder.path, "--once"])
    main(
        [
            *settings_args,
            "report",
            "rate-history",
            folder.path,
            "--dslam",
            "10.0.0.4/1",
            "--now-millis",
            str(millis_at(240)),
        ]
    )
    main([*settings_args, "report", "sessions", folder.path])
    history, sessions = map(json.loads, capsys.readouterr().out.splitlines())
    assert history["cdrRates"] == [[120, 0.05], [0, 2.5]] and sessions[
        "sessionsPerBras"
    ] == [["10.0.0.4", 1]]


def test_folder_store_rejects_mismatched_column_names(folder):
    FolderStore(folder, Settings(sessions_columns=("a", "b", "c", "d"))).create()
    with pytest.raises(SettingsError, match="has the columns a,b,c,d"):
        FolderStore(folder).read(SESSIONS_TABLE)


def test_mask_job_parses_hand_edited_lists_and_reports_invalid_entries(
    spark, tmp_path, folder
):
    inbox = Inbox(spark, tmp_path / "inbox")
    masks_path = tmp_path / "state.properties"
    elements = [("10.0.0.4", 1), ("10.0.0.4", 2), ("10.0.0.4", 3), ("10.0.0.9", 1)]
    inbox.drop_lines(
        1, [line(bras=bras, nas_port=vlan << 12) for bras, vlan in elements]
    )
    masks_path.write_text(
        "# today\nbrokenVLAN = 02, two,\nbrokenBRAS = 9\nbrokenDSLAM = 10.0.0.4/3\nbrokenVALN = 1"
    )
    folder.create()
    main(
        [
            "follow",
            "mask",
            inbox.path,
            folder.path,
            "--once",
            "--text",
            "--masks",
            str(masks_path),
        ]
    )
    counts = SnapshotTable(folder / "counts", "dslam string, masked bigint").read()
    assert_rows(
        counts,
        [("10.0.0.4/1", 0), ("10.0.0.4/2", 1), ("10.0.0.4/3", 1), ("10.0.0.9/1", 1)],
    )
    invalid_masks = SnapshotTable(
        folder / "faulty_masks", "entry string, status string"
    ).read()
    assert_rows(invalid_masks, [("two", "unreadable"), ("1", "unknown_kind")])


def test_replay_uses_event_time_and_rejects_reused_output_folder(
    spark, tmp_path, folder
):
    archive = Inbox(spark, tmp_path / "archive")
    event_times = [
        "soon",
        timestamp_at(130),
        timestamp_at(5),
        "soon",
        timestamp_at(9000),
    ]
    archive.drop_lines(0, [line(last_update=event_time) for event_time in event_times])
    archive.drop_lines(0, [line(last_update=timestamp_at(7))] * 10)
    folder.create()
    main(["replay", "health", archive.path, folder.path])
    counts = (
        FolderStore(folder)
        .read(STATISTICS_TABLE)
        .selectExpr("time_millis", "cdr_rate * 120")
    )
    assert_rows(
        counts, [(millis_at(120), 11), (millis_at(240), 3), (millis_at(9120), 1)]
    )
    with pytest.raises(SystemExit, match="use a new output folder"):
        main(["replay", "health", archive.path, folder.path])


def test_lenient_mode_counts_lines_with_extra_fields(spark, tmp_path, folder, capsys):
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.drop_lines(1, [line(), f"{line(session_id='s2')},more", "noise"])
    folder.create()
    settings_path = write_settings_file(tmp_path, "lenientLines = true")
    main(
        [
            "--settings",
            settings_path,
            "follow",
            "console",
            inbox.path,
            folder.path,
            "--once",
        ]
    )
    assert "|10.0.0.4/1|2 " in capsys.readouterr().out


def test_scans_and_ingests_archived_files(spark, tmp_path, folder, capsys):
    archive = Inbox(spark, tmp_path / "archive")
    archive.drop_lines(
        0,
        [line(last_update=timestamp_at(9)), line(last_update=timestamp_at(5)), "noise"],
        name="tape.txt",
    )
    main(["scan", archive.path, "--save", str(tmp_path / "scan")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "scan")),
        [("tape.txt", 3, 2, 2, millis_at(5), millis_at(9), 1)],
    )
    main(["ingest", archive.path, folder.path])
    assert_rows(
        spark.read.parquet(capsys.readouterr().out.strip()).select("nas_port"),
        [(4936,), (4936,)],
    )


def test_merge_bootstraps_from_saved_sessions_only_once(tmp_path, folder):
    saved_sessions = [
        (session_id, "p", None, "b", "b/9") for session_id in ("old", "s1")
    ]
    write_tables(
        tmp_path,
        saved_sessions=saved_sessions,
        cdr_records=[make_record(0, state="C"), make_record(0, session_id="new")],
    )
    for part in (0, 1):
        records_path = tmp_path / "cdr_records.parquet" / f"{part}.parquet"
        main(
            [
                "merge",
                str(records_path),
                folder.path,
                "--start-from",
                str(tmp_path / "saved_sessions.parquet"),
            ]
        )
    assert_rows(SnapshotTable(folder, "session_id string").read(), [("old",), ("new",)])


def test_query_uses_settings_file(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        cdr_records=[
            make_record(1),
            make_record(6),
            make_record(7, state="C", duration=60),
        ],
    )
    settings_path = write_settings_file(
        tmp_path, "batchSeconds=5\nminCDRThreshold=0\nshortStopThresholdSeconds=120"
    )
    main(
        [
            "--settings",
            settings_path,
            "query",
            "cdr_stats",
            data_dir,
            "--save",
            folder.path,
        ]
    )
    assert_rows(
        spark.read.parquet(folder.path),
        [
            (millis_at(5), "b", "b/1", 0.2, 0, 1, 0),
            (millis_at(10), "b", "b/1", 0.4, 1, 0.5, 0.5),
        ],
    )


def test_exported_records_can_be_sliced_and_streamed(spark, tmp_path, folder, capsys):
    data_dir = write_tables(
        tmp_path,
        cdr_records=[
            make_record(0),
            make_record(70, session_id="s2", start_time=timestamp_at(0)),
        ],
    )
    main(["export", f"{data_dir}/cdr_records.parquet", str(tmp_path / "exported")])
    main(["slice", capsys.readouterr().out.strip(), str(tmp_path / "sliced"), "60"])
    slices_dir = capsys.readouterr().out.strip()
    assert len(list(Path(slices_dir).glob("slice_no=*"))) == 2
    folder.create()
    main(["follow", "console", slices_dir, folder.path, "--once"])
    assert "|b/1  |2 " in capsys.readouterr().out


def test_loads_purges_and_drops_result_tables(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path,
        stats_history=[],
        session_counts=[(1, "b", "b/1", 4), (2, "b", "b/1", 5)],
    )
    folder.create()
    main(["tables", "load", folder.path, "--data-dir", data_dir])
    main(["tables", "purge", folder.path])
    assert_rows(FolderStore(folder).read(SESSIONS_TABLE), [(2, "b", "b/1", 5)])
    assert spark.read.parquet((folder / SESSIONS_TABLE).path).count() == 1
    main(["tables", "drop", folder.path])
    assert not FolderStore(folder).exists(SESSIONS_TABLE)


def test_query_validates_parameters_and_saves_result(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path, stats_history=[(1000, "b", "b/1", 0.5)])
    main(
        [
            "query",
            "rate_history",
            data_dir,
            "--dslam",
            "b/1",
            "--now-millis",
            "9000",
            "--save",
            folder.path,
        ]
    )
    assert_rows(spark.read.parquet(folder.path), [(1, "b/1", 8, 0.5)])
    with pytest.raises(SystemExit, match="does not take dslam"):
        main(["query", "cdr_stats", data_dir, "--dslam", "b/1"])


def test_every_query_is_listed(capsys):
    main(["list"])
    assert [row.split()[1] for row in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize(
    "page", ["sessions", "rate-changes", "rate-history", "rate-history --dslam unknown"]
)
def test_report_part_files_match_printed_report(
    spark, tmp_path, monkeypatch, capsys, uncoalesced, page
):
    nodes = [
        (bras, f"{bras}/{vlan}")
        for bras in ("10.0.0.1", "b", 'é"\n', None)
        for vlan in (2, 10)
    ]
    rates = [
        (millis_at(hour * 3600), *node, 1.5, 0.9 * (node[0] != "10.0.0.1"))
        for hour in (1, 2, 50)
        for node in nodes
    ]
    tables = {
        SESSIONS_TABLE: make_dataframe(
            spark, schemas.SESSION_COUNTS_SCHEMA, [(1000, *node, 4) for node in nodes]
        ),
        STATISTICS_TABLE: make_dataframe(spark, schemas.STATISTICS_SCHEMA, rates),
    }
    monkeypatch.setattr(
        "linepulse.cli._result_table", lambda _, table, since: tables[table]
    )
    command = [
        "report",
        page.split()[0],
        str(tmp_path),
        *page.split()[1:],
        "--now-millis",
        str(millis_at(200_000)),
    ]
    main(command)
    main([*command, "--save-parts", str(tmp_path / "parts")])
    parts = [
        path.read_text(encoding="utf-8")
        for path in sorted((tmp_path / "parts").glob("part-*"))
    ]
    assert len(parts) > 1
    assert "".join(parts).replace("\n", "") == capsys.readouterr().out.replace("\n", "")
