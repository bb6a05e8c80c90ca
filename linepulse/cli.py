"""The command line: ``python -m linepulse <command>``, or ``spark-submit linepulse/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import sys
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linepulse import schemas
from linepulse.functions.clock import HOUR_MILLIS
from linepulse.jobs import files, maintenance
from linepulse.learning.faults import FaultModel, build_fault_features
from linepulse.operators import dashboard, parsing, reports
from linepulse.operators.archive import scan_archive
from linepulse.plans.catalog import QUERIES
from linepulse.session import build_session
from linepulse.settings import DEFAULTS, Settings, SettingsError
from linepulse.sources import feed
from linepulse.sources.folders import Folder
from linepulse.sources.mask_lists import read_masks
from linepulse.sources.sinks import SnapshotTable, read_folder
from linepulse.sources.stores import (
    SESSIONS_TABLE,
    STATISTICS_TABLE,
    ResultStore,
    open_store,
)
from linepulse.sources.tables import read_table
from linepulse.streaming import element_jobs, feed_jobs, flood_jobs, session_jobs
from linepulse.streaming.job import LiveJob
from linepulse.streaming.replay import Replay

_FEED_JOBS = {
    "health": feed_jobs.health_job,
    "statistics": feed_jobs.statistics_job,
    "sessions": feed_jobs.sessions_job,
    "anomalies": feed_jobs.anomaly_job,
    "scores": feed_jobs.scores_job,
    "console": feed_jobs.console_job,
    "ingest": feed_jobs.ingest_job,
}
_RECORD_JOBS = {
    "event-time-counters": element_jobs.event_time_counters_job,
    "silence-alarms": element_jobs.silence_alarms_job,
    "mask": element_jobs.masking_job,
    "active-sessions": session_jobs.active_sessions_job,
    "session-changes": session_jobs.session_changes_job,
    "match-stops": session_jobs.start_stop_job,
    "dedupe": flood_jobs.dedupe_job,
    "bursts": flood_jobs.reconnect_bursts_job,
    "heavy-logins": flood_jobs.heavy_logins_job,
}
_LIVE_JOBS = _FEED_JOBS | _RECORD_JOBS
_QUERY_OPTIONS = {
    "now_millis": int,
    "dslam": str,
    "dslam_id": int,
    "model_path": str,
    "masks_path": str,
}
_DASHBOARD_VIEWS = [
    "overview",
    "tree",
    "rollup",
    "index",
    "events",
    "pivot",
    "drilldown",
    "freshness",
]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A mistake in the settings or a missing folder ends it with a message, not a traceback."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except SettingsError as error:
        sys.exit(f"linepulse: {error}")
    except KeyboardInterrupt:
        sys.exit(130)


def _follow(options: Namespace) -> None:
    """Run a live job on a folder of arriving files, resuming from the checkpoints in its output folder."""
    settings, source, output = _prepare_live_run(options)
    if options.job in _FEED_JOBS or options.text or options.captured:
        lines = feed.follow_lines(
            source, options.captured, options.files_per_batch, settings
        )
        stream = _prepare_job_input(options.job, lines, settings)
    else:
        stream = feed.follow_records(source, options.files_per_batch, settings)

    # The wall clock says nothing about files that are merely caught up with, or that carry their own times.
    now = lit(None).cast("timestamp") if options.once or options.captured else None
    ticks = (
        feed.read_heartbeat_stream(source.spark, settings, now)
        if settings.idle_ticks
        else None
    )
    job = _build_live_job(options, stream, output, settings, ticks)
    if options.once:
        job.catch_up()
    else:
        job.run()


def _replay(options: Namespace) -> None:
    """Run a live job over recorded text files at full speed, as if they arrived at the times they tell."""
    settings, source, output = _prepare_live_run(options)
    with Replay.of_archive(
        feed.read_archive(source), options.batches, settings.time_format
    ) as replay:
        replay.play(
            _build_live_job(
                options,
                _prepare_job_input(options.job, replay.stream, settings),
                output,
                settings,
            )
        )


def _read(options: Namespace) -> None:
    """Show or store what one of a live job's outputs holds now."""
    settings = _load_settings(options)
    output = _require_folder(build_session(), settings.output_dir, "output")
    # The job is only built, never started, so it needs no input.
    stream = (
        feed.follow_lines(output)
        if options.job in _FEED_JOBS
        else feed.follow_records(output)
    )
    job = _build_live_job(options, stream, output, settings)
    if options.table not in job.outputs:
        raise SettingsError(
            f"the job {options.job} writes {', '.join(x for x in job.outputs if '/' not in x)}"
        )
    _save_or_show(job.read(options.table), options)


def _dashboard(options: Namespace) -> None:
    """Answer one of the dashboard's row-level queries from the result tables that the main job writes."""
    _, store = _open_result_store(options)
    statistics = _result_table(store, STATISTICS_TABLE, options.since_millis)
    now_millis = _now_millis(options)
    snapshot = dashboard.get_latest_snapshot(_result_table(store, SESSIONS_TABLE))
    match options.view:
        case "overview":
            result = dashboard.build_node_overview(statistics, snapshot, now_millis)
        case "tree":
            result = dashboard.build_topology_tree(snapshot)
        case "rollup":
            result = dashboard.build_topology_rollup(snapshot)
        case "index":
            result = dashboard.build_dslam_index(statistics)
        case "events":
            result = dashboard.get_rate_change_events(statistics, now_millis)
        case "pivot":
            result = dashboard.pivot_bands(
                dashboard.get_rate_change_events(
                    statistics, now_millis, four_bands=True
                )
            )
        case "drilldown":
            result = dashboard.get_rate_history_by_id(
                statistics, options.dslam_id, now_millis
            )
        case "freshness":
            result = dashboard.compute_data_freshness(statistics, now_millis)
    _save_or_show(result, options)


def _report(options: Namespace) -> None:
    """Print one of the dashboard's JSON documents from the result tables that the main job writes."""
    _, store = _open_result_store(options)
    table = SESSIONS_TABLE if options.page == "sessions" else STATISTICS_TABLE
    rows = _result_table(store, table, options.since_millis)
    now_millis = _now_millis(options)
    if options.save_parts:
        _build_report_lines(options, rows, now_millis).write.text(options.save_parts)
        return
    if options.page == "sessions":
        documents = reports.build_sessions_report(rows)
    elif options.page == "rate-changes":
        documents = reports.build_rate_change_report(rows, now_millis).orderBy(
            "hour_millis"
        )
    else:
        documents = reports.build_rate_history_report(rows, options.dslam, now_millis)

    if options.save:
        documents.select("report").write.text(options.save)
    else:
        for (document,) in documents.select("report").toLocalIterator():
            print(document)


def _build_report_lines(
    options: Namespace, rows: DataFrame, now_millis: int
) -> DataFrame:
    if options.page == "sessions":
        return reports.build_sessions_report_lines(rows)
    if options.page == "rate-changes":
        return reports.build_rate_change_report_lines(rows, now_millis)
    return reports.build_rate_history_report_lines(rows, options.dslam, now_millis)


def _list(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{query.topic:<13}{name:<29}{query.summary}")


def _query(options: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and show or store its result."""
    run = QUERIES[options.name].run
    given = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name) is not None
    }
    if options.settings:
        given["settings"] = _load_settings(options)
    if unknown := given.keys() - inspect.signature(run).parameters.keys():
        raise SettingsError(
            f"{options.name} does not take {', '.join(sorted(unknown))}"
        )
    _save_or_show(run(build_session(), options.data_dir, **given), options)


def _ingest(options: Namespace) -> None:
    """Parse recorded text files into a typed table and a quarantine."""
    spark = build_session()
    lines = feed.read_archive(_require_folder(spark, options.archive, "archive"))
    print(files.ingest_lines(lines, Folder(spark, options.output)).folder.path)


def _scan(options: Namespace) -> None:
    """Tell what each recorded text file holds: usable lines, time range and disorder."""
    archive = feed.read_archive(
        _require_folder(build_session(), options.archive, "archive")
    )
    _save_or_show(scan_archive(archive, _load_settings(options).time_format), options)


def _slice(options: Namespace) -> None:
    """Cut recorded text files into time slices."""
    spark = build_session()
    archive = feed.read_archive(_require_folder(spark, options.archive, "archive"))
    time_format = _load_settings(options).time_format
    print(
        files.slice_archive(
            archive, Folder(spark, options.output), options.seconds, time_format
        ).folder.path
    )


def _export(options: Namespace) -> None:
    """Write a Parquet table of records as text files in the wire format."""
    spark = build_session()
    records = read_folder(
        spark,
        _require_folder(spark, options.records, "records"),
        schemas.RECORDS_SCHEMA,
    )
    print(files.export_records(records, Folder(spark, options.output)).folder.path)


def _tables(options: Namespace) -> None:
    """Create, load, describe or drop the two result tables, or purge old session snapshots from them."""
    output, store = _open_result_store(options)
    spark = output.spark
    match options.action:
        case "create":
            store.create()
        case "drop":
            store.drop()
        case "purge":
            maintenance.purge_old_snapshots(store)
        case "describe":
            maintenance.describe_result_tables(store).orderBy(
                "table_name", "bras"
            ).show(truncate=False)
        case "load":
            data_dir = _require_folder(spark, options.data_dir, "data").path
            sources = {
                STATISTICS_TABLE: "stats_history",
                SESSIONS_TABLE: "session_counts",
            }
            contents = {
                table: read_table(spark, data_dir, name)
                for table, name in sources.items()
            }
            maintenance.load_result_tables(store, contents, output / "refused")


def _compact(options: Namespace) -> None:
    """Condense the statistics table into the table "hourly" in the output folder."""
    output, store = _open_result_store(options)
    # An hour is replaced as a whole, so it has to be read from its beginning.
    since_millis = (
        options.since_millis and options.since_millis // HOUR_MILLIS * HOUR_MILLIS
    )
    statistics = _result_table(store, STATISTICS_TABLE, since_millis)
    _save_or_show(
        maintenance.compact_statistics(statistics, output / "hourly"), options
    )


def _merge(options: Namespace) -> None:
    """Bring a stored table of open sessions up to date with a Parquet table of newer records."""
    spark = build_session()
    records = read_folder(
        spark,
        _require_folder(spark, options.records, "records"),
        schemas.RECORDS_SCHEMA,
    )
    state = SnapshotTable(Folder(spark, options.state), schemas.OPEN_SESSIONS_SCHEMA)
    if options.start_from and not state.current():
        state.replace(
            read_folder(
                spark,
                _require_folder(spark, options.start_from, "sessions"),
                schemas.OPEN_SESSIONS_SCHEMA,
            )
        )
    maintenance.merge_session_state(state, records, _load_settings(options)).groupBy(
        "origin"
    ).count().show()


def _backfill(options: Namespace) -> None:
    """Recompute statistics from recorded text files into the statistics table that the main job writes."""
    output, store = _open_result_store(options)
    archive = feed.read_archive(
        _require_folder(output.spark, options.archive, "archive")
    )
    maintenance.backfill_statistics(
        store, archive, output / "refused" / "backfill", _load_settings(options)
    )


def _score(options: Namespace) -> None:
    """Score a Parquet table of statistics with a saved fault model."""
    spark = build_session()
    statistics = read_folder(
        spark,
        _require_folder(spark, options.statistics, "statistics"),
        schemas.STATISTICS_SCHEMA,
    )
    scored = FaultModel.load(spark, options.model).score(
        build_fault_features(statistics, _load_settings(options))
    )
    _save_or_show(scored.select(*schemas.ELEMENT_INTERVAL_KEYS, "score"), options)


def _prepare_live_run(options: Namespace) -> tuple[Settings, Folder, Folder]:
    settings = _load_settings(
        options, feed_jobs.CONSOLE_SETTINGS if options.job == "console" else DEFAULTS
    )
    spark = build_session()
    if options.job == "mask":
        _require_folder(spark, options.masks, "masks")
    return (
        settings,
        _require_folder(spark, settings.input_dir, "input"),
        _require_folder(spark, settings.output_dir, "output"),
    )


def _prepare_job_input(job: str, lines: DataFrame, settings: Settings) -> DataFrame:
    return (
        lines
        if job in _FEED_JOBS
        else parsing.parse_typed_records(lines, settings.time_format)
    )


def _build_live_job(
    options: Namespace,
    stream: DataFrame,
    output: Folder,
    settings: Settings,
    ticks: DataFrame | None = None,
) -> LiveJob:
    """The chosen job, given a result store, maintenance lists and a clock if it takes them."""
    build = _LIVE_JOBS[options.job]
    accepted = inspect.signature(build).parameters
    extras = {}
    if "store" in accepted:
        extras["store"] = open_store(output, settings)
    if "read_masks" in accepted:
        extras["read_masks"] = lambda: read_masks(Folder(output.spark, options.masks))
    if "ticks" in accepted:
        extras["ticks"] = ticks
    return build(stream, folder=output, settings=settings, **extras)


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.save(options.save, options.format)
    else:
        result.show(truncate=False)


def _load_settings(options: Namespace, defaults: Settings = DEFAULTS) -> Settings:
    settings = defaults.updated_from(options.settings) if options.settings else defaults
    given = {
        name: getattr(options, name, None)
        for name in ("input_dir", "output_dir", "time_format")
    }
    return replace(settings, **{name: value for name, value in given.items() if value})


def _now_millis(options: Namespace) -> int:
    return (
        time.time_ns() // 1_000_000
        if options.now_millis is None
        else options.now_millis
    )


def _open_result_store(options: Namespace) -> tuple[Folder, ResultStore]:
    settings = _load_settings(options)
    output = _require_folder(build_session(), settings.output_dir, "output")
    return output, open_store(output, settings)


def _result_table(
    store: ResultStore, table: str, since_millis: int | None = None
) -> DataFrame:
    if not store.exists(table):
        raise SettingsError(f"the table {table} does not exist yet")
    return store.read(table, since_millis)


def _require_folder(spark: SparkSession, path: str | None, role: str) -> Folder:
    if not path:
        raise SettingsError(f"no {role} folder is given")
    folder = Folder(spark, path)
    if not folder.exists():
        raise SettingsError(f"the {role} folder {path} does not exist")
    return folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linepulse", description="Analytics for broadband accounting records."
    )
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="a properties file like conf/linepulse.properties",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *positional: str, delivers: bool = False
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        if delivers:
            added.add_argument(
                "--save",
                metavar="FOLDER",
                help="write the whole result to this new folder",
            )
            added.add_argument(
                "--format", default="parquet", choices=["parquet", "orc", "json", "csv"]
            )
        return added

    follow = command(_follow)
    replay = command(_replay)
    for each in (follow, replay):
        each.formatter_class = argparse.RawDescriptionHelpFormatter
        each.epilog = "\n".join(
            f"{name:<21}{job.__doc__.splitlines()[0]}"
            for name, job in _LIVE_JOBS.items()
        )
        each.add_argument(
            "job", choices=_LIVE_JOBS, metavar="job", help="one of those below"
        )
        each.add_argument(
            "input_dir", nargs="?", help="instead of the setting inputDirectory"
        )
        each.add_argument(
            "--masks",
            metavar="PATH",
            help="for the job mask: a Parquet table or a text file of lists",
        )
    replay.add_argument(
        "--batches",
        type=int,
        help="cut the recordings into this many stretches of equal size",
    )
    follow.add_argument(
        "--once",
        action="store_true",
        help="stop when the files that are there are done",
    )
    follow.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this size",
    )
    follow.add_argument(
        "--text",
        action="store_true",
        help="run a job for Parquet records on the text feed",
    )
    follow.add_argument(
        "--captured",
        action="store_true",
        help="the lines carry their own arrival and file name",
    )

    read = command(_read, delivers=True)
    read.add_argument("job", choices=_LIVE_JOBS, metavar="job")
    read.add_argument("table")

    views = command(_dashboard, delivers=True)
    views.add_argument("view", choices=_DASHBOARD_VIEWS)
    views.add_argument(
        "--dslam-id",
        type=int,
        default=0,
        help="the access node to drill down to, from the view index",
    )

    report = command(_report)
    report.add_argument("page", choices=["sessions", "rate-changes", "rate-history"])
    report.add_argument(
        "--dslam",
        default=dashboard.DEFAULT_DSLAM,
        help="the access node of the page rate-history",
    )
    target = report.add_mutually_exclusive_group()
    target.add_argument(
        "--save", metavar="FOLDER", help="write the documents to this new folder"
    )
    target.add_argument(
        "--save-parts",
        metavar="FOLDER",
        help="write them in parallel, as files to join in name order",
    )

    tables = command(_tables)
    tables.add_argument(
        "action", choices=["create", "load", "describe", "purge", "drop"]
    )
    tables.add_argument("--data-dir", help="the folder of tables to load from")

    compact = command(_compact, delivers=True)
    for each in (report, views):
        each.add_argument(
            "--now-millis",
            type=int,
            help="the time from which ages count, instead of the wall clock",
        )
    for each in (report, views, compact):
        each.add_argument(
            "--since-millis", type=int, help="read only the rows after this time"
        )
    backfill = command(_backfill, "archive")
    for each in (follow, replay, read, views, report, tables, compact, backfill):
        each.add_argument(
            "output_dir", nargs="?", help="instead of the setting outputDirectory"
        )

    command(_list)
    query = command(_query, delivers=True)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    for name, convert in _QUERY_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=convert)

    command(_ingest, "archive", "output")
    scan = command(_scan, "archive", delivers=True)
    slices = command(_slice, "archive", "output")
    slices.add_argument("seconds", nargs="?", type=int, default=files.SLICE_SECONDS)
    for each in (scan, slices, replay, backfill):
        each.add_argument(
            "--time-format",
            help="a Spark datetime pattern, instead of the setting dateFormat",
        )
    command(_export, "records", "output")
    merge = command(_merge, "records", "state")
    merge.add_argument(
        "--start-from",
        metavar="TABLE",
        help="the open sessions to begin with while state is empty",
    )
    command(_score, "model", "statistics", delivers=True)
    return parser
