"""Table maintenance jobs. Writes are idempotent and atomic per table, or per daily partition for history tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, unix_date

from linepulse.functions.clock import DAY_MILLIS
from linepulse.functions.values import all_not_null
from linepulse.operators import baselines, health, network, sessions
from linepulse.operators.archive import parse_timed_lines
from linepulse.operators.placement import assign_intervals, assign_dslam_and_interval
from linepulse.session import run_concurrently
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.folders import Folder
from linepulse.sources.history import History
from linepulse.sources.scratch import materialize
from linepulse.sources.sinks import SnapshotTable
from linepulse.sources.stores import (
    RESULT_TABLES,
    SESSIONS_TABLE,
    ResultStore,
    RowValidation,
    get_valid_rows,
    get_rejected_rows,
)


def load_result_tables(
    store: ResultStore, dfs_by_table: Mapping[str, DataFrame], quarantine: Folder
) -> None:
    """Create missing result tables and overwrite the given ones. Invalid rows are quarantined, never truncated."""

    def load_table(table: str) -> None:
        validation = RowValidation(dfs_by_table[table])

        def quarantine_rejected_rows() -> None:
            rejected_df = validation.refused()
            SnapshotTable(quarantine / table, rejected_df.schema).replace(rejected_df)

        store.replace(table, validation.fitting, before_commit=quarantine_rejected_rows)

    store.create()
    run_concurrently(
        quarantine.spark, *(partial(load_table, table) for table in dfs_by_table)
    )


def describe_result_tables(store: ResultStore) -> DataFrame:
    """Summarize each result table's row counts, DSLAM count and time range per access server (BRAS)."""

    def describe_table(table: str) -> DataFrame:
        df = store.read(table)
        return df.groupBy(lit(table).alias("table_name"), "bras").agg(
            count("*").alias("row_count"),
            count_if(~all_not_null(*df.columns)).alias("incomplete_rows"),
            count_distinct("dslam").alias("dslams"),
            F.min("time_millis").alias("first_millis"),
            F.max("time_millis").alias("last_millis"),
        )

    return reduce(DataFrame.union, map(describe_table, RESULT_TABLES))


def purge_old_snapshots(store: ResultStore) -> DataFrame:
    """Delete all but the latest snapshot from the sessions table and return that snapshot."""
    [(latest_millis,)] = store.read(SESSIONS_TABLE).agg(F.max("time_millis")).collect()
    if latest_millis is not None:
        store.delete_sessions_before(latest_millis)
    return store.read(SESSIONS_TABLE)


def merge_session_state(
    state: SnapshotTable, records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge newer records into the open-session state table and return it with each row's ``origin``."""
    return state.replace(
        sessions.upsert_sessions(
            state.read(), assign_dslam_and_interval(records, settings)
        )
    )


def backfill_statistics(
    store: ResultStore,
    archive: DataFrame,
    quarantine: Folder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute statistics from archived lines by event time, upsert them into the store and return them.

    Invalid lines go to ``quarantine/lines``, and rows that violate the store's constraints to ``quarantine/rows``.
    """
    parsed_df = parse_timed_lines(archive, settings.time_format)
    invalid_df = parsed_df.filter(all_not_null("reason")).select(
        *archive.columns, "reason"
    )
    SnapshotTable(quarantine / "lines", invalid_df.schema).replace(invalid_df)
    records = assign_intervals(
        parsed_df.filter(col("reason").isNull()), settings, clock="recorded_at"
    )
    statistics = materialize(
        health.compute_health_metrics(
            health.count_records(records, settings), settings
        ),
        "backfill",
    )
    if store.limits_width:
        rejected_df = get_rejected_rows(statistics)
        statistics = get_valid_rows(statistics)
        SnapshotTable(quarantine / "rows", rejected_df.schema).replace(rejected_df)
    store.create()
    store.upsert_statistics(statistics)
    return statistics


def compact_statistics(statistics: DataFrame, output: Folder) -> DataFrame:
    """Aggregate ``statistics`` by hour, overwrite those hours in the hourly table and return the full table."""
    hourly_df = baselines.aggregate_hourly_statistics(statistics)
    table = History(output, hourly_df.schema, col("hour_millis"))
    table.upsert(hourly_df, ["hour_millis"])
    return table.read()


def store_subscriber_sketches(records: DataFrame, output: Folder) -> DataFrame:
    """Write daily subscriber sketches per element, overwriting the days in ``records``, and return the full table."""
    sketches = network.build_subscriber_sketches(records)
    table = History(
        output, sketches.schema, unix_date("arrival_date").cast("bigint") * DAY_MILLIS
    )
    table.upsert(sketches, ["arrival_date"])
    return table.read()
