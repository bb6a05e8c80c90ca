"""Table maintenance jobs. Each runs on a stored copy of its table and returns the resulting contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linepulse.jobs import maintenance
from linepulse.plans import shared_sql as sql
from linepulse.schemas import (
    ELEMENT_INTERVAL_KEYS,
    METRIC_COLUMNS,
    OPEN_SESSIONS_SCHEMA,
)
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.scratch import create_scratch_folder
from linepulse.sources.sinks import SnapshotTable
from linepulse.sources.stores import (
    SESSIONS_TABLE,
    STATISTICS_TABLE,
    FolderStore,
    open_store,
)
from linepulse.sources.tables import read_table


def result_tables_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create and load the two result tables in the configured store, and return a summary of their contents."""
    folder = create_scratch_folder(spark, "results")
    store = open_store(folder, settings)
    source_tables = {
        STATISTICS_TABLE: read_table(spark, data_dir, "stats_history"),
        SESSIONS_TABLE: read_table(spark, data_dir, "session_counts"),
    }
    maintenance.load_result_tables(store, source_tables, folder / "quarantine")
    return maintenance.describe_result_tables(store)


RESULT_TABLES_LOAD_SQL = f"""
    SELECT table_name, bras, count(*) AS row_count, count(*) FILTER (incomplete) AS incomplete_rows,
        count(DISTINCT dslam) AS dslams, min(time_millis) AS first_millis, max(time_millis) AS last_millis
    FROM (
        SELECT 'cdrstats' AS table_name, time_millis, bras, dslam, {" + ".join(METRIC_COLUMNS)} IS NULL AS incomplete
        FROM stats_history WHERE {" AND ".join(f"isfinite({name}) IS NOT FALSE" for name in METRIC_COLUMNS)}
        UNION ALL SELECT 'sessions', time_millis, bras, dslam, sessions IS NULL FROM session_counts
    )
    WHERE length(bras) <= 20 AND length(dslam) <= 40 GROUP BY ALL
"""


def sessions_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge outdated snapshots from the sessions table and return the remaining rows."""
    store = FolderStore(create_scratch_folder(spark, "results"))
    store.replace(SESSIONS_TABLE, read_table(spark, data_dir, "session_counts"))
    return maintenance.purge_old_snapshots(store)


SESSIONS_RETENTION_SQL = (
    "SELECT * FROM session_counts QUALIFY time_millis = max(time_millis) OVER ()"
)


def session_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored records into the saved open sessions and return the updated state."""
    state = SnapshotTable(create_scratch_folder(spark, "state"), OPEN_SESSIONS_SCHEMA)
    state.replace(read_table(spark, data_dir, "saved_sessions"))
    return maintenance.merge_session_state(
        state, read_table(spark, data_dir, "cdr_records")
    )


SESSION_STATE_MERGE_SQL = f"""
    SELECT *, 'kept' AS origin FROM saved_sessions WHERE session_id NOT IN (SELECT session_id FROM ({sql.RECORDS_WITH_DSLAM}))
    UNION ALL
    SELECT *, if(session_id IN (SELECT session_id FROM saved_sessions), 'updated', 'inserted')
    FROM ({sql.select_open_sessions(sql.RECORDS_WITH_DSLAM)})
"""


def stats_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the statistics history from the archive and return it with recomputed rows flagged."""
    folder = create_scratch_folder(spark, "backfill")
    store = FolderStore(folder)
    store.replace(STATISTICS_TABLE, read_table(spark, data_dir, "stats_history"))
    backfilled = maintenance.backfill_statistics(
        store, read_table(spark, data_dir, "cdr_archive"), folder / "quarantine"
    )
    recomputed = backfilled.select(
        *ELEMENT_INTERVAL_KEYS, lit(True).alias("recomputed")
    )
    return (
        store.read(STATISTICS_TABLE)
        .join(recomputed, ELEMENT_INTERVAL_KEYS, "left")
        .fillna(False, "recomputed")
    )


STATS_BACKFILL_MERGE_SQL = sql.select_backfilled_statistics("FROM stats_history")


def stats_hourly_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the statistics history into a stored hourly table, for queries over long time ranges."""
    return maintenance.compact_statistics(
        read_table(spark, data_dir, "stats_history"),
        create_scratch_folder(spark, "hourly"),
    )


STATS_HOURLY_COMPACTION_SQL = f"""
    SELECT {sql.HOUR_OF_INTERVAL} AS hour_millis, bras, dslam, count(*) AS intervals, avg(rate) AS mean_rate,
        max(rate) AS peak_rate, min(starts) AS min_start_ratio, max(short_stops) AS max_short_stop_ratio
    FROM (SELECT time_millis, bras, dslam, max({sql.finite_or_null("cdr_rate")}) AS rate,
              min({sql.finite_or_null("start_ratio")}) AS starts, max({sql.finite_or_null("short_stop_ratio")}) AS short_stops
          FROM stats_history GROUP BY ALL)
    GROUP BY ALL
"""
