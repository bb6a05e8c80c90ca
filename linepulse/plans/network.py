"""Queries that profile the access network and its accounting servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.jobs import maintenance
from linepulse.operators import copies, network
from linepulse.plans import shared_sql as sql
from linepulse.settings import DEFAULTS, Settings
from linepulse.sources.scratch import create_scratch_folder
from linepulse.sources.tables import read_table


def topology_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the access nodes found in the records, with their port layout, size and first and last seen times."""
    return network.build_topology_inventory(read_table(spark, data_dir, "cdr_records"))


TOPOLOGY_INVENTORY_SQL = f"""
    SELECT bras, dslam, vlan::INT AS vlan, count(*) AS records,
        count(*) FILTER (contains(session_id, 'atm')) AS atm_records,
        count(DISTINCT nas_port) AS ports, count(DISTINCT phone) AS subscribers,
        {sql.to_epoch_millis("min(arrived_at)")} AS first_millis, {sql.to_epoch_millis("max(arrived_at)")} AS last_millis
    FROM ({sql.RECORDS_WITH_DSLAM}) GROUP BY ALL
"""


def late_record_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile arrival delays per accounting server, for tuning the lateness threshold."""
    return network.profile_late_records(
        read_table(spark, data_dir, "cdr_records"), settings
    )


LATE_RECORD_PROFILE_SQL = f"""
    SELECT last_server, count(*) AS records, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER ({sql.interval_end("arrived_at")} <> {sql.interval_end("last_update")}) AS shifted,
        count(*) FILTER (delay > 600000) AS very_late,
        {sql.percentile("delay", 50)} AS p50_delay, {sql.percentile("delay", 99)} AS p99_delay, max(delay) AS max_delay
    FROM (SELECT *, {sql.to_epoch_millis("arrived_at")} - {sql.to_epoch_millis("last_update")} AS delay FROM cdr_records)
    WHERE last_update IS NOT NULL GROUP BY last_server
"""


def resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each access server's hourly share of retransmitted records, which inflate its rates."""
    return copies.profile_duplicates(read_table(spark, data_dir, "cdr_records"))


RESEND_PROFILE_SQL = f"""
    SELECT {sql.interval_end("arrived_at", 3_600_000)} - 3600000 AS hour_millis, bras, count(*) AS records,
        count(*) FILTER (resent) AS resent_records, resent_records / records AS resent_share
    FROM ({sql.RECORDS_WITH_DUPLICATE_FLAG}) WHERE bras IS NOT NULL GROUP BY hour_millis, bras
"""


def server_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accounting server's hourly share of records per access server, to identify failovers."""
    return network.compute_server_load_share(read_table(spark, data_dir, "cdr_records"))


SERVER_LOAD_SHARE_SQL = f"""
    WITH shares AS (
        SELECT *, records / sum(records) OVER (PARTITION BY hour_millis, bras) AS share
        FROM (SELECT {sql.interval_end("arrived_at", 3_600_000)} - 3600000 AS hour_millis, bras, last_server,
                  count(*) AS records
              FROM cdr_records WHERE bras IS NOT NULL AND last_server IS NOT NULL GROUP BY ALL)
    )
    SELECT *, (SELECT max(if(p.last_server = s.last_server, p.share, 0)) FROM shares p
               WHERE p.bras = s.bras AND p.hour_millis = s.hour_millis - 3600000) AS previous_share
    FROM shares s
"""


def termination_cause_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count stops and short stops by access server, accounting server and cause, with all subtotals."""
    return network.build_termination_cause_cube(
        read_table(spark, data_dir, "cdr_records"), settings
    )


TERMINATION_CAUSE_CUBE_SQL = """
    SELECT grouping(bras, last_server, cause)::INT AS rolled, bras, last_server, cause, count(*) AS stops,
        count(*) FILTER (duration < 5) AS short_stops
    FROM (SELECT *, coalesce(nullif(termination_cause, ''), 'none') AS cause FROM cdr_records WHERE state = 'C')
    GROUP BY CUBE (bras, last_server, cause) HAVING count(*) > 0
"""


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriber lines per day at each network tier from stored sketches."""
    records = read_table(spark, data_dir, "cdr_records")
    sketches = maintenance.store_subscriber_sketches(
        records, create_scratch_folder(spark, "sketches")
    )
    return network.estimate_distinct_subscribers(sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session duration quantiles, for tuning the short-stop threshold."""
    return network.estimate_duration_quantiles(
        read_table(spark, data_dir, "cdr_records")
    )
