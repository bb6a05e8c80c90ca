"""Schemas and a reader for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse import schemas

TABLES = {
    "cdr_records": schemas.RECORDS_SCHEMA,
    "cdr_lines": schemas.FEED_LINES_SCHEMA,
    "delayed_feed": schemas.DELAYED_LINES_SCHEMA,
    "cdr_archive": schemas.ARCHIVE_LINES_SCHEMA,
    "saved_sessions": schemas.OPEN_SESSIONS_SCHEMA,
    "stats_history": schemas.STATISTICS_SCHEMA,
    "session_counts": schemas.SESSION_COUNTS_SCHEMA,
    "fault_tickets": schemas.FAULT_TICKETS_SCHEMA,
    "line_activity": schemas.LINE_ACTIVITY_SCHEMA,
    "ip_lookups": schemas.IP_LOOKUPS_SCHEMA,
    "element_masks": schemas.ELEMENT_MASKS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a directory, with its declared schema.

    An explicit schema skips inference from the Parquet footers and makes Spark read timezone-naive timestamps as UTC.
    """
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
