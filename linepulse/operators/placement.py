"""Assign records to access nodes and time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linepulse.functions.clock import interval_end
from linepulse.functions.records import dslam_name
from linepulse.functions.values import all_not_null
from linepulse.settings import DEFAULTS, Settings

DSLAM_SOURCE_FIELDS = ["session_id", "bras", "nas_port"]


def resolve_dslam(records: DataFrame) -> DataFrame:
    """Add the access node name as ``dslam``, dropping records with a null in ``DSLAM_SOURCE_FIELDS``."""
    return records.filter(all_not_null(*DSLAM_SOURCE_FIELDS)).withColumn(
        "dslam", dslam_name(col("nas_port"))
    )


def assign_intervals(
    records: DataFrame, settings: Settings = DEFAULTS, clock: str = "arrived_at"
) -> DataFrame:
    """Add ``time_millis``, the end of the tumbling interval containing the timestamp in column ``clock``."""
    return records.withColumn(
        "time_millis", interval_end(clock, settings.interval_millis)
    )


def assign_dslam_and_interval(
    records: DataFrame, settings: Settings = DEFAULTS, clock: str = "arrived_at"
) -> DataFrame:
    """Add ``dslam`` and ``time_millis`` to prepare records for the health, anomaly and session operators."""
    return assign_intervals(resolve_dslam(records), settings, clock)
