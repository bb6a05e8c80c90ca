"""Detect and remove duplicate records resent by an access server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    octet_length,
    sha1,
    unhex,
    unix_micros,
    unix_millis,
    when,
)

from linepulse.functions.clock import HOUR_MILLIS, floor_to_multiple
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.schemas import TIME_FIELDS, WIRE_FIELDS

# An identical record that arrives after a longer gap than this is treated as a new record.
DEDUP_WINDOW_SECONDS = 3600


def flag_duplicates(
    records: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Add ``resent``, which is true if a record equal in all 14 fields arrived at most ``window_seconds`` earlier.

    Every occurrence extends the deduplication window, flagged or not. Heavily duplicated records are split across
    tasks to avoid skew.
    """
    with_arrival = records.withColumn("_arrival", unix_micros("arrived_at"))
    gap_micros = col("_arrival") - col("_previous")
    return (
        SkewAwareWindow(with_arrival, WIRE_FIELDS, ["_arrival", "record_id"])
        .scan(with_arrival, _previous=PrecedingAggregate.greatest("_arrival"))
        .select(
            *records.columns,
            (gap_micros <= window_seconds * 1_000_000).eqNullSafe(True).alias("resent"),
        )
    )


def record_fingerprint() -> Column:
    """Return a SHA-1 digest of all 14 record fields, for use as a deduplication key."""
    fields = (
        (unix_micros(name) if name in TIME_FIELDS else col(name)).cast("string")
        for name in WIRE_FIELDS
    )
    length_prefixed = (
        coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
        for text in fields
    )
    return unhex(sha1(concat(*length_prefixed))).alias("fingerprint")


def deduplicate_records(
    records: DataFrame,
    seen_records: DataFrame,
    window_seconds: int = DEDUP_WINDOW_SECONDS,
    fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Drop records that arrive within ``window_seconds`` after an identical one in ``records`` or ``seen_records``.

    ``seen_records`` has the ``fingerprint``, ``arrived_at`` and ``record_id`` of previously seen records. One marked
    ``settled`` can no longer be retracted, so it also suppresses duplicates that arrived up to ``window_seconds``
    before it. ``fingerprints`` has the same three columns for ``records``. If given, it is sampled instead of
    ``records`` to detect hot keys.
    """
    window_micros = window_seconds * 1_000_000
    arrival_micros = unix_micros("arrived_at")
    is_settled = col("settled")
    order_cols = {"_from": arrival_micros, "_known": lit(False)}
    fingerprinted = records.withColumns(
        {"fingerprint": record_fingerprint()} | order_cols
    )
    sample_source = (
        fingerprinted if fingerprints is None else fingerprints.withColumns(order_cols)
    )
    history = seen_records.select(
        "fingerprint",
        "arrived_at",
        when(is_settled, arrival_micros - window_micros)
        .otherwise(arrival_micros)
        .alias("_from"),
        when(~is_settled, col("record_id")).alias("record_id"),
        lit(True).alias("_known"),
    )
    return (
        SkewAwareWindow(
            sample_source, ["fingerprint"], ["_from", "record_id", "_known"]
        )
        .scan(
            fingerprinted.unionByName(history, allowMissingColumns=True),
            _previous=PrecedingAggregate.greatest(arrival_micros),
        )
        .filter(
            ~col("_known")
            & ~(arrival_micros - col("_previous") <= window_micros).eqNullSafe(True)
        )
        .select(*records.columns)
    )


def profile_duplicates(
    records: DataFrame, window_seconds: int = DEDUP_WINDOW_SECONDS
) -> DataFrame:
    """Compute the record count, duplicate count and duplicate rate per access server and arrival hour."""
    arrival_hour = floor_to_multiple(unix_millis("arrived_at"), HOUR_MILLIS)
    return (
        flag_duplicates(records.filter(all_not_null("bras")), window_seconds)
        .groupBy(arrival_hour.alias("hour_millis"), "bras")
        .agg(count("*").alias("records"), count_if("resent").alias("resent_records"))
        .withColumn("resent_share", col("resent_records") / col("records"))
    )
