"""Subscriber IP address leases, point-in-time lookups and conflict detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_micros,
    unix_millis,
    when,
)

from linepulse.functions.clock import integer_divide, to_millis
from linepulse.functions.records import is_active
from linepulse.functions.values import all_not_null
from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.sources.scratch import materialize

# Values of user_ip before an address is assigned.
_PLACEHOLDER_IPS = ["", "0.0.0.0"]
_RANKS_PER_BLOCK = 32


def _has_ip_address() -> Column:
    return all_not_null("user_ip") & ~col("user_ip").isin(_PLACEHOLDER_IPS)


def _filter_records_with_ip(records: DataFrame) -> DataFrame:
    return records.filter(all_not_null("session_id", "last_update") & _has_ip_address())


def resolve_ip_lookups(lookups: DataFrame, records: DataFrame) -> DataFrame:
    """As-of join each lookup to the latest record for its IP address at or before the lookup time.

    Lookups and records are sorted into one timeline per address, so each lookup matches at most one record.
    """
    is_valid_lookup = _has_ip_address() & all_not_null("seen_at")
    lookup_events = lookups.filter(is_valid_lookup).select(
        "user_ip",
        unix_micros("seen_at").alias("micros"),
        lit(True).alias("asks"),
        col("lookup_id").alias("id"),
    )
    record_events = _filter_records_with_ip(records).select(
        "user_ip",
        unix_micros("last_update").alias("micros"),
        lit(False).alias("asks"),
        col("record_id").alias("id"),
        (~is_active()).alias("released"),
        "session_id",
        "phone",
    )
    timeline = record_events.unionByName(lookup_events, allowMissingColumns=True)
    record_struct = when(
        ~col("asks"), struct("micros", "released", "id", "session_id", "phone")
    )
    lookup_results = (
        SkewAwareWindow(timeline, ["user_ip"], ["micros", "asks", "id"])
        .scan(timeline, evidence=PrecedingAggregate.greatest(record_struct))
        .filter("asks")
        .select(col("id").alias("lookup_id"), "evidence")
        .unionByName(
            lookups.filter(~is_valid_lookup).select("lookup_id"),
            allowMissingColumns=True,
        )
    )
    evidence = col("evidence")
    return lookup_results.select(
        "lookup_id",
        when(evidence.isNull(), "unknown")
        .when(evidence["released"], "released")
        .otherwise("held")
        .alias("status"),
        "evidence.session_id",
        "evidence.phone",
        to_millis(evidence["micros"]).alias("evidence_millis"),
    )


def get_ip_leases(records: DataFrame) -> DataFrame:
    """Return the first and last time each session reported each IP address."""
    millis = unix_millis("last_update")
    return (
        _filter_records_with_ip(records)
        .groupBy("user_ip", "session_id")
        .agg(F.min(millis).alias("from_millis"), F.max(millis).alias("until_millis"))
    )


def find_ip_conflicts(records: DataFrame) -> DataFrame:
    """Return session pairs with overlapping leases on the same IP address, and the time range of the overlap.

    When an address's leases are ranked by start time, those starting during a given lease form a contiguous range
    of ranks after its own. A range join bucketed by rank fetches only that range, so the cost scales with the
    number of conflicts, and an address reassigned a million times without overlap produces no pairs.
    """
    ranked_leases = materialize(_rank_ip_leases(records), "holdings")
    blocks = sequence(
        integer_divide(col("rank") + 1, _RANKS_PER_BLOCK),
        integer_divide(col("reach"), _RANKS_PER_BLOCK),
    )
    earlier_leases = ranked_leases.filter(col("reach") > col("rank")).select(
        "user_ip", explode(blocks).alias("block"), struct("*").alias("first")
    )
    later_leases = ranked_leases.select(
        "user_ip",
        integer_divide(col("rank"), _RANKS_PER_BLOCK).alias("block"),
        struct("*").alias("second"),
    )
    return (
        earlier_leases.join(later_leases, ["user_ip", "block"])
        .filter(col("second.rank").between(col("first.rank") + 1, col("first.reach")))
        .select(
            "user_ip",
            least("first.session_id", "second.session_id").alias("session_a"),
            greatest("first.session_id", "second.session_id").alias("session_b"),
            col("second.from_millis"),
            least("first.until_millis", "second.until_millis").alias("until_millis"),
        )
    )


def _rank_ip_leases(records: DataFrame) -> DataFrame:
    """Return leases of nonzero duration with their ``rank`` and ``reach``, the last rank to start before they end."""
    leases = get_ip_leases(records).filter(col("from_millis") < col("until_millis"))
    boundaries = array(
        struct(col("from_millis").alias("millis"), lit(1).alias("begins")),
        struct(col("until_millis").alias("millis"), lit(0).alias("begins")),
    )
    sample_source = _filter_records_with_ip(records).withColumns(
        {"millis": unix_millis("last_update"), "begins": lit(1)}
    )
    return (
        SkewAwareWindow(sample_source, ["user_ip"], ["millis", "begins", "session_id"])
        .scan(
            leases.select("*", inline(boundaries)),
            begun=PrecedingAggregate.total("begins"),
        )
        .groupBy(*leases.columns)
        .agg((F.min("begun") + 1).alias("rank"), F.max("begun").alias("reach"))
    )
