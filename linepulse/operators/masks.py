"""Maintenance masks: lists of VLANs, access servers and access nodes whose records are temporarily excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from linepulse.functions.records import vlan_of_dslam
from linepulse.functions.text import strip
from linepulse.functions.values import all_not_null
from linepulse.schemas import ELEMENT_KEYS

_MASK_KINDS = ("bras", "dslam", "vlan")


def flag_masked(records: DataFrame, masks: DataFrame) -> DataFrame:
    """Add a ``masked`` flag: whether a mask matched the record's VLAN, server or node at arrival time.

    Records must already have a resolved ``dslam``. Each list is applied as an existence join on its entry, so
    overlapping masks never duplicate a record. Spark broadcasts the lists only if their files are small.
    """

    def matches_mask(kind: str) -> Column:
        entries = _normalize_valid_masks(masks).filter(col("list_kind") == kind)
        return entries.filter(
            (col("name") == col(kind).outer())
            & _is_active_at(col("arrived_at").outer())
        ).exists()

    is_masked = matches_mask("bras") | matches_mask("dslam") | matches_mask("vlan")
    return (
        records.withColumn("vlan", vlan_of_dslam())
        .withColumn("masked", is_masked)
        .drop("vlan")
    )


def exclude_masked(records: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the records that match no mask. Records must already have a resolved ``dslam``."""
    return flag_masked(records, masks).filter(~col("masked")).drop("masked")


def faulty_masks(masks: DataFrame) -> DataFrame:
    """Return the masks that can never match, with a ``status`` of ``unknown_kind`` or ``unreadable``."""
    return masks.withColumn("status", _mask_error_reason()).filter(
        all_not_null("status")
    )


def audit_masks(records: DataFrame, masks: DataFrame) -> DataFrame:
    """Count the ``records`` and ``dslams`` each mask matches, and the ``sole_records`` that only it matches.

    ``status`` is the validation error, if any, otherwise ``unused``, ``redundant`` or ``effective``. Records must
    already have a resolved ``dslam``. Those with the same element and arrival time match the same masks, so they
    are pre-aggregated before the join.
    """
    group_keys = [*ELEMENT_KEYS, "arrived_at"]
    record_counts = (
        records.groupBy(*group_keys).count().withColumn("vlan", vlan_of_dslam())
    )
    join_keys = array(
        *(
            struct(lit(kind).alias("list_kind"), col(kind).alias("name"))
            for kind in _MASK_KINDS
        )
    )
    aggregates = {
        "records": F.sum("count"),
        "dslams": count_distinct("dslam"),
        "sole_records": F.sum(when(col("masks") == 1, col("count"))),
    }
    coverage = (
        record_counts.select(*group_keys, "count", inline(join_keys))
        .join(_normalize_valid_masks(masks), ["list_kind", "name"])
        .filter(_is_active_at(col("arrived_at")))
        .withColumn("masks", count("*").over(Window.partitionBy(*group_keys)))
        .groupBy("mask_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    usage = (
        when(col("records") == 0, "unused")
        .when(col("sole_records") == 0, "redundant")
        .otherwise("effective")
    )
    audited = masks.join(coverage, "mask_id", "left").fillna(0, list(aggregates))
    return audited.select(
        "mask_id", coalesce(_mask_error_reason(), usage).alias("status"), *aggregates
    )


def _mask_error_reason() -> Column:
    kind = col("list_kind")
    entry = strip(col("entry"))
    is_malformed = entry.isNull() | ((kind == "vlan") & ~entry.rlike(r"\A[0-9]+\z"))
    return when(kind.isNull() | ~kind.isin(*_MASK_KINDS), "unknown_kind").when(
        is_malformed, "unreadable"
    )


def _normalize_valid_masks(masks: DataFrame) -> DataFrame:
    """Return the valid masks, replacing ``entry`` with a ``name`` normalized to the format used in records."""
    entry = strip(col("entry"))
    name = when(
        col("list_kind") == "vlan", regexp_replace(entry, r"\A0+(?=.)", "")
    ).otherwise(entry)
    return (
        masks.filter(_mask_error_reason().isNull())
        .withColumn("name", name)
        .drop("entry")
    )


def _is_active_at(timestamp: Column) -> Column:
    return (col("listed_from") <= timestamp) & (
        col("listed_until").isNull() | (timestamp < col("listed_until"))
    )
