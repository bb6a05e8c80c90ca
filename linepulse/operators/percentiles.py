"""Exact percentiles for large groups.

Spark's built-in exact percentiles hold all distinct values of a group in one task's memory. A cumulative count
over a histogram avoids this and can be distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from linepulse.operators.ordering import PrecedingAggregate, SkewAwareWindow
from linepulse.sources.scratch import materialize


def build_cumulative_histogram(
    histogram: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Add cumulative counts for ``exact_percentile``, ignoring null values. Expects one row per key and value."""
    materialized = materialize(
        histogram.withColumn("_group", struct(key_col)), "histogram"
    )
    weight = when(col(value_col).isNotNull(), col(count_col))
    window = SkewAwareWindow(materialized, ["_group"], [value_col])
    cumulative = window.scan(
        materialized, _below=PrecedingAggregate.total(weight)
    ).withColumn("_reached", col("_below") + weight)
    group_sizes = materialized.groupBy("_group").agg(F.sum(weight).alias("_size"))
    return window.hot_keys.join(cumulative, group_sizes, "inner", spread_by=value_col)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least ``percent`` of counts at or below it."""
    return F.min(when(col("_reached") * 100 >= col("_size") * percent, col(value_col)))
