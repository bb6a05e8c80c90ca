"""Profiles of the access network and its accounting servers, computed directly from the records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from linepulse.functions.clock import (
    HOUR_MILLIS,
    floor_to_multiple,
    interval_end,
    utc_date,
)
from linepulse.functions.records import is_atm, is_short_stop, is_stop, vlan_of_dslam
from linepulse.functions.values import all_not_null
from linepulse.operators.parsing import NO_CAUSE
from linepulse.operators.percentiles import build_cumulative_histogram, exact_percentile
from linepulse.operators.placement import resolve_dslam
from linepulse.schemas import ELEMENT_KEYS
from linepulse.settings import DEFAULTS, Settings

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_DURATION_QUANTILES = {"p05": 0.05, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def rollup_tier() -> Column:
    """Return the aggregation level of a row in ``rollup("bras", "dslam")``."""
    return (
        when(grouping("bras") == 1, "global")
        .when(grouping("dslam") == 1, "bras")
        .otherwise("dslam")
    )


def build_topology_inventory(records: DataFrame) -> DataFrame:
    """List every observed access node with its port layout, exact port and line counts, and first/last seen times."""
    return (
        resolve_dslam(records)
        .groupBy(*ELEMENT_KEYS, "nas_port", "phone")
        .agg(
            count("*").alias("records"),
            count_if(is_atm()).alias("atm_records"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
        .groupBy(*ELEMENT_KEYS)
        .agg(
            vlan_of_dslam().cast("int").alias("vlan"),
            F.sum("records").alias("records"),
            F.sum("atm_records").alias("atm_records"),
            count_distinct("nas_port").alias("ports"),
            count_distinct("phone").alias("subscribers"),
            unix_millis(F.min("first")).alias("first_millis"),
            unix_millis(F.max("last")).alias("last_millis"),
        )
    )


def profile_late_records(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize record arrival delays per accounting server, in milliseconds."""
    delay = unix_millis("arrived_at") - unix_millis("last_update")
    step = settings.interval_millis
    crosses_interval = interval_end("arrived_at", step) != interval_end(
        "last_update", step
    )
    histogram = (
        records.filter(all_not_null("last_update"))
        .groupBy("last_server", delay.alias("delay"))
        .agg(count("*").alias("records"), count_if(crosses_interval).alias("shifted"))
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    return (
        build_cumulative_histogram(histogram, "last_server", "delay", "records")
        .groupBy("last_server")
        .agg(
            F.sum("records").alias("records"),
            count_records_where(col("delay") < 0).alias("early"),
            F.sum("shifted").alias("shifted"),
            count_records_where(
                col("delay") > settings.record_delay_seconds * 1000
            ).alias("very_late"),
            exact_percentile("delay", 50).alias("p50_delay"),
            exact_percentile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def compute_server_load_share(records: DataFrame) -> DataFrame:
    """Compute each accounting server's share of an access server's records for each hour and the previous hour.

    ``previous_share`` is 0 if the server handled none of the previous hour's records, and null if there were none.
    """
    keys = ["hour_millis", "bras", "last_server"]
    hourly_counts = (
        records.filter(all_not_null("bras", "last_server"))
        .withColumn(
            "hour_millis", floor_to_multiple(unix_millis("arrived_at"), HOUR_MILLIS)
        )
        .groupBy(*keys)
        .count()
    )

    def count_at_lag(lag_hours: int) -> Column:
        return F.sum(when(col("ahead") == lag_hours, col("count")))

    def load_share(count_col: str) -> Column:
        return zeroifnull(count_col) / F.sum(count_col).over(
            Window.partitionBy("hour_millis", "bras")
        )

    # Replicate each count into the next hour to avoid a window over an access server's entire history.
    return (
        hourly_counts.withColumn("ahead", explode(lit([0, 1])))
        .withColumn("hour_millis", col("hour_millis") + col("ahead") * HOUR_MILLIS)
        .repartition("hour_millis", "bras")
        .groupBy(*keys)
        .agg(count_at_lag(0).alias("records"), count_at_lag(1).alias("before"))
        .select(
            *keys,
            "records",
            load_share("records").alias("share"),
            load_share("before").alias("previous_share"),
        )
        .filter(all_not_null("records"))
    )


def build_termination_cause_cube(
    records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a cube of stops by access server, accounting server and cause. ``rolled`` is the grouping id bitmask."""
    dimensions = ["bras", "last_server", "cause"]
    cause = coalesce(nullif("termination_cause", lit("")), lit(NO_CAUSE))
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    return (
        records.filter(is_stop())
        .withColumn("cause", cause)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("stops"),
            count_if(is_short_stop(settings.short_stop_seconds)).alias("short_stops"),
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled"),
            F.sum("stops").alias("stops"),
            F.sum("short_stops").alias("short_stops"),
        )
        .select("rolled", *dimensions, "stops", "short_stops")
    )


def build_subscriber_sketches(records: DataFrame) -> DataFrame:
    """Compute the record count and a mergeable HyperLogLog sketch of subscriber lines per element and arrival date."""
    # Hash the value first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("phone"), _HLL_LG_CONFIG_K)
    return (
        resolve_dslam(records.filter(all_not_null("phone")))
        .groupBy(
            utc_date(unix_millis("arrived_at")).alias("arrival_date"), *ELEMENT_KEYS
        )
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )


def estimate_distinct_subscribers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate daily distinct subscriber lines per access node, per access server and overall."""
    date_col = "arrival_date"
    return (
        sketches.groupingSets(
            [[date_col, *ELEMENT_KEYS], [date_col, "bras"], [date_col]],
            date_col,
            *ELEMENT_KEYS,
        )
        .agg(
            rollup_tier().alias("tier"),
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("subscribers"),
        )
        .select(date_col, "tier", *ELEMENT_KEYS, "records", "subscribers")
    )


def estimate_duration_quantiles(records: DataFrame) -> DataFrame:
    """Estimate session duration quantiles per access server and overall. The overall row has a null ``bras``."""
    quantiles = percentile_approx(
        "duration", list(_DURATION_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        records.filter(is_stop() & all_not_null("bras") & (col("duration") >= 0))
        .rollup("bras")
        .agg(
            count("*").alias("stops"),
            *(quantiles[i].alias(name) for i, name in enumerate(_DURATION_QUANTILES)),
        )
    )
