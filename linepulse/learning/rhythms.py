"""Rate forecasting and element clustering based on daily seasonality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from linepulse.functions.clock import (
    DAY_MILLIS,
    HOUR_MILLIS,
    integer_divide,
    time_of_day,
)
from linepulse.functions.values import finite_or_null
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS
from linepulse.sources.scratch import materialize

DAY_PARTS = ["night", "morning", "afternoon", "evening"]
# Weight of the network-wide hourly prior, as an equivalent number of the element's own observations.
_PRIOR_WEIGHT = 1.0
_SEED = 5


def forecast_rates(rates_df: DataFrame, cutoff_millis: Column) -> DataFrame:
    """Return the rates after the cutoff, with a forecast and the element's mean computed from data up to the cutoff.

    The forecast is the element's mean for that hour of day. With few observations it shrinks toward a prior: the
    element's overall mean scaled by network-wide seasonality. Elements with no history use the network's hourly mean.
    """
    series_df = rates_df.withColumn(
        "hour", integer_divide(time_of_day(col("time_millis")), HOUR_MILLIS)
    )
    is_training = col("time_millis") <= cutoff_millis
    sums = struct(F.sum("cdr_rate").alias("total"), count("*").alias("size"))
    hourly_df = materialize(
        series_df.filter(is_training)
        .groupBy(*ELEMENT_KEYS, "hour")
        .agg(sums.alias("sums")),
        "rhythms",
    )

    mean_rate = F.sum("sums.total") / F.sum("sums.size")
    sums_by_hour = map_from_entries(collect_list(struct("hour", "sums")))
    elements_df = hourly_df.groupBy(*ELEMENT_KEYS).agg(
        mean_rate.alias("flat_rate"), sums_by_hour.alias("own_hours")
    )
    # At most 24 rows, and therefore safe to broadcast.
    network_df = broadcast(
        hourly_df.groupBy("hour").agg(mean_rate.alias("network_rate"))
    )
    network_mean = hourly_df.agg(mean_rate).scalar()

    flat_rate = col("flat_rate")
    network_rate = col("network_rate")
    hour_sums = col("own_hours")[col("hour")]
    prior = coalesce(
        flat_rate * try_divide(network_rate, network_mean),
        flat_rate,
        network_rate,
        network_mean,
        lit(0.0),
    )
    forecast = (zeroifnull(hour_sums["total"]) + _PRIOR_WEIGHT * prior) / (
        zeroifnull(hour_sums["size"]) + _PRIOR_WEIGHT
    )
    return (
        series_df.filter(~is_training)
        .join(elements_df, ELEMENT_KEYS, "left")
        .join(network_df, "hour", "left")
        .withColumn("forecast_rate", forecast)
        .select(
            *ELEMENT_INTERVAL_KEYS,
            "cdr_rate",
            "flat_rate",
            greatest(finite_or_null("forecast_rate"), lit(0.0)).alias("forecast_rate"),
        )
    )


def build_daily_profiles(rates_df: DataFrame) -> DataFrame:
    """Compute each element's mean rate per quarter of the UTC day, normalised to sum to 1."""
    quarter = integer_divide(
        time_of_day(col("time_millis")), DAY_MILLIS // len(DAY_PARTS)
    )
    rate = col("cdr_rate")
    means = [
        zeroifnull(avg(when(quarter == i, rate))).alias(part)
        for i, part in enumerate(DAY_PARTS)
    ]
    total = sum(map(col, DAY_PARTS))
    return (
        rates_df.groupBy(*ELEMENT_KEYS)
        .agg(*means)
        .filter(total > 0)
        .select(*ELEMENT_KEYS, *((col(part) / total).alias(part) for part in DAY_PARTS))
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster daily profiles with k-means and add the assignment as ``cluster_no``."""
    profiles_df = materialize(profiles_df, "profiles")
    if profiles_df.isEmpty():
        return profiles_df.withColumn("cluster_no", lit(0))
    features_df = VectorAssembler(inputCols=DAY_PARTS, outputCol="features").transform(
        profiles_df
    )
    return (
        KMeans(k=num_clusters, seed=_SEED, predictionCol="cluster_no")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
