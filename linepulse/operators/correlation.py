"""Pairwise rate correlations between access nodes on the same access server.

A self-join would produce a row for every node pair at every timestamp. Instead, each server's rates are split
into tiles (a subset of nodes by one week), and matrix multiplication computes the sums for each pair of tiles.
No task holds more than two tiles, regardless of the number of nodes per server or the length of the history.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from linepulse.functions.clock import DAY_MILLIS, floor_to_multiple
from linepulse.schemas import ELEMENT_KEYS

_TILE_MILLIS = 7 * DAY_MILLIS
_NODE_AGGREGATES = ["sum", "squares", "low", "high"]
_PAIR_SUMS_SCHEMA = (
    "bras string, dslam_a string, dslam_b string, common_times bigint, products double, "
    + ", ".join(f"{name}_{side} double" for side in "ab" for name in _NODE_AGGREGATES)
)

# Pickle the tile functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_rate_correlations(
    rates: DataFrame, min_common_times: int = 10, nodes_per_tile: int = 128
) -> DataFrame:
    """Compute the Pearson correlation for each pair of nodes on a server, over their shared timestamps.

    Pairs are excluded if either rate is constant over those timestamps.
    """
    # Center rates on the element's median, because sums of squares lose precision far from zero.
    median_rate = percentile_approx("cdr_rate", 0.5, 100).over(
        Window.partitionBy(*ELEMENT_KEYS)
    )
    weekly_series = (
        rates.withColumn("centre", median_rate)
        .groupBy(
            *ELEMENT_KEYS,
            "centre",
            floor_to_multiple(col("time_millis"), _TILE_MILLIS).alias("week"),
        )
        .agg(collect_list(struct("time_millis", "cdr_rate")).alias("series"))
        .select(
            *ELEMENT_KEYS, "centre", "week", "series.time_millis", "series.cdr_rate"
        )
    )
    tile_counts = weekly_series.groupBy("bras", "week").agg(
        ceil(count("*") / nodes_per_tile).alias("tiles")
    )
    pair_sums = (
        weekly_series.join(tile_counts, ["bras", "week"])
        .withColumn("tile", pmod(xxhash64("dslam"), "tiles"))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .groupBy("bras", "week", "low_tile", "high_tile")
        .applyInPandas(_compute_pair_sums, _PAIR_SUMS_SCHEMA)
    )
    sample_size = F.sum("common_times")

    def co_moment(products_col: str, left_sum_col: str, right_sum_col: str) -> Column:
        return (
            F.sum(products_col)
            - F.sum(left_sum_col) * F.sum(right_sum_col) / sample_size
        )

    denominator = sqrt(co_moment("squares_a", "sum_a", "sum_a")) * sqrt(
        co_moment("squares_b", "sum_b", "sum_b")
    )
    return (
        pair_sums.groupBy("bras", "dslam_a", "dslam_b")
        .agg(
            sample_size.alias("common_times"),
            F.round(
                try_divide(co_moment("products", "sum_a", "sum_b"), denominator), 6
            ).alias("correlation"),
            (
                (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
            ).alias("both_vary"),
        )
        .where((col("common_times") >= min_common_times) & col("both_vary"))
        .drop("both_vary")
    )


def _compute_pair_sums(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    """Compute partial sums over shared timestamps for node pairs with one node in each of the two tiles."""
    bras, _, low_tile, high_tile = key
    nodes = nodes.sort_values("dslam")
    timestamps = np.unique(np.concatenate(nodes["time_millis"].to_list()))
    observed, centered, ranks, rates_by_rank = np.zeros(
        (4, len(nodes), len(timestamps))
    )
    for row, node in enumerate(nodes.itertuples()):
        columns = np.searchsorted(timestamps, node.time_millis)
        distinct_rates, ranks[row, columns] = np.unique(
            node.cdr_rate, return_inverse=True
        )
        observed[row, columns] = 1
        centered[row, columns] = node.cdr_rate - node.centre
        rates_by_rank[row, : len(distinct_rates)] = distinct_rates

    overlap = observed @ observed.T
    tiles = nodes["tile"].to_numpy()
    a, b = np.nonzero(
        np.triu((overlap > 0) & (tiles[:, None] + tiles == low_tile + high_tile), 1)
    )
    dslams = nodes["dslam"].to_numpy()
    sums = {
        "bras": bras,
        "dslam_a": dslams[a],
        "dslam_b": dslams[b],
        "common_times": overlap[a, b].astype(np.int64),
    }
    sums["products"] = (centered @ centered.T)[a, b]
    total, squares, rank_total, rank_squares = (
        values @ observed.T for values in (centered, centered**2, ranks, ranks**2)
    )
    for side, pair in (("a", (a, b)), ("b", (b, a))):
        # Ranks are small integers, so their sums identify a constant series and its value without rounding error.
        mean_rank = rank_total[pair] // overlap[pair]
        is_constant = rank_squares[pair] == mean_rank * mean_rank * overlap[pair]
        rate = rates_by_rank[pair[0], mean_rank.astype(np.int64)]
        sums[f"sum_{side}"], sums[f"squares_{side}"] = total[pair], squares[pair]
        sums[f"low_{side}"], sums[f"high_{side}"] = np.where(
            is_constant, rate, -np.inf
        ), np.where(is_constant, rate, np.inf)
    return pd.DataFrame(sums)
