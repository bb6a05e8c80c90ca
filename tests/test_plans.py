"""Query plan checks for column pruning, predicate pushdown and shuffle counts in the core queries."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import rank, udf

from linepulse.plans.catalog import QUERIES
from tests.explain import assert_parallel_plan, get_query_plan


def test_cdr_stats_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    [scan] = [
        node
        for node in get_query_plan(
            QUERIES["cdr_stats"].run(spark, sample_dir)
        ).splitlines()
        if "FileScan" in node
    ]
    columns = re.findall(r"(\w+)#", scan.partition("]")[0])
    assert sorted(columns) == [
        "arrived_at",
        "bras",
        "duration",
        "nas_port",
        "session_id",
        "state",
    ]
    assert (
        "PushedFilters: [IsNotNull(session_id), IsNotNull(bras), IsNotNull(nas_port)]"
        in scan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("cdr_rejects", 0),
        ("exclude_elements", 0),
        ("cdr_counters", 1),
        ("active_sessions", 1),
        ("day_over_day_rates", 1),
        ("sigma_clipped_baseline", 1),
        ("smoothed_rate_baseline", 1),
        ("cdr_stats", 2),
    ],
)
def test_shuffle_count(spark, sample_dir, name, shuffles):
    assert (
        len(
            re.findall(
                r"\bExchange ", get_query_plan(QUERIES[name].run(spark, sample_dir))
            )
        )
        == shuffles
    )


def test_line_is_split_only_once(spark, sample_dir):
    assert (
        get_query_plan(QUERIES["cdr_rejects"].run(spark, sample_dir)).count("split(")
        == 1
    )


def test_plan_check_rejects_unpartitioned_windows_and_python_udfs(spark):
    df = spark.range(100, numPartitions=4)
    for column in (
        rank().over(Window.orderBy("id")),
        udf(lambda value: value, "long", useArrow=False)("id"),
    ):
        with pytest.raises(AssertionError):
            assert_parallel_plan(df.select(column))
