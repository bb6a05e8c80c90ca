"""Check that skew-aware operators parallelize hot keys and match their standard Spark equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lag,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from linepulse import schemas
from linepulse.operators.copies import flag_duplicates
from linepulse.operators.ordering import (
    PrecedingAggregate,
    SkewAwareWindow,
    with_global_row_number,
)
from linepulse.operators.skew import HotKeys
from tests.compare import assert_rows
from tests.rows import make_dataframe, make_record

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    random_choice = random.Random(2).choice
    rows = [
        (
            random_choice(["hot", None, f"k{i % 500}"]),
            random_choice([None, *range(20)]),
            i,
            random_choice([None, i % 97 - 40]),
        )
        for i in range(ROW_COUNT)
    ]
    return make_dataframe(
        spark, "key string, time bigint, id bigint, value bigint", rows
    )


def count_matching_rows_per_partition(df, condition: str) -> list[int]:
    tagged_pdf = (
        df.withColumn("task", spark_partition_id())
        .withColumn("wanted", expr(condition))
        .toPandas()
    )
    return tagged_pdf[tagged_pdf.wanted.eq(True)].groupby("task").size().to_list()


def test_only_keys_large_enough_to_fill_a_partition_are_hot(skewed):
    assert_rows(
        skewed.where(HotKeys(skewed, ["key"]).contains_row()).select("key").distinct(),
        [("hot",), (None,)],
    )
    assert not HotKeys(skewed, ["id"])


def test_skew_aware_window_matches_standard_window(skewed):
    result_df = SkewAwareWindow(skewed, ["key"], ["time", "id"]).scan(
        skewed,
        total=PrecedingAggregate.total("value"),
        greatest=PrecedingAggregate.greatest("value"),
        least=PrecedingAggregate.least("value"),
        previous=PrecedingAggregate.row("value"),
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = [
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.min("value").over(preceding_window),
    ]
    assert_rows(
        result_df,
        skewed.select(
            "*", *expected_columns, lag(struct("value")).over(ordered_window)
        ).collect(),
    )


def test_skew_aware_window_distributes_hot_key_across_partitions(skewed, uncoalesced):
    result_df = SkewAwareWindow(skewed, ["key"], ["time", "id"]).scan(
        skewed, total=PrecedingAggregate.total("value")
    )
    partition_sizes = count_matching_rows_per_partition(result_df, "key = 'hot'")
    assert len(partition_sizes) >= 5 and max(partition_sizes) < sum(partition_sizes) / 2


def test_salted_join_matches_standard_join_and_distributes_hot_key(skewed, uncoalesced):
    key_counts_df = skewed.groupBy("key").count().where("count != 4")
    joined_df = HotKeys(skewed, ["key"]).join(
        skewed, key_counts_df.hint("merge"), "left", spread_by="id"
    )
    assert_rows(joined_df, skewed.join(key_counts_df, "key", "left").collect())
    assert len(count_matching_rows_per_partition(joined_df, "key = 'hot'")) >= 4


def test_gather_preaggregates_hot_keys_and_colocates_rows_by_key(skewed, uncoalesced):
    def sum_by_key_and_time(df):
        return df.groupBy("key", "time").agg(
            F.sum("value").alias("value"), count("*").alias("inputs")
        )

    input_df = skewed.select(
        "key", "time", "value", lit(1).cast("bigint").alias("inputs")
    )
    result_df = HotKeys(input_df, ["key"]).gather(input_df, sum_by_key_and_time)
    assert_rows(
        result_df.drop("inputs"), sum_by_key_and_time(input_df).drop("inputs").collect()
    )
    assert_rows(result_df.where("key = 'hot'").select("inputs").distinct(), [(1,)])
    assert len(count_matching_rows_per_partition(result_df, "key = 'hot'")) == 1


def test_skewed_duplicates_are_distributed_and_all_but_first_are_flagged(
    spark, uncoalesced
):
    duplicates = [
        make_record(second % 700, updated=0.000001, login=None)
        for second in range(3000)
    ]
    flagged_df = flag_duplicates(
        make_dataframe(spark, schemas.RECORDS_SCHEMA, duplicates)
    )
    assert_rows(
        flagged_df.where("NOT resent").select("record_id"),
        [(duplicates[0]["record_id"],)],
    )
    partition_sizes = count_matching_rows_per_partition(
        flagged_df.select("resent"), "resent"
    )
    assert len(partition_sizes) >= 5 and max(partition_sizes) < sum(partition_sizes) / 2


def test_global_row_numbers_are_contiguous_across_partitions(skewed, uncoalesced):
    sorted_times = sorted(
        (row.time for row in skewed.collect()),
        key=lambda time: -1 if time is None else time,
    )
    assert_rows(
        with_global_row_number(skewed.select("time"), ["time"], "number", first=10),
        enumerate(sorted_times, 10),
    )
