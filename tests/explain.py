"""Helpers for inspecting physical query plans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

_SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)
_SINGLE_PARTITION_WINDOW_PATTERN = re.compile(
    r"Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def get_query_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Capturing ``explain`` output instead would interleave concurrent queries."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_parallel_plan(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert not _SLOW_OPERATOR_PATTERN.search(
        plan
    ) and not _SINGLE_PARTITION_WINDOW_PATTERN.search(plan), plan


@contextmanager
def checking_written_plans() -> Iterator[None]:
    """Run ``assert_parallel_plan`` on every DataFrame written, including micro-batches and intermediate results."""
    original_write = ClassicFrame.write

    def get_checked_writer(df: DataFrame):
        assert_parallel_plan(df)
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicFrame, "write", property(get_checked_writer))
        yield
