"""Helpers for null handling, NaN handling and global aggregates."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, when


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(operator.and_, (col(col_name).isNotNull() for col_name in col_names))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def at_least(col_name: str, threshold: float) -> Column:
    """Check that a column is ``>= threshold``, excluding NaN, which Spark orders above every number."""
    return (col(col_name) >= threshold) & ~isnan(col_name)


def max_time_millis(df: DataFrame) -> Column:
    """Return the maximum ``time_millis`` in the DataFrame as a scalar subquery."""
    return df.agg(F.max("time_millis")).scalar()
