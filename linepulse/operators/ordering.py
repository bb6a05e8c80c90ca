"""Running aggregates and row numbering that avoid shuffling an entire key or table to a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from linepulse.operators.skew import HotKeys
from linepulse.sources.scratch import materialize

_BUCKETS_PER_TASK = 8
_SAMPLES_PER_BUCKET = 16
_SEED = 11
# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
_OFFSET_BITS = 33


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the rows with the same key that strictly precede the current row.

    The aggregate must give the same result when applied again to its own partial results.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    finish: Callable[[Column], Column] = lambda result: result

    @classmethod
    def total(cls, value: Column | str) -> PrecedingAggregate:
        """Create a running sum over the preceding rows; 0 for the first row."""
        return cls(F.sum, value, zeroifnull)

    @classmethod
    def greatest(cls, value: Column | str) -> PrecedingAggregate:
        """Create a running maximum over the preceding values; null if there are none."""
        return cls(F.max, value)

    @classmethod
    def least(cls, value: Column | str) -> PrecedingAggregate:
        """Create a running minimum over the preceding values; null if there are none."""
        return cls(F.min, value)

    @classmethod
    def row(cls, *columns: str) -> PrecedingAggregate:
        """Select the given columns of the previous row as a struct; null for the first row."""
        return cls(last, struct(*columns))


class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order_by`` that stays parallel under key skew.

    Without hot keys this is a plain window. Otherwise each hot key is split into range buckets at sampled
    boundaries. Each bucket is windowed separately and merged with one summary row of the preceding buckets. Rows
    that tie on ``order_by`` stay in one bucket, so end the ordering with a unique column or aggregate ties first.

    ``reference_df`` is only sampled. It needs the key and sort columns and may be a cheaper table than the one scanned.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self.hot_keys = HotKeys(reference_df, keys)
        self._piece = self._piece_number(reference_df) if self.hot_keys else None

    def split(self, df: DataFrame) -> DataFrame:
        """Assign a bucket to each hot-key row. Splitting a table up front lets multiple scans reuse one shuffle."""
        return (
            df.withColumn("_piece", self._piece)
            if self.hot_keys and "_piece" not in df.columns
            else df
        )

    def scan(self, df: DataFrame, **aggregates: PrecedingAggregate) -> DataFrame:
        """Add one running aggregate column per keyword argument."""
        if not self.hot_keys:
            window = _preceding_rows_window(self._keys, self._order)
            return df.withColumns(
                {
                    name: spec.finish(spec.aggregate(spec.value).over(window))
                    for name, spec in aggregates.items()
                }
            )

        bucketed = self.split(df)
        window = _preceding_rows_window([*self._keys, "_piece"], self._order)
        partials = bucketed.withColumns(
            {
                name: spec.aggregate(spec.value).over(window)
                for name, spec in aggregates.items()
            }
        )
        # One row per bucket, so the broadcast size depends on the number of tasks rather than the data volume.
        prefix_aggregates = broadcast(self._summaries_before(bucketed, aggregates))
        joined = partials.withColumn("_key", struct(*self._keys)).join(
            prefix_aggregates, ["_key", "_piece"], "left"
        )
        merged_cols = (
            spec.finish(
                _MERGE_FUNCTIONS[spec.aggregate](col(name), col("_before")[name])
            ).alias(name)
            for name, spec in aggregates.items()
        )
        return joined.select(*df.columns, *merged_cols)

    def _summaries_before(
        self, df: DataFrame, aggregates: dict[str, PrecedingAggregate]
    ) -> DataFrame:
        def aggregate_bucket(spec: PrecedingAggregate) -> Column:
            if spec.aggregate is last:
                return max_by(spec.value, struct(*self._order))
            return spec.aggregate(spec.value)

        bucket_summaries = (
            df.filter(self.hot_keys.contains_row())
            .groupBy(struct(*self._keys).alias("_key"), "_piece")
            .agg(
                *(
                    aggregate_bucket(spec).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        window = _preceding_rows_window(["_key"], ["_piece"])
        prefix_cols = [
            spec.aggregate(name).over(window).alias(name)
            for name, spec in aggregates.items()
        ]
        return bucket_summaries.select(
            "_key", "_piece", struct(*prefix_cols).alias("_before")
        )

    def _piece_number(self, reference_df: DataFrame) -> Column:
        """Return a hot-key row's bucket index (the number of sampled boundaries at or before it); otherwise null."""
        hot_keys = self.hot_keys
        num_buckets = hot_keys.tasks * _BUCKETS_PER_TASK
        # Buckets only need to be ordered within a key, so the key's hash suffices and keeps the boundaries small.
        sort_key = struct(xxhash64(*self._keys).alias("_hash"), *self._order)
        sort_keys_df = reference_df.filter(hot_keys.contains_row()).select(
            sort_key.alias("position")
        )
        sample = sort_keys_df.sample(
            min(1.0, num_buckets * _SAMPLES_PER_BUCKET / hot_keys.estimated_rows), _SEED
        )
        stride = max(
            1, min(_SAMPLES_PER_BUCKET, int(hot_keys.estimated_rows // num_buckets))
        )
        sampled_bounds = F.filter(
            sort_array(collect_list("position")),
            lambda _, index: index % stride == stride - 1,
        )
        # A literal keeps the boundaries identical across tasks and retries. JSON serializes them as a single value.
        [(bounds_json, num_bounds)] = sample.agg(
            to_json(sampled_bounds), F.size(sampled_bounds)
        ).collect()
        bounds = sort_array(
            from_json(
                lit(bounds_json), ArrayType(sort_keys_df.schema["position"].dataType)
            )
        )
        return when(
            hot_keys.contains_row(), array_bisect_right(bounds, num_bounds, sort_key)
        )


def array_bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the items in a sorted array that are less than or equal to ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(max(1, size.bit_length())))])

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return index + when(
                get(sorted_array, index + step - 1) <= target, step
            ).otherwise(0)

        return F.aggregate(steps, lit(0), advance)

    # Wrap the value in a single-element array so it is evaluated once rather than at every step.
    return transform(array(value), search)[0]


_MERGE_FUNCTIONS = {
    F.sum: lambda partial_sum, prefix_sum: zeroifnull(partial_sum)
    + zeroifnull(prefix_sum),
    F.max: F.greatest,
    F.min: F.least,
    last: coalesce,
}


def _preceding_rows_window(keys: list[str], order_by: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Number all rows of a table in ascending order, without gaps.

    Rows are sorted in parallel and materialized; each partition's numbers are then offset by the row count of the
    preceding partitions. Using the source partition as a tiebreaker spreads large runs of ties across partitions.
    """
    sorted_df = df.withColumn("_source", spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    materialized = materialize(
        sorted_df.select(*df.columns, monotonically_increasing_id().alias("_id")),
        output_col,
    )
    partition_id = shiftright("_id", _OFFSET_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return materialized.select(
        (offset + col("_id").bitwiseAND((1 << _OFFSET_BITS) - 1)).alias(output_col),
        *df.columns,
    )


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key when sorted ascending by ``order_by``, with nulls first.

    Spark also applies the rank filter before the shuffle, so each task emits only one row for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(column) for column in order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .filter(col("_rank") == 1)
        .drop("_rank")
    )
