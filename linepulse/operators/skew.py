"""Detect hot keys and mitigate data skew.

A reused session ID, a test line or a factory-default login can account for a third of a table. Hot keys are
detected by sampling, which only affects how work is distributed and never changes results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

MIN_ROWS_OPTION = "spark.linepulse.hotKeyMinRows"
_DEFAULT_MIN_ROWS = 20_000
_MIN_SAMPLES_PER_HOT_KEY = 200
_MAX_TASKS = 4096
_SEED = 7


class HotKeys:
    """The values of ``keys`` in ``df`` that each have at least as many rows as an average shuffle partition.

    The number of hot keys is bounded by the number of shuffle partitions, regardless of table size.
    Detection costs one scan of the key columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        conf = df.sparkSession.conf
        min_rows = int(conf.get(MIN_ROWS_OPTION, str(_DEFAULT_MIN_ROWS)))
        fraction = min(1.0, _MIN_SAMPLES_PER_HOT_KEY / min_rows)
        self.keys = list(keys)
        self.tasks = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)

        sample = (
            df.select(*keys)
            .sample(fraction, _SEED)
            .select(xxhash64(*keys).alias("hash"))
        )
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        candidates = (
            sample.rollup("hash").count().filter(col("count") >= min_rows * fraction)
        )
        top_counts = dict(
            candidates.orderBy(desc("count")).limit(self.tasks + 1).collect()
        )
        samples_per_partition = top_counts.pop(None, 0) / self.tasks
        self._hashes = sorted(
            key_hash
            for key_hash, count in top_counts.items()
            if count >= samples_per_partition
        )
        self.estimated_rows = (
            sum(top_counts[key_hash] for key_hash in self._hashes) / fraction
        )

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def contains_row(self) -> Column:
        """Return whether a row has a hot key. Never null."""
        return xxhash64(*self.keys).isin(self._hashes)

    def gather(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``reduce_fn(df)``, partitioned by the keys for downstream windows and aggregations.

        ``reduce_fn`` reduces each key to a bounded number of rows, such as one per interval. It must preserve the
        schema and accept its own partial results. Only hot keys are pre-aggregated, so other rows are shuffled once.
        """
        if self:
            df = df.filter(~self.contains_row()).unionByName(
                reduce_fn(df.filter(self.contains_row()))
            )
        return reduce_fn(df.repartition(*self.keys))

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Inner or left join to a table with one row per key, salting hot keys by the column ``spread_by``.

        Adaptive query execution does not optimize a skewed join if one side was just aggregated by the join key.
        """
        if not self:
            return df.join(lookup, self.keys, how)
        num_salts = when(self.contains_row(), self.tasks).otherwise(1)
        salted = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        replicated = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
