"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative word
count of its queue, including that document, divided by the source's target. All queues are range-sorted by finish
time and truncated at the budget. Each source therefore meets its target to within about one document, and every
prefix of the mix has the same proportions. Only built-in functions are used, and sorts carry document sizes rather
than text. Prefix sums are computed per range partition, so neither a very large source nor a very large number of
sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from linepulse.llm.corpus import text_or_empty, temp_column_name
from linepulse.llm.workspace import Materializer, materialize_table, workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IDENTITY_KEY = ["id", "content"]


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, in code point order with the null source last."""
    return lit([float(weight) for weight in weights])[
        (col("source_rank") % len(weights)).cast("int")
    ]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted and null sources."""
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(weight) for weight in weights.values()])
    return coalesce(
        try_element_at(map_from_arrays(names, values), col("source")),
        lit(float(default)),
    )


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``sources`` lists each ``source`` with its ``weight``, and ``source_size`` and ``target`` in words."""

    sources: DataFrame
    _docs: DataFrame
    _sizes: DataFrame
    _draws: DataFrame

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per input row."""
        sampled_words = self._draws.groupBy("row").agg(F.sum("size").alias("taken"))
        allocation_df = _join_sources(self._sizes, self.sources).join(
            sampled_words, "row", "left"
        )
        return allocation_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows, once per draw, with their zero-based ``epoch`` and ``position`` in the mix."""
        *key_cols, sample_col = (temp_column_name() for _ in range(3))
        samples = self._draws.select(*_IDENTITY_KEY, struct("epoch", "position")).toDF(
            *key_cols, sample_col
        )
        sampled_docs = (
            self._docs.withColumns(dict(zip(key_cols, _identity_columns())))
            .dropDuplicates(key_cols)
            .join(samples, key_cols)
        )
        return sampled_docs.withColumns(
            {name: col(sample_col)[name] for name in ("epoch", "position")}
        ).drop(*key_cols, sample_col)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) with a budget of ``budget_share`` times their word count.

    The budget is split across sources by ``weight``, an expression over ``source``, ``source_rank`` and
    ``source_size``. Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to
    the other sources by weight. Documents are never truncated; the last one is included if at least half of it fits.

    Null is treated as its own source. Null or empty texts have size 0 and are never sampled, nor are zero-weight
    sources. Every row counts as a document regardless of its id, including duplicate rows. Ties are broken by hash,
    so results are deterministic.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative and max_epochs must be at least 1"
        )
    word_count = regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")
    derived_cols = dict(zip(_IDENTITY_KEY, _identity_columns())) | {
        "size": word_count,
        "row": monotonically_increasing_id(),
    }
    base_cols = [col("doc_id").cast("bigint"), col("source").cast("string")]
    sizes = materialize_table(
        docs.select(
            *base_cols, *(column.alias(name) for name, column in derived_cols.items())
        ),
        "sizes",
    )

    with workspace(docs.sparkSession, "queues") as materialize:
        source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        source_order = [asc_nulls_last("source")]
        ranked = _with_prefix_sums(
            source_sizes,
            source_order,
            materialize,
            source_rank=lit(1),
            source_offset=col("source_size"),
        )
        sources, budget = _allocate_budget(
            ranked.withColumn("weight", weight.cast("double")),
            budget_share,
            max_epochs,
            materialize,
        )

        queued = sizes.filter(col("size") > 0).withColumn(
            "epoch", explode(lit(list(range(max_epochs))))
        )
        queued = queued.drop("doc_id").withColumn(
            "lot", xxhash64(lit(seed), "epoch", *_IDENTITY_KEY)
        )
        queue_order = ["epoch", "lot", *_IDENTITY_KEY, "row"]
        queued = _join_sources(
            _with_prefix_sums(
                queued, [*source_order, *queue_order], materialize, ahead=col("size")
            ),
            sources,
        )
        cumulative_words = (
            col("ahead") - max_epochs * col("source_offset") + col("size")
        )
        finish_times = queued.filter(col("target") > 0).select(
            (cumulative_words / col("target")).alias("finish"), *queue_order, "size"
        )

        merged = _with_prefix_sums(
            materialize(finish_times),
            ["finish", *queue_order],
            materialize,
            spent=col("size"),
            position=lit(1),
        )
        samples = merged.filter(col("spent") + col("size") / 2 <= budget)
        samples = materialize_table(
            samples.select("row", *_IDENTITY_KEY, "size", "epoch", "position"), "draws"
        )
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        docs,
        sizes,
        samples,
    )


def _identity_columns() -> list[Column]:
    """Return the id and content hash that identify a document. Rows matching on both are interchangeable."""
    doc_id = col("doc_id").cast("bigint")
    return [
        zeroifnull(doc_id),
        xxhash64(doc_id, text_or_empty(), col("source").cast("string")),
    ]


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join to ``sources`` on ``source`` using null-safe equality.

    Spark broadcasts ``sources`` if its materialized size is small enough, and otherwise splits skewed partitions.
    """
    renamed_sources = sources.withColumnRenamed("source", "name")
    return df.join(renamed_sources, col("source").eqNullSafe(col("name"))).drop("name")


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int, materialize: Materializer
) -> tuple[DataFrame, float]:
    """Return the sources with a ``target`` column allocated by water-filling, and the total word budget.

    Sources reach their cap in order of cap-to-weight ratio. Capping a saturated source raises the words per unit
    weight left for the rest, while capping an unsaturated one would lower it, so the final level is the maximum.
    """
    word_cap = max_epochs * col("source_size")
    weight = col("weight")
    [(total_words, total_weight)] = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, weight))
    ).collect()
    budget = budget_share * (total_words or 0)
    weighted = sources.filter(weight > 0).withColumn("full_at", word_cap / weight)
    prefix_sums = _with_prefix_sums(
        weighted, ["full_at", "source_rank"], materialize, given=word_cap, served=weight
    )
    [(words_per_weight,)] = prefix_sums.agg(
        F.max(try_divide(budget - col("given"), (total_weight or 0) - col("served")))
    ).collect()
    target = least(
        word_cap.cast("double"), greatest(weight, lit(0.0)) * (words_per_weight or 0.0)
    )
    return materialize_table(sources.withColumn("target", target), "sources"), budget


def _with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize: Materializer,
    **values: Column,
) -> DataFrame:
    """Add one column per keyword argument with the exclusive prefix sum of its expression over the whole table.

    The range-partitioned rows are materialized to fix the partition boundaries. Each partition's local sums are then
    offset by the totals of the preceding partitions. Only these offsets, one row per shuffle partition, are broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    local_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    partition_totals = partitioned.groupBy("range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = struct(
        *(zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in values)
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = partitioned.repartitionById(num_partitions, "range")
    local_sums = repartitioned.withColumns(
        {
            name: zeroifnull(F.sum(value).over(local_window))
            for name, value in values.items()
        }
    )
    joined = local_sums.join(
        broadcast(partition_totals.select("range", offsets.alias("earlier"))), "range"
    )
    return joined.withColumns(
        {name: col(name) + col("earlier")[name] for name in values}
    ).drop("range", "earlier")
