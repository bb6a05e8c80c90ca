"""Streaming state persisted between micro-batches.

Spark does not support window functions on streams, and a Python stateful function would process all rows of a hot
key in one task. Jobs that need a lookback therefore keep the required rows in a small state table next to the
checkpoint and run the regular batch operators on it. State size scales with the number of elements or the last few
minutes of data, not with the total input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linepulse.sources.history import History
from linepulse.sources.sinks import BatchLog, SnapshotTable
from linepulse.sources.tally import ObservedMetrics

_MIN_TIME_MILLIS = -(2**62)


@dataclass(frozen=True)
class BatchProgress:
    """A stream's watermarks and current time for one batch, in terms of ``time_millis``."""

    batch_id: int
    settled_before: int
    """The previous watermark. Earlier batches have published final results up to this time."""
    settled: int
    """The current watermark. Later input cannot change results up to this time."""
    current: int
    """The upper time bound of the results: the latest heartbeat tick, or the latest row if there is no tick."""

    def unpublished(self, df: DataFrame) -> DataFrame:
        """Return the rows this batch must publish: those after the previous watermark, up to the current time."""
        return df.filter(
            col("time_millis").between(self.settled_before + 1, self.current)
        )

    def append(self, sink: BatchLog | History, df: DataFrame) -> None:
        """Append the rows that earlier batches have not finalized, marking those after the watermark as pending."""
        sink.append(
            self.batch_id,
            self.unpublished(df),
            pending=col("time_millis") > self.settled,
        )


class WatermarkedState:
    """State rows that become final once the latest ``time_millis`` is ``watermark_delay_millis`` ahead of them.

    Progress is derived only from the stored rows, so a retried batch produces the same result.
    """

    def __init__(
        self,
        table: SnapshotTable,
        watermark_delay_millis: int,
        is_tick: Column | bool = False,
    ) -> None:
        self._table = table
        self._hold_millis = watermark_delay_millis
        self._is_tick = lit(is_tick)
        self._last: BatchProgress | None = None

    def advance(
        self, batch_id: int, merge: Callable[[DataFrame, int], DataFrame]
    ) -> tuple[DataFrame, BatchProgress]:
        """Store ``merge(previous_df, previous_watermark)`` as the new state and return it with the batch's progress.

        ``merge`` must retain all rows that are not yet final.
        """
        previous_df = self._table.before_batch(batch_id)
        if batch_id == 0:
            previous_watermark = _MIN_TIME_MILLIS
        elif self._last and self._last.batch_id == batch_id - 1:
            previous_watermark = self._last.settled
        else:
            previous_watermark = self._measure(
                previous_df, batch_id - 1, _MIN_TIME_MILLIS
            ).settled
        # A retried batch keeps the rows from its first attempt, so progress must be computed from those.
        is_retry = self._table.has_batch(batch_id)
        observed = ObservedMetrics(
            merge(previous_df, previous_watermark),
            *self._newest_times(previous_watermark),
        )
        state_df = self._table.write_batch(batch_id, observed.rows)
        self._last = self._measure(
            state_df,
            batch_id,
            previous_watermark,
            None if is_retry else observed.figures(),
        )
        return state_df, self._last

    def _newest_times(self, previous_watermark: int) -> list[Column]:
        """Return aggregates for the latest row time and the latest tick time after the previous watermark."""
        pending_time = when(col("time_millis") > previous_watermark, col("time_millis"))
        return [F.max(pending_time), F.max(when(self._is_tick, pending_time))]

    def _measure(
        self,
        df: DataFrame,
        batch_id: int,
        previous_watermark: int,
        metrics: list | None = None,
    ) -> BatchProgress:
        max_time, max_tick = (
            metrics or df.agg(*self._newest_times(previous_watermark)).first()
        )
        if max_time is None:
            return BatchProgress(
                batch_id, previous_watermark, previous_watermark, previous_watermark
            )
        watermark = max_time - self._hold_millis
        return BatchProgress(
            batch_id,
            previous_watermark,
            watermark,
            max_time if max_tick is None else max(max_tick, watermark),
        )
