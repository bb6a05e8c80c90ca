"""The two things that live jobs keep track of: counters per element and interval, and open sessions.

Both go by the interval in which a record arrived. A file that shows up after its interval has settled is not
dropped, as it would be behind a watermark, but takes effect in the newest interval and is logged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from linepulse import schemas
from linepulse.functions.clock import interval_end
from linepulse.functions.records import is_active
from linepulse.operators.health import count_records, sum_counters
from linepulse.operators.ordering import get_last_row_per_key
from linepulse.operators.placement import assign_intervals
from linepulse.operators.sessions import arrival_order
from linepulse.schemas import ELEMENT_KEYS, ELEMENT_INTERVAL_KEYS, SESSION_COLUMNS
from linepulse.session import run_concurrently
from linepulse.streaming.carry import WatermarkedState, BatchProgress
from linepulse.streaming.job import LiveJob, Step

Publish = Callable[[DataFrame, BatchProgress], object]
Merge = Callable[[DataFrame, DataFrame, int, int], DataFrame]

_SOURCE_FILE_COLUMNS = ["file_name", "modified_at", "arrived_at"]
_SESSION_UPDATE_SCHEMA = f"{schemas.OPEN_SESSIONS_SCHEMA}, time_millis bigint, last_update string, state string, line string"


class IntervalAssigner:
    """How one job places records, and the ``ticks`` of a clock if it has one, in intervals of arrival.

    The job's output ``log_name`` lists the records that count in a later interval than that of their file's
    modification time, by file and element.
    """

    def __init__(
        self, job: LiveJob, ticks: DataFrame | None = None, log_name: str = "overdue"
    ) -> None:
        self.job = job
        self._ticks = ticks
        self._unclaimed_log = job.add_log(log_name, schemas.OVERDUE_RECORDS_SCHEMA)
        # An interval has settled when the newest one ends this much later.
        self._hold_millis = (
            job.settings.interval_millis + job.settings.file_delay_seconds * 1000
        )

    def stream(self, records: DataFrame) -> DataFrame:
        """Located records and the ticks, in their intervals. Typed records tell no file, and only their arrival."""
        if "modified_at" not in records.columns:
            records = records.withColumns(
                {
                    "file_name": lit(None).cast("string"),
                    "modified_at": col("arrived_at"),
                }
            )
        if self._ticks is not None:
            records = records.unionByName(self._ticks, allowMissingColumns=True)
        return assign_intervals(records, self.job.settings)

    def step(
        self,
        name: str,
        schema: str,
        columns: Sequence[str],
        merge: Merge,
        publish: Publish,
    ) -> Step:
        """A step that carries ``merge(previous rows, records, batch id, time settled)`` along and publishes it."""
        carry = WatermarkedState(
            self.job.add_state(name, schema), self._hold_millis, _is_tick()
        )
        # All steps of a job place the records alike, so the first one keeps the log.
        log, self._unclaimed_log = self._unclaimed_log, None

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            def merge_batch(previous: DataFrame, settled: int) -> DataFrame:
                return merge(
                    previous,
                    self._placed(batch, settled).select(*columns),
                    batch_id,
                    settled,
                )

            def log_overdue() -> None:
                own_interval = interval_end(
                    "modified_at", self.job.settings.interval_millis
                )
                overdue = self._placed(batch, progress.settled_before).filter(
                    col("time_millis") > own_interval
                )
                if overdue.count():
                    by_file = overdue.groupBy(
                        *_SOURCE_FILE_COLUMNS, *ELEMENT_INTERVAL_KEYS
                    )
                    log.append(batch_id, by_file.agg(count("*").alias("records")))

            rows, progress = carry.advance(batch_id, merge_batch)
            run_concurrently(
                batch.sparkSession,
                lambda: publish(rows, progress),
                *([log_overdue] if log else []),
            )

        return Step([*columns, *_SOURCE_FILE_COLUMNS], on_batch)

    def _placed(self, batch: DataFrame, settled: int) -> DataFrame:
        """Move the records of a settled interval to the newest one, and hold the tick back to the batch's files.

        A batch of limited size may have left later files waiting, and the clock must not overtake them.
        """
        time = col("time_millis")
        if self._ticks is not None:
            reached = (
                batch.filter(~_is_tick() & (time > settled)).agg(F.max(time)).scalar()
            )
            time = when(_is_tick(), least(time, reached)).otherwise(time)
        return batch.withColumn(
            "time_millis",
            when(time > settled, time).otherwise(settled + self._hold_millis),
        )


def track_counters(arrivals: IntervalAssigner, publish: Publish) -> Step:
    """Add each batch of placed records to the counters, and ``publish`` the recent ones.

    These are the unsettled intervals, a sliding baseline's length before them, and each element's last interval
    before that, however old.
    """
    settings = arrivals.job.settings
    baseline_millis = (settings.window_size - 1) * settings.interval_millis

    def merge(
        previous: DataFrame, records: DataFrame, _: int, settled: int
    ) -> DataFrame:
        following = lead("time_millis").over(
            Window.partitionBy(*ELEMENT_KEYS).orderBy("time_millis")
        )
        return (
            sum_counters(
                previous.unionByName(count_records(records, settings)).repartition(
                    *ELEMENT_KEYS
                )
            )
            .withColumn("_next", following)
            .filter(col("_next").isNull() | (col("_next") > settled - baseline_millis))
            .drop("_next")
        )

    def publish_counters(recent: DataFrame, progress: BatchProgress) -> None:
        publish(recent.filter(~_is_tick()), progress)

    columns = [*ELEMENT_INTERVAL_KEYS, "state", "duration"]
    return arrivals.step(
        "counters", schemas.INTERVAL_COUNTERS_SCHEMA, columns, merge, publish_counters
    )


def track_sessions(arrivals: IntervalAssigner, publish: Publish) -> Step:
    """Apply each batch of parsed lines to the sessions, and ``publish`` how many are open on each element.

    A batch writes only the sessions that it mentions. It looks up what they were before, and moves the elements'
    counts by one for each that opened, moved or closed. A closed session is remembered at least until its interval
    has settled, since the rest of that interval may still come.
    """
    order = arrival_order(tie_break="line")

    def deciding(lines: DataFrame) -> DataFrame:
        return get_last_row_per_key(lines, ["session_id"], order)

    sessions = arrivals.job.add_deltas(
        "_state/deciding", _SESSION_UPDATE_SCHEMA, deciding
    )

    def merge(
        counts: DataFrame, lines: DataFrame, batch_id: int, settled: int
    ) -> DataFrame:
        unsettled = col("time_millis") > settled

        def still_needed(rows: DataFrame) -> DataFrame:
            return rows.filter(is_active() | unsettled).withColumn(
                "line", when(unsettled, col("line"))
            )

        sessions.fold_if_due(batch_id, still_needed)
        earlier = sessions.before_batch(batch_id)
        mentioned = sessions.add(batch_id, deciding(lines))
        changes = _get_session_count_deltas(
            earlier.join(mentioned.select("session_id"), "session_id", "left_semi"),
            mentioned,
        )
        totals = F.max("time_millis").alias("time_millis"), F.sum("sessions").alias(
            "sessions"
        )
        return (
            counts.unionByName(changes)
            .groupBy(*ELEMENT_KEYS)
            .agg(*totals)
            .filter((col("sessions") > 0) | unsettled)
        )

    def publish_counts(counts: DataFrame, progress: BatchProgress) -> None:
        time = lit(progress.current).cast("bigint").alias("time_millis")
        publish(
            counts.filter(col("sessions") > 0).select(time, *ELEMENT_KEYS, "sessions"),
            progress,
        )

    columns = [*SESSION_COLUMNS, "time_millis", "last_update", "state", "line"]
    return arrivals.step(
        "session_counts", schemas.SESSION_COUNTS_SCHEMA, columns, merge, publish_counts
    )


def _is_tick() -> Column:
    return col("bras").isNull()


def _get_session_count_deltas(earlier: DataFrame, mentioned: DataFrame) -> DataFrame:
    """For each mentioned session, -1 where it was open before and +1 where it is open now."""
    line = struct(
        *arrival_order(tie_break="line"),
        *ELEMENT_KEYS,
        is_active().cast("bigint").alias("open"),
    )
    both = earlier.select(
        "session_id", line.alias("old"), line.alias("any")
    ).unionByName(
        mentioned.select("session_id", line.alias("any")), allowMissingColumns=True
    )

    def side(deciding: Column, sign: int) -> Column:
        return struct(
            *(deciding[x].alias(x) for x in ELEMENT_INTERVAL_KEYS),
            (sign * deciding["open"]).alias("sessions"),
        )

    sides = array(side(F.max("old"), -1), side(F.max("any"), 1))
    return both.groupBy("session_id").agg(sides.alias("sides")).select(inline("sides"))
