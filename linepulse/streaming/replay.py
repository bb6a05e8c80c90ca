"""Replay historical data through a live job to rebuild its outputs or try different settings."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, percentile_approx, unix_millis

from linepulse.operators.archive import archive_to_feed
from linepulse.operators.ordering import array_bisect_right
from linepulse.session import run_concurrently
from linepulse.settings import Settings, SettingsError
from linepulse.sources.feed import format_capture_line, follow_lines, follow_records
from linepulse.sources.folders import Folder
from linepulse.sources.scratch import materialize, create_scratch_folder
from linepulse.streaming.job import LiveJob

_MIN_DELIVERIES = 2
_ROWS_PER_CORE = 2_000_000
# Each delivery gets a file per core, even if the source table has fewer, unless the files would fall below this size.
_MIN_ROWS_PER_FILE = 20_000
# Files within a delivery are unordered, so they must all be read in one batch.
_UNLIMITED_BATCH_SETTINGS = Settings(batch_megabytes=0)


class Replay:
    """Replay all rows of a stored table, unchanged, as files moved into an inbox in ``arrived_at`` order.

    Files are grouped into roughly equal deliveries, by default sized for the cluster to process as one batch.
    Build a job on ``stream`` and pass it to ``play``.
    """

    def __init__(
        self,
        df: DataFrame,
        payload: list[Column | str],
        file_format: str,
        read_stream: Callable[[Folder], DataFrame],
        deliveries: int | None,
    ) -> None:
        arrival_millis = unix_millis("arrived_at")
        row_count = df.count()
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        deliveries = deliveries or max(
            _MIN_DELIVERIES, math.ceil(row_count / (num_cores * _ROWS_PER_CORE))
        )
        percentiles = [i / deliveries for i in range(1, deliveries + 1)]
        [(upper_bounds,)] = df.agg(
            percentile_approx(arrival_millis, percentiles, 100 * deliveries)
        ).collect()
        *split_points, self.last_millis = upper_bounds or [0]
        split_points_col = from_json(lit(str(split_points)), "array<bigint>")
        delivery_col = array_bisect_right(
            split_points_col, len(split_points), arrival_millis - 1
        ).alias("delivery")

        self._files = create_scratch_folder(df.sparkSession, "replay")
        self._waiting, self._inbox = self._files / "waiting", self._files / "inbox"
        rows_per_file = max(_MIN_ROWS_PER_FILE, row_count // (deliveries * num_cores))
        writer = df.select(*payload, delivery_col).write.partitionBy("delivery")
        writer.save(self._waiting.path, file_format, maxRecordsPerFile=rows_per_file)
        self._inbox.create()
        self.stream = read_stream(self._inbox)

    @classmethod
    def of_lines(cls, lines_df: DataFrame, deliveries: int | None = None) -> Replay:
        """Create a replay of stored feed lines, as text files in the captured feed format."""
        read_stream = partial(
            follow_lines, captured=True, settings=_UNLIMITED_BATCH_SETTINGS
        )
        return cls(
            lines_df, [format_capture_line(lines_df)], "text", read_stream, deliveries
        )

    @classmethod
    def of_archive(
        cls,
        archive_df: DataFrame,
        deliveries: int | None = None,
        time_format: str | None = None,
    ) -> Replay:
        """Create a replay of archived lines that reproduces how they originally arrived."""
        return cls.of_lines(
            materialize(archive_to_feed(archive_df, time_format), "feed"), deliveries
        )

    @classmethod
    def of_records(cls, records_df: DataFrame, deliveries: int | None = None) -> Replay:
        """Create a replay of stored typed records, as Parquet files. Columns the job does not read may be omitted."""
        return cls(
            records_df,
            records_df.columns,
            "parquet",
            partial(follow_records, settings=_UNLIMITED_BATCH_SETTINGS),
            deliveries,
        )

    def play(self, *jobs: LiveJob) -> LiveJob:
        """Run the jobs on each delivery in order and return the first job.

        The jobs stop after each delivery and resume from their checkpoints.
        """
        if checkpointed_job := next(filter(LiveJob.has_run, jobs), None):
            raise SettingsError(
                f"a replay would add to the results in {checkpointed_job.folder.path}; use a new output folder"
            )
        for delivery_id in self._waiting.numbers("delivery"):
            (self._waiting / f"delivery={delivery_id}").move_to(
                self._inbox / f"delivery-{delivery_id}"
            )
            run_concurrently(self._inbox.spark, *(job.catch_up for job in jobs))
        return jobs[0]

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove()
