"""A history table partitioned by day or hour that supports appends from multiple streams and batch upserts.

Each period is a partition made up of *segments*: one per appended batch, or a ``base`` that compacts earlier
segments. A batch becomes visible in all its partitions atomically, once its writer's marker under ``_commits``
references it. A base supersedes the segments covered by its own ``_commits``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from linepulse.functions.clock import DAY_MILLIS, HOUR_MILLIS, floor_to_multiple
from linepulse.sources.folders import Folder, OwnedFolder
from linepulse.sources.scratch import materialize
from linepulse.sources.sinks import read_folder

_PERIOD_MILLIS = {"day": DAY_MILLIS, "hour": HOUR_MILLIS}
_BASE = "base"
_COMMITS_DIR = "_commits"
# Compact a partition above these segment counts: the first while it receives batches, the second afterwards.
_MAX_OPEN_SEGMENTS = 1000
_MAX_FINISHED_SEGMENTS = 8


class History:
    """A table partitioned by ``millis``, each row's timestamp in epoch milliseconds.

    ``merge`` combines rows when later batches update or add to earlier ones.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        millis: Column,
        period: str = "day",
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        self.folder = folder
        self._period_millis = _PERIOD_MILLIS[period]
        self._schema = schema if isinstance(schema, str) else schema.toDDL()
        self._period, self._merge = period, merge
        self._period_start = floor_to_multiple(zeroifnull(millis), self._period_millis)

    def read(self) -> DataFrame:
        return self._finished(
            self._rows(
                self.folder.numbers(self._period), _get_latest_commits(self.folder)
            )
        )

    def read_around(self, periods: Collection[int], margin_millis: int) -> DataFrame:
        """Read the partitions starting at the given epoch milliseconds, plus any within ``margin_millis`` of them."""
        radius = math.ceil(margin_millis / self._period_millis)
        periods_to_read = {
            period + i * self._period_millis
            for period in periods
            for i in range(-radius, radius + 1)
        }
        return self._finished(
            self._rows(periods_to_read, _get_latest_commits(self.folder))
        )

    def read_from(self, millis: int) -> DataFrame:
        """Read the partition containing ``millis`` and all later ones, without listing files in earlier partitions."""
        start = millis - millis % self._period_millis
        periods = [
            period for period in self.folder.numbers(self._period) if period >= start
        ]
        return self._finished(
            self._rows(periods, _get_latest_commits(self.folder)).filter(
                col(self._period) >= start
            )
        )

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        pending: Column | bool = False,
        writer: str = "job",
    ) -> list[int]:
        """Idempotently append a batch from the stream ``writer`` and return the periods it covers.

        ``pending`` rows are visible only until that writer's next batch, which re-emits them.
        """
        last_batch_id = _get_latest_commits(self.folder).get(writer)
        batch_name = f"{writer}.{batch_id}"
        if last_batch_id is not None and last_batch_id > batch_id:
            raise RuntimeError(
                f"{self.folder.path} is ahead of the stream's checkpoint; use a new output folder"
            )
        with self._drafted(
            df.withColumn("pending_in", when(lit(pending), batch_name))
        ) as staged_dirs:
            if last_batch_id != batch_id:
                for period, staged_dir in staged_dirs.items():
                    self._folder_of(period).adopt(staged_dir, f"segment={batch_name}")
                commit_marker = self.folder / _COMMITS_DIR / batch_name
                if last_batch_id is None:
                    commit_marker.create()
                else:
                    (self.folder / _COMMITS_DIR / f"{writer}.{last_batch_id}").move_to(
                        commit_marker
                    )

        previous_period_limits = {
            period - self._period_millis: _MAX_FINISHED_SEGMENTS
            for period in staged_dirs
        }
        limits = previous_period_limits | dict.fromkeys(staged_dirs, _MAX_OPEN_SEGMENTS)
        self.fold(
            [
                period
                for period, limit in limits.items()
                if self._folder_of(period).count("segment=*") > limit
            ]
        )
        return list(staged_dirs)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing all stored rows with the same ``keys``, which must include the time column.

        Only the affected partitions are rewritten, each one atomically.
        """
        affected_periods = []
        if self.folder.numbers(self._period):
            updates_df = materialize(updates_df, "upsert")
            affected_periods = [
                period
                for (period,) in updates_df.select(self._period_start)
                .distinct()
                .collect()
            ]

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                updates_df.select(*keys).distinct(), list(keys), "left_anti"
            )
            return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

        if not self._rewrite(affected_periods, apply_updates):
            raise RuntimeError(
                f"another job rewrote a part of {self.folder.path} meanwhile; run this one again"
            )

    def fold(self, periods: Collection[int]) -> None:
        """Compact each of the given partitions into a single segment, dropping superseded rows."""

        def merge_final_rows(df: DataFrame) -> DataFrame:
            is_final = col("pending_in").isNull()
            final_df = self._merge(df.filter(is_final).drop("pending_in"))
            return df.filter(~is_final).unionByName(final_df, allowMissingColumns=True)

        if periods:
            self._rewrite(periods, merge_final_rows)

    def _rewrite(
        self, periods: Collection[int], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Apply ``transform_fn`` to the given partitions and write the result as their new base segments.

        Return False if a concurrent job rewrote any of them first.
        """
        commits = _get_latest_commits(self.folder)
        segments_by_period = {period: self._segments(period) for period in periods}
        transformed_df = transform_fn(self._rows(periods, commits).drop(self._period))
        with self._drafted(transformed_df, balanced=True) as staged_dirs:
            for period, staged_dir in staged_dirs.items():
                for writer, batch_id in commits.items():
                    (staged_dir / _COMMITS_DIR / f"{writer}.{batch_id}").create()
                segments = segments_by_period.get(period, {})
                base_version = max(
                    (number for writer, number in segments if writer == _BASE),
                    default=-1,
                )
                if not self._folder_of(period).adopt(
                    staged_dir, f"segment={_BASE}.{base_version + 1}"
                ):
                    return False
                for (writer, number), segment in segments.items():
                    if writer == _BASE or number <= commits.get(writer, -1):
                        segment.retire()
        return True

    @contextmanager
    def _drafted(
        self, df: DataFrame, balanced: bool = False
    ) -> Iterator[dict[int, Folder]]:
        """Write ``df`` to a temporary staging folder and yield its partition folders, keyed by period."""
        staging_dir = OwnedFolder(self.folder, "_draft")
        df = df.withColumn(self._period, self._period_start)
        df = df.hint("rebalance", self._period) if balanced else df
        try:
            df.write.partitionBy(self._period).parquet(staging_dir.path)
            yield {
                period: staging_dir / f"{self._period}={period}"
                for period in staging_dir.numbers(self._period)
            }
        finally:
            staging_dir.remove()

    def _finished(self, df: DataFrame) -> DataFrame:
        return self._merge(df.drop("pending_in", self._period))

    def _rows(self, periods: Collection[int], commits: Mapping[str, int]) -> DataFrame:
        paths = [
            segment.path
            for period in periods
            for segment in self._live_segments(period, commits)
        ]
        spark = self.folder.spark
        schema = f"{self._schema}, pending_in string, {self._period} bigint"
        if not paths:
            return read_folder(spark, None, schema)
        df = (
            spark.read.schema(f"{schema}, segment string")
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        latest_batches = [
            f"{writer}.{batch_id}" for writer, batch_id in commits.items()
        ]
        return df.filter(
            col("pending_in").isNull() | col("pending_in").isin(latest_batches)
        ).drop("segment")

    def _live_segments(
        self, period: int, commits: Mapping[str, int]
    ) -> Iterator[Folder]:
        segments = self._segments(period)
        compacted_commits = {}
        if base_key := max((key for key in segments if key[0] == _BASE), default=None):
            compacted_commits = _get_latest_commits(segments[base_key])
            yield segments[base_key]
        for (writer, batch_id), segment in segments.items():
            if compacted_commits.get(writer, -1) < batch_id <= commits.get(writer, -1):
                yield segment

    def _segments(self, period: int) -> dict[tuple[str, int], Folder]:
        folder = self._folder_of(period)
        return {
            _parse_writer_and_number(name.partition("=")[2]): folder / name
            for name in folder.names("segment=*")
        }

    def _folder_of(self, period: int) -> Folder:
        return self.folder / f"{self._period}={period}"


def _get_latest_commits(folder: Folder) -> dict[str, int]:
    """Return the latest committed batch ID for each writer."""
    return dict(map(_parse_writer_and_number, (folder / _COMMITS_DIR).names()))


def _parse_writer_and_number(name: str) -> tuple[str, int]:
    writer, _, number = name.rpartition(".")
    return writer, int(number)
