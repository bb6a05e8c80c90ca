"""A live job: the streaming queries and the tables that share one output folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from linepulse.session import is_local, run_concurrently
from linepulse.settings import DEFAULTS, Settings, SettingsError
from linepulse.sources.folders import Folder
from linepulse.sources.history import History
from linepulse.sources.sinks import BatchLog, DeltaTable, SnapshotTable

OnBatch = Callable[[DataFrame, int], object]

_STREAM_OPTIONS = {
    # Aggregations run in update mode, where an empty micro-batch cannot change the result.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Parsing lines is expensive, so even a batch of a few megabytes is worth spreading across cores.
    "spark.sql.files.openCostInBytes": "1m",
    # Batches are only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Per-session state is stored off-heap in RocksDB, with changelog checkpointing.
# Tracking the row count for progress metrics would cost a lookup on every write.
_LARGE_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Step:
    """A batch handler with explicit input columns, since Spark cannot prune columns through ``foreachBatch``."""

    columns: Sequence[str]
    on_batch: OnBatch

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        self.on_batch(batch_df.select(*self.columns), batch_id)


class LiveJob:
    """A streaming job that stores checkpoints and state in its output folder and resumes from them on restart."""

    def __init__(
        self, folder: Folder, settings: Settings = DEFAULTS, large_state: bool = False
    ) -> None:
        self.folder = folder
        self.settings = settings
        self.outputs: dict[str, BatchLog | DeltaTable | History | SnapshotTable] = {}
        self._options = _STREAM_OPTIONS | (_LARGE_STATE_OPTIONS if large_state else {})
        if is_local(folder.spark):
            # State partitions are never coalesced, so Spark's default would open 200 state stores on one machine.
            self._options["spark.sql.shuffle.partitions"] = str(
                folder.spark.sparkContext.defaultParallelism
            )
        self._writers: dict[str, DataStreamWriter] = {}

    def add_log(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> BatchLog:
        """Register an output that each batch appends to."""
        self.outputs[name] = log = BatchLog(self.folder / name, schema, partition_by)
        return log

    def add_snapshot(self, name: str, schema: StructType | str) -> SnapshotTable:
        """Register an output that each batch overwrites, in the configured snapshot format."""
        self.outputs[name] = table = SnapshotTable(
            self.folder / name, schema, self.settings.snapshot_format
        )
        return table

    def add_state(self, name: str, schema: StructType | str) -> SnapshotTable:
        """Register an internal state table, read only by the job's next batch."""
        self.outputs[f"_state/{name}"] = table = SnapshotTable(
            self.folder / "_state" / name, schema
        )
        return table

    def add_deltas(
        self,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> DeltaTable:
        """Register a keyed table where each batch writes only the keys it updates."""
        self.outputs[name] = table = DeltaTable(self.folder / name, schema, merge)
        return table

    def add_history(
        self,
        name: str,
        schema: StructType | str,
        time_millis: Column,
        **options: object,
    ) -> History:
        """Register a table partitioned by day or hour. A batch may append to any partition."""
        self.outputs[name] = table = History(
            self.folder / name, schema, time_millis, **options
        )
        return table

    def add_query(
        self, name: str, stream_df: DataFrame, on_batch: OnBatch, mode: str = "append"
    ) -> None:
        """Register a streaming query with its own checkpoint. After a failure, ``on_batch`` reprocesses the batch."""
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self._checkpoint(name).path
        )
        self._writers[name] = writer.foreachBatch(on_batch)

    def add_steps(self, name: str, stream_df: DataFrame, *steps: Step) -> None:
        """Register one query for all the steps, so they share a checkpoint and the input is parsed once."""

        def run_steps(batch_df: DataFrame, batch_id: int) -> None:
            try:
                batch_df.persist().count()
                run_concurrently(
                    self.folder.spark,
                    *(partial(step, batch_df, batch_id) for step in steps),
                )
            finally:
                batch_df.unpersist()

        columns = dict.fromkeys(column for step in steps for column in step.columns)
        self.add_query(
            name, stream_df.select(*columns), run_steps if len(steps) > 1 else steps[0]
        )

    def read(self, name: str) -> DataFrame:
        """Return the current contents of an output."""
        return self.outputs[name].read()

    def identity(self) -> str:
        """Return an ID that identifies this job's batches in a shared table. It is stable across restarts."""
        folder = self.folder / "_state" / "identity"
        if not folder.names():
            (folder / uuid.uuid4().hex).create()
        return folder.names()[0]

    def has_run(self) -> bool:
        """Return whether there is a checkpoint to resume from."""
        return any(self._checkpoint(name).exists() for name in self._writers)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        with self._started(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def run(self, until: Callable[[], bool] = lambda: False) -> None:
        """Process new input every interval until ``until()`` is true. If a query fails, stop and raise its error."""
        with self._started(
            processingTime=f"{self.settings.interval_seconds} seconds"
        ) as queries:
            while not until():
                if any(query.awaitTermination(1) for query in queries):
                    break

    def _checkpoint(self, name: str) -> Folder:
        return self.folder / "_checkpoints" / name

    def _check_tables_are_own(self) -> None:
        """Reject existing tables if the job has no checkpoint.

        A new checkpoint starts batch IDs at 0, so existing data would be mistaken for this job's output.
        """
        if not self.has_run():
            for table in self.outputs.values():
                if table.folder.exists():
                    raise SettingsError(
                        f"{table.folder.path} has no checkpoint of this job; use a new output folder"
                    )

    @contextmanager
    def _started(self, **trigger_options: object) -> Iterator[list[StreamingQuery]]:
        self._check_tables_are_own()
        with ExitStack() as stack:
            queries = []
            with _temporary_conf_defaults(self.folder.spark, self._options):
                for writer in self._writers.values():
                    queries.append(writer.trigger(**trigger_options).start())
                    stack.callback(queries[-1].stop)
            yield queries


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark options the user has not set, so queries can copy them at startup."""
    with _START_LOCK, ExitStack() as stack:
        for key, value in options.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield
