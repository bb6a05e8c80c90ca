"""Sinks with idempotent, atomic writes."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from linepulse.sources.folders import Folder

MAX_DELTAS_OPTION = "spark.linepulse.mostDeltas"
_DEFAULT_MAX_DELTAS = 30

# A retried batch needs the previous version, and a slow reader may still be using the one before that.
_RETAINED_VERSIONS = 3


class SnapshotTable:
    """A versioned table that is fully replaced on each write. The highest ``version=N`` subfolder is current.

    Older versions are deleted or archived, except for the few that a stream or a slow reader may still need.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, file_format: str = "parquet"
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._format = file_format

    def current(self) -> Folder | None:
        """Return the folder of the latest version, or None if nothing has been written."""
        versions = self.folder.numbers("version")
        return self.folder / f"version={versions[-1]}" if versions else None

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self._read(self.current(), self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and read it back. ``df`` may be derived from this table."""
        return self._read(
            self.replace_with(df.write.format(self._format).save), df.schema
        )

    def replace_with(self, write_fn: Callable[[str], None]) -> Folder:
        """Call ``write_fn`` with a staging path and publish its output as a new version."""
        return self._publish(_get_next_version(self.folder), write_fn)

    def before_batch(self, batch_id: int) -> DataFrame:
        """Read the snapshot written by the previous batch, even if this batch is a retry."""
        _check_batch_order(self.folder, "version", batch_id)
        return self._read(
            self.folder / f"version={batch_id - 1}" if batch_id else None, self.schema
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the snapshot for a streaming batch already exists."""
        return (self.folder / f"version={batch_id}").exists()

    def write_batch(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the snapshot for a streaming batch and read it back."""
        return self._read(
            self._publish(batch_id, df.write.format(self._format).save), self.schema
        )

    def retire_outdated(self, versions_to_keep: int = 1) -> None:
        """Delete or archive all but the latest ``versions_to_keep`` versions.

        With a single version left, the table folder can be read directly without duplicates.
        """
        for version in self.folder.numbers("version")[:-versions_to_keep]:
            (self.folder / f"version={version}").retire()

    def _read(self, version_dir: Folder | None, schema: StructType | str) -> DataFrame:
        return read_folder(self.folder.spark, version_dir, schema, self._format)

    def _publish(self, version: int, write_fn: Callable[[str], None]) -> Folder:
        version_dir = self.folder.publish(f"version={version}", write_fn)
        self.retire_outdated(_RETAINED_VERSIONS)
        return version_dir


class BatchLog:
    """An append-only streaming table with one ``batch=N`` partition per batch.

    A batch may mark rows as *pending*: provisional results that later input may correct. They are visible only
    until the next batch, which re-emits them. This keeps the table up to date without rewriting any files.
    """

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._partition_by = ["row_status", *partition_by]

    def append(
        self, batch_id: int, df: DataFrame, pending: Column | bool = False
    ) -> None:
        """Append a batch, unless an earlier attempt already wrote it."""
        _check_batch_order(self.folder, "batch", batch_id)
        status = when(lit(pending), "pending").otherwise("final")
        write_fn = (
            df.withColumn("row_status", status)
            .write.partitionBy(*self._partition_by)
            .parquet
        )
        self.folder.publish(f"batch={batch_id}", write_fn)
        (self.folder / f"batch={batch_id - _RETAINED_VERSIONS}").retire(
            "row_status=pending"
        )

    def pending_before(self, batch_id: int) -> DataFrame:
        """Read the previous batch's pending rows, which this batch must re-emit."""
        pending_dir = self.folder / f"batch={batch_id - 1}" / "row_status=pending"
        return read_folder(
            self.folder.spark,
            pending_dir if pending_dir.exists() else None,
            self.schema,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by one batch. If it was retried, these come from the committed attempt."""
        return read_folder(
            self.folder.spark, self.folder / f"batch={batch_id}", self.schema
        ).drop("row_status")

    def read(self, include_pending: bool = True) -> DataFrame:
        """Read the final rows of all batches and, optionally, the pending rows of the latest batch."""
        batch_ids = self.folder.numbers("batch")
        df = read_folder(
            self.folder.spark, self.folder if batch_ids else None, self.schema
        )
        if "batch" not in df.columns:
            return df
        is_visible = (col("row_status") == "final") & (col("batch") <= batch_ids[-1])
        if include_pending:
            is_visible |= col("batch") == batch_ids[-1]
        return df.filter(is_visible).drop("batch", "row_status")


class DeltaTable:
    """A keyed merge-on-read table where each streaming batch writes only its changed rows, as ``delta=N``.

    ``merge`` reduces the rows for each key to their current state. To bound the number of deltas, they are
    periodically compacted into ``base=N``, the table state before batch N.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.folder = folder
        self.schema = schema
        self._merge = merge

    def read(self) -> DataFrame:
        return self._merge(self._read(self._parts_before(math.inf)))

    def before_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of all earlier batches without merging them."""
        return self._read(self._parts_before(batch_id))

    def fold_if_due(
        self, batch_id: int, prune: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact earlier batches into a new base if their folder count exceeds the configured limit.

        Call this at the start of a batch. Only the rows returned by ``prune`` are retained.
        """
        if len(self._parts_before(batch_id)) > int(
            self.folder.spark.conf.get(MAX_DELTAS_OPTION, str(_DEFAULT_MAX_DELTAS))
        ):
            self.folder.publish(
                f"base={batch_id}",
                prune(self._merge(self.before_batch(batch_id))).write.parquet,
            )
            for name in self.folder.names("{base,delta}=*"):
                if int(name.partition("=")[2]) < batch_id:
                    (self.folder / name).retire()

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Idempotently write a batch's delta and return the stored rows."""
        _check_batch_order(self.folder, "delta", batch_id)
        return self._read([self.folder.publish(f"delta={batch_id}", df.write.parquet)])

    def _parts_before(self, batch_id: float) -> list[Folder]:
        base_id = max(self.folder.numbers("base"), default=0)
        deltas = [
            f"delta={delta_id}"
            for delta_id in self.folder.numbers("delta")
            if base_id <= delta_id < batch_id
        ]
        return [
            self.folder / name
            for name in ([f"base={base_id}"] if base_id else []) + deltas
        ]

    def _read(self, folders: list[Folder]) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else read_folder(spark, None, self.schema)
        )


def read_folder(
    spark: SparkSession,
    folder: Folder | None,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a folder with the given schema, or return an empty DataFrame if ``folder`` is None."""
    if folder is None:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.load(folder.path, file_format, schema)


def _get_next_version(folder: Folder) -> int:
    return max(folder.numbers("version"), default=-1) + 1


def _check_batch_order(folder: Folder, key: str, batch_id: int) -> None:
    """Raise if output for the next batch already exists.

    Only the latest batch is ever retried, so later output means the checkpoint was lost or replaced.
    """
    if (folder / f"{key}={batch_id + 1}").exists():
        raise RuntimeError(
            f"{folder.path} is ahead of the stream's checkpoint; use a new output folder"
        )
