"""Intermediate tables in the cluster's shared storage. They truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.folders import Folder
from linepulse.sources.scratch import create_scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a scratch table that is kept until the application ends."""
    return _write(df, create_scratch_folder(df.sparkSession, label) / "rows")


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize_table`` whose tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, label)
    table_ids = count()
    try:
        yield lambda df: _write(df, folder / f"table-{next(table_ids)}")
    finally:
        folder.remove()


def _write(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are never reused, so they are cleaned up eagerly."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_OPTION)
    spark.conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        df.write.parquet(folder.path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_OPTION, previous_setting)
    return spark.read.schema(df.schema).parquet(folder.path)
