"""Scratch space on the cluster's shared storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from linepulse.session import is_local
from linepulse.settings import SettingsError
from linepulse.sources.folders import Folder, OwnedFolder


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = OwnedFolder(Folder(spark, _get_shared_root(spark)), f"linepulse-{label}")
    folder.create()
    folder.remove_on_exit()
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    The result survives executor loss and gives the query planner size statistics.
    """
    path = (create_scratch_folder(df.sparkSession, label) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise SettingsError("set spark.checkpoint.dir to a folder that all executors share")
