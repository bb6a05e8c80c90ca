"""Batch jobs that ingest text lines into tables and export tables as text files.

Each job reads its input in one pass and writes valid and quarantined rows to a single new version of its output
folder, so both are committed atomically and replace the previous run's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json, when, zeroifnull

from linepulse.operators import parsing
from linepulse.operators.archive import with_slice_numbers
from linepulse.settings import SettingsError
from linepulse.sources.folders import Folder
from linepulse.sources.sinks import SnapshotTable

SLICE_SECONDS = 600


@dataclass(frozen=True)
class WriteResult:
    """A job's output, read back from storage. ``folder`` contains only the accepted partition."""

    folder: Folder
    accepted: DataFrame
    quarantined: DataFrame


def ingest_lines(lines: DataFrame, output: Folder) -> WriteResult:
    """Parse lines into a typed record table. Invalid lines are quarantined unchanged with a rejection reason."""
    classified_df = parsing.classify_lines(lines)
    table = SnapshotTable(output, classified_df.schema)
    version_folder = table.replace_with(
        classified_df.write.partitionBy("outcome").parquet
    )
    table.retire_outdated()
    stored_df = table.read()
    return WriteResult(
        _accepted_folder(version_folder),
        parsing.accepted_part(stored_df),
        parsing.quarantined_part(stored_df),
    )


def export_records(records: DataFrame, output: Folder) -> WriteResult:
    """Write records in the wire format. Unserializable records are quarantined as JSON with a rejection reason."""
    rejected_json = to_json(
        struct("reason", *records.columns),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    line = when(col("reason").isNull(), col("line")).otherwise(rejected_json)
    return _write_text(
        parsing.format_records(records).select(
            line.alias("line"), parsing.validation_outcome()
        ),
        output,
    )


def slice_archive(
    archive: DataFrame,
    output: Folder,
    slice_seconds: int = SLICE_SECONDS,
    time_format: str | None = None,
) -> WriteResult:
    """Write archived lines as text files partitioned by time slice. Lines without a timestamp are quarantined."""
    if slice_seconds < 1:
        raise SettingsError("a slice must last at least a second")
    outcome = when(col("slice_no").isNull(), parsing.QUARANTINED).otherwise(
        parsing.ACCEPTED
    )
    sliced_df = with_slice_numbers(archive.select("line"), slice_seconds, time_format)
    # Rebalance to handle skew: a small slice produces one file, while a large one is split across tasks.
    rebalanced_df = sliced_df.hint("rebalance", "slice_no")
    return _write_text(
        rebalanced_df.select(
            "line", outcome.alias("outcome"), zeroifnull("slice_no").alias("slice_no")
        ),
        output,
    )


def _write_text(df: DataFrame, output: Folder) -> WriteResult:
    """Write the first column as text, partitioned by the remaining columns."""
    table = SnapshotTable(output, df.schema)
    version_folder = table.replace_with(df.write.partitionBy(*df.columns[1:]).text)
    table.retire_outdated()
    outcomes = [parsing.ACCEPTED, parsing.QUARANTINED]
    has_files = any(
        (version_folder / f"outcome={outcome}").exists() for outcome in outcomes
    )
    stored_df = (
        output.spark.read.schema(df.schema).text(version_folder.path)
        if has_files
        else df.limit(0)
    )
    accepted_df, quarantined_df = (
        stored_df.filter(col("outcome") == outcome).drop("outcome")
        for outcome in outcomes
    )
    return WriteResult(_accepted_folder(version_folder), accepted_df, quarantined_df)


def _accepted_folder(version_folder: Folder) -> Folder:
    return version_folder / f"outcome={parsing.ACCEPTED}"
