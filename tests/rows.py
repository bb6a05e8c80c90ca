"""Helpers for building small test tables. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linepulse import schemas
from linepulse.sources.folders import Folder
from linepulse.sources.tables import TABLES

START = datetime(2024, 1, 1)
START_MILLIS = 1_704_067_200_000

_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
}
_SAMPLE_LINE = "2024-01-01 10:00:00,2024-01-01 10:00:00,s1,A,1234,1234@example,4936,10.0.0.4,0,0,0,172.0.4.210,aaa-4,Idle"
_record_ids = itertools.count(1)


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def millis_at(seconds: float) -> int:
    return START_MILLIS + round(seconds * 1000)


def line(**overrides: object) -> str:
    """Build a valid CDR line for network element 10.0.0.4/1, with the given field overrides."""
    return ",".join(
        map(
            str,
            (
                dict(zip(schemas.WIRE_FIELDS, _SAMPLE_LINE.split(","), strict=True))
                | overrides
            ).values(),
        )
    )


def make_record(
    arrival_seconds: float,
    updated: float | None = None,
    vlan: int = 1,
    **overrides: object,
) -> dict:
    """Build an active record for BRAS ``b``. Times are seconds from ``START``; ``updated`` defaults to the arrival time."""
    defaults = {
        "record_id": next(_record_ids),
        "arrived_at": timestamp_at(arrival_seconds),
        "last_update": timestamp_at(arrival_seconds if updated is None else updated),
        "session_id": "s1",
        "state": "A",
        "phone": "p1",
        "nas_port": vlan << 12,
        "bras": "b",
        "bytes_down": 0,
        "bytes_up": 0,
        "duration": 0,
    }
    return defaults | overrides


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    columns = dict(column.split() for column in schema.split(","))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema({name: _TYPES[dtype] for name, dtype in columns.items()})
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples, filling missing columns with null."""
    table = make_arrow_table(schema, rows)
    utc_types = {_TYPES["timestamp"]: pa.timestamp("us", "UTC")}
    types = {
        field.name: utc_types.get(field.type, field.type) for field in table.schema
    }
    return spark.createDataFrame(table.cast(pa.schema(types)))


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write each table as a directory of three Parquet files, so that it is read by several tasks."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir()
        rows = list(rows)
        for part in range(3):
            pq.write_table(
                make_arrow_table(TABLES[name], rows[part::3]),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


class Inbox(Folder):
    """A test input directory that simulates arrival times by setting file modification times."""

    def __init__(self, spark: SparkSession, path: Path) -> None:
        super().__init__(spark, str(path))
        self.create()
        self._numbers = itertools.count()

    def drop_lines(
        self, arrival_seconds: float, lines: Iterable[str], name: str | None = None
    ) -> None:
        path = Path(self.path) / (name or f"{next(self._numbers)}.txt")
        path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
        os.utime(path, (millis_at(arrival_seconds) / 1000,) * 2)

    def drop_records(self, records: Iterable[Mapping]) -> None:
        file_index = next(self._numbers)
        path = Path(self.path) / f"{file_index}.parquet"
        pq.write_table(make_arrow_table(schemas.RECORDS_SCHEMA, records), path)
        os.utime(path, (millis_at(file_index) / 1000,) * 2)
