"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from linepulse.sources.tables import TABLES


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    return _to_tuples(run_sql(statement, data_dir))


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    expected = run_sql(statement, data_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual_df, _to_tuples(expected))


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(
        map(_normalize_value, _to_tuples(actual_df.toArrow())), key=_sort_key
    )
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _normalize_value(value):
    if isinstance(value, Mapping):
        value = tuple(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, tuple | list)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
