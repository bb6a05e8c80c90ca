"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "check",
    "spans",
    "start",
    "size",
    "count",
    "row",
    "range",
    "score",
    "position",
    "hash",
    "block",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate random lower-case words; texts from different seeds have negligible overlap."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with the rows spread over up to three partitions."""
    return make_dataframe(spark, schema, rows).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def query_sample_table(query: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir) / f"{table}.parquet"))
        return connection.sql(query).fetchall()


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\x01+", bytes(mask))]
