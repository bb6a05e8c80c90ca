"""Corpus table schemas, document keys, and helpers for joining operator results back to documents.

Operators read only the columns they reference. Other columns pass through unless overwritten by an output column
of the same name. Null texts are treated as empty strings.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

KEY = ["id", "check"]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name).cast("string"), lit(""))


def key_columns(id_column: str = "doc_id") -> list[Column]:
    """Return the ``KEY`` columns: the row's id (or its text hash if the id is null) and a checksum of the text.

    The checksum distinguishes different texts that share an id, so ids may be null or duplicated.
    """
    row_id = coalesce(col(id_column).cast("bigint"), xxhash64(text_or_empty()))
    return [row_id.alias("id"), F.hash(text_or_empty()).alias("check")]


def select_keyed_texts(docs_df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the ``KEY`` columns and ``text`` for every row."""
    return docs_df.select(*key_columns(id_column), text_or_empty().alias("text"))


def join_annotations(
    docs_df: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``annotations_df`` to ``docs_df`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching annotation as a struct, or null if there is none.
    ``annotations_df`` must have at most one row per ``KEY``.
    """
    annotation_column = temp_column_name()
    keyed_df, join_keys = with_key(docs_df)
    joined_df = keyed_df.join(
        annotations_df.select(*KEY, struct("*")).toDF(*join_keys, annotation_column),
        join_keys,
        "left",
    )
    return assign_columns(joined_df, build_columns(col(annotation_column))).drop(
        *join_keys, annotation_column
    )


def with_key(docs_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the ``KEY`` columns under temporary names, and return the DataFrame and those names."""
    key_names = [temp_column_name() for _ in KEY]
    return docs_df.withColumns(dict(zip(key_names, key_columns()))), key_names


def assign_columns(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns like ``withColumns``, ensuring that even nested lambdas see the original values."""
    temp_names = {name: temp_column_name() for name in columns}
    staged_df = df.withColumns(
        {temp_names[name]: column for name, column in columns.items()}
    )
    return staged_df.withColumns(
        {name: col(temp_names[name]) for name in columns}
    ).drop(*temp_names.values())


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into one sorted ``spans`` array per ``KEY``."""
    doc_window = Window.partitionBy(*KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = when(coalesce(col("start") > previous_max_end, lit(True)), col("start"))
    return (
        spans_df.withColumn("opens", run_start)
        .withColumn("run", F.max("opens").over(doc_window))
        .groupBy(*KEY, col("run").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def spans_or_empty(annotation: Column) -> Column:
    """Return the ``spans`` of a ``merge_spans`` row, or an empty array if the document has no such row."""
    return coalesce(annotation["spans"], array())


def total_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
