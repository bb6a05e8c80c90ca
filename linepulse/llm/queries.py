"""Predefined queries that apply the corpus operators to full tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from linepulse.llm import (
    block_repeats,
    decontamination,
    main_text,
    mixing,
    near_duplicates,
    quality,
    suffix_repeats,
)
from linepulse.llm.corpus import read_corpus_table


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every 200-byte substring that occurs more than once in the corpus."""
    return suffix_repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing every word 13-gram that appears in an earlier document."""
    normalised_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    deduped = block_repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 13 AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, verbatim or with different numbers, units and names."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_leaks(docs.select("doc_id", "text"), benchmark).drop(
        "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on the labels of 80% of the ids, holding out the other 20%."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality_model(
        docs, labels.filter(~held_out), col("quality") == 1
    )
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix with round-robin source weights 3, 1, 2, a budget of 1.5x the total words, and at most two epochs."""
    return mixing.mix_sources(
        docs, mixing.round_robin_weights(3, 1, 2), budget_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix allocates to each document."""
    return standard_mix(read_corpus_table(spark, data_dir, "documents")).allocation()
