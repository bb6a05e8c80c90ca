"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. Stages keep the columns of ``documents`` and drop any others. Null ids, languages and sources
pass through, texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from linepulse.llm import decontamination, near_duplicates, quality, suffix_repeats
from linepulse.llm.corpus import read_corpus_table
from linepulse.llm.queries import standard_mix
from linepulse.llm.workspace import materialize_table, workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, including those with null or blank text."""
    model = quality.fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels"), col("quality") == 1
    )
    return docs.select(*COLUMNS).filter(
        quality.quality_score(model) >= quality.ACCEPTANCE_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs.select(*COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and drop documents that become blank as a result."""
    deduped_df = suffix_repeats.remove_repeats(docs.select(*COLUMNS))
    was_modified = col("n_removed") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", when(was_modified, length("text")).otherwise(col("n_chars"))
    )
    return deduped_df.filter(~was_modified | col("text").rlike(r"\S")).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted values."""
    flagged_df = decontamination.flag_leaks(
        docs.select(*COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: one row each time a document is sampled, with its training ``epoch`` and ``position``."""
    return standard_mix(docs.select(*COLUMNS)).documents()


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    with workspace(spark, "pipeline") as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_table(final_stage(spark, docs, sf_dir), "mix")
