"""Score document quality with a line-level conditional random field (CRF).

The model is fitted on a bounded sample of labelled documents and then applied to the whole corpus without a shuffle.
It uses only text features. The forward-backward algorithm gives each line's marginal probability of being good. The
document score is the length-weighted mean of these probabilities, calibrated on the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    octet_length,
    xxhash64,
)

from linepulse.llm import arrays
from linepulse.llm.corpus import text_or_empty
from linepulse.llm.line_crf import LineModel
from linepulse.llm.line_features import LineFeatureExtractor, LineFeatures

ACCEPTANCE_THRESHOLD = 0.3
SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 12 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    is_good: Column,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> LineModel:
    """Fit a model that predicts ``is_good``, evaluated on ``labels``, from the texts in ``docs``, joined on ``doc_id``.

    Documents are sampled by hash, up to ``sample_documents`` ids and ``sample_bytes`` in total, and never truncated.
    Null ids and null conditions are ignored, a document with multiple labels is good only if all are positive, and
    duplicate rows count once. If there is no labelled text, the model scores every text 0.5.
    """
    doc_labels = labels.groupBy("doc_id").agg(bool_and(is_good).alias("good")).dropna()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sizes = texts.groupBy("doc_id").agg(F.sum(octet_length("text")).alias("size"))
    candidates = (
        sizes.join(doc_labels, "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )
    sample_labels, remaining_bytes = {}, sample_bytes
    for doc_id, size, label in candidates.collect():
        if size <= remaining_bytes:
            sample_labels[doc_id], remaining_bytes = label, remaining_bytes - size

    sample_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(list(sample_labels), pa.int64())})
    )
    sample = texts.join(broadcast(sample_ids), "doc_id").distinct().toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    extractor = LineFeatureExtractor()
    sample_texts = sample["text"].combine_chunks()
    features = LineFeatures.joined(
        [
            extractor.read(sample_texts[rows])
            for rows in arrays.slice_by_bytes(sample_texts) or [slice(0)]
        ]
    )
    return LineModel.fit(
        features,
        np.array(
            [sample_labels[doc_id] for doc_id in sample["doc_id"].to_pylist()], bool
        ),
    )


def quality_score(model: LineModel, text_col: str = "text") -> Column:
    """Return the probability that a document is good. Null, empty or blank texts score 0; identical texts score the same."""
    return _apply_model_udf(
        model,
        text_col,
        "double",
        lambda features, marginals: pa.array(model.text_scores(features, marginals)),
    )


def score_quality(
    docs: DataFrame, model: LineModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Add ``score`` from ``quality_score`` and ``predicted`` (1 if ``score >= threshold``), preserving duplicate rows."""
    scored = docs.withColumn("score", quality_score(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def line_labels(model: LineModel, text_col: str = "text") -> Column:
    """Return each non-blank line's ``start`` and ``length`` in code points, and its probability of being ``good``."""

    def to_line_structs(features: LineFeatures, marginals: np.ndarray) -> pa.Array:
        structs = pa.StructArray.from_arrays(
            [features.starts, features.lengths, marginals], ["start", "length", "good"]
        )
        return arrays.to_list_array(features.offsets, structs)

    return _apply_model_udf(
        model,
        text_col,
        "array<struct<start: bigint, length: bigint, good: double>>",
        to_line_structs,
    )


def _apply_model_udf(
    model: LineModel,
    text_col: str,
    schema: str,
    build_output: Callable[[LineFeatures, np.ndarray], pa.Array],
) -> Column:
    def apply_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = LineFeatureExtractor()
        for texts in batches:
            for rows in arrays.slice_by_bytes(texts):
                features = extractor.read(texts[rows])
                yield build_output(features, model.line_marginals(features))

    return arrow_udf(apply_model, schema)(text_or_empty(text_col))
