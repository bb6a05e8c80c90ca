"""Tests for the line-level quality classifier. Low-quality text is synthetic and deliberately corrupted."""

from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from linepulse.llm import queries
from linepulse.llm.line_crf import forward_backward
from linepulse.llm.quality import fit_quality_model, line_labels, score_quality
from tests.explain import get_query_plan
from tests.llm.texts import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def good(seed: object, num_lines: int = 3) -> str:
    return "\n".join(
        generate_text((seed, i), 12).capitalize() + "." for i in range(num_lines)
    )


def generate_low_quality_text(seed: object) -> str:
    return good(seed).replace(" ", "$$$ ")


def fit(spark, rows: list[tuple], labels: list[tuple], **fit_kwargs: int):
    docs_df, labels_df = (
        add_conflicting_columns(df)
        for df in (documents(spark, rows), documents(spark, labels, LABELS_SCHEMA))
    )
    return fit_quality_model(docs_df, labels_df, col("quality") == 1, **fit_kwargs)


def scores(spark, model, *texts: str | None) -> list[float]:
    return [
        row.score
        for row in score_quality(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model where every low-quality document starts with a good line, so line labels must be inferred."""
    rows = [
        (
            doc_id,
            (
                good(doc_id)
                if doc_id % 3
                else f"{good(-doc_id, 1)}\n{generate_low_quality_text(doc_id)}"
            ),
        )
        for doc_id in range(90)
    ] + [(90, None), (None, "x")]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(91)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    return fit(spark, rows + rows[:5], labels)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 0, 1, 9, 9, 14, 16])
    emissions = rng.normal(0, 3, 16)
    transitions = rng.normal(0, 2, (2, 2))
    emissions[3] = 600
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)), int)
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
        log_partition += np.log(weights.sum())
    for actual, expected in zip(
        forward_backward(emissions, transitions, offsets),
        (marginals, transition_counts, log_partition),
    ):
        np.testing.assert_allclose(actual, expected)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id.keys() == {
        row["doc_id"] for row in read_sample_rows(sample_dir, "documents")
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    rows_by_id[label["doc_id"]].predicted == quality
                    for label in held_out
                    if label["quality"] == quality
                ]
            )
            >= 0.9
        )
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("apply_model") == 1
    )


def test_labels_individual_lines(spark, model):
    text = f"{good('a', 1)}\n\n  {generate_low_quality_text('b')}"
    [lines] = documents(spark, [(1, text)]).select(line_labels(model)).first()
    assert [text[line.start : line.start + line.length] for line in lines] == [
        good("a", 1),
        *generate_low_quality_text("b").split("\n"),
    ]
    assert [line.good > 0.5 for line in lines] == [True, False, False, False]


def test_score_is_weighted_by_line_length(spark, model):
    long_line = generate_text("long", 300).capitalize() + "."
    short_line = good("short", 1)
    mixed_texts = (
        f"{good_line}\n{bad_line.replace(' ', '$$$ ')}"
        for good_line, bad_line in [(long_line, short_line), (short_line, long_line)]
    )
    mostly_good_score, mostly_bad_score = scores(spark, model, *mixed_texts)
    assert mostly_good_score > 0.7 > 0.3 > mostly_bad_score


def test_scores_edge_case_rows(spark, model):
    assert scores(spark, model, None, "", " \n ") == [0, 0, 0]
    rows = [
        (None, good(1)),
        (2, generate_low_quality_text(2)),
        (2, generate_low_quality_text(2)),
        (3, good("very long", 20_000)),
    ]
    result = (
        score_quality(add_conflicting_columns(documents(spark, rows)), model)
        .sort("doc_id")
        .collect()
    )
    assert [(row.predicted, row.id) for row in result] == [
        (label, "theirs") for label in (1, 0, 0, 1)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_learns_from_labels_and_respects_sample_size_limit(spark):
    rows = [
        (doc_id, good(doc_id).replace(" ", " lorem " if doc_id % 2 else " ipsum ", 4))
        for doc_id in range(200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(200)]
    unseen_texts = (
        good("new").replace(" ", word, 4) for word in (" lorem ", " ipsum ")
    )
    positive_score, negative_score = scores(
        spark, fit(spark, rows, labels), *unseen_texts
    )
    assert positive_score > 0.7 > 0.3 > negative_score
    assert scores(spark, fit(spark, rows, labels, sample_bytes=10), good("new")) == [
        pytest.approx(0.5)
    ]
