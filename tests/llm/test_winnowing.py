"""Tests for winnowing fingerprints, checked against a brute-force reference and the algorithm's guarantees."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col

from linepulse.llm.arrays import rolling_hashes
from linepulse.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    jaccard_similarity,
    find_matching_positions,
)
from tests.compare import assert_rows
from tests.explain import get_query_plan
from tests.llm.texts import documents, generate_text, add_conflicting_columns


def brute_force_winnow(
    text: str | None, gram_size: int, window_size: int
) -> tuple[list[int], list[int]]:
    positions = [i for i, character in enumerate(text or "") if not character.isspace()]
    if not positions:
        return [], []
    hashes = rolling_hashes(
        np.array([ord(text[i].lower()) for i in positions]),
        min(gram_size, len(positions)),
    )
    values, window_size = hashes.tolist(), min(window_size, len(hashes))
    windows = (
        reversed(range(start, start + window_size))
        for start in range(len(values) - window_size + 1)
    )
    min_indices = sorted({min(window, key=values.__getitem__) for window in windows})
    return hashes.view(np.int64)[min_indices].tolist(), [
        positions[i] for i in min_indices
    ]


def test_fingerprints_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "ab",
        "abcdefg",
        "a" * 30,
        "AB ab\tAb " * 9,
        "😀É" * 20,
        generate_text(1, 9),
        generate_text(2, 20000),
    ]
    rows = [*enumerate(texts), (3, "ab"), (None, "no id at all")]
    result = add_conflicting_columns(documents(spark, rows)).select(
        "doc_id", fingerprint("text", 4, 6)
    )
    assert_rows(
        result, [(doc_id, brute_force_winnow(text, 4, 6)) for doc_id, text in rows]
    )
    assert "Exchange" not in get_query_plan(result)


def test_locates_shared_passages_and_ignores_matches_below_noise_threshold(spark):
    def make_text_pair(seed: int, size: int) -> tuple[str, str]:
        passage = generate_text(seed, 50).replace(" ", "")[:size]
        return (
            f"{'1' * seed}{passage}{'2' * 60}",
            f"{'3' * (seed + 9)}{passage.upper()}{'4' * 60}",
        )

    rows = [
        (size, *make_text_pair(seed, size))
        for seed in range(60)
        for size in (GRAM_SIZE - 1, GRAM_SIZE + WINDOW_SIZE - 1)
    ]
    pairs = documents(spark, rows, "size bigint, one string, other string")
    for size, matches in pairs.select(
        "size", find_matching_positions(fingerprint("one"), fingerprint("other"))
    ).collect():
        assert {right_pos - left_pos for left_pos, right_pos in matches} == (
            set() if size < GRAM_SIZE else {9}
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(seed, 2000) for seed in range(3))
    rows = [
        (1.0, first, first),
        (1.0, None, ""),
        (0.0, first, None),
        (0.0, first, second),
    ]
    pairs = documents(
        spark,
        [*rows, (0.3, first + second, first + third)],
        "wanted double, one string, other string",
    )
    for expected, actual in pairs.select(
        "wanted", jaccard_similarity(fingerprint("one"), fingerprint(col("other")))
    ).collect():
        assert round(actual, 1) == expected


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(fingerprint("text")).collect() == []
