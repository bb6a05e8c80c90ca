"""Tests for cross-document passage deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random

import pytest

from linepulse.llm import block_repeats, queries
from linepulse.llm.block_repeats import find_repeats, remove_repeats
from tests.compare import assert_rows
from tests.llm.texts import (
    documents,
    find_marked_spans,
    generate_text,
    query_sample_table,
    split_words,
    add_conflicting_columns,
)


def brute_force_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, word count, removed spans, remaining words) for each row."""
    tokenised_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(tokenised_docs):
        for start in range(len(words) - window_size + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + window_size]), doc_id
            )
    results = []
    for doc_id, words in tokenised_docs:
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if first_doc_by_ngram[tuple(words[start : start + window_size])] < doc_id:
                duplicate_mask[start : start + window_size] = [True] * window_size
        results.append(
            (
                doc_id,
                len(words),
                find_marked_spans(duplicate_mask),
                [
                    word
                    for word, is_duplicate in zip(words, duplicate_mask)
                    if not is_duplicate
                ],
            )
        )
    return results


@pytest.mark.parametrize(
    ("window", "vocabulary", "direct_shards"),
    [(13, ["a", "é"], 1000), (6, ["a", "b", "A", "a\xa0b", "c."], 4)],
)
def test_removal_matches_brute_force_with_direct_and_relayed_shuffles(
    spark, monkeypatch, window, vocabulary, direct_shards
):
    monkeypatch.setattr(block_repeats, "_MOST_DIRECT_SHARDS", direct_shards)
    rng = random.Random(window)

    def make_random_text() -> str:
        words = rng.choices(vocabulary, k=rng.randrange(70))
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    rows = [(doc_id, make_random_text()) for doc_id in rng.sample(range(-100, 100), 90)]
    duplicate_row = (500, generate_text("twice", 30))
    rows += [
        duplicate_row,
        duplicate_row,
        (500, make_random_text()),
        (501, None),
        (502, ""),
        (503, " \n"),
        (2**63 - 1, duplicate_row[1]),
    ]
    result = remove_repeats(
        add_conflicting_columns(documents(spark, rows)), window
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), split_words(row.text))
        for row in result
    ]
    assert sorted(actual) == sorted(brute_force_deduplicate(rows, window))
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) and row.id == "theirs"
        for row in result
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_sample_table(
        queries.REPEATED_PASSAGES_SQL, sample_dir, "documents"
    )
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_matches_extend_to_full_duplicate_span_at_every_alignment(spark):
    source_words = generate_text("source", 60).split()
    rows = [(0, " ".join(source_words))]
    rows += [
        (
            1 + offset,
            f"{generate_text(offset, 3)} {generate_text(f'own {offset}', offset + 14)}",
        )
        for offset in range(7)
    ]
    rows += [
        (
            11 + offset,
            " ".join(
                [
                    "before",
                    *rows[1 + offset][1].split()[3 + offset : 16 + offset],
                    "after",
                ]
            ),
        )
        for offset in range(7)
    ]
    rows += [
        (20, " ".join(["x", "y", *source_words[5:45], "z"])),
        (21, " ".join(source_words[47:59])),
    ]
    expected = [(11 + offset, 1, 14, 1 + offset, 3 + offset) for offset in range(7)] + [
        (20, 2, 42, 0, 5)
    ]
    assert_rows(find_repeats(documents(spark, rows)), expected)


def test_preserves_whitespace_and_handles_long_texts_and_null_ids(spark):
    filler = generate_text("long", 150_000)
    passage = generate_text("passage", 20)
    other_passage = generate_text("other", 20)
    rows = [
        (1, f"{filler} {passage}"),
        (2, f"Title\n\n{passage}\nEnd.\n"),
        (None, f"a {other_passage}"),
        (None, f"b {other_passage}"),
    ]
    result = remove_repeats(documents(spark, rows)).collect()
    assert {row.doc_id: row.text for row in result if row.doc_id} == {
        1: rows[0][1],
        2: "Title\n\nEnd.\n",
    }
    assert sorted(row.n_removed for row in result if row.doc_id is None) == [0, 20]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
