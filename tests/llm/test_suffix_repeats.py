"""Tests for repeated-substring removal, checked against a brute-force count of byte windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from linepulse.llm import queries
from linepulse.llm.suffix_repeats import remove_repeats, find_repeat_groups
from tests.compare import assert_rows
from tests.llm.texts import (
    documents,
    find_marked_spans,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)


def brute_force_deduplicate(rows: list[tuple], window_size: int) -> list[tuple]:
    """Return the ID, byte length, removed spans and remaining bytes of each document."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[offset : offset + window_size])
        for text in texts
        for offset in range(len(text) - window_size + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if counts[hash(text[offset : offset + window_size])] > 1:
                removal_mask[offset : offset + window_size] = b"\x01" * window_size
        results.append(
            (
                doc_id,
                len(text),
                find_marked_spans(removal_mask),
                bytes(x for x, removed in zip(text, removal_mask) if not removed),
            )
        )
    return results


def generate_edge_case_rows() -> list[tuple]:
    """Generate duplicate, near-duplicate, periodic and small-alphabet texts, plus nulls and duplicate IDs."""
    rng = random.Random(5)
    base = generate_text("base", 25)
    texts = [base, base, "a" * 200, "ab" * 6, f"<{'xyz' * 90}>", "", None, "short"]
    texts += [
        base[:offset] + "#" + base[offset + 1 :]
        for offset in rng.sample(range(len(base)), 20)
    ]
    texts += [
        generate_text(n, 3) + base[20 : 28 + n] + generate_text(-n, 3)
        for n in range(1, 20)
    ]
    texts += ["".join(rng.choices("aéè", k=rng.randrange(60))) for _ in range(40)]
    duplicate_row = (900, generate_text("twice", 10))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, generate_text("other", 9)),
        (None, base[:50]),
        (None, generate_text("none", 9)),
    ]


@pytest.mark.parametrize(("size", "bucket_rows"), [(12, 1000), (30, 4)])
def test_remove_repeats_matches_brute_force_with_and_without_bucket_splitting(
    spark, size, bucket_rows
):
    rows = generate_edge_case_rows()
    result = remove_repeats(
        add_conflicting_columns(documents(spark, rows)), size, bucket_rows
    )
    expected = [(*row, "theirs") for row in brute_force_deduplicate(rows, size)]
    assert_rows(
        result.select("doc_id", "n_bytes", "spans", "kept_bytes", "check"), expected
    )


def test_repeated_bytes_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_deduplicate(rows, 200)
    ]
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_length_threshold_is_exact_and_long_texts_keep_utf8_boundaries(spark):
    text_a, text_b = (
        generate_text(seed, 90).replace("é", "e") for seed in ("one", "other")
    )
    filler = generate_text("long", 200_000)
    # The two accented letters share their first UTF-8 byte, which makes the second repeat 200 bytes long.
    rows = [
        (1, f"<{text_a[:199]}>"),
        (2, f"[{text_a[:199]}]"),
        (3, f"{filler}<{text_b[:199]}é>"),
        (4, f"[{text_b[:199]}è]"),
    ]
    result = remove_repeats(documents(spark, [*rows, (5, "a" * 3_000_000)])).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows(
        result,
        [
            (*rows[0], 0),
            (*rows[1], 0),
            (3, f"{filler}<>", 200),
            (4, "[]", 200),
            (5, "", 3_000_000),
        ],
    )


def test_groups_are_maximal_and_list_every_occurrence(spark):
    passage = generate_text("passage", 80).encode()
    other_passage = generate_text("other", 30).encode()
    prefix = passage[: passage.index(b" ", 150)]
    texts = [
        b"1" + passage + b"2",
        b"33" + passage + b"4" + other_passage + b"5",
        prefix + b"6",
        b"7" + other_passage + b"8" + other_passage,
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        documents(spark, enumerate(text.decode() for text in texts)), 40
    ).collect():
        groups[
            texts[row.doc_id][row.start : row.start + row.n_bytes],
            row.group_id,
            row.n_occurrences,
        ].add(row[3:])

    for (repeat, _, count), occurrences in groups.items():
        expected = {
            (doc_id, offset)
            for doc_id, text in enumerate(texts)
            for offset in range(len(text))
            if text.startswith(repeat, offset)
        }
        assert occurrences == expected and len(occurrences) == count
    repeats = {repeat for repeat, _, _ in groups}
    [suffix] = repeats - {prefix, other_passage}
    assert (
        len(repeats) == 3
        and passage.endswith(suffix)
        and len(prefix) + len(suffix) >= len(passage) + 39
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_repeat_groups(documents(spark, [])).collect() == []
