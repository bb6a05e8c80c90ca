"""Tests for benchmark contamination detection. All benchmark questions are synthetic."""

from __future__ import annotations

import pytest

from linepulse.llm import decontamination, queries
from linepulse.llm.decontamination import find_leaks, flag_leaks
from tests.compare import assert_rows
from tests.llm.texts import (
    documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
TRADE_TEMPLATE = (
    "{0} has {4} apples and gives {5} of them to {1}. Then {2} walks {6} to the market in {8} "
    "and pays {7} for a bag. How many apples does {3} have left?"
)
ORIGINAL = TRADE_TEMPLATE.format(
    "Tom", "Ann", "Ann", "Tom", 12, 5, "3 km", "$4", "Rome"
)
REWRITTEN = TRADE_TEMPLATE.format(
    "Mary Jo",
    "Émile",
    "Émile",
    "Mary Jo",
    "1,250.5",
    "twenty-one",
    "7miles",
    "€9",
    "Lima",
)
GIFT_TEMPLATE = (
    "{0} buys {3} pens and {1} hands {4} to {2} teacher. How many pens does {1} keep?"
)
PASSAGE = generate_text("passage", 40)
BENCHMARK = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PASSAGE),
    (3, "what do owls eat today"),
    (4, "1 2 3 4 5, 6, 7, 8, 9"),
]
BENCHMARK += [
    (5, None),
    (6, ""),
    (7, "yes"),
    (8, GIFT_TEMPLATE.format("Tom", "he", "his", 12, 5)),
]
MEAN_QUESTION = "What is the mean of 12, 15, 18, 21, 24 and 27?"
SUM_TEMPLATE = "{0} wants the sum of 31, 8, 77, 5, 64 and 90"
BENCHMARK += [
    (9, MEAN_QUESTION),
    (10, "What is 17 * 23 + 45?"),
    (11, "Calculate 8418 + 4111"),
    (12, "2 3 5 7 11 13 17"),
]
BENCHMARK += [(13, SUM_TEMPLATE.format("Tom")), (14, "42")]
HIKE_TEMPLATE = "a walker climbs the hill for {0} and then rests by the lake for {1} before going home"
CRATES_TEMPLATE = "each of the 6 crates in the old barn holds exactly {0} melons that ripened under the warm sun last summer"
SHARED_PREFIX_TEMPLATE = f"{generate_text('before', 14)} 7 boxes of {{0}} eggs"
BENCHMARK += [
    (15, HIKE_TEMPLATE.format("2 hours", "3 hours")),
    (16, CRATES_TEMPLATE.format(6)),
    (17, SHARED_PREFIX_TEMPLATE.format(7)),
]

CASES = {
    "verbatim": (
        f"{generate_text(1, 30)} {ORIGINAL} {generate_text(2, 30)}",
        [1],
        False,
    ),
    "upper case": (ORIGINAL.upper(), [1], False),
    "other spacing": (
        ORIGINAL.lower().replace(". ", " ;\n").replace(" ", "  "),
        [1],
        False,
    ),
    "other values": (f"Homework: {REWRITTEN}", [1], True),
    "other pronouns": (GIFT_TEMPLATE.format("Ida", "she", "her", 9, 2), [8], True),
    "other words than pronouns": (
        GIFT_TEMPLATE.format("Ida", "nobody", "any", 9, 2),
        [],
        False,
    ),
    "asked twice": (f"{REWRITTEN} {ORIGINAL}", [1], False),
    "names do not recur": (
        TRADE_TEMPLATE.format("Bob", "Eve", "Joe", "Sue", 7, 2, "3 km", "$4", "Oslo"),
        [],
        False,
    ),
    "names fall together": (
        TRADE_TEMPLATE.format("Bob", "Bob", "Bob", "Bob", 7, 2, "3 km", "$4", "Oslo"),
        [],
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[9:22]), [2], False),
    "twelve words": (" ".join(PASSAGE.split()[9:21]), [], False),
    "short item": ("So, what do owls eat today? Mice.", [3], False),
    "very long": (
        f"{PASSAGE} {generate_text('long', 150_000)} {ORIGINAL}",
        [1, 2],
        False,
    ),
    "other figures": ("9 8 7 6 5, 4, 3, 2, 1, yes", [], False),
    "dense in numbers": (
        f"{generate_text(3, 30)} {MEAN_QUESTION} {generate_text(4, 30)}",
        [9],
        False,
    ),
    "two literals": ("Try this. What is 17 * 23 + 45? Good luck.", [10], False),
    "a number follows": ("what is 17 * 23 + 45 436", [10], False),
    "three tokens": ("Now calculate 8418 + 4111 by hand.", [11], False),
    "only figures": ("The primes 2 3 5 7 11 13 17 19 come first.", [12], False),
    "same figures for another name": (SUM_TEMPLATE.format("Ida"), [13], True),
    "figures in another order": ("17 13 11 7 5 3 2", [], False),
    "another sum": ("What is 18 * 24 + 46? Not 42.", [], False),
    "nothing but a word": ("Yes.", [7], False),
    "a unit in the singular": (HIKE_TEMPLATE.format("1 hour", "4 hours"), [15], True),
    "an irregular singular": (HIKE_TEMPLATE.format("1 foot", "4 feet"), [15], True),
    "units do not recur": (HIKE_TEMPLATE.format("1 day", "4 hours"), [], False),
    "unchanged around a conflict": (CRATES_TEMPLATE.format(9), [16], False),
    "unchanged before a conflict": (SHARED_PREFIX_TEMPLATE.format(9), [17], False),
    "same topic": (
        "Tom has 12 apples and a basket. How many pears does Ann buy at the market for $4?",
        [],
        False,
    ),
    "clean": (generate_text("clean", 300), [], False),
    "empty": ("", [], False),
    "null": (None, [], False),
}


@pytest.fixture(scope="module")
def flagged(spark):
    rows = [
        (doc_id, text, name)
        for doc_id, (name, (text, _, _)) in enumerate(CASES.items())
    ]
    docs_df = documents(spark, rows, "doc_id bigint, text string, name string")
    return {
        row.name: row
        for row in flag_leaks(
            docs_df, documents(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_document_has_expected_contamination_flags(flagged, name):
    _, item_ids, reparameterised = CASES[name]
    row = flagged[name]
    assert (row.contaminated, row.item_ids, row.reparameterised) == (
        bool(item_ids),
        item_ids,
        reparameterised,
    )


def test_query_matches_substring_search_on_sample(spark, sample_dir):
    items = [
        (item["item_id"], item["text"].casefold())
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = [
        (row["doc_id"], row["text"].casefold())
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts
    ]
    assert any(item_ids for _, item_ids in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_ids"),
        expected,
    )


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_WORDS", 1)
    docs_df = documents(
        spark, [(1, " ".join(PASSAGE.split()[:20])), (2, generate_text(2, 99))]
    )
    assert_rows(
        find_leaks(docs_df, documents(spark, BENCHMARK, ITEMS_SCHEMA)),
        [(1, 2, 20, 0.5, False)],
    )


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (1, "clean"), (None, PASSAGE), (None, "clean")]
    benchmark_df = add_conflicting_columns(
        documents(spark, [(None, PASSAGE)], ITEMS_SCHEMA)
    )
    result_df = flag_leaks(
        add_conflicting_columns(documents(spark, rows)), benchmark_df
    )
    assert_rows(
        result_df.select("doc_id", "text", "contaminated", "id"),
        [(*row, row[1] == PASSAGE, "theirs") for row in rows],
    )


def test_empty_corpus_or_benchmark_flags_no_documents(spark):
    assert (
        flag_leaks(
            documents(spark, []), documents(spark, BENCHMARK, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        not flag_leaks(
            documents(spark, [(1, PASSAGE)]), documents(spark, [], ITEMS_SCHEMA)
        )
        .first()
        .contaminated
    )
