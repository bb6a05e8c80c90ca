"""Tests for source mixing against a reference water-filling allocation and fair queueing properties."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from linepulse.llm import queries
from linepulse.llm.mixing import mix_sources, named_weights
from tests.explain import get_query_plan
from tests.llm.texts import (
    documents,
    read_sample_rows,
    split_words,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while True:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mix_matches_targets(allocation: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in allocation) == Counter(
        doc_sizes
    )
    source_sizes, sampled_words = Counter(), Counter()
    for row in allocation:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    max_doc_size = max(row.size for row in allocation)
    for row in allocation:
        assert row.source_size == source_sizes[
            row.source
        ] and row.target == pytest.approx(targets[row.source])
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(sampled_words[row.source] - row.target) <= max_doc_size
        )
    assert abs(sampled_words.total() - 1.5 * source_sizes.total()) <= max_doc_size / 2


def test_query_meets_targets_on_sample_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    result_df = queries.source_mix(spark, sample_dir)
    assert_mix_matches_targets(result_df.collect(), rows)
    assert "Python" not in get_query_plan(result_df)


def test_allocation_of_edge_case_rows_is_independent_of_partitioning(
    spark, uncoalesced
):
    rng = random.Random(3)
    sources = ["hot"] * 12 + ["Zed", "a", "a", "é", None, None]
    rows = [
        (doc_id, "w\t" * rng.randrange(1, 9), rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [
        (None, "no id", "a"),
        (1, None, "silent"),
        (2, " ", "silent"),
        (3, "x", "tiny"),
        *[(4, "same", "a")] * 50,
    ]
    docs_df = add_conflicting_columns(documents(spark, rows, SCHEMA))
    baseline, repartitioned = (
        queries.standard_mix(df).allocation().collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert_mix_matches_targets(baseline, rows)
    assert Counter(baseline) == Counter(repartitioned)


def test_every_prefix_of_the_mix_has_the_target_proportions(spark, uncoalesced):
    rows = [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(300)] + [
        (300, "long " * 300_000, "c")
    ]
    docs_df = add_conflicting_columns(documents(spark, rows, SCHEMA))
    mix = mix_sources(
        docs_df,
        named_weights({"a": 3, "b": 1}),
        budget_share=400 / 300_600,
        max_epochs=2,
    )
    sampled_rows = mix.documents().orderBy("position").collect()
    assert [row.position for row in sampled_rows] == list(range(200))
    assert {(row.text, row.row) for row in sampled_rows} == {("one two", "theirs")}
    for length in range(201):
        assert (
            abs(sum(row.source == "a" for row in sampled_rows[:length]) - 0.75 * length)
            <= 1
        )
    assert Counter((row.source, row.epoch) for row in sampled_rows) == {
        ("a", 0): 100,
        ("a", 1): 50,
        ("b", 0): 50,
    }
    first_epoch_ids = [
        row.doc_id for row in sampled_rows if (row.source, row.epoch) == ("a", 0)
    ]
    assert first_epoch_ids != sorted(first_epoch_ids) == list(range(0, 300, 3))


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = queries.standard_mix(documents(spark, rows, SCHEMA))
    assert list(map(tuple, mix.allocation().collect())) == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
    assert mix.documents().collect() == []
