"""Tests for the near-duplicate similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linepulse.llm import queries
from linepulse.llm.lsh_forest import TREE_DEPTH, LSHForest
from linepulse.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from tests.compare import assert_rows
from tests.llm.texts import (
    documents,
    generate_text,
    read_sample_rows,
    split_words,
    add_conflicting_columns,
)


def find_similar_pairs(texts: list[str | None]) -> list[tuple[int, int, float]]:
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) or {tuple(words)}
        for words in map(split_words, texts)
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (a, b, jaccard)
        for a, b, overlap in overlaps
        if (
            jaccard := overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        )
        >= 0.8
    ]


def brute_force_cluster(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, cluster ID, edge count, cluster size) for each row."""
    edges = find_similar_pairs([text for _, text in rows])
    clusters = [{index} for index in range(len(rows))]
    for a, b, _ in edges:
        merged = clusters[a] | clusters[b]
        for index in merged:
            clusters[index] = merged
    degrees = Counter(node for *nodes, _ in edges for node in nodes)
    return [
        (
            rows[i][0],
            min(rows[member][0] for member in cluster),
            degrees[i],
            len(cluster),
        )
        for i, cluster in enumerate(clusters)
    ]


def generate_near_duplicates() -> list[str]:
    """Generate edited copies of one text, a chain of overlapping texts, and pairs at and just below the threshold."""
    rng = random.Random(2)
    base_words = generate_text("base", 90).split()
    chain_words = generate_text("chain", 200).split()
    edits = (set(rng.sample(range(90), rng.randint(1, 3))) for _ in range(40))
    texts = [
        " ".join(
            f"{i}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )
        for i, edit_positions in enumerate(edits)
    ]
    texts += [" ".join(chain_words[start : start + 50]) for start in range(0, 120, 4)]
    return texts + [
        generate_text("on", 14),
        generate_text("on", 12),
        generate_text("under", 18),
        generate_text("under", 15),
    ]


def test_clusters_and_edge_counts_match_brute_force_with_small_blocks(
    spark, uncoalesced
):
    texts = [
        *generate_near_duplicates(),
        *[generate_text("on", 14)] * 30,
        None,
        "",
        " ",
        "two words",
        "two\nwords",
        "two Words",
    ]
    texts += [generate_text("long", 60_000), generate_text("long", 60_001)]
    rows = [*enumerate(texts), (5, texts[5]), (6, "another text under the same id")]
    result_df = cluster_near_duplicates(
        add_conflicting_columns(documents(spark, rows)), block_texts=3
    )
    expected = [(*row, "theirs") for row in brute_force_cluster(rows)]
    assert_rows(
        result_df.select("doc_id", "class_id", "n_links", "class_size", "block"),
        expected,
    )


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_rows(queries.similar_documents(spark, sample_dir), brute_force_cluster(rows))


def test_each_pair_is_listed_once_with_its_exact_similarity(spark):
    assert_rows(
        similar_pairs(
            documents(spark, enumerate(generate_near_duplicates())), block_texts=16
        ),
        find_similar_pairs(generate_near_duplicates()),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (7, generate_text(1, 50)),
        (3, generate_text(1, 51)),
        (3, generate_text(1, 51)),
        (None, "alone"),
        (None, "twice"),
        (None, "twice"),
    ]
    assert_rows(
        drop_near_duplicates(documents(spark, rows)), [rows[1], rows[3], rows[4]]
    )


def test_preclustering_large_groups_does_not_change_results(spark):
    rows = list(
        enumerate(
            [
                *generate_near_duplicates(),
                *(f"{generate_text('base', 90)} {i}" for i in range(150)),
            ]
        )
    )
    cluster_ids = {cluster_id for _, cluster_id, _, _ in brute_force_cluster(rows)}
    assert_rows(
        drop_near_duplicates(documents(spark, rows), block_texts=4),
        [rows[cluster_id] for cluster_id in cluster_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.99])
def test_search_stops_shortening_prefixes_at_target_recall(recall):
    forest = LSHForest(recall=recall, trees=4)
    shingles, offsets = forest.shingles(
        pa.array(
            [generate_text(seed, size) for seed in range(500) for size in (44, 54)]
        )
    )
    labels = forest.labels(shingles, offsets)
    pair_mask = np.triu(np.ones((1000, 1000), bool), 1)
    actual_recall = (
        len(forest.search(labels, np.split(shingles, offsets[1:-1]), pair_mask).one)
        / 500
    )
    recall_by_depth = [1 - (1 - 0.8**depth) ** 4 for depth in range(1, TREE_DEPTH + 1)]
    assert actual_recall == pytest.approx(
        min(depth_recall for depth_recall in recall_by_depth if depth_recall >= recall),
        abs=0.05,
    )


def test_higher_similarity_reaches_target_recall_earlier():
    forest = LSHForest(recall=0.999)
    assert (
        forest.estimated_recall(np.full(50, 0.95), TREE_DEPTH)
        >= 0.999
        > forest.estimated_recall(np.full(50, 0.8), TREE_DEPTH)
    )
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1, trees=2)
