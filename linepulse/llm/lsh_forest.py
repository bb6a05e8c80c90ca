"""Per-task LSH forest operations (Bawa, Condie and Ganesan, WWW 2005): MinHash signatures and search within a tile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linepulse.llm import arrays

# Number of MinHash values in a text's label for one tree. At one byte each, a label fits in a 64-bit integer.
TREE_DEPTH = 8

_WORD_BATCH_SIZE = 1 << 17


class SimilarPairs(NamedTuple):
    """Index pairs of texts within a tile, and their exact Jaccard similarities."""

    one: np.ndarray
    other: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class LSHForest:
    """Matches texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum expected fraction of matching pairs that the search finds. Using more ``trees`` achieves
    it with longer prefixes, and therefore fewer false-positive candidates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 36

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie above 0 and at most at 1, and shingle_words must be at least 1"
            )
        if self._miss(self.threshold, 1) > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    @property
    def root_depth(self) -> int:
        """The shortest prefix length ever needed: it meets the target recall even if all matches are at the threshold."""
        return max(
            depth
            for depth in range(1, TREE_DEPTH + 1)
            if self._miss(self.threshold, depth) <= 1 - self.recall
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and their per-text offsets. Short or empty texts are padded to one shingle."""
        words, offsets = arrays.word_hashes(texts)
        padding = np.maximum(self.shingle_words - np.diff(offsets), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        offsets = offsets + arrays.offsets_of(padding)
        counts = arrays.window_counts(offsets, self.shingle_words)
        hashes = arrays.rolling_hashes(words, self.shingle_words)
        return hashes[arrays.concat_ranges(offsets[:-1], counts)], arrays.offsets_of(
            counts
        )

    def roots(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a hash per text and tree identifying the subtree at ``root_depth`` that contains the text."""
        roots = np.arange(self.trees, dtype=np.uint64) << 32
        for level in range(self.root_depth):
            roots = arrays.mix64(roots ^ self._minhashes(shingles, offsets, level))
        return roots

    def labels(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the root-to-leaf path of each text in each tree."""
        labels = np.zeros(self.trees, np.uint64)
        for level in range(TREE_DEPTH):
            labels = (
                labels << 8
                | arrays.mix64(self._minhashes(shingles, offsets, level)) >> 56
            )
        return labels

    def search(
        self,
        labels: np.ndarray,
        shingle_sets: Sequence[np.ndarray],
        pending_pairs: np.ndarray,
    ) -> SimilarPairs:
        """Find matches among ``pending_pairs``, a square mask over the texts with these labels and shingle sets.

        Traverses all trees bottom-up in lockstep. At each depth, pairs sharing a prefix of that length become
        candidates and are verified exactly. Stops as soon as the estimated recall meets the target.
        """
        tries = _Tries(labels)
        bitsets = _BitSets(shingle_sets)
        matches = SimilarPairs(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        )
        for depth in range(TREE_DEPTH, self.root_depth - 1, -1):
            candidates = pending_pairs & tries.sharing(depth)
            pending_pairs = pending_pairs & ~candidates
            left, right = np.nonzero(candidates)
            scored_pairs = SimilarPairs(left, right, bitsets.similarity(left, right))
            is_match = scored_pairs.similarity >= self.threshold
            matches = SimilarPairs(
                *(
                    np.append(old, new[is_match])
                    for old, new in zip(matches, scored_pairs)
                )
            )
            if (
                not pending_pairs.any()
                or self.estimated_recall(matches.similarity, depth) >= self.recall
            ):
                break
        return matches

    def estimated_recall(self, similarities: np.ndarray, depth: int) -> float:
        """Estimate recall by inverse probability weighting of the matches, assuming one extra at the threshold."""
        detection_probs = 1 - self._miss(np.append(similarities, self.threshold), depth)
        return len(detection_probs) / np.sum(1 / detection_probs)

    def _miss(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two texts share no prefix of length ``depth`` in any tree."""
        return (1 - similarity**depth) ** self.trees

    def _minhashes(
        self, shingles: np.ndarray, offsets: np.ndarray, level: int
    ) -> np.ndarray:
        seeds = np.arange(self.trees, dtype=np.uint64) * TREE_DEPTH + level + 1
        values = shingles.astype(np.uint32)
        minhashes = np.empty((len(offsets) - 1, self.trees), np.uint64)
        for tree, multiplier in enumerate(arrays.mix64(seeds).astype(np.uint32) | 1):
            minhashes[:, tree] = np.minimum.reduceat(values * multiplier, offsets[:-1])
        return minhashes


class _Tries:
    """Prefix trees stored as sorted labels, where each node is a contiguous range with a common prefix."""

    def __init__(self, labels: np.ndarray) -> None:
        order = np.argsort(labels.T)
        sorted_labels = np.take_along_axis(labels.T, order, axis=1)
        self._places = np.argsort(order)
        self._differences = sorted_labels ^ np.roll(sorted_labels, 1, axis=1)

    def sharing(self, depth: int) -> np.ndarray:
        """Return a pairwise mask of the texts that share a prefix of length ``depth`` in any tree."""
        node_ids = np.cumsum(
            self._differences >> 8 * (TREE_DEPTH - depth) != 0, axis=1, dtype=np.int32
        )
        shares_prefix = np.zeros((node_ids.shape[1],) * 2, bool)
        for tree_node_ids in np.take_along_axis(node_ids, self._places, axis=1):
            shares_prefix |= tree_node_ids[:, None] == tree_node_ids
        return shares_prefix


class _BitSets:
    """A bit matrix with one row per set and one column per item that appears in at least two sets."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(items) for items in sets])
        _, item_ids, item_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = item_counts[item_ids] > 1
        rows = arrays.parent_indices(arrays.offsets_of(self._sizes))[is_shared]
        columns = np.cumsum(item_counts > 1)[item_ids[is_shared]]
        self._bits = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._bits, (rows, columns // 64), 1 << (columns % 64).astype(np.uint64)
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.empty(len(left), np.int64)
        batch_size = _WORD_BATCH_SIZE // self._bits.shape[1] + 1
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection[batch] = np.bitwise_count(
                self._bits[left[batch]] & self._bits[right[batch]]
            ).sum(axis=1)
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
