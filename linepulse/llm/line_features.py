"""Per-line features for the quality model: character and word statistics, and a hashed bag of words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linepulse.llm import arrays
from linepulse.llm.characters import SPACE, UPPER, CharacterTable

NUM_WORD_BUCKETS = 1 << 17

# Punctuation classes: sentence terminators, clause separators, exclamation, quotes and brackets, table or list markers.
_PUNCTUATION = (".?。", ",;:，、", "!", "\"'()[]“”‘’«»", "|•/\\_=-")
_FULL_STOP = SPACE + 1
_NUM_CHAR_CLASSES = _FULL_STOP + len(_PUNCTUATION)
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts, grouped by text via ``offsets``.

    ``word_offsets`` groups ``word_slots`` by line. Words are deduplicated within a line; otherwise repeating a
    positively weighted word could outweigh all of the line's negative signals.
    """

    features: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    word_slots: np.ndarray
    word_offsets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[LineFeatures]) -> LineFeatures:
        *values, word_offsets, offsets = zip(*parts)
        sizes = (
            np.concatenate([np.diff(part) for part in group])
            for group in (word_offsets, offsets)
        )
        return cls(*map(np.concatenate, values), *map(arrays.offsets_of, sizes))


class LineFeatureExtractor:
    def __init__(self) -> None:
        self._characters = CharacterTable()
        for char_class, characters in enumerate(_PUNCTUATION, _FULL_STOP):
            self._characters.set_kind(characters, char_class)
        self._folded = self._characters.folded.astype(np.uint16)

    def read(self, texts: pa.Array) -> LineFeatures:
        code_points, text_offsets = arrays.flatten_code_points(texts)
        char_classes = self._characters.kinds.take(code_points)
        words = arrays.runs(char_classes != SPACE, text_offsets)
        hashes = arrays.span_hashes(self._folded.take(code_points), *words[:2])
        word_lengths = words.ends - words.starts
        word_offsets = np.union1d(
            words.offsets,
            np.searchsorted(words.starts, np.flatnonzero(code_points == ord("\n"))),
        )
        offsets = np.searchsorted(word_offsets, words.offsets)
        word_counts = np.diff(word_offsets)
        starts = words.starts[word_offsets[:-1]]
        ends = words.ends[word_offsets[1:] - 1]

        def average_by_line(word_values: np.ndarray) -> np.ndarray:
            return (
                np.add.reduceat(word_values, word_offsets[:-1], dtype=np.int64)
                / word_counts
            )

        line_word_keys = hashes + arrays.parent_indices(word_offsets).astype(np.uint64)
        ratios = [
            *_char_class_ratios(char_classes, starts).T,
            average_by_line(word_lengths <= _SHORT_WORD_LENGTH),
            average_by_line(char_classes[words.starts] == UPPER),
            average_by_line(
                np.append(False, line_word_keys[1:] == line_word_keys[:-1])[
                    : len(hashes)
                ]
            ),
            average_by_line(_is_duplicated(line_word_keys)),
            average_by_line(_starts_repeated_phrase(hashes, words.offsets)),
        ]
        shape_features = [
            np.log(word_counts),
            np.log(average_by_line(word_lengths)),
            char_classes[starts] == UPPER,
            char_classes[ends - 1] == _FULL_STOP,
        ]
        features = np.column_stack([*map(np.sqrt, ratios), *shape_features]).astype(
            np.float32
        )
        relative_starts = starts - text_offsets[arrays.parent_indices(offsets)]
        return LineFeatures(
            features,
            relative_starts,
            ends - starts,
            *_distinct_word_buckets(hashes, word_offsets),
            offsets,
        )


def _distinct_word_buckets(
    hashes: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(
        arrays.parent_indices(word_offsets) * NUM_WORD_BUCKETS
        + (hashes % NUM_WORD_BUCKETS).astype(np.int64)
    )
    line_indices, buckets = np.divmod(
        keys[arrays.group_offsets(keys)[:-1]], NUM_WORD_BUCKETS
    )
    return buckets.astype(np.int32), np.searchsorted(
        line_indices, np.arange(len(word_offsets))
    )


def _char_class_ratios(char_classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the fraction of each line's non-whitespace characters that falls in each character class."""
    row_offsets = np.repeat(
        np.arange(len(starts) + 1) * _NUM_CHAR_CLASSES,
        np.diff(starts, prepend=0, append=len(char_classes)),
    )
    counts = np.bincount(
        row_offsets + char_classes, minlength=(len(starts) + 1) * _NUM_CHAR_CLASSES
    ).reshape(-1, _NUM_CHAR_CLASSES)
    counts = np.delete(counts[1:], SPACE, axis=1)
    return counts / counts.sum(axis=1, keepdims=True)


def _starts_repeated_phrase(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start an n-gram occurring more than once in the same text."""
    counts = arrays.window_counts(offsets, _PHRASE_WORDS)
    starts = arrays.concat_ranges(offsets[:-1], counts)
    text_indices = arrays.parent_indices(arrays.offsets_of(counts))
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[starts] = _is_duplicated(
        arrays.rolling_hashes(hashes, _PHRASE_WORDS)[starts]
        + text_indices.astype(np.uint64)
    )
    return is_repeated


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate
