"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Texts are compared without case and white space. Two texts that share ``gram + window - 1`` such characters are
certain to share a hash, and no hash stands for fewer than ``gram``. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_union,
    arrow_udf,
    coalesce,
    col,
    element_at,
    lit,
    size,
    struct,
    transform,
    try_divide,
)

from linepulse.llm import arrays
from linepulse.llm.characters import SPACE, CharacterTable

GRAM_SIZE = 16
WINDOW_SIZE = 32

_FINGERPRINT_SCHEMA = "hashes array<bigint>, positions array<int>"


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """A struct of the chosen ``hashes`` of a whole text and their ``positions``, in code points from 0.

    Of every ``window`` consecutive grams the one with the least hash is chosen, the rightmost on a tie. A text too
    short for a window has one hash, the least there is, and one too short for a gram counts as a gram. A null,
    empty or blank text has none. Equal texts have equal fingerprints.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be at least 1")

    def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        characters = CharacterTable()
        for texts in batches:
            yield from (
                _winnow(texts[rows], characters, gram, window)
                for rows in arrays.slice_by_bytes(texts)
            )

    text = col(text) if isinstance(text, str) else text
    return arrow_udf(winnow, _FINGERPRINT_SCHEMA)(text.cast("string"))


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes. Two empty ones are equal, so theirs is 1."""
    shared = size(array_intersect(one["hashes"], other["hashes"]))
    return coalesce(
        try_divide(shared, size(array_union(one["hashes"], other["hashes"]))), lit(1.0)
    )


def find_matching_positions(one: Column, other: Column) -> Column:
    """Where two texts agree: for each hash of both fingerprints, its first ``position`` and ``other_position``."""

    def first_position(of: Column, value: Column) -> Column:
        return element_at(
            of["positions"], array_position(of["hashes"], value).cast("int")
        )

    def matches(pair: Column) -> Column:
        def in_both(value: Column) -> Column:
            here = first_position(pair[0], value)
            there = first_position(pair[1], value)
            return struct(here.alias("position"), there.alias("other_position"))

        return transform(array_intersect(pair[0]["hashes"], pair[1]["hashes"]), in_both)

    # A lambda cannot call Python, so the fingerprints are passed in through a list of one.
    return transform(array(array(one, other)), matches)[0]


def _winnow(
    texts: pa.Array, characters: CharacterTable, gram: int, window: int
) -> pa.StructArray:
    points, text_offsets = arrays.flatten_code_points(texts)
    places = np.flatnonzero(characters.kinds.take(points) != SPACE)
    letters = characters.folded.take(points.take(places))
    offsets = np.searchsorted(places, text_offsets)
    chosen = arrays.find_minimizers(letters, offsets, gram, window)

    lengths = np.diff(offsets)
    counts = np.diff(chosen.offsets)
    short = np.flatnonzero((counts == 0) & (lengths > 0))
    only = [
        _find_min_hash_ngram(letters[offsets[index] : offsets[index + 1]], gram)
        for index in short
    ]
    hashes = np.insert(
        chosen.hashes, chosen.offsets[short], [value for value, _ in only]
    )
    positions = np.insert(
        chosen.positions, chosen.offsets[short], [position for _, position in only]
    )
    counts[short] = 1

    positions = places[positions + np.repeat(offsets[:-1], counts)] - np.repeat(
        text_offsets[:-1], counts
    )
    columns = (hashes.view(np.int64), positions.astype(np.int32))
    fields = [
        arrays.to_list_array(arrays.offsets_of(counts), column) for column in columns
    ]
    return pa.StructArray.from_arrays(fields, ["hashes", "positions"])


def _find_min_hash_ngram(letters: np.ndarray, gram: int) -> tuple[np.uint64, int]:
    hashes = arrays.rolling_hashes(letters, min(gram, len(letters)))
    position = len(hashes) - 1 - int(np.argmin(hashes[::-1]))
    return hashes[position], position
