"""Tests for the vectorised array primitives against pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm import arrays
from tests.llm.texts import split_words

fast_hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


@fast_hypothesis_settings
@given(
    st.lists(
        st.none()
        | st.text("ab \t\n\x00\x1fé\xa0", max_size=90)
        | st.text("ab", min_size=60),
        min_size=1,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = arrays.word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.tolist()))
        == len(set(zip(words, hashes.tolist())))
    )


def test_long_words_differing_in_last_character_have_distinct_hashes():
    hashes, _ = arrays.word_hashes(
        pa.array(
            [" ".join("x" * length + suffix for length in range(80) for suffix in "ab")]
        )
    )
    assert len(set(hashes.tolist())) == 160


@fast_hypothesis_settings
@given(st.binary(max_size=60), st.integers(1, 20))
def test_rolling_hash_depends_only_on_window_contents(data, width):
    values = np.frombuffer(data, np.uint8)
    expected = [
        arrays.rolling_hashes(values[start : start + width], width)[0]
        for start in range(len(data) - width + 1)
    ]
    assert arrays.rolling_hashes(values, width).tolist() == expected
    assert len(set(expected)) == len(
        {data[start : start + width] for start in range(len(expected))}
    )


def assert_window_minima(texts: list[bytes], ngram_size: int, window_size: int) -> None:
    minimizers = arrays.find_minimizers(
        *arrays.flatten_bytes(pa.array(texts, pa.binary())), ngram_size, window_size
    )
    for text_index, text in enumerate(texts):
        hashes = arrays.rolling_hashes(
            np.frombuffer(text, np.uint8), ngram_size
        ).tolist()
        starts = range(len(hashes) - window_size + 1)
        expected = [
            (
                start,
                min(
                    reversed(range(start, start + window_size)), key=hashes.__getitem__
                ),
            )
            for start in starts
        ]
        indices = range(*minimizers.offsets[text_index : text_index + 2])
        assert expected == [
            (start, minimizers.positions[i])
            for i in indices
            for start in range(minimizers.first[i], minimizers.last[i] + 1)
        ]


@fast_hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_minimizer_is_rightmost_minimum_hash_in_window(texts, ngram_size, window_size):
    assert_window_minima([text.encode() for text in texts], ngram_size, window_size)


def test_minimizers_are_correct_across_slice_boundaries():
    data = np.random.default_rng(1).integers(0, 3, 100_000, np.uint8).tobytes()
    assert_window_minima([data[:70_000], b"", data[70_000:]], 5, 11)
