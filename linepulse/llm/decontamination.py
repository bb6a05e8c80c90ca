"""Detect benchmark contamination in a corpus: verbatim copies and variants with different numbers, units and names.

1. Convert documents and benchmark items to templates, and join their token windows on hash.
2. Group windows that match an item at the same document offset into an alignment. An alignment is accepted if its
   slots are consistent: values repeated in the item are repeated in the document, and distinct names stay distinct.
   Otherwise, only its windows with the item's original slot values are counted.
3. Report a leak if the accepted windows cover enough of the item's tokens.

Document windows are pre-filtered with a Bloom filter of the benchmark windows to reduce the shuffle. The filter is
capped at 16 MB; an oversized benchmark sends more false positives to the join but does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from linepulse.llm import arrays
from linepulse.llm.corpus import KEY, join_annotations, select_keyed_texts
from linepulse.llm.templates import (
    NAME,
    TYPE_BITS,
    VERBATIM,
    WITH_NAMES,
    WITH_NUMBERS,
    Canonicaliser,
    Template,
)
from linepulse.llm.workspace import materialize_table, workspace

_MOST_FILTER_WORDS = 1 << 21
_FILTER_WORDS_PER_WINDOW = 8
_FILTER_SHIFTS = (40, 46, 52)
_WINDOWS = (
    "id bigint, check int, reading bigint, form bigint, tokens bigint, position bigint, hash bigint, "
    "slots array<bigint>"
)
# Window match modes: any slot values, identical slot values only, or the entire text only.
_OPEN, _FILLED, _WHOLE_TEXT = range(3)


class _WindowType(NamedTuple):
    """A window's template variant, match mode and width. Only types present in the benchmark are searched for."""

    reading: int
    form: int
    width: int


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item's tokens, or all if it has fewer. An
    item shorter than ``window`` is a single window. A window with fewer than ``min_literals`` non-slot tokens requires
    identical slot values; otherwise any numeric table would match. An item with fewer than ``min_literals`` words that
    is a single word or has no number, such as "yes", often occurs by chance, so it must match the entire document.
    ``min_consistency`` is the fraction of an alignment's slot bindings that must be conflict-free for its windows
    with substituted values to count.
    """

    window: int = 8
    min_tokens: int = 13
    min_literals: int = 4
    min_consistency: float = 0.85

    def __post_init__(self) -> None:
        if not 1 <= self.min_literals <= self.window:
            raise ValueError("min_literals must lie between 1 and window")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one ``(doc_id, item_id, matched_tokens, coverage, reparameterised)`` row per document-item match.

    Edge cases are handled as in ``flag_leaks``; a document without an id is identified by the hash of its text.
    """
    return (
        _compute_leaks(docs, benchmark, rule)
        .drop("check")
        .withColumnRenamed("id", "doc_id")
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Annotate every row of ``docs`` with the ``benchmark`` (``item_id``, ``text``) matches in its full ``text``.

    Adds ``contaminated``, the sorted ``item_ids``, ``matched_tokens`` and ``coverage`` of the best match, and
    ``reparameterised``, which is true if an item occurs only with substituted slot values.
    Null and empty texts on either side never match, and an empty benchmark flags nothing. Duplicate documents get the
    same flags, duplicate items count once, and an item without an id is identified by the hash of its text.
    """
    leaks_by_doc = _compute_leaks(docs, benchmark, rule).groupBy(*KEY)
    max_aggs = (
        F.max(name).alias(name)
        for name in ("matched_tokens", "coverage", "reparameterised")
    )
    leaks = materialize_table(
        leaks_by_doc.agg(
            sort_array(collect_set("item_id")).alias("item_ids"), *max_aggs
        ),
        "leaking",
    )
    defaults = {
        "item_ids": array(),
        "matched_tokens": lit(0),
        "coverage": lit(0.0),
        "reparameterised": lit(False),
    }

    def build_columns(annotation: Column) -> dict[str, Column]:
        details = {
            name: coalesce(annotation[name], value) for name, value in defaults.items()
        }
        return {"contaminated": annotation["id"].isNotNull()} | details

    return join_annotations(docs, leaks, build_columns)


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    with workspace(docs.sparkSession, "templates") as materialize:
        items = select_keyed_texts(benchmark, "item_id").distinct()
        item_windows = materialize(
            items.mapInArrow(
                lambda batches: _extract_item_windows(batches, rule), _WINDOWS
            )
        )
        window_type = struct("reading", "form", size("slots"))
        [(num_windows, type_rows)] = item_windows.agg(
            count("*"), collect_set(window_type)
        ).collect()
        window_types = [_WindowType(*row) for row in type_rows]
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows, num_windows)
        )
        doc_windows = select_keyed_texts(docs).mapInArrow(
            lambda batches: _extract_candidate_windows(batches, window_types, bloom),
            _WINDOWS,
        )

        item_renames = {
            name: f"item_{name}" for name in (*KEY, "tokens", "position", "slots")
        }
        matches = doc_windows.drop("tokens").join(
            item_windows.withColumnsRenamed(item_renames), ["reading", "form", "hash"]
        )
        leaks = materialize_table(
            _apply_leak_rule(_aggregate_alignments(matches, rule), rule), "leaks"
        )
        bloom.unpersist()
        return leaks


def _aggregate_alignments(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Group matches by document, item and offset, with the ``covered`` item tokens and whether any slot ``changed``."""
    covered = sequence("item_position", col("item_position") + size("slots") - 1)
    window_bindings = F.filter(
        arrays_zip("item_slots", "slots"), lambda pair: pair["slots"] != 0
    )
    offset = (col("position") - col("item_position")).alias("place")
    alignments = matches.groupBy(
        *KEY, "item_id", "item_check", "reading", "item_tokens", offset
    ).agg(
        _collect_union(covered).alias("covered"),
        _collect_union(when(col("slots") == col("item_slots"), covered)).alias(
            "intact"
        ),
        _collect_union(window_bindings).alias("fillings"),
    )

    def is_conflict(left: Column, right: Column) -> Column:
        same_in_item, same_in_doc = (
            left[field] == right[field] for field in ("item_slots", "slots")
        )
        return when(same_in_item, ~same_in_doc).otherwise(
            same_in_doc & (left["slots"].bitwiseAND(TYPE_BITS) == NAME)
        )

    bindings = col("fillings")
    num_conflicting = size(
        F.filter(
            bindings,
            lambda left: exists(bindings, lambda right: is_conflict(left, right)),
        )
    )
    consistency = 1 - num_conflicting / greatest(size(bindings), lit(1))
    return alignments.withColumn(
        "consistent", consistency >= rule.min_consistency
    ).withColumns(
        {
            "covered": when(col("consistent"), col("covered")).otherwise(col("intact")),
            "changed": col("consistent")
            & exists(bindings, lambda pair: pair["item_slots"] != pair["slots"]),
        }
    )


def _apply_leak_rule(alignments: DataFrame, rule: LeakRule) -> DataFrame:
    variant_matches = alignments.groupBy(
        *KEY, "item_id", "item_check", "reading", "item_tokens"
    ).agg(
        sort_array(_collect_union(col("covered"))).alias("covered"),
        size(_collect_union(when(~col("changed"), col("covered")))).alias("unchanged"),
    )
    matched = size("covered")
    required = least(lit(rule.min_tokens), "item_tokens").cast("int")
    # A template variant without name slots cannot validate names between matches, so require a contiguous token run.
    run_starts = F.filter(
        "covered",
        lambda start, index: get("covered", index + required - 1)
        == start + required - 1,
    )
    coverage = F.max(matched / col("item_tokens"))
    return (
        variant_matches.filter(
            when(col("reading") != WITH_NAMES, size(run_starts) > 0).otherwise(
                matched >= required
            )
        )
        .groupBy(*KEY, "item_id")
        .agg(
            F.max(matched).alias("matched_tokens"),
            coverage.alias("coverage"),
            (F.max(col("unchanged") / col("item_tokens")) < coverage).alias(
                "reparameterised"
            ),
        )
    )


def _collect_union(array_col: Column) -> Column:
    """Aggregate a group's arrays into their distinct union. Group size is bounded by one item or one document."""
    return array_distinct(flatten(collect_set(array_col)))


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a Bloom filter of 2^k 64-bit words. Low hash bits select a word; higher bits select three bits in it."""
    num_words = min(
        1 << (num_windows * _FILTER_WORDS_PER_WINDOW).bit_length(), _MOST_FILTER_WORDS
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    word_masks = (
        windows.groupBy(col("hash").bitwiseAND(num_words - 1))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom.take(hashes & (len(bloom) - 1))
    candidates = np.flatnonzero(words != 0)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates


def _extract_item_windows(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[pa.RecordBatch]:
    for batch, templates in _canonicalise_batches(batches):
        word_counts = np.diff(templates[VERBATIM].offsets)
        numeric_template = templates[WITH_NUMBERS]
        has_number = (
            np.diff(
                arrays.offsets_of(numeric_template.values != 0)[
                    numeric_template.offsets
                ]
            )
            > 0
        )
        is_generic = (word_counts < rule.min_literals) & (
            (word_counts == 1) | ~has_number
        )
        for variant, template in enumerate(templates):
            widths = np.minimum(np.diff(template.offsets), rule.window)
            literal_cumsum = arrays.offsets_of(template.values == 0)
            for width in np.unique(widths[widths > 0]).tolist():
                counts = arrays.window_counts(template.offsets, width) * (
                    widths == width
                )
                starts = arrays.concat_ranges(template.offsets[:-1], counts)
                few_literals = (
                    literal_cumsum[starts + width] - literal_cumsum[starts]
                    < rule.min_literals
                )
                modes = np.select(
                    [np.repeat(is_generic, counts), few_literals],
                    [_WHOLE_TEXT, _FILLED],
                    _OPEN,
                )
                for mode in np.unique(modes).tolist():
                    window_type = _WindowType(variant, mode, width)
                    yield _build_window_batch(
                        batch,
                        window_type,
                        template,
                        _hashes(template, window_type),
                        starts[modes == mode],
                    )


def _extract_candidate_windows(
    batches: Iterator[pa.RecordBatch], window_types: list[_WindowType], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch, templates in _canonicalise_batches(batches):
        for window_type in window_types:
            template = templates[window_type.reading]
            hashes = _hashes(template, window_type)
            starts = _probe_bloom_filter(hashes, bloom.value)
            if window_type.form == _WHOLE_TEXT:
                starts = np.intersect1d(
                    starts,
                    template.offsets[:-1][
                        np.diff(template.offsets) == window_type.width
                    ],
                )
            yield _build_window_batch(batch, window_type, template, hashes, starts)


def _canonicalise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, tuple[Template, ...]]]:
    canonicaliser = Canonicaliser()
    for batch in arrays.split_batches(batches):
        yield batch, canonicaliser.readings(batch["text"])


def _hashes(template: Template, window_type: _WindowType) -> np.ndarray:
    tokens = (
        template.symbols
        if window_type.form == _OPEN
        else template.symbols + template.values
    )
    return arrays.rolling_hashes(tokens, window_type.width).view(np.int64)


def _build_window_batch(
    batch: pa.RecordBatch,
    window_type: _WindowType,
    template: Template,
    hashes: np.ndarray,
    starts: np.ndarray,
) -> pa.RecordBatch:
    """Build a record batch of the windows at ``starts``, dropping any that extend past the end of their text."""
    variant, mode, width = window_type
    text_indices = np.searchsorted(template.offsets, starts, "right") - 1
    in_bounds = starts + width <= template.offsets[text_indices + 1]
    starts, text_indices = starts[in_bounds], text_indices[in_bounds]
    slots = template.values.view(np.int64)[
        np.add.outer(starts, np.arange(width)).ravel()
    ]
    columns = {
        "reading": np.full(len(starts), variant),
        "form": np.full(len(starts), mode),
        "tokens": np.diff(template.offsets)[text_indices],
        "position": starts - template.offsets[text_indices],
        "hash": hashes[starts],
        "slots": arrays.to_list_array(np.arange(len(starts) + 1) * width, slots),
    }
    return pa.record_batch(
        {name: batch[name].take(text_indices) for name in KEY} | columns
    )
