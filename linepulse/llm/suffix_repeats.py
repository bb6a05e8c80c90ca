"""Exact substring deduplication with a distributed enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Indexing every byte would take many times the size of the corpus, so the array is sparse. Each window of
``min_bytes`` selects one *anchor*: its minimizer, the n-gram with the smallest hash. Identical windows select the same
anchor, so indexing only the suffixes that start at anchors still finds every repeat.

1. Suffixes are bucketed by their first n-gram. Singleton buckets contain no repeats and are never extracted.
2. The remaining suffixes are extracted as *snippets*, which span all the windows that selected the anchor.
   Spark sorts each bucket by suffix.
3. A stack scan over the longest common prefixes (LCP) of adjacent suffixes traverses the bucket's LCP interval tree.
   Each interval is extended left until its occurrences differ, giving the maximal repeats and all their occurrences.

Hashes are only used for bucketing; matches are verified on the bytes. No task scans more than ``bucket_rows``
suffixes at once: the distinct snippets of an oversized bucket are searched recursively with longer n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    substr,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from linepulse.llm import arrays
from linepulse.llm.corpus import (
    KEY,
    join_annotations,
    select_keyed_texts,
    merge_spans,
    spans_or_empty,
    text_or_empty,
    total_length,
)
from linepulse.llm.workspace import Materializer, materialize_table, workspace
from linepulse.operators.components import connected_components

MIN_BYTES = 200
BUCKET_ROWS = 20_000

_ROW_BATCH_SIZE = 10_000
_NARROWING_FACTOR = 8
_ANCHOR_SCHEMA = "bucket bigint, id bigint, check int, number int"
_SUFFIX_SCHEMA = "bucket bigint, id bigint, check int, start bigint, anchor bigint, snippet binary, crowded boolean"
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "check": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "piece": pa.binary(),
    }
)


class _Suffix(NamedTuple):
    """A suffix at byte offset ``anchor`` of its snippet. The snippet is at byte offset ``start`` of its text."""

    bucket: int
    id: int
    check: int
    start: int
    anchor: int
    snippet: bytes


class _Repeat(NamedTuple):
    """A repeat shared by a bucket's ``members``, spanning the bytes ``[anchor - before, anchor + after)`` of each."""

    before: int
    after: int
    members: list[int]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` UTF-8 bytes that occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones. Every input row is returned, with:

    - ``n_bytes`` (the input size), ``n_removed``, and ``spans``, the maximal removed ranges as byte offsets;
    - ``kept_bytes``, the remaining bytes, and ``text``, the same without partial characters at span boundaries.

    Null text is treated and returned as empty, and long texts are searched in full. Each row is a separate document
    regardless of its ``doc_id``, even a null one, so duplicate rows match each other and have their text removed.
    """
    with workspace(docs.sparkSession, "suffixes") as materialize:
        covered = _SuffixRepeatSearch.of(min_bytes, bucket_rows, lists_all=False).run(
            select_keyed_texts(docs), materialize
        )
        spans = materialize_table(merge_spans(covered), "repeated-spans")
    return join_annotations(
        docs,
        spans,
        lambda annotation: _span_removal_columns(spans_or_empty(annotation)),
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """List occurrences ``(group_id, n_bytes, n_occurrences, doc_id, start)`` of repeats of at least ``min_bytes``.

    A group extends as far as its occurrences match, with one exception: if other documents share a long substring
    of it, that substring forms a larger group, and this one may be reported as the parts on either side.
    Nulls and duplicates are handled as in ``remove_repeats``; a row without an id is listed under its text hash.
    """
    overlap = min_bytes - 1
    with workspace(docs.sparkSession, "suffixes") as materialize:
        matches = materialize(
            _SuffixRepeatSearch.of(min_bytes, bucket_rows, lists_all=True).run(
                select_keyed_texts(docs), materialize
            )
        )
        spans = matches.distinct()
        n_windows = F.max(col("end") - col("start") - overlap)
        segments = materialize(
            spans.groupBy("piece").agg(
                count("*").alias("count"), n_windows.alias("windows")
            )
        )

        # A repeat longer than a snippet is found in segments. Chain the segments that always occur consecutively.
        predecessors = spans.select(
            *KEY, (col("end") - overlap).alias("start"), col("piece").alias("a")
        )
        edges = (
            predecessors.join(spans, [*KEY, "start"])
            .groupBy("a", col("piece").alias("b"))
            .count()
        )
        for endpoint in ("a", "b"):
            edges = edges.join(
                segments.withColumnRenamed("piece", endpoint),
                [endpoint, "count"],
                "left_semi",
            )
        edges = materialize(edges.select("a", "b"))
        chained = segments.join(
            connected_components(edges).toDF("piece", "chain"), "piece", "left"
        )
        chained = chained.join(
            edges.select(col("b").alias("piece"), "a"), "piece", "left"
        )
        groups = chained.groupBy(coalesce("chain", "piece")).agg(
            F.max(when(col("a").isNull(), col("piece"))).alias("piece"),
            (F.sum("windows") + overlap).alias("n_bytes"),
        )
        counts = matches.groupBy("piece").agg(count("*").alias("n_occurrences"))
        occurrences = matches.join(
            materialize(groups.select("piece", "n_bytes").join(counts, "piece")),
            "piece",
        )
        columns = [
            lower(F.hex("piece")).alias("group_id"),
            "n_bytes",
            "n_occurrences",
            col("id").alias("doc_id"),
        ]
        return materialize_table(occurrences.select(*columns, "start"), "repeat-groups")


@dataclass(frozen=True)
class _SuffixRepeatSearch:
    """A repeat search with ``grams`` n-grams per window. Reports only covered spans unless ``lists_all`` is set."""

    min_bytes: int
    grams: int
    bucket_rows: int
    lists_all: bool

    @classmethod
    def of(
        cls, min_bytes: int, bucket_rows: int, lists_all: bool
    ) -> _SuffixRepeatSearch:
        """Create a search with n-grams a third of a window long, which avoids common phrases yet yields few anchors."""
        if min_bytes < 1 or bucket_rows < 4:
            raise ValueError("min_bytes must be at least 1 and bucket_rows at least 4")
        return cls(min_bytes, min_bytes - min_bytes // 3, bucket_rows, lists_all)

    def run(self, texts: DataFrame, materialize: Materializer) -> DataFrame:
        anchors = materialize(texts.mapInArrow(self._list_anchors, _ANCHOR_SCHEMA))
        buckets = materialize(anchors.groupBy("bucket").count().where(col("count") > 1))
        skewed_anchor = when(col("count") > self.bucket_rows, col("number"))
        anchors_by_text = anchors.join(buckets, "bucket").groupBy(*KEY)
        candidates = materialize(
            anchors_by_text.agg(
                collect_set("number").alias("shared"),
                collect_set(skewed_anchor).alias("crowded"),
            )
        )
        suffixes = materialize(
            texts.join(candidates, KEY).mapInArrow(self._cut_suffixes, _SUFFIX_SCHEMA)
        )

        matches = (
            suffixes.where(~col("crowded"))
            .select(*_Suffix._fields)
            .repartition("bucket")
            .sortWithinPartitions(
                "bucket", substr("snippet", col("anchor").cast("int") + 1)
            )
            .mapInArrow(self._scan, from_arrow_schema(_OCCURRENCE_SCHEMA))
        )
        skewed = suffixes.where("crowded")
        return (
            matches
            if skewed.isEmpty()
            else matches.unionByName(self._search_crowds(skewed, materialize))
        )

    def _search_crowds(
        self, suffixes: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Recursively search the distinct snippets of oversized buckets and map the matches back to the source texts.

        Two copies are enough to represent any number of duplicates, so once an n-gram spans a full window, the
        buckets at the next level hold two suffixes.
        """
        snippet_counts = suffixes.groupBy("snippet").count()
        snippets = materialize(
            snippet_counts.withColumn("snippet_id", monotonically_increasing_id())
        )
        copies = explode(array_repeat("snippet", least("count", lit(2)).cast("int")))
        texts = snippets.select(
            col("snippet_id").alias("id"), lit(0).alias("check"), copies.alias("text")
        )
        snippet_matches = replace(
            self, grams=max(1, self.grams // _NARROWING_FACTOR)
        ).run(texts, materialize)
        snippet_matches = materialize(
            snippet_matches.drop("check")
            .distinct()
            .toDF("snippet_id", "from", "to", "piece")
        )
        matches = suffixes.join(snippets, "snippet").join(snippet_matches, "snippet_id")
        start = col("start")
        return matches.select(
            *KEY,
            (start + col("from")).alias("start"),
            (start + col("to")).alias("end"),
            "piece",
        )

    def _anchors(self, texts: pa.Array) -> arrays.Minimizers:
        gram_size = self.min_bytes - self.grams + 1
        anchors = arrays.find_minimizers(
            *arrays.flatten_bytes(texts), gram_size, self.grams
        )
        return (
            anchors
            if self.lists_all
            else _prune_periodic_anchors(anchors, gram_size, self.min_bytes)
        )

    def _list_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            anchors = self._anchors(batch["text"])
            keys = batch.select(KEY).take(arrays.parent_indices(anchors.offsets))
            ordinals = arrays.concat_ranges(0, np.diff(anchors.offsets)).astype(
                np.int32
            )
            yield pa.record_batch(
                [anchors.hashes.view(np.int64), *keys.columns, ordinals],
                ["bucket", *KEY, "number"],
            )

    def _cut_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            anchors = self._anchors(batch["text"])
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            row_indices = arrays.parent_indices(anchors.offsets)
            is_skewed = _anchor_mask(anchors, batch["crowded"])
            candidates = np.flatnonzero(_anchor_mask(anchors, batch["shared"]))
            for chunk in np.array_split(
                candidates, len(candidates) // _ROW_BATCH_SIZE + 1
            ):
                starts = anchors.first[chunk]
                ends = anchors.last[chunk] + self.min_bytes
                spans = zip(row_indices[chunk].tolist(), starts.tolist(), ends.tolist())
                snippets = pa.array(
                    [texts[row_index][start:end] for row_index, start, end in spans],
                    pa.binary(),
                )
                keys = batch.select(KEY).take(row_indices[chunk]).columns
                columns = [
                    anchors.hashes[chunk].view(np.int64),
                    *keys,
                    starts,
                    anchors.positions[chunk] - starts,
                ]
                yield pa.record_batch(
                    [*columns, snippets, is_skewed[chunk]],
                    [*_Suffix._fields, "crowded"],
                )

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
            for batch in batches
        )
        suffixes = (suffix for values in columns for suffix in map(_Suffix, *values))
        buckets = (
            list(bucket) for _, bucket in groupby(suffixes, attrgetter("bucket"))
        )
        build_rows = _occurrence_rows if self.lists_all else _covered_span_rows
        rows = (
            row
            for bucket in buckets
            for row in build_rows(bucket, _find_maximal_repeats(bucket, self.min_bytes))
        )
        for chunk in batched(rows, _ROW_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), schema=_OCCURRENCE_SCHEMA)


def _prune_periodic_anchors(
    anchors: arrays.Minimizers, gram_size: int, min_bytes: int
) -> arrays.Minimizers:
    """Drop redundant anchors in periodic text, keeping enough to cover every repeated byte.

    Where an n-gram overlaps itself at a fixed stride, the text is periodic and has an anchor in every period. Snippets
    fully inside such a run are identical, so the outer two plus one per half window give the same coverage.
    """
    positions = anchors.positions
    half_window = max(1, min_bytes // 2)
    strides = np.diff(positions, prepend=0)
    runs = arrays.group_offsets(
        arrays.parent_indices(anchors.offsets), anchors.hashes, strides
    )
    run_starts, run_ends = (
        np.repeat(positions[bounds], np.diff(runs))
        for bounds in (runs[:-1], runs[1:] - 1)
    )
    in_run = (
        (strides <= gram_size) & (anchors.first > run_starts) & (positions < run_ends)
    )
    is_interior = in_run & np.roll(in_run, 1) & np.roll(in_run, -1)
    keep_indices = np.flatnonzero(
        ~is_interior
        | (positions // half_window != (positions - strides) // half_window)
    )
    return arrays.Minimizers(
        np.searchsorted(keep_indices, anchors.offsets),
        *(column[keep_indices] for column in anchors[1:]),
    )


def _anchor_mask(anchors: arrays.Minimizers, ordinals: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the anchors listed in each text's ``ordinals``."""
    mask = np.zeros(len(anchors.hashes), bool)
    mask[
        np.repeat(anchors.offsets[:-1], ordinals.value_lengths().to_numpy())
        + ordinals.flatten().to_numpy()
    ] = True
    return mask


def _find_maximal_repeats(bucket: list[_Suffix], min_bytes: int) -> Iterator[_Repeat]:
    """Yield the repeats among sorted suffixes that cannot be extended either way without losing an occurrence.

    An LCP interval of the suffix array is already right-maximal. The reversed left contexts of its suffixes are
    scanned the same way: each resulting interval gives a set of occurrences and the point where they diverge.
    """
    right_contexts = [suffix.snippet[suffix.anchor :] for suffix in bucket]
    left_contexts = [suffix.snippet[: suffix.anchor][::-1] for suffix in bucket]
    for right_len, low, high in _lcp_intervals(right_contexts):
        min_left_len = min_bytes - right_len
        candidates = sorted(
            (i for i in range(low, high) if len(left_contexts[i]) >= min_left_len),
            key=left_contexts.__getitem__,
        )
        for left_len, start, end in _lcp_intervals(
            [left_contexts[i] for i in candidates]
        ):
            if left_len >= min_left_len:
                members = candidates[start:end]
                # Occurrences that match further to the right were already reported by a child interval.
                if (
                    _common_prefix_length(
                        right_contexts[min(members)], right_contexts[max(members)]
                    )
                    == right_len
                ):
                    yield _Repeat(left_len, right_len, members)


def _lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals of sorted strings in post-order: ``strings[low:high]`` has an LCP of ``length`` bytes."""
    stack = [(-1, 0)]
    for high in range(1, len(strings) + 1):
        lcp = (
            _common_prefix_length(strings[high - 1], strings[high])
            if high < len(strings)
            else -1
        )
        low = high - 1
        while stack[-1][0] > lcp:
            length, low = stack.pop()
            yield length, low, high
        if stack[-1][0] < lcp:
            stack.append((lcp, low))


def _common_prefix_length(lesser: bytes, greater: bytes) -> int:
    if greater.startswith(lesser):
        return len(lesser)
    size = min(len(lesser), len(greater))
    return (
        size
        - (
            (
                int.from_bytes(lesser[:size]) ^ int.from_bytes(greater[:size])
            ).bit_length()
            + 7
        )
        // 8
    )


def _occurrence_rows(
    bucket: list[_Suffix], repeats: Iterable[_Repeat]
) -> Iterator[tuple]:
    """Yield one row per occurrence of each repeat, with a digest of the repeated bytes."""
    for left_len, right_len, members in repeats:
        sample = bucket[members[0]]
        digest = hashlib.blake2b(
            sample.snippet[sample.anchor - left_len : sample.anchor + right_len],
            digest_size=16,
        ).digest()
        for suffix in map(bucket.__getitem__, members):
            anchor_offset = suffix.start + suffix.anchor
            yield suffix.id, suffix.check, anchor_offset - left_len, anchor_offset + right_len, digest


def _covered_span_rows(
    bucket: list[_Suffix], repeats: Iterable[_Repeat]
) -> Iterator[tuple]:
    """Yield one span per suffix covering all its repeats. Near duplicates nest too many repeats to list cheaply."""
    max_left = [0] * len(bucket)
    max_right = [0] * len(bucket)
    for left_len, right_len, members in repeats:
        for index in members:
            if left_len > max_left[index]:
                max_left[index] = left_len
            if right_len > max_right[index]:
                max_right[index] = right_len
    for suffix, left_len, right_len in zip(bucket, max_left, max_right):
        if right_len:
            anchor_offset = suffix.start + suffix.anchor
            yield suffix.id, suffix.check, anchor_offset - left_len, anchor_offset + right_len, None


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    size = octet_length(text_or_empty()).cast("bigint")
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], size)

    def extract_retained_segments(data: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substr(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        return zip_with(starts, ends, slice_bytes)

    def trim_partial_characters(segment: Column) -> Column:
        return coalesce(
            try_validate_utf8(segment), btrim(make_valid_utf8(segment), lit("�"))
        )

    # Wrap the bytes in a single-element array so they are copied once rather than once per span.
    segments = transform(
        array(text_or_empty().cast("binary")), extract_retained_segments
    )[0]
    return {
        "text": array_join(transform(segments, trim_partial_characters), ""),
        "kept_bytes": array_join(segments, "").cast("binary"),
        "n_bytes": size,
        "n_removed": total_length(spans),
        "spans": spans,
    }
