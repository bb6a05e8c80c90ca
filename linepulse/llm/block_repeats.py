"""Cross-document passage deduplication using an index of fixed-size word blocks.

1. Split each document into non-overlapping blocks of half a window, so that every window contains a full block.
   These blocks form the index.
2. Probe the index with the rolling hash at every word position of every document.
3. Extend both sides of each hit to every window that contains it. These extensions are grouped by hash instead of
   compared pairwise, so the cost is linear in the number of documents that share a block.
4. Merge extensions that are consecutive in both documents into maximal repeats.

One row per word would be several times larger than the corpus, so entries are packed into one binary value per
shard of the hash space for the shuffle. Each task resolves matches among its own documents map-side and emits each
hash only once, which avoids skew. When there are too many shards for a task to fill a value for each, entries are
routed through an intermediate shuffle stage (a relay).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    dense_rank,
    octet_length,
    zeroifnull,
)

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

WINDOW_WORDS = 13

# Bytes of input text per packed batch and per shard, respectively.
_PACKED_BYTES = 2 << 20
_SHARD_BYTES = 4 << 20
_SHARDS_PER_TASK = 4
_MOST_DIRECT_SHARDS = 1 << 14
_SHARD_BASE = 0xD1342543DE82EF95
_INDEX, _PROBE, _SETTLED = range(3)
_PARCELS = "shard bigint, kind bigint, entries binary"
_BLOCK = np.dtype([("tag", "i4"), ("id", "i8")])
_EXTENSION = np.dtype([("tag", "u8"), ("id", "i8"), ("check", "i4"), ("start", "i4")])
_MATCH = np.dtype(
    [
        ("id", "i8"),
        ("check", "i4"),
        ("start", "i4"),
        ("source_id", "i8"),
        ("shift", "i4"),
    ]
)
_MATCHES = "id bigint, check int, start int, source_id bigint, shift int"


def find_repeats(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find repeats of at least ``window`` words, as ``(doc_id, start, end, source_id, source_start)`` rows.

    Positions are word offsets, and the source is a document with a smaller id. If several documents contain a
    passage, any of them may be reported, and a repeat ends where its source changes. Null texts and null or
    duplicate ids are handled as in ``remove_repeats``.
    """
    with workspace(docs_df.sparkSession, "blocks") as materialize:
        return materialize_table(
            _repeats(docs_df, window, materialize)
            .drop("check")
            .withColumnRenamed("id", "doc_id"),
            "repeats",
        )


def remove_repeats(docs_df: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, compared without normalisation, and removed with their trailing whitespace.
    Every row is returned with its deduplicated ``text``, the original ``n_words``, ``n_removed``, and the removed
    ``spans`` as word offsets. Null texts are treated and returned as empty; texts of any length are searched in full.
    Rows with the same id are not deduplicated against each other, and rows with a null id are ordered by text hash.
    """

    def build_columns(annotation: Column) -> dict[str, Column]:
        spans = spans_or_empty(annotation)
        cleaned = arrow_udf(_remove_word_spans, "text string, n_words bigint")(
            text_or_empty(), spans
        )
        return {
            "text": cleaned["text"],
            "n_words": cleaned["n_words"],
            "n_removed": total_length(spans),
            "spans": spans,
        }

    with workspace(docs_df.sparkSession, "blocks") as materialize:
        return join_annotations(
            docs_df,
            materialize_table(
                merge_spans(_repeats(docs_df, window, materialize)), "repeated-words"
            ),
            build_columns,
        )


def _repeats(docs_df: DataFrame, window: int, materialize: Materializer) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    texts_df = select_keyed_texts(docs_df)
    [(total_bytes,)] = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).collect()
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = _BlockRepeatSearch(
        window, max(total_bytes // _SHARD_BYTES, num_partitions * _SHARDS_PER_TASK)
    )

    # Sort within partitions so that a retried task packs and resolves the same entries.
    blocks_df = texts_df.sortWithinPartitions(*KEY).mapInArrow(
        search.index_and_probes, _PARCELS
    )
    hits_df = materialize(
        search.by_shard(blocks_df, _BLOCK, _BLOCK).applyInArrow(
            _probe_shard, "tag int, id bigint"
        )
    )
    candidates_df = texts_df.join(
        hits_df.repartition("id").groupBy("id").agg(collect_list("tag").alias("tags")),
        "id",
    )
    extensions_df = candidates_df.sortWithinPartitions(*KEY).mapInArrow(
        search.extend_hits, _PARCELS
    )
    return _merge_adjacent_matches(
        materialize(
            search.by_shard(extensions_df, _EXTENSION, _MATCH).applyInArrow(
                _match_shard, _MATCHES
            )
        ),
        window,
    )


def _merge_adjacent_matches(matches_df: DataFrame, window: int) -> DataFrame:
    """Merge matched windows that are consecutive in both the document and its source."""
    run_id = col("start") - dense_rank().over(Window.partitionBy(*KEY).orderBy("start"))
    return (
        matches_df.withColumn("chain", run_id)
        .groupBy(*KEY, "source_id", "shift", "chain")
        .agg(F.min("start").alias("start"), (F.max("start") + window).alias("end"))
        .select(
            *KEY,
            "start",
            "end",
            "source_id",
            (col("start") + col("shift")).alias("source_start"),
        )
    )


@dataclass(frozen=True)
class _BlockRepeatSearch:
    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def band(self) -> int:
        """Number of shards that share a set of relays. With relays, each stage has a fan-out of ``sqrt(shards)``."""
        return 1 if self.shards <= _MOST_DIRECT_SHARDS else math.isqrt(self.shards)

    def by_shard(
        self, packed_df: DataFrame, unresolved_dtype: np.dtype, resolved_dtype: np.dtype
    ) -> GroupedData:
        def reshard(table: pa.Table) -> pa.Table:
            dtypes = {
                _INDEX: unresolved_dtype,
                _PROBE: unresolved_dtype,
                _SETTLED: resolved_dtype,
            }
            unpacked = {
                kind: _unpack(table, kind, _sharded_dtype(dtype))
                for kind, dtype in dtypes.items()
            }
            return pa.Table.from_batches(
                _pack_by_shard(kind, records["shard"], records["entry"])
                for kind, records in unpacked.items()
            )

        return (
            packed_df
            if self.band == 1
            else packed_df.groupBy("shard").applyInArrow(reshard, _PARCELS)
        ).groupBy("shard")

    def index_and_probes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each hash as a probe with its highest document id and, for blocks, an index entry with its lowest."""
        for batch in arrays.split_batches(batches, _PACKED_BYTES):
            words, offsets = arrays.word_hashes(batch["text"])
            hashes, text_indices, positions = self._rolling(words, offsets)
            order = np.argsort(hashes)
            hashes = hashes[order]
            ids = batch["id"].to_numpy()[text_indices[order]]
            groups = arrays.group_offsets(hashes)
            min_ids = np.minimum.reduceat(ids, groups[:-1])
            max_ids = np.maximum.reduceat(ids, groups[:-1])
            is_block = np.logical_or.reduceat(
                (positions % self.block == 0)[order], groups[:-1]
            )
            unique_hashes = hashes[groups[:-1]]
            yield self._pack(
                _INDEX,
                unique_hashes[is_block],
                _to_structured_array(
                    _BLOCK, unique_hashes[is_block], min_ids[is_block]
                ),
            )
            yield self._pack(
                _PROBE,
                unique_hashes,
                _to_structured_array(_BLOCK, unique_hashes, max_ids),
            )
            is_shared = np.repeat(min_ids != max_ids, np.diff(groups))
            yield self._pass_on(
                _to_structured_array(_BLOCK, hashes[is_shared], ids[is_shared])
            )

    def extend_hits(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit the windows that contain a hit. Two independent hashes determine each window's shard and tag."""
        for batch in arrays.split_batches(batches, _PACKED_BYTES):
            words, offsets = arrays.word_hashes(batch["text"])
            hashes, text_indices, positions = self._rolling(words, offsets)
            is_hit = _is_in_tag_list(
                hashes.astype(np.uint32), text_indices, batch["tags"]
            )
            text_indices, positions = text_indices[is_hit], positions[is_hit]
            hits = offsets[text_indices] + positions
            counts = arrays.window_counts(offsets, self.window)[text_indices]
            is_window_start = np.zeros(len(words), bool)
            for lookback in range(self.window - self.block + 1):
                is_window_start[
                    hits[(positions >= lookback) & (positions - lookback < counts)]
                    - lookback
                ] = True

            starts = np.flatnonzero(is_window_start)
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            keys = (batch[name].to_numpy()[text_indices] for name in KEY)
            tags = arrays.rolling_hashes(words, self.window)[starts]
            extensions = _to_structured_array(
                _EXTENSION, tags, *keys, starts - offsets[text_indices]
            )
            matches, unmatched_indices = _match_with_earliest(extensions)
            shard_hashes = arrays.rolling_hashes(words, self.window, _SHARD_BASE)[
                starts[unmatched_indices]
            ]
            yield self._pack(_PROBE, shard_hashes, extensions.take(unmatched_indices))
            yield self._pass_on(matches)

    def _rolling(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rolling hash, text index and word position of every block-sized n-gram."""
        counts = arrays.window_counts(offsets, self.block)
        text_indices = arrays.parent_indices(arrays.offsets_of(counts))
        positions = arrays.concat_ranges(0, counts)
        return (
            arrays.rolling_hashes(words, self.block)[offsets[text_indices] + positions],
            text_indices,
            positions,
        )

    def _pass_on(self, resolved: np.ndarray) -> pa.RecordBatch:
        return self._pack(
            _SETTLED, arrays.mix64(resolved["id"].astype(np.uint64)), resolved
        )

    def _pack(
        self, kind: int, shard_hashes: np.ndarray, entries: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries by target shard or, when relays are used, by one of the relays in that shard's band."""
        shards = ((shard_hashes >> 32) * self.shards >> 32).astype(
            np.min_scalar_type(self.shards + self.band)
        )
        if self.band == 1:
            return _pack_by_shard(kind, shards, entries)
        relay_shards = shards - shards % self.band + int(shard_hashes.sum()) % self.band
        return _pack_by_shard(
            kind,
            relay_shards,
            _to_structured_array(_sharded_dtype(entries.dtype), shards, entries),
        )


def _sharded_dtype(entry_dtype: np.dtype) -> np.dtype:
    return np.dtype([("shard", "u4"), ("entry", entry_dtype)])


def _pack_by_shard(
    kind: int, shards: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per shard, transposed into byte planes so that ids compress well in the shuffle."""
    order = np.argsort(shards, kind="stable")
    groups = arrays.group_offsets(shards[order])
    entry_bytes = entries.take(order).view(np.uint8).reshape(-1, entries.itemsize)
    packed = pa.array(
        [
            entry_bytes[start:end].T.tobytes()
            for start, end in pairwise(groups.tolist())
        ],
        pa.binary(),
    )
    shard_ids = shards[order[groups[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"shard": shard_ids, "kind": np.full(len(shard_ids), kind), "entries": packed}
    )


def _unpack(shard: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    packed = shard["entries"].filter(pc.equal(shard["kind"], kind)).to_pylist()
    byte_planes = [
        np.frombuffer(entries, np.uint8).reshape(dtype.itemsize, -1)
        for entries in packed
    ]
    return (
        np.frombuffer(np.hstack(byte_planes).T.tobytes(), dtype)
        if byte_planes
        else np.empty(0, dtype)
    )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _table(records: np.ndarray) -> pa.Table:
    return pa.table({name: records[name].copy() for name in records.dtype.names})


def _probe_shard(shard: pa.Table) -> pa.Table:
    """Return the probe and index entries for every probe that hits a block from an earlier document."""
    index = _unpack(shard, _INDEX, _BLOCK)
    probes = _unpack(shard, _PROBE, _BLOCK)
    hits = [_unpack(shard, _SETTLED, _BLOCK)]
    if len(index):
        index = index.take(np.argsort(index["tag"]))
        groups = arrays.group_offsets(index["tag"])
        tags = index["tag"][groups[:-1]]
        min_ids = np.minimum.reduceat(index["id"], groups[:-1])
        tag_indices = np.searchsorted(tags[:-1], probes["tag"])
        is_probe_hit = (tags[tag_indices] == probes["tag"]) & (
            min_ids[tag_indices] < probes["id"]
        )
        is_tag_hit = np.bincount(tag_indices[is_probe_hit], minlength=len(tags)) > 0
        hits += [probes[is_probe_hit], index[np.repeat(is_tag_hit, np.diff(groups))]]
    return _table(np.concatenate(hits))


def _is_in_tag_list(
    tags: np.ndarray, text_indices: np.ndarray, tag_lists: pa.ListArray
) -> np.ndarray:
    """Return a mask of the tags that appear in their own text's tag list."""
    list_indices = arrays.parent_indices(
        arrays.offsets_of(tag_lists.value_lengths().to_numpy())
    )
    sorted_keys = np.sort(
        list_indices << 32 | tag_lists.flatten().to_numpy().view(np.uint32)
    )
    lookup_keys = text_indices << 32 | tags
    return sorted_keys[np.searchsorted(sorted_keys[:-1], lookup_keys)] == lookup_keys


def _match_shard(shard: pa.Table) -> pa.Table:
    matches, _ = _match_with_earliest(_unpack(shard, _PROBE, _EXTENSION))
    return _table(np.concatenate([matches, _unpack(shard, _SETTLED, _MATCH)]))


def _match_with_earliest(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Match windows to their first occurrence in an earlier document. Return the matches and unmatched indices."""
    order = np.lexsort([extensions["start"], extensions["id"], extensions["tag"]])
    windows = extensions.take(order)
    groups = arrays.group_offsets(windows["tag"])
    first_indices = np.repeat(groups[:-1], np.diff(groups))
    is_repeat = windows["id"] > windows["id"][first_indices]
    repeats = windows[is_repeat]
    sources = windows.take(first_indices[is_repeat])
    shifts = sources["start"] - repeats["start"]
    return (
        _to_structured_array(
            _MATCH,
            repeats["id"],
            repeats["check"],
            repeats["start"],
            sources["id"],
            shifts,
        ),
        order[~is_repeat],
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for row_slice in arrays.slice_by_bytes(texts):
        data, offsets = arrays.flatten_bytes(texts[row_slice])
        words = arrays.find_word_spans(data, offsets)
        removed_spans = spans[row_slice].flatten()
        span_offsets = arrays.offsets_of(spans[row_slice].value_lengths().to_numpy())
        text_indices = arrays.parent_indices(span_offsets)
        word_starts = np.append(words.starts, len(data))
        starts = word_starts[
            words.offsets[text_indices] + removed_spans.field("start").to_numpy()
        ]
        ends = np.minimum(
            word_starts[
                words.offsets[text_indices] + removed_spans.field("end").to_numpy()
            ],
            offsets[text_indices + 1],
        )
        retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        retained_bytes = np.concatenate(
            [data[start:end] for start, end in retained_ranges]
        )
        cleaned = arrays.to_binary_array(
            offsets - arrays.offsets_of(ends - starts)[span_offsets], retained_bytes
        ).view(pa.string())
        results.append(
            pa.StructArray.from_arrays(
                [cleaned, pa.array(np.diff(words.offsets))], ["text", "n_words"]
            )
        )
    return pa.concat_arrays(results)
