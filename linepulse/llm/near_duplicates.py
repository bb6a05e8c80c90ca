"""Self-join a corpus on the Jaccard similarity of word shingles using a distributed MinHash LSH forest.

1. Collapse exact duplicates into one text with a count.
2. Split the trees into subtrees at the shortest prefix the search can need. Skip texts that share no subtree.
3. Pack the remaining texts into blocks of bounded size, co-locating those that share subtrees. Send each text to the
   tiles (block pairs) formed by its own block and each block it shares a subtree with. Each pair of texts belongs to
   exactly one tile, and a text is shuffled about once regardless of the number of trees.
4. Search each tile's sorted tries bottom-up until the target recall is reached, and verify every candidate pair
   against the full shingle sets.

Counting the similar pairs in a group of near-duplicates takes one comparison per pair. For a large group, these are
distributed across its tiles, and each tile emits only a count and a representative per text. When only cluster
membership is needed, a large group is first connected through a sample of its texts, and comparisons between texts
already known to be in the same cluster are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha1,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from linepulse.llm import arrays
from linepulse.llm.corpus import (
    KEY,
    select_keyed_texts,
    text_or_empty,
    temp_column_name,
    with_key,
)
from linepulse.llm.lsh_forest import LSHForest, SimilarPairs
from linepulse.llm.workspace import Materializer, materialize_table, workspace
from linepulse.operators.components import connected_components, label_components
from linepulse.operators.ordering import get_last_row_per_key

TEXTS_PER_BLOCK = 512

TileReporter = Callable[[np.ndarray, np.ndarray, SimilarPairs], pa.Table]

# A text with more shingles than this takes up more than one slot in its block.
_SHINGLES_PER_SLOT = 512
# Subtrees whose texts fill more than this many blocks are worth pre-clustering.
_HOT_GROUP_BLOCKS = 8
_NO_HOT_GROUP = -1
_SIGNATURE_SCHEMA = (
    "id bigint, check int, digest binary, size bigint, roots array<bigint>"
)
_BLOCK_SCHEMA = "text_id bigint, crowd bigint, block bigint"
_MEMBER_SCHEMA = "text_id bigint, copies bigint, block bigint, partners array<bigint>, labels binary, shingles binary"


def cluster_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Add each row's cluster (``class_id``, ``class_size``) and ``n_links``, the number of other rows similar to it.

    A cluster is a connected component of the similarity graph, identified by its smallest ``doc_id``. Full texts are
    tokenized on ASCII whitespace and compared without normalization. A text shorter than one shingle matches texts
    with the same words, so null and empty texts form one cluster. Duplicate rows match like any other exact copies,
    and rows without an id are ordered by their text hash. Other columns are preserved, and empty input produces empty
    output.
    """
    with workspace(docs.sparkSession, "forest") as materialize:
        clusters = materialize_table(
            _SimilarityJoin(docs, forest, block_texts, materialize).classes(), "classes"
        )
    digest_col = temp_column_name()
    cluster_col = temp_column_name()
    cluster_lookup = clusters.select("digest", struct("*")).toDF(
        digest_col, cluster_col
    )
    cluster = col(cluster_col)
    columns = {
        "class_id": cluster["first"]["id"],
        "n_links": cluster["n_links"],
        "class_size": cluster["class_size"],
    }
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(cluster_lookup, digest_col, "left")
        .withColumns(columns)
        .drop(digest_col, cluster_col)
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each cluster as defined by ``cluster_near_duplicates``."""
    with workspace(docs.sparkSession, "forest") as materialize:
        join = _SimilarityJoin(docs, forest, block_texts, materialize)
        canonical_keys = materialize_table(
            join.classes(join.crowds())
            .filter(col("key") == col("first"))
            .select("key.*"),
            "firsts",
        )
    keyed_docs, key_cols = with_key(docs)
    return get_last_row_per_key(
        keyed_docs.join(canonical_keys.toDF(*key_cols), key_cols, "left_semi"),
        key_cols,
        key_cols,
    ).drop(*key_cols)


def similar_pairs(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` for similar pairs of distinct texts, using each text's smallest id."""
    with workspace(docs.sparkSession, "forest") as materialize:
        join = _SimilarityJoin(docs, forest, block_texts, materialize)
        pairs = join.search(_to_pairs_table, "a bigint, b bigint, similarity double")
        for side in ("a", "b"):
            pairs = pairs.join(
                join.texts.select(
                    col("text_id").alias(side), col("id").alias(f"id_{side}")
                ),
                side,
            )
        id_cols = least("id_a", "id_b").alias("doc_id"), greatest("id_a", "id_b").alias(
            "other_id"
        )
        return materialize_table(pairs.select(*id_cols, "similarity"), "pairs")


class _SimilarityJoin:
    """Similarity self-join over the distinct texts of a corpus.

    ``texts`` has one row per distinct text, with its ``text_id``, ``digest``, row count (``copies``) and smallest key.
    A ``hot_groups`` table assigns some texts a group id (``crowd``). Texts in the same group are not compared.
    """

    def __init__(
        self,
        docs: DataFrame,
        forest: LSHForest,
        block_texts: int,
        materialize: Materializer,
    ) -> None:
        self._rows = select_keyed_texts(docs)
        self._forest = forest
        self._block_texts = block_texts
        self._store = materialize
        signatures = self._rows.withColumn("digest", _text_digest()).mapInArrow(
            partial(_compute_signatures, forest), _SIGNATURE_SCHEMA
        )
        first_row = F.min(struct(*KEY, "size", "roots")).alias("first")
        texts = (
            signatures.groupBy("digest")
            .agg(first_row, count("*").alias("copies"))
            .select("digest", "copies", "first.*")
        )
        self.texts = materialize(
            texts.withColumn("text_id", monotonically_increasing_id())
        )
        subtree_members = self.texts.select(
            "text_id", "size", explode("roots").alias("root")
        )
        aggregations = {"texts": count("*"), "leader": F.min("text_id")}
        self._shared = materialize(
            _with_group_totals(
                subtree_members, "root", having=col("texts") > 1, **aggregations
            )
        )

    def classes(self, hot_groups: DataFrame | None = None) -> DataFrame:
        """Return each ``digest`` with its smallest ``key``, ``n_links`` found, ``class_size`` and the cluster's ``first`` key."""
        labelled_texts = self.texts.join(
            self._components(hot_groups, known=hot_groups), "text_id", "left"
        ).select(
            "digest",
            "copies",
            struct(*KEY).alias("key"),
            coalesce("component", "text_id").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        clusters = _with_group_totals(
            self._store(labelled_texts),
            "component",
            first=F.min("key"),
            class_size=F.sum("copies"),
        )
        return clusters.drop("component", "copies")

    def crowds(self) -> DataFrame | None:
        """Find large components by comparing the texts of oversized subtrees against a sample of about one block."""
        hot_subtrees = self._shared.filter(
            col("texts") > _HOT_GROUP_BLOCKS * self._block_texts
        )
        if hot_subtrees.isEmpty():
            return None
        is_sampled = pmod(xxhash64("text_id"), col("texts")) < self._block_texts
        unsampled = (
            hot_subtrees.groupBy("text_id")
            .agg(F.max("texts").alias("texts"))
            .filter(~is_sampled)
        )
        components = self._components(
            unsampled.select("text_id", lit(0).alias("crowd"))
        )
        large_components = _with_group_totals(
            components,
            "component",
            having=col("texts") > self._block_texts,
            texts=count("*"),
        )
        return self._store(
            large_components.select("text_id", col("component").alias("crowd"))
        )

    def search(
        self, reporter: TileReporter, schema: str, hot_groups: DataFrame | None = None
    ) -> DataFrame:
        """Search each tile and apply ``reporter`` to its text ids, copy counts and similar pairs."""
        forest = self._forest
        routed = get_last_row_per_key(
            self._rows.join(self._routes(hot_groups), KEY), KEY, KEY
        )
        replicated = routed.mapInArrow(
            partial(_compute_lsh_features, forest), _MEMBER_SCHEMA
        ).withColumn("partner", explode("partners"))
        tiles = replicated.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        return (
            tiles.drop("partners")
            .groupBy("low", "high")
            .applyInArrow(lambda tile: _search_tile(forest, tile, reporter), schema)
        )

    def _components(
        self, hot_groups: DataFrame | None, known: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``links`` count and ``component`` of each matched text. Groups in ``known`` are already connected."""
        summaries = self.search(
            _summarise_pairs, "text_id bigint, leader bigint, links bigint", hot_groups
        )
        if known is not None:
            summaries = summaries.union(known.select("text_id", "crowd", lit(0)))
        representatives = sort_array(collect_set("leader")).alias("leaders")
        matched = self._store(
            summaries.groupBy("text_id").agg(
                F.sum("links").alias("links"), representatives
            )
        )
        # Components are already resolved within each tile. Merge them by connecting each text's representatives across tiles.
        matched = matched.withColumn("a", col("leaders")[0])
        merged = connected_components(
            matched.select("a", explode("leaders").alias("b"))
        ).toDF("a", "merged")
        return matched.join(merged, "a", "left").select(
            "text_id", "links", coalesce("merged", "a").alias("component")
        )

    def _routes(self, hot_groups: DataFrame | None) -> DataFrame:
        """Assign each text that shares a subtree a ``block`` and the blocks to compare it against (``partners``)."""
        sort_keys = self._shared.groupBy("text_id", "size").agg(
            F.min("leader").alias("home")
        )
        if hot_groups is None:
            sort_keys = sort_keys.withColumn("crowd", lit(_NO_HOT_GROUP))
        else:
            sort_keys = sort_keys.join(hot_groups, "text_id", "left").fillna(
                _NO_HOT_GROUP, "crowd"
            )
        assign_blocks = partial(_assign_blocks, self._block_texts * _SHINGLES_PER_SLOT)
        assignments = sort_keys.orderBy("crowd", "home", "text_id").mapInArrow(
            assign_blocks, _BLOCK_SCHEMA
        )
        subtree_members = self._shared.join(
            self._store(assignments.withColumn("block", xxhash64("crowd", "block"))),
            "text_id",
        )

        hot_group = col("crowd")
        subtree_blocks = col("present")
        candidate_blocks = F.filter(
            subtree_blocks,
            lambda entry: (entry["crowd"] != hot_group) | (hot_group == _NO_HOT_GROUP),
        )
        subtrees = (
            subtree_members.groupBy("root")
            .agg(sort_array(collect_set(struct("crowd", "block"))).alias("present"))
            .withColumn("crowd", explode(array_distinct(subtree_blocks["crowd"])))
            .select("root", "crowd", candidate_blocks["block"].alias("blocks"))
        )
        partner_blocks = array_distinct(flatten(collect_set("blocks"))).alias(
            "partners"
        )
        joined = subtree_members.join(subtrees, ["root", "crowd"])
        routes = joined.groupBy("text_id").agg(
            F.min("block").alias("block"), partner_blocks
        )
        return routes.join(self.texts.select("text_id", "copies", *KEY), "text_id")


def _text_digest() -> Column:
    return unhex(sha1(text_or_empty()))


def _with_group_totals(
    df: DataFrame, key: str, having: Column | bool = True, **aggregations: Column
) -> DataFrame:
    """Add aggregates grouped by the integer column ``key`` to each row, keeping only groups that satisfy ``having``.

    Grouping by the key's bitwise complement hides the aggregates' existing partitioning from Spark. Otherwise Spark
    would reuse that partitioning for the join and be unable to split skewed partitions.
    """
    grouped = df.groupBy(bitwise_not(key).alias(key)).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return df.join(grouped.filter(lit(having)).withColumn(key, bitwise_not(key)), key)


def _compute_signatures(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles, offsets = forest.shingles(batch["text"])
        roots = forest.roots(shingles, offsets).view(np.int64).ravel()
        columns = {
            "size": np.diff(offsets),
            "roots": arrays.to_list_array(
                np.arange(len(offsets)) * forest.trees, roots
            ),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY, "digest")} | columns
        )


def _assign_blocks(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_offset = 0
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        offsets = next_offset + arrays.offsets_of(
            np.maximum(batch["size"].to_numpy(), _SHINGLES_PER_SLOT)
        )
        block_ids = partition_id << 32 | offsets[:-1] // capacity
        next_offset = offsets[-1]
        yield pa.record_batch(
            {
                "text_id": batch["text_id"],
                "crowd": batch["crowd"].cast(pa.int64()),
                "block": block_ids,
            }
        )


def _compute_lsh_features(
    forest: LSHForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        shingles, offsets = forest.shingles(batch["text"])
        sorted_shingles = map(np.sort, np.split(shingles, offsets[1:-1]))
        columns = {
            "labels": [row.tobytes() for row in forest.labels(shingles, offsets)],
            "shingles": [
                hashes[arrays.group_offsets(hashes)[:-1]].tobytes()
                for hashes in sorted_shingles
            ],
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("text_id", "copies", "block", "partners")}
            | columns
        )


def _search_tile(forest: LSHForest, tile: pa.Table, reporter: TileReporter) -> pa.Table:
    block_ids = tile["block"].to_numpy()
    # A two-block tile compares only cross-block pairs. Pairs within a block are handled by that block's own tile.
    ranks = (
        np.arange(len(block_ids)) if tile["low"][0] == tile["high"][0] else block_ids
    )
    labels = np.frombuffer(b"".join(tile["labels"].to_pylist()), np.uint64).reshape(
        -1, forest.trees
    )
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    links = forest.search(labels, shingle_sets, ranks[:, None] < ranks)
    return reporter(tile["text_id"].to_numpy(), tile["copies"].to_numpy(), links)


def _to_pairs_table(
    text_ids: np.ndarray, _: np.ndarray, links: SimilarPairs
) -> pa.Table:
    return pa.table(
        {
            "a": text_ids[links.one],
            "b": text_ids[links.other],
            "similarity": links.similarity,
        }
    )


def _summarise_pairs(
    text_ids: np.ndarray, copies: np.ndarray, links: SimilarPairs
) -> pa.Table:
    """Return each matched text's count of similar rows and its component representative (``leader``) in this tile."""
    endpoints = np.append(links.one, links.other)
    counts = np.bincount(
        endpoints, copies[np.append(links.other, links.one)], len(text_ids)
    ).astype(np.int64)
    representatives = text_ids[label_components(len(text_ids), links.one, links.other)]
    return pa.table(
        {"text_id": text_ids, "leader": representatives, "links": counts}
    ).filter(counts > 0)
