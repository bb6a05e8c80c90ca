"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from linepulse.sources.scratch import materialize

# Number of Arrow batches of edges a task processes at a time, which bounds its memory use.
_BATCHES_PER_CHUNK = 50

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, a representative node's ID.

    Each iteration merges every node into the minimum-hash node that any task can connect it to. In the worst case
    that is a neighbour, which still shrinks the graph by a constant factor: a chain of n nodes takes about log n
    iterations rather than n. A component whose edges are all in one task converges in a single iteration. Each
    iteration is materialized, which truncates lineage and leaves plain joins whose skew AQE can handle.
    """
    mappings = []
    for seed in count():
        edges = materialize(_deduplicate_edges(edges), "edges")
        if mappings and edges.isEmpty():
            break
        representatives = materialize(_find_representatives(edges, seed), "leaders")
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(representatives.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    components = mappings.pop()
    for representatives in reversed(mappings):
        components = representatives.join(
            components.toDF("component", "merged"), "component", "left"
        ).select("node", coalesce("merged", "component").alias("component"))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.withColumns(
            {
                f"hash_{endpoint}": xxhash64(lit(seed), endpoint)
                for endpoint in ("a", "b")
            }
        )
        .mapInArrow(
            _find_local_representatives,
            f"node {node_type}, hash bigint, leader {node_type}",
        )
        .groupBy("node")
        .agg(F.min(struct("hash", "leader"))["leader"].alias("component"))
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum-hash node reachable from it within each chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[node_indices] = np.concatenate([edges["hash_a"], edges["hash_b"]])

        hash_order = np.argsort(hashes)
        ranks = np.argsort(hash_order)
        representatives = hash_order[
            label_components(len(nodes), *ranks[node_indices].reshape(2, -1))[ranks]
        ]
        yield pa.record_batch(
            {
                "node": nodes,
                "hash": hashes[representatives],
                "leader": nodes.take(representatives),
            }
        )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node reachable over the undirected edges ``(src, dst)``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
