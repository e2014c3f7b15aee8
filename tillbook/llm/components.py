"""Connected components of a text similarity graph, using blockwise graph contraction.

Each task finds the local components of an arbitrary, bounded block of edges. Every node is then
merged into the node with the lowest hash that any block connects it to, and edges that still join
distinct nodes go into the next iteration. Edges are never grouped by endpoint, which avoids skew:
even a hub with a third of all edges is spread across tasks like any other node.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

BLOCK_EDGES = 500_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return each `node` in the two-column `edges` with its component `label`, itself a node id."""
    remaining_edges = materialize(edges.toDF("a", "b"))
    num_edges = remaining_edges.count()
    merges = []
    for seed in count():
        blocks = remaining_edges.coalesce(num_edges // block_edges + 1)
        merges.append(materialize(_merge_targets(blocks, seed, block_edges)))
        if num_edges < block_edges:
            break
        remaining_edges = materialize(_contract_edges(remaining_edges, merges[-1]))
        num_edges = remaining_edges.count()

    labels = merges.pop()
    while merges:
        labels = merges.pop().join(labels.toDF("label", "final"), "label", "left")
        labels = materialize(
            labels.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int, block_edges: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_edges:
                yield _block_labels(pa.Table.from_batches(block))
                block = []
        if block:
            yield _block_labels(pa.Table.from_batches(block))

    ranks = [
        F.xxhash64(F.lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"
    ]
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        label_partition, "node long, label long"
    )
    min_rank_label = F.min_by("label", F.xxhash64(F.lit(seed), "label"))
    return candidates.groupBy("node").agg(min_rank_label.alias("label"))


def _block_labels(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in a block with the lowest-ranked node of its local component."""
    endpoints = np.concatenate([edges[name].to_numpy() for name in ("a", "b")])
    ranks = np.concatenate([edges[name].to_numpy() for name in ("a_rank", "b_rank")])
    _, first_indices, node_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (a, b) = endpoints[first_indices], node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "label": nodes[root]})


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabelled = edges.join(targets.toDF("a", "new_a"), "a").join(
        targets.toDF("b", "new_b"), "b"
    )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return (
        relabelled.filter(F.col("new_a") != F.col("new_b"))
        .select(*endpoints)
        .distinct()
    )
