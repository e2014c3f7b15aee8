"""Nearest-neighbour search by Euclidean distance, with one vantage-point (VP) tree per shard.

A node splits its vectors at their median distance from a vantage point (Yianilos, SODA 1993). By
the triangle inequality, a query's distance to that sphere is a lower bound on its distance to any
vector in the far subtree. That subtree is pruned when the bound, times a relaxation factor, exceeds
the current k-th nearest distance. A factor of 1 gives exact search. With factor f, each result is
at most f times as far away as the true neighbour of the same rank.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources import materialize

_INDEX_SCHEMA = (
    "dimensions int, shard long, position long, id long, vector array<double>"
)
_INDEX_SCHEMA += ", vantage long, radius double"
# Relative tolerance on the bounds, so that floating-point error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VantageForest:
    """An index of one VP-tree per shard, stored as a DataFrame with one row per vector.

    A node is a range of positions, split at its midpoint. The midpoint row stores the position of
    the node's `vantage` point and its `radius`. All other rows have a `vantage` of -1.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls, vectors_df: DataFrame, shard_values: int = 1 << 19, leaf_size: int = 64
    ) -> "VantageForest":
        """Index `embedding` by `vec_id`, in shards of about `shard_values` vector components.

        Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null
        id are dropped. Shards are hash-partitioned by id, so identical vectors spread across them.
        """

        def build_tree(shard: pa.Table) -> pa.Table:
            shard = shard.take(np.unique(shard["id"].to_numpy(), return_index=True)[1])
            order, vantages, radii = _build_vp_tree(
                _to_matrix(shard), max(leaf_size, 1)
            )
            shard = shard.take(order).add_column(2, "position", [np.arange(len(order))])
            return shard.append_column("vantage", [vantages]).append_column(
                "radius", [radii]
            )

        sharded_df = _partition_vectors(
            _filter_valid_vectors(vectors_df), shard_values, "shard"
        )
        trees_df = sharded_df.groupBy("dimensions", "shard").applyInArrow(
            build_tree, _INDEX_SCHEMA
        )
        return cls(materialize(trees_df))

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        relaxation: float = 1.5,
        block_values: int = 1 << 21,
        grove_trees: int = 16,
    ) -> DataFrame:
        """Return each query's `k` nearest vectors: `query_id`, 1-based `rank`, `vec_id`, `score`.

        `queries_df` has `vec_id` and `embedding`, and invalid rows are dropped as in `build`. The
        score is the double-precision distance, and ties go to the smaller id. A query never matches
        its own id or vectors of a different dimension, and returns all candidates if there are
        fewer than `k`. Rows are deduplicated by id. Other columns are ignored, and the result is
        empty if either input is empty.

        Each task searches a group of up to `grove_trees` trees for a block of queries, of about
        `block_values` vector components, and returns the top `k` per query. Trees are shuffled once
        per block and queries once per tree group, so set both sizes as large as memory allows.
        Neither affects the results.
        """
        if min(relaxation, k, grove_trees) < 1:
            raise ValueError(
                "k, the relaxation factor and the trees of a grove must be at least 1"
            )

        def search_tree_group(tree_group: pa.Table, block: pa.Table) -> pa.Table:
            block = block.take(np.unique(block["id"].to_numpy(), return_index=True)[1])
            top_k = _TopKNeighbours(len(block), k)
            for shard in tree_group["shard"].unique():
                tree = tree_group.filter(pc.equal(tree_group["shard"], shard)).sort_by(
                    "position"
                )
                tree_top_k = _TreeSearch(tree, block, k, relaxation).run()
                top_k.offer(slice(None), tree_top_k.scores, tree_top_k.ids)
            return top_k.as_table(block["id"].to_numpy())

        blocks_df = materialize(
            _partition_vectors(_filter_valid_vectors(queries_df), block_values, "block")
        )
        trees_df = _assign_tree_groups(self.rows, grove_trees)
        group_keys = "dimensions", "grove", "block"
        candidates_df = (
            _replicate_per_partition(trees_df, blocks_df, "block")
            .groupBy(*group_keys)
            .cogroup(
                _replicate_per_partition(blocks_df, trees_df, "grove").groupBy(
                    *group_keys
                )
            )
            .applyInArrow(search_tree_group, "query_id long, vec_id long, score double")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("dimensions"),
    )
    bounds = F.array_min("vector"), F.array_max("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.col("dimensions")
    is_finite = (bounds[0] > float("-inf")) & (bounds[1] < float("inf"))
    return typed_df.filter(
        F.isnotnull("id")
        & has_no_nulls
        & is_finite
        & ((bounds[0] < 0) | (bounds[1] > 0))
    )


def _partition_vectors(
    df: DataFrame, partition_size: int, partition_col: str
) -> DataFrame:
    """Hash-partition same-dimension vectors by id, with about `partition_size` components each."""
    num_partitions = F.ceil(F.count("*") * F.col("dimensions") / partition_size)
    counts_df = materialize(df.groupBy("dimensions").agg(num_partitions.alias("parts")))
    partition_id = F.pmod(F.xxhash64("id"), F.col("parts")).alias(partition_col)
    return df.join(counts_df, "dimensions").select(
        "dimensions", partition_id, "id", "vector"
    )


def _assign_tree_groups(trees_df: DataFrame, group_size: int) -> DataFrame:
    """Assign trees to groups of at most `group_size`, with enough groups to use every core."""
    max_shard = trees_df.agg(F.max("shard")).first()[0] or 0
    num_groups = max(
        max_shard // group_size + 1,
        trees_df.sparkSession.sparkContext.defaultParallelism,
    )
    return trees_df.withColumn("grove", F.col("shard") % num_groups)


def _replicate_per_partition(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row for every partition of `other_df` with vectors of the same dimension."""
    partitions_df = materialize(
        other_df.groupBy("dimensions").agg(
            F.collect_set(partition_col).alias(partition_col)
        )
    )
    return df.join(partitions_df, "dimensions").withColumn(
        partition_col, F.explode(partition_col)
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _euclidean_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(a - b).sum(axis=-1))


def _build_vp_tree(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a VP-tree and return the point order, plus the vantage and radius at each position."""
    order = np.arange(len(points))
    vantages = np.full(len(points), -1)
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low > leaf_size:
            # The last point is farthest from the parent's vantage point, so it is on the boundary.
            middle = (low + high) // 2
            vantage = order[high - 1]
            distances = _euclidean_distances(points[order[low:high]], points[vantage])
            distance_order = distances.argsort(kind="stable")
            order[low:high] = order[low:high][distance_order]
            vantages[middle], radii[middle] = (
                vantage,
                distances[distance_order[middle - low]],
            )
            stack += [(low, middle), (middle, high)]
    return order, np.where(vantages < 0, -1, order.argsort()[vantages]), radii


class _TopKNeighbours:
    """Tracks the top `k` neighbours of each query in a block, nearest first."""

    def __init__(self, num_queries: int, k: int) -> None:
        # NaN marks an empty slot. It sorts after every distance and never triggers pruning.
        self.scores = np.full((num_queries, k), np.nan)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray | slice, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        scores = np.hstack((self.scores[query_indices], scores))
        ids = np.hstack((self.ids[query_indices], ids))
        top_indices = np.lexsort((ids, scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)

    def as_table(self, query_ids: np.ndarray) -> pa.Table:
        query_indices, slots = np.nonzero(~np.isnan(self.scores))
        neighbour_columns = (
            self.ids[query_indices, slots],
            self.scores[query_indices, slots],
        )
        return pa.table(
            [query_ids[query_indices], *neighbour_columns],
            names=["query_id", "vec_id", "score"],
        )


class _TreeSearch:
    """Batched nearest-neighbour search of one VP-tree for a block of queries."""

    def __init__(
        self, tree: pa.Table, block: pa.Table, k: int, relaxation: float
    ) -> None:
        self._points = _to_matrix(tree)
        self._ids = tree["id"].to_numpy()
        self._vantages = tree["vantage"].to_numpy()
        self._radii = tree["radius"].to_numpy()
        self._queries = _to_matrix(block)
        self._query_ids = block["id"].to_numpy()
        self._relaxation = relaxation
        self._nearest = _TopKNeighbours(len(block), k)
        self._home = np.full(len(block), -1)

    def run(self) -> _TopKNeighbours:
        """Search each query's own leaf first to get a tight bound, then any unpruned leaves."""
        for own_leaf_only in (True, False):
            self._visit(
                0, len(self._points), np.arange(len(self._queries)), own_leaf_only
            )
        return self._nearest

    def _visit(
        self, low: int, high: int, query_indices: np.ndarray, own_leaf_only: bool
    ) -> None:
        if not len(query_indices):
            return
        middle = (low + high) // 2
        if middle == low or self._vantages[middle] < 0:
            self._scan(
                slice(low, high), query_indices[self._home[query_indices] != low]
            )
            if own_leaf_only:
                self._home[query_indices] = low
            return
        radius = self._radii[middle]
        distances = _euclidean_distances(
            self._queries[query_indices], self._points[self._vantages[middle]]
        )
        is_inside = distances < radius
        relaxed_bounds = (
            np.abs(distances - radius) - _ROUNDING_TOLERANCE * (distances + radius)
        ) * self._relaxation
        for subtree, is_far_side in (
            ((low, middle), ~is_inside),
            ((middle, high), is_inside),
        ):
            is_pruned = (
                is_far_side
                if own_leaf_only
                else is_far_side
                & (relaxed_bounds > self._nearest.scores[query_indices, -1])
            )
            self._visit(*subtree, query_indices[~is_pruned], own_leaf_only)

    def _scan(self, leaf: slice, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then compute exact distances to candidates."""
        points = self._points[leaf]
        ids = self._ids[leaf]
        queries = self._queries[query_indices]
        squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
            axis=1
        )
        squared_lower_bounds = (
            squared_norms * (1 - _ROUNDING_TOLERANCE) - 2 * queries @ points.T
        )
        is_pruned = squared_lower_bounds > np.square(
            self._nearest.scores[query_indices, -1:]
        )
        is_candidate = ~is_pruned & (self._query_ids[query_indices, None] != ids)
        has_candidates = is_candidate.any(axis=1)
        query_indices = query_indices[has_candidates]
        queries = queries[has_candidates]
        is_candidate = is_candidate[has_candidates]

        scores = np.full(is_candidate.shape, np.nan)
        for i in np.flatnonzero(is_candidate.any(axis=0)):
            scores[is_candidate[:, i], i] = _euclidean_distances(
                queries[is_candidate[:, i]], points[i]
            )
        self._nearest.offer(
            query_indices, scores, np.broadcast_to(ids, is_candidate.shape)
        )
