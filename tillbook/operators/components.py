"""Connected components of nodes linked, directly or transitively, by shared values.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each iteration every node merges into the lowest-hashed of itself and its
neighbours. The graph shrinks by a constant factor each time, whatever its shape, and completed
components drop out. A chain of a million nodes takes about twenty iterations, most of them tiny.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_summary
from tillbook.sources import materialize


def build_star_edges(memberships: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Return edges (`node_col`, `link_col`, `hub`) between nodes that share a `link_col` value.

    Each node is connected to the smallest node with that value, its hub. A value shared by n nodes
    therefore produces n - 1 edges instead of one per pair.
    """
    node_bounds = memberships.groupBy(link_col).agg(
        F.min(node_col).alias("hub"), F.max(node_col).alias("_last")
    )
    hubs = node_bounds.filter(F.col("hub") != F.col("_last")).drop("_last")
    edges = join_summary(memberships, hubs, [link_col]).filter(
        F.col(node_col) != F.col("hub")
    )
    return edges.select(node_col, link_col, "hub").distinct()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the two-column `edges` with the `label` of its connected component.

    The label is an arbitrary node of the component.
    """
    remaining_edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    merges = []
    for seed in count():
        merges.append(materialize(_choose_merge_targets(remaining_edges, seed)))
        remaining_edges = materialize(_contract_edges(remaining_edges, merges[-1]))
        if remaining_edges.isEmpty():
            break

    labels = merges.pop()
    while merges:
        final_labels = labels.toDF("label", "final")
        labels = merges.pop().join(final_labels, "label", "left")
        labels = labels.select("node", F.coalesce("final", "label").alias("label"))
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    relabeled = edges.join(targets.toDF("a", "new_a"), "a").join(
        targets.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(relabeled.select("new_a", "new_b").toDF("a", "b"))
