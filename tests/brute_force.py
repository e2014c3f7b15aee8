"""Brute-force reference implementations for testing the graph and basket algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import combinations

import numpy as np


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def merge_overlapping(sets: Iterable[set]) -> set[frozenset]:
    """Merge overlapping sets until all are disjoint."""
    group_by_member: dict[Hashable, frozenset] = {}
    for members in sets:
        merged = frozenset(members).union(
            *(group_by_member.get(member, ()) for member in members)
        )
        group_by_member |= dict.fromkeys(merged, merged)
    return set(group_by_member.values())


def count_pairs(baskets: Iterable[set]) -> Counter:
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def pagerank(baskets: Iterable[set]) -> list[tuple[int, int, int, float]]:
    """Return (item, degree, strength, score) tuples, using a dense matrix and a direct solver."""
    edges = count_pairs(baskets)
    items = sorted({item for pair in edges for item in pair})
    if not items:
        return []
    index = {item: position for position, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for (a, b), count in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    strength = weights.sum(axis=0)
    system = np.eye(len(items)) - 0.85 * weights / strength
    scores = np.linalg.solve(system, np.full(len(items), 0.15 / len(items)))
    return list(zip(items, (weights > 0).sum(axis=0), strength.astype(int), scores))


def find_frequent_itemsets(baskets: list[set], min_count: int) -> dict[tuple, int]:
    """Map each sorted itemset found in at least `min_count` baskets to its support count."""
    itemsets = {}

    def extend(prefix: tuple, prefix_baskets: list[set]) -> None:
        for item in {
            item
            for basket in prefix_baskets
            for item in basket
            if (item,) > prefix[-1:]
        }:
            item_baskets = [basket for basket in prefix_baskets if item in basket]
            if len(item_baskets) >= min_count:
                itemsets[(*prefix, item)] = len(item_baskets)
                extend((*prefix, item), item_baskets)

    extend((), baskets)
    return itemsets


def roc_auc(labels: list[bool], scores: list[float]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    is_positive = np.array(labels)
    values = np.array(scores)
    positives = values[is_positive]
    negatives = np.sort(values[~is_positive])
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / 2 / len(positives) / len(negatives)
