"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np

from tests.brute_force import merge_overlapping


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^ \t-\r]+", lowered)


def shingle_set(words: list[str], width: int) -> set[tuple]:
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def label_components(sets: list[set], min_similarity: str) -> list[int]:
    """Label each set with the lowest index in its connected component, by Jaccard similarity."""
    ids, threshold = {}, Fraction(min_similarity)
    sets = [
        {ids.setdefault(shingle, len(ids)) for shingle in shingles} for shingles in sets
    ]
    edges = [
        {a, b}
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    labels = {
        member: min(group) for group in merge_overlapping(edges) for member in group
    }
    return [labels.get(index, index) for index in range(len(sets))]


def prefix_edit_distances(passage: str, text: str) -> list[int]:
    """Return each passage prefix's minimum edit distance to a substring of `text`, by length."""
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    costs, distances = np.zeros_like(offsets), [0]
    for code_point in map(ord, passage):
        prev_costs, costs = costs, costs + 1
        costs[1:] = np.minimum(costs[1:], prev_costs[:-1] + (code_points != code_point))
        costs = np.minimum.accumulate(costs - offsets) + offsets
        distances.append(int(costs.min()))
    return distances
