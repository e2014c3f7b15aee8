"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests import brute_force
from tests.builders import values
from tests.llm import plain
from tests.llm.prose import (
    make_documents_df,
    generate_text,
    apply_word_edits,
    add_conflicting_columns,
)
from tillbook.llm import similarity
from tillbook.llm.components import connected_components
from tillbook.llm.jobs import near_duplicate_components, read_table
from tillbook.llm.minhash import SKETCH_SCHEMA, Banding, MinHasher
from tillbook.llm.near_duplicates import find_near_duplicates


def expected_rows(texts: list, shingle_words: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        plain.shingle_set(plain.words_of(text), shingle_words) for text in texts
    ]
    labels = plain.label_components(shingle_sets, threshold)
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def test_clusters_chains_and_edge_cases_match_brute_force(spark):
    rng = random.Random(1)
    original = generate_text(rng, 150)
    template = generate_text(rng, 200)
    long_text = generate_text(rng, 60_000)
    texts = [original] * 20 + [
        apply_word_edits(rng, original, rng.randrange(7)) for _ in range(80)
    ]
    texts += [apply_word_edits(rng, template, rng.randint(1, 4)) for _ in range(50)]
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(apply_word_edits(rng, chain[-1], 2))
    texts += [
        *chain,
        long_text,
        apply_word_edits(rng, long_text, 500),
        long_text[:200_000],
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "one\ttwo",
        "One  two\x0b",
        "É",
        "é",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    documents = add_conflicting_columns(
        make_documents_df(spark, texts), "node data label kept fingerprint"
    )

    assert values(find_near_duplicates(documents)) == expected_rows(texts, 5, "0.8")


def test_sample_corpus_matches_brute_force(spark, sample):
    texts = [
        text
        for _, text in values(read_table(spark, sample, "documents"), "doc_id", "text")
    ]
    assert values(near_duplicate_components(spark, sample)) == expected_rows(
        texts, 3, "0.85"
    )


def test_inclusive_threshold_with_duplicate_rows_and_null_ids(spark):
    def make_range_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    rows = [
        (1, make_range_text(0, 100)),
        (2, make_range_text(0, 85)),
        (3, make_range_text(16, 100)),
    ]
    rows += [rows[1], (None, make_range_text(0, 100))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    result = find_near_duplicates(documents, shingle_words=1, similarity=0.85)
    assert values(result, "doc_id", "component_id") == [(1, 1), (2, 1), (2, 1), (3, 3)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_links_only_similar_documents_in_shared_lsh_buckets(spark):
    shingle_sets = {
        1: range(0, 20),
        2: range(1, 21),
        3: range(100, 120),
        4: range(200, 220),
    }
    buckets = {1: [7, 1], 2: [7, 2], 3: [7, 8], 4: [4, 8]}
    sketches = [
        (doc_id, 20, bytes([doc_id]), buckets[doc_id]) for doc_id in shingle_sets
    ]
    shingles = spark.createDataFrame(
        [(doc_id, list(hashes)) for doc_id, hashes in shingle_sets.items()],
        "doc_id long, shingles array<long>",
    )
    classes = similarity.similar_classes(
        spark.createDataFrame(sketches, f"doc_id long, {SKETCH_SCHEMA}"),
        lambda nodes: nodes.join(shingles, "doc_id").select("node", "shingles"),
        0.8,
    )
    assert values(classes, "doc_id", "first_doc") == [(1, 1), (2, 1), (3, 3), (4, 4)]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many distinct candidate pairs each call verifies on their full shingle sets."""
    counts, verify_pairs = [], similarity._confirmed

    def count_and_verify(candidates, *args):
        counts.append(candidates.distinct().count())
        return verify_pairs(candidates, *args)

    monkeypatch.setattr(similarity, "_confirmed", count_and_verify)
    return counts


def test_large_cluster_needs_few_comparisons_per_document(spark, compared):
    rng = random.Random(2)
    original = generate_text(rng, 200)
    texts = [
        apply_word_edits(rng, original, rng.choice([1, 2, 3, 8])) for _ in range(1500)
    ] + [original]
    retained_count = (
        find_near_duplicates(make_documents_df(spark, texts)).filter("kept").count()
    )
    assert 300 < retained_count < 450 and sum(compared) < 15 * len(texts)


def test_cluster_just_below_threshold_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(4)
    template = generate_text(rng, 400)
    texts = [apply_word_edits(rng, template, 7) for _ in range(800)]
    expected = expected_rows(texts, 5, "0.8")

    assert values(find_near_duplicates(make_documents_df(spark, texts))) == expected
    assert not all(kept for *_, kept in expected)
    assert sum(compared) < 15 * len(texts)


def test_prefix_filter_finds_links_to_large_component(spark):
    component_rows = [(node, 0, [*range(20), 100 + node]) for node in range(40)]
    singleton_rows = [
        (50, 50, [*range(20), 107, *range(200, 205)]),
        (51, 51, [*range(10, 31)]),
    ]
    shingles = spark.createDataFrame(
        component_rows + singleton_rows, "node long, label long, shingles array<long>"
    )
    pairs = set(
        map(
            tuple,
            similarity._find_prefix_candidates(shingles, Fraction(4, 5)).collect(),
        )
    )
    assert pairs == {(7, 50)}
    pairs = set(
        map(
            tuple,
            similarity._find_prefix_candidates(shingles, Fraction(7, 10)).collect(),
        )
    )
    assert pairs == {(node, 50) for node in range(40)}


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hasher = MinHasher(Banding(32, 4))
    rng = np.random.default_rng(size)
    estimates = []
    for _ in range(300):
        union = rng.integers(-(2**63), 2**63, size)
        a = np.sort(union[: size * 8 // 10])
        b = np.sort(union[size * 2 // 10 :])
        estimates.append(np.mean(hasher.signature(a) == hasher.signature(b)))
    assert np.mean(estimates) == pytest.approx(0.6, abs=0.015)


def test_banding_is_tuned_to_target_recall():
    banding = Banding.tuned(0.85, 0.9999, 256)
    assert banding.recall(0.85) >= 0.9999 and banding.recall(0.4) < 0.02
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.9999, 4)


def test_connected_components_merge_across_blocks(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(1500)] + [
        (-1, -node) for node in range(2, 1000)
    ]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(6000, 6500)) for _ in range(600)
    ]
    rng.shuffle(edges)
    labels = connected_components(
        spark.createDataFrame(edges, "a long, b long"), block_edges=400
    )
    components = brute_force.group_by_key(values(labels, "label", "node"))
    assert set(map(frozenset, components.values())) == brute_force.merge_overlapping(
        map(set, edges)
    )
