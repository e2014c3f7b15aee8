"""Test mixing targets against iterative redistribution and quotas against sequential allocation."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.builders import values
from tests.llm import plain
from tests.llm.prose import add_conflicting_columns
from tillbook.llm.jobs import read_table, source_mix
from tillbook.llm.mixing import MixPlan, apportion_blocks, cyclic_weights, mix_sources

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        scale = budget / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_near_targets(mix: list, rows: list) -> None:
    source_by_doc = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(plain.words_of(text))
    targets = compute_expected_targets(sizes)
    for row in mix:
        source = source_by_doc[row.doc_id]
        sampled_words[source] += row.taken
        assert 0 <= row.taken <= 2 * row.size
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert len(mix) == len(rows)
    assert dict(sampled_words) == pytest.approx(
        targets, abs=1.5 * MixPlan().block_words
    )


def test_quotas_match_sainte_lague_apportionment(spark):
    targets = {"a": 5300, "b": 2400, "c": 2400, "d": 7, "e": 1, "f": 0, None: 892}
    rows = [(source, float(target)) for source, target in targets.items()]
    allocated, expected = Counter(), Counter()
    for block in range(1100):
        winner = max(
            targets,
            key=lambda source: Fraction(targets[source], 2 * allocated[source] + 1),
        )
        allocated[winner] += 1
        expected[
            winner, next(shard for shard in range(7) if block < 1100 * (shard + 1) // 7)
        ] += 1

    quotas = apportion_blocks(
        spark.createDataFrame(rows, "source string, target double"), 10, 7
    )

    assert (
        Counter({(row.source, row.shard): row.blocks for row in quotas.collect()})
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_handles_skewed_source_and_edge_case_rows(spark):
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "", None, None]
    rows = [(n, "w\t" * rng.randrange(90), rng.choice(sources)) for n in range(900)]
    rows += [
        rows[5],
        (None, "no id", "a"),
        (-1, None, "blank"),
        (-2, "w " * 30_000, "long"),
    ]
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "size weight offset target"
    )
    weights = cyclic_weights(documents, (3, 1, 2))

    def count_assignments(mix: list) -> Counter:
        return Counter((row.doc_id, *row.pieces) for row in mix)

    mix = mix_sources(documents, weights).collect()

    assert_near_targets(mix, rows)
    hot_words_by_shard = Counter()
    for piece in (piece for row in mix if row.source == "hot" for piece in row.pieces):
        hot_words_by_shard[piece.shard] += piece.end - piece.start
    assert len(hot_words_by_shard) == 24 and {
        words % 32 for words in hot_words_by_shard.values()
    } == {0}
    assert count_assignments(
        mix_sources(documents.repartition(3), weights).collect()
    ) == count_assignments(mix)
    assert count_assignments(
        mix_sources(documents, weights, MixPlan(seed=1)).collect()
    ) != count_assignments(mix)


def test_sources_without_weight_are_not_sampled(spark):
    documents = spark.createDataFrame(
        [(n, "w " * 64, s) for n, s in enumerate("abc")], DOCUMENTS_SCHEMA
    )
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", None)], "source string, weight double"
    )
    assert values(mix_sources(documents, weights), "doc_id", "taken") == [
        (0, 128),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    mix = mix_sources(documents, cyclic_weights(documents, [1]))
    assert values(mix, "target", "taken", "pieces") == [(0.0, 0, [])] * len(rows)


def test_sample_corpus_mix_is_near_targets(spark, sample):
    rows = values(read_table(spark, sample, "documents"), "doc_id", "text", "source")
    assert_near_targets(source_mix(spark, sample).collect(), rows)
