"""Test that each pipeline stage applies its rules and leaves clean documents unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests import brute_force
from tests.llm.prose import (
    SYLLABLES,
    generate_text,
    apply_word_edits,
    add_conflicting_columns,
)
from tillbook.sources import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN_DOC_COUNT = 120
rng = random.Random(1)
BENCHMARK_ITEM = generate_text(rng, 25)
TEXTS = [
    (generate_text(rng, 200, lang), lang)
    for lang in [*SYLLABLES] * (CLEAN_DOC_COUNT // 3)
]
ROWS = [
    (n, text, lang, ["a", "b", None, "a"][n % 4])
    for n, (text, lang) in enumerate(TEXTS)
]
ROWS += [(200, None, None, "a"), (201, "", "en", "a"), (202, "другой язык", None, "a")]
ROWS += [
    (300, *ROWS[0][1:]),
    (301, apply_word_edits(rng, ROWS[3][1], 2), "en", "b"),
    ROWS[5],
]
ROWS += [
    (400, f"{generate_text(rng, 30_000)} {BENCHMARK_ITEM}", "en", "b"),
    (None, generate_text(rng, 50), "en", "a"),
]


def write_tables(spark, folder, rows: list) -> str:
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "row kept leaks size shard"
    )
    documents.write.parquet(f"{folder}/documents.parquet")
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


def get_stage_output(spark, folder: str, stage_name: str) -> list:
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = materialize(
        dict(corpus_pipeline.STAGES)[stage_name](spark, documents, folder)
    )
    assert stage_name == "sharding" or result.dtypes == documents.dtypes
    rows = result.collect()
    assert {row[:4] for row in rows} <= set(ROWS)
    assert {(row.row, row.kept, row.leaks, row.size) for row in rows} == {
        ("unrelated",) * 4
    }
    return rows


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [200, 201, 202]),
        ("near_duplicates", [5, 300, 301]),
        ("decontamination", [400]),
        ("sharding", []),
    ],
)
def test_stage_drops_only_expected_documents(spark, folder, name, dropped):
    retained_ids = Counter(row.doc_id for row in get_stage_output(spark, folder, name))
    assert retained_ids + Counter([None, *dropped]) == Counter(row[0] for row in ROWS)


def test_mixing_upsamples_and_drops_whole_documents(spark, folder):
    copies = Counter(
        row.doc_id for row in get_stage_output(spark, folder, "source_mixing")
    )
    assert {copies[n] for n in range(CLEAN_DOC_COUNT) if n % 4 != 1} == {2}
    assert copies[400] == 1 and copies[200] == copies[201] == copies[None] == 0


def test_pipeline_end_to_end(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()

    assert {row.doc_id for row in rows} <= set(range(CLEAN_DOC_COUNT))
    assert Counter(row.source for row in rows) == {"a": 90, "b": 30, None: 60}
    slots = brute_force.group_by_key((row.shard, row.slot) for row in rows)
    assert sorted(slots) == list(range(24)) and sum(
        max(s) + 1 for s in slots.values()
    ) == len(rows)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
