"""Test the secret classifier on held-out findings. All keys and passwords here are synthetic."""

import random
import string

import pytest

from tests.builders import values
from tests.llm.prose import make_documents_df, add_conflicting_columns
from tillbook.llm.jobs import document_secrets
from tillbook.llm.secret_scan import (
    SecretForest,
    get_common_words,
    find_candidates,
    scan_secrets,
)

FILES_SCHEMA = "doc_id long, path string, text string"
FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
WORDS = (
    "account handler request window report buffer stream parser config factory".split()
)


def generate_finding(rng: random.Random) -> tuple:
    """Generate a labelled finding. Each negative differs from some secret in only one feature."""
    digest = "".join(rng.choices("0123456789abcdef", k=40))
    letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(18, 22)))
    alphanumeric = "".join(rng.choices(string.ascii_letters + string.digits, k=32))
    value, path, before, is_secret = rng.choice(
        [
            (digest, "app.py", 'token = "', True),
            (digest, "app.py", 'token = "', True),
            (digest, "app.py", 'checksum = "', False),
            (digest, "tests/app.py", 'token = "', False),
            (letters, "app.py", "key: ", True),
            ("".join(rng.sample(WORDS, 3)), "app.py", "key: ", False),
            (alphanumeric, "app.py", "use ", True),
            ("".join(sorted(alphanumeric)), "app.py", "use ", False),
        ]
    )
    return value, path, before, '" and so on', is_secret


@pytest.fixture(scope="module")
def findings(spark):
    rng = random.Random(1)
    rows = [generate_finding(rng) for _ in range(1500)]
    rows += [(None, "a", "b", "c", True), ("unlabelled", None, None, None, None)]
    return spark.createDataFrame(rows, FINDINGS_SCHEMA)


@pytest.fixture(scope="module")
def forest(findings):
    return SecretForest.train(findings, WORDS, sample_size=1000)


def test_precision_and_recall_on_held_out_findings(spark, forest):
    rng = random.Random(2)
    held_out = [generate_finding(rng) for _ in range(600)]
    files = [
        (doc_id, path, before + value + after)
        for doc_id, (value, path, before, after, _) in enumerate(held_out)
    ]
    secrets = {
        (n, len(row[2]), len(row[0])) for n, row in enumerate(held_out) if row[4]
    }

    result = scan_secrets(spark.createDataFrame(files, FILES_SCHEMA), forest)

    detected = set(values(result, "doc_id", "start", "length"))
    assert len(detected & secrets) >= 0.98 * max(len(detected), len(secrets))


def test_candidates_have_correct_offsets(spark):
    expected = [
        "s3cr3t!pw",
        "A" * 16,
        "QUJDREVGR0hJSktMTU5PUA==",
        f"{'a' * 16}.{'b' * 20}",
        "z" * 17,
    ]
    text = "🏕 pw='{}', {}\n({}) é {} see https://a.org x=short {}".format(*expected)
    candidates = find_candidates(spark.createDataFrame([(1, None, text)], FILES_SCHEMA))
    assert values(candidates, "start", "value") == [
        (text.index(value), value) for value in expected
    ]


def test_handles_nulls_duplicates_and_long_texts(spark, forest):
    line = 'token = "9f1c0b7e5a3d8c2f6e4b1a0d9c8e7f5b3a2c1d04"'
    filler = "plain words " * 100_000
    rows = [
        (1, None, None),
        (2, "a", ""),
        (None, None, line),
        (3, "a", line),
        (3, "a", line),
    ]
    rows += [(4, "a", f"{filler}{line}"), (5, "a", "key: " + "window" * 20_000)]
    files = add_conflicting_columns(
        spark.createDataFrame(rows, FILES_SCHEMA), "value start score length match"
    )
    assert values(scan_secrets(files, forest), "doc_id", "start", "preview") == [
        (3, 9, "9f..."),
        (4, len(filler) + 9, "9f..."),
        (None, 9, "9f..."),
    ]


def test_handles_empty_input_or_training_data(spark, forest):
    assert scan_secrets(spark.createDataFrame([], FILES_SCHEMA), forest).isEmpty()
    documents = add_conflicting_columns(make_documents_df(spark, ["0" * 16]), "source")
    untrained_result = document_secrets(
        documents, spark.createDataFrame([], FINDINGS_SCHEMA)
    )
    assert values(untrained_result, "length", "score") == [(16, 1.0)]


def test_get_common_words_returns_most_frequent_words(spark):
    texts = ["Tent tent, a a a rope", None, "rope TENT pole mast", "x" * 11]
    assert get_common_words(make_documents_df(spark, texts), 3) == [
        "tent",
        "rope",
        "mast",
    ]
